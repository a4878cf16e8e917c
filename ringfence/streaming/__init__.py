"""Streaming jobs that incrementally update tables from calls, chats, orders and uploaded files.

No job uses a watermark. Logs arrive weeks late and sometimes contain duplicates, and dropping a row
would make suppression incorrect, so results are independent of input order and batch boundaries.

A micro-batch never reads its job's result table. Per-phone state is kept in Spark's state store,
and per-day state in that day's ledger partition. The cost of a batch therefore depends only on the
phone numbers and dates it contains, regardless of how long the job has been running.
"""
