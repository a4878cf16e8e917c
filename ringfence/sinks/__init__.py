"""Sinks for CSV files, Parquet datasets and incrementally updated tables.

Output is written to a hidden staging path and then renamed, so readers never see partial writes.
Previous output is never deleted: replaced data is archived in a sibling `.superseded` folder.
"""
