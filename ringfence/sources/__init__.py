"""Readers for Parquet tables, the relational warehouse and files on the shared drive."""
