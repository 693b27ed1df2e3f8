"""Append-only Parquet storage on any Hadoop file system. Existing data is never overwritten."""
