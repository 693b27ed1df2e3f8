"""Schemas for the twenty source extracts, and readers for Parquet, CSV files and the raw lines table."""
