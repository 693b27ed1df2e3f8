"""Encoding options for the warehouse's Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter


def build_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Build a writer that delta-encodes IDs, numbers and timestamps, and dictionary-encodes other string columns.

    IDs, timestamps and amounts have such high cardinality that dictionary encoding is not worth the per-value lookup.
    """
    dictionary_columns = (
        column
        for column, dtype in df.dtypes
        if dtype == "string" and not column.endswith(("_id", "_number"))
    )
    column_options = {
        f"parquet.enable.dictionary#{column}": "true" for column in dictionary_columns
    }
    return df.write.options(
        **{"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"},
        **column_options,
    )
