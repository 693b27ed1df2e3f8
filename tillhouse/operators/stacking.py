"""Compute metrics for many tables in one Spark job by labelling and unioning them before a single aggregation."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Spark analyses the whole plan at every union, so a balanced tree is much faster to build than a linear chain.
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame of literals, such as table names. Unlike ``createDataFrame``, this starts no Python workers."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def count_rows(
    tables: Mapping[str, DataFrame],
    count_column: str = "row_count",
    label: str = "table_name",
) -> DataFrame:
    """Return the row count of each table, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = create_literal_df(
        spark,
        f"{label} string, {count_column} bigint",
        [(table, 0) for table in tables],
    )
    labelled_dfs = (
        df.selectExpr(f"'{table}' AS {label}", f"1L AS {count_column}")
        for table, df in tables.items()
    )
    return (
        union_by_name([zero_counts, *labelled_dfs])
        .groupBy(label)
        .agg(F.sum(count_column).alias(count_column))
    )


def count_values(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return the ``count`` of each ``value`` per named expression in one scan. All expressions must have the same type."""
    stack_args = ", ".join(
        f"{i}, {expr}" for i, expr in enumerate(columns.values(), start=1)
    )
    counts = (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (place, value)")
        .groupBy("place", "value")
        .count()
    )
    return counts.selectExpr(
        f"elt(place, {', '.join(map(repr, columns))}) AS name", "value", "count"
    )
