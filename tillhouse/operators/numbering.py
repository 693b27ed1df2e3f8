"""Global row numbers and running totals without moving the table into a single partition.

The table is split into buckets that are stable across task retries and scale with the shuffle partition count.
Only a summary with one row per bucket is processed centrally, to compute each bucket's starting offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import SHARD_COLUMN
from tillhouse.operators.stacking import create_literal_df
from tillhouse.storage.scratch import stage

# A summary row is at most 200 bytes, so a broadcast stays within 50 MB. Above this limit, Spark picks the join strategy.
MAX_BROADCAST_PIECES = 250_000

# Using several buckets per partition balances partition sizes.
_BUCKETS_PER_PARTITION = 16


def add_row_numbers(
    rows: DataFrame, name: str, order: Sequence[str], first: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``first``, ascending by the ``order`` expressions, which must not be null.

    The sorted rows are staged as one file per shuffle partition, then numbered by file offset plus row index.
    """
    staged = stage(rows.orderBy(*map(F.expr, order)))
    indexed = staged.selectExpr(
        "*", "_metadata.file_name AS _file", "_metadata.row_index AS _place"
    )
    if len(staged.inputFiles()) <= 1:
        return indexed.selectExpr(f"{first} + _place AS {name}", *staged.columns)
    min_sort_key = F.expr(f"min(struct({', '.join(order)})) AS least")
    file_stats = sorted(
        indexed.groupBy("_file")
        .agg(F.count("*").alias("rows"), min_sort_key)
        .collect(),
        key=lambda row: row.least,
    )
    offsets = list(accumulate((file.rows for file in file_stats), initial=first))[:-1]
    arrow_table = pa.table(
        {"_file": [file["_file"] for file in file_stats], "_start": offsets}
    )
    offsets_df = staged.sparkSession.createDataFrame(
        arrow_table, "_file string, _start bigint"
    )
    return _join_bucket_summary(indexed, offsets_df, len(file_stats)).selectExpr(
        f"_start + _place AS {name}", *staged.columns
    )


def add_row_numbers_by_bucket(
    rows: DataFrame,
    name: str,
    condition: str,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Number the rows matching ``condition`` consecutively from 1, in a single query and without staging.

    Rows are hashed by ``keys`` into several buckets per shuffle partition and sorted by ``order`` within each bucket.
    ``order`` must be unique among matching rows so that task retries produce the same numbers. A single shuffle is
    read twice: once to count each bucket, and once to number its rows from the bucket's offset.
    """
    num_buckets = _BUCKETS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Spark reuses a shuffle only if both readers need the same rows and columns. A non-nullable bucket stops the join
    # from adding a null filter to one side, and ordering buckets by a hash of all columns prevents column pruning.
    bucket_expr = (
        f"coalesce(pmod(hash({', '.join(keys)}), {num_buckets}), 0) AS _bucket"
    )
    bucketed = rows.selectExpr("*", bucket_expr).repartition("_bucket")
    min_row_hash = F.min(F.xxhash64(*rows.columns)).alias("lot")
    bucket_sizes = bucketed.groupBy("_bucket").agg(
        F.expr(f"count_if({condition}) AS size"), min_row_hash
    )
    offsets_df = bucket_sizes.selectExpr(
        "_bucket", "sum(size) OVER (ORDER BY lot, _bucket) - size AS _start"
    )
    running_count = f"count_if({condition}) OVER (PARTITION BY _bucket ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    indexed = _join_bucket_summary(
        bucketed.selectExpr("*", f"{running_count} AS _place"), offsets_df, num_buckets
    )
    return indexed.selectExpr(
        f"if({condition}, _start + _place, NULL) AS {name}", *rows.columns
    )


def add_row_numbers_by_shard(
    rows: DataFrame, name: str, condition: str, shard_sizes: DataFrame
) -> DataFrame:
    """Number the rows matching ``condition`` consecutively from 1, preserving their partitioning and order.

    Each ``SHARD_COLUMN`` value must correspond to one partition, sorted so that task retries produce the same numbers.
    ``shard_sizes`` has one row per shard, with its matching row count in ``size`` and its sort key in ``lot``.
    """
    offsets_df = shard_sizes.selectExpr(
        SHARD_COLUMN, f"sum(size) OVER (ORDER BY lot, {SHARD_COLUMN}) - size AS _start"
    )
    # The lower 33 bits of the id are a per-partition counter that only advances when the expression is evaluated.
    row_number_expr = f"if({condition}, _start + 1 + monotonically_increasing_id() % {2**33}, NULL) AS {name}"
    return rows.join(F.broadcast(offsets_df), SHARD_COLUMN).selectExpr(
        row_number_expr, *rows.drop(SHARD_COLUMN).columns
    )


def add_running_totals(
    rows: DataFrame, order: Sequence[Column | str], amounts: Mapping[str, str]
) -> DataFrame:
    """Add an inclusive running total ``running_<name>`` and a grand total ``overall_<name>`` per named expression.

    ``order`` must be unique per row, and the amounts must be non-null integers or decimals.
    """
    partitioned = stage(
        rows.repartitionByRange(*order).selectExpr(
            "*", "spark_partition_id() AS _piece"
        )
    )
    partition_sums = partitioned.groupBy("_piece").agg(
        *(F.expr(f"sum({amount}) AS _{name}") for name, amount in amounts.items())
    )
    running_totals, offsets = [0] * len(amounts), []
    for partition_id, *subtotals in sorted(partition_sums.collect()):
        offsets.append((partition_id, *running_totals))
        running_totals = [
            total + subtotal
            for total, subtotal in zip(running_totals, subtotals, strict=True)
        ]

    window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_columns = {}
    for (name, amount), grand_total in zip(
        amounts.items(), running_totals, strict=True
    ):
        total_columns[f"running_{name}"] = F.col(f"_{name}") + F.sum(
            F.expr(amount)
        ).over(window)
        total_columns[f"overall_{name}"] = F.lit(grand_total)
    offsets_df = create_literal_df(
        rows.sparkSession, partition_sums.schema.toDDL(), offsets
    )
    return (
        _join_bucket_summary(partitioned, offsets_df, len(offsets))
        .withColumns(total_columns)
        .drop(*partition_sums.columns)
    )


def quantile_scores(
    rows: DataFrame, measures: Mapping[str, str], levels: int
) -> DataFrame:
    """Add a quantile score from 1 to ``levels`` per named expression, based on the fraction of rows with a lower value.

    Ties get the same score. Only distinct values are ranked, and only each score's lower bound is collected to the
    driver. Values must be integers or decimals with at most two decimal places. ``rows`` is scanned twice.
    """
    stack_args = ", ".join(
        f"'{name}', cast({expr} AS decimal(30,2))" for name, expr in measures.items()
    )
    unpivoted = rows.selectExpr(
        f"stack({len(measures)}, {stack_args}) AS (measure, value)"
    )
    ranked = add_running_totals(
        unpivoted.groupBy("measure", "value").count(),
        ["measure", "value"],
        {"rows": "count"},
    )
    # The measures occupy consecutive ranges of a single ranking, each with the same row count.
    rows_per_measure = f"(overall_rows div {len(measures)})"
    scored = ranked.selectExpr(
        "*",
        f"1 + (running_rows - count) % {rows_per_measure} * {levels} div {rows_per_measure} AS score",
    )
    lower_bounds = (
        scored.groupBy("measure", "score").agg(F.min("value").alias("value")).collect()
    )

    def score_expr(name: str) -> str:
        threshold_exprs = (
            f"if({measures[name]} >= {row.value:f}BD, {row.score}, 1)"
            for row in lower_bounds
            if row.measure == name
        )
        return f"array_max(array({', '.join(['1', *threshold_exprs])})) AS {name}"

    return rows.selectExpr("*", *map(score_expr, measures))


def _join_bucket_summary(rows: DataFrame, summary: DataFrame, pieces: int) -> DataFrame:
    return rows.join(
        F.broadcast(summary) if pieces <= MAX_BROADCAST_PIECES else summary,
        summary.columns[0],
    )
