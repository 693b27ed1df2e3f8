"""Many-to-one joins against lookup tables with one row per join key."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

SHARD_COLUMN = "_shard"

# With one or two integer columns, this many rows produce a hash table of about 200 MB.
MAX_BROADCAST_KEYS = 3_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` so that adaptive query execution (AQE) can split skewed partitions of ``df``.

    Spark broadcasts ``lookup_df`` if its measured size is small, and shuffles both sides otherwise. Skew join
    optimisation requires both sides to come directly from a shuffle, which is not true of a table just grouped by
    the join keys. ``greatest(key, key)`` preserves the key values but hides that partitioning from the planner.
    """
    select_exprs = (
        f"greatest({column}, {column}) AS {column}" if column in join_keys else column
        for column in lookup_df.columns
    )
    return df.join(lookup_df.selectExpr(*select_exprs), list(join_keys), how)


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the session allows broadcasts and ``keys_df`` has at most ``MAX_BROADCAST_KEYS`` rows.

    The size check runs a count, so ``keys_df`` should already be materialised.
    """
    broadcast_enabled = not keys_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        keys_df.hint("broadcast")
        if broadcast_enabled and keys_df.count() <= MAX_BROADCAST_KEYS
        else keys_df
    )


def choose_shard_count(spark: SparkSession, row_count: int, rows_per_shard: int) -> int:
    """Return 1 if the rows fit in one shard; otherwise round up to a multiple of the core count to avoid idle cores."""
    num_cores = spark.sparkContext.defaultParallelism
    return (
        1
        if row_count <= rows_per_shard
        else math.ceil(row_count / (rows_per_shard * num_cores)) * num_cores
    )


def sharded_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, shards: int
) -> DataFrame:
    """Run an inner lookup join in exactly ``shards`` partitions, for input without key skew.

    ``SHARD_COLUMN`` holds each row's partition id. The result is partitioned by ``join_key``, so an aggregation or
    window that includes the key needs no further shuffle.
    """
    sharded = df.repartition(shards, join_key).selectExpr(
        "*", f"spark_partition_id() AS {SHARD_COLUMN}"
    )
    return sharded.join(lookup_df.repartition(shards, join_key), join_key)


def nullable_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Run a left ``lookup_join`` on a key that is often null.

    Null keys never match, so those rows are salted with a hash of their first column to avoid skew.
    """
    salted = df.selectExpr(
        "*", f"if({join_key} IS NULL, hash({df.columns[0]}), 0) AS _scatter"
    )
    # A literal 0 would be folded into a filter, leaving the shuffle partitioned by the join key alone.
    salted_lookup = lookup_df.selectExpr(
        "*", f"int({join_key} ^ {join_key}) AS _scatter"
    )
    return lookup_join(salted, salted_lookup, join_key, "_scatter", how="left").drop(
        "_scatter"
    )
