"""Uniqueness and referential integrity checks for the gold tables, in place of database-enforced constraints."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns
from tillhouse.layers import Layers
from tillhouse.model import (
    DATE,
    DIMENSIONS,
    FACTS,
    GOLD_TABLES,
    KEY_COLUMNS,
    SalesChannel,
    Dimension,
)
from tillhouse.operators.stacking import union_by_name

# A (gold table, integer column) pair.
KeyColumn = tuple[str, str]


class IntegrityError(ValueError):
    """Raised when gold tables contain duplicate keys, grain duplicates or orphaned rows."""


@dataclass(frozen=True)
class KeyStatistics:
    """Summary statistics for a key column. The defaults describe an empty table."""

    rows: int = 0
    distinct_keys: int = 0
    low: int | None = None
    high: int | None = None

    @property
    def is_dense(self) -> bool:
        """Whether the keys run from 1 to the row count with no gaps or duplicates."""
        return not self.rows or (self.distinct_keys, self.low, self.high) == (
            self.rows,
            1,
            self.rows,
        )


def get_dimension_keys(layers: Layers, dimensions: Iterable[Dimension]) -> DataFrame:
    """Return the table name and key of every row in the given dimensions."""
    return union_by_name(
        layers.member_keys(dim).selectExpr(
            f"'{dim.table}' AS dimension_table", f"bigint({dim.key}) AS key"
        )
        for dim in dimensions
    )


def compute_key_statistics(
    layers: Layers, columns: Sequence[KeyColumn]
) -> dict[KeyColumn, KeyStatistics]:
    """Compute statistics for the given key columns in a single job.

    Distinct keys are counted using bitmaps of 64 consecutive keys, so dense fact keys need only a very small shuffle.
    """
    keys_df = union_by_name(
        layers.gold(table).selectExpr(f"{index} AS place", f"bigint({column}) AS key")
        for index, (table, column) in enumerate(columns)
    )
    buckets_df = keys_df.groupBy("place", F.expr("shiftright(key, 6)")).agg(
        F.expr("count(*) AS rows"),
        F.expr(
            "coalesce(bit_count(bit_or(shiftleft(1L, int(key & 63)))), 0) AS distinct_keys"
        ),
        F.expr("min(key) AS low"),
        F.expr("max(key) AS high"),
    )
    rows = (
        buckets_df.groupBy("place")
        .agg(*sum_columns("rows", "distinct_keys"), F.min("low"), F.max("high"))
        .collect()
    )
    stats_by_index = {index: KeyStatistics(*metrics) for index, *metrics in rows}
    return {
        column: stats_by_index.get(index, KeyStatistics())
        for index, column in enumerate(columns)
    }


def orphans(
    layers: Layers, channel: SalesChannel, key_stats: Mapping[KeyColumn, KeyStatistics]
) -> DataFrame:
    """Count orphaned fact rows for each dimension in ``key_stats``, omitting dimensions with no orphans.

    If a dimension's keys are dense, every foreign key within their range is valid and can be mapped to key 1.
    This reduces a valid fact table to about one row per day in a single scan, before any join.
    """
    dimensions = [
        dimension
        for dimension in channel.dimensions
        if (dimension.table, dimension.key) in key_stats
    ]

    def build_grouping_key(dimension: Dimension) -> Column:
        key = dimension.key
        stats = key_stats[dimension.table, dimension.key]
        return F.expr(
            f"if({key} BETWEEN 1 AND {stats.rows}, 1, {key}) AS {key}"
            if stats.is_dense
            else key
        )

    stack_args = ", ".join(
        f"'{dimension.table}', bigint({dimension.key})" for dimension in dimensions
    )
    return (
        layers.fact(channel)
        .groupBy(*map(build_grouping_key, dimensions))
        .count()
        .selectExpr(
            f"stack({len(dimensions)}, {stack_args}) AS (dimension_table, key)", "count"
        )
        .join(
            get_dimension_keys(layers, dimensions),
            ["dimension_table", "key"],
            "left_anti",
        )
        .groupBy(F.expr(f"concat('{channel.fact} -> ', dimension_table) AS subject"))
        .agg(F.sum("count").alias("observed"))
        .selectExpr("'orphans' AS check_name", "subject", "observed")
    )


def count_grain_duplicates(layers: Layers, channel: SalesChannel) -> DataFrame:
    """Count the receipt lines that occur more than once in the channel's fact table."""
    duplicates_df = (
        layers.fact(channel).groupBy(*channel.grain).count().filter("count > 1")
    )
    return duplicates_df.selectExpr(
        "'grain_duplicates' AS check_name",
        f"'{channel.fact}' AS subject",
        "count(*) AS observed",
    )


def require_integrity(layers: Layers, tables: Collection[str] = GOLD_TABLES) -> None:
    """Raise ``IntegrityError`` if the persisted gold ``tables`` contain duplicate keys, grain duplicates or orphans."""
    channels = [channel for table, channel in FACTS.items() if table in tables]
    unique_keys = [(table, KEY_COLUMNS[table]) for table in tables]
    unique_keys += [
        (table, dim.business_key)
        for table, dim in DIMENSIONS.items()
        if table in tables and dim != DATE
    ]
    key_stats = compute_key_statistics(
        layers,
        unique_keys + [(channel.fact, channel.line_number) for channel in channels],
    )
    duplicate_counts = {
        key: stats.rows - stats.distinct_keys for key, stats in key_stats.items()
    }

    violations = [
        ("repeated_keys", ".".join(key), duplicate_counts[key])
        for key in unique_keys
        if duplicate_counts[key]
    ]
    if channels:
        check_dfs = [orphans(layers, channel, key_stats) for channel in channels]
        # Line numbers may repeat across receipts. Skip the full shuffle by grain when they are already unique.
        check_dfs += [
            count_grain_duplicates(layers, channel)
            for channel in channels
            if duplicate_counts[channel.fact, channel.line_number]
        ]
        violations += union_by_name(check_dfs).filter("observed > 0").collect()
    if violations:
        raise IntegrityError(
            "; ".join(
                f"{check} in {subject}: {count}" for check, subject, count in violations
            )
        )
