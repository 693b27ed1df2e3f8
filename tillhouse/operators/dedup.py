"""Deduplication and top-N selection per key, independent of input order."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join

BUNDLE_COLUMNS = ("_bundle", "_copies")

_BUNDLE_ROWS = 100_000
_MIN_SKEW_ROWS = 10_000
_SKEW_SAMPLE_FRACTION = 0.001
_SALTS_PER_PARTITION = 16


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``count`` rows per key by the ``order`` expressions, numbered from 1 in ``rank_column``.

    Spark applies the limit both before and after the shuffle (``WindowGroupLimit`` in the plan). Each task emits
    at most ``count`` rows per key, so a hot key's rows are never all shuffled to one task.
    """
    return rows.selectExpr("*", f"{_row_number(keys, order)} AS {rank_column}").filter(
        f"{rank_column} <= {count}"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by the ``order`` expressions."""
    return top_n_per_key(rows, keys, order, 1, "_place").drop("_place")


def get_latest_records(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the record with the latest ``extract_date`` for each key.

    Ties are broken by the remaining columns in ascending order, nulls last. Rows with a null key are dropped.
    Streaming input uses an aggregation whose state is the current record for each key.
    """
    keyed_rows = rows.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    value_columns = [
        column for column in rows.columns if column not in (*keys, "extract_date")
    ]
    if not rows.isStreaming:
        return first_per_key(
            keyed_rows,
            keys,
            [
                "extract_date DESC",
                *(f"{column} NULLS LAST" for column in value_columns),
            ],
        )
    sort_fields = ", ".join(
        f"{column} IS NULL AS _no_{column}, {column}" for column in value_columns
    )
    latest = keyed_rows.groupBy(*keys).agg(
        F.expr(
            f"min(struct(-unix_date(extract_date), {sort_fields}, extract_date)) AS _least"
        )
    )
    return latest.selectExpr(
        *(column if column in keys else f"_least.{column}" for column in rows.columns)
    )


def find_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Return rows whose key occurs more than once. Only the key column is aggregated, regardless of row width."""
    return lookup_join(
        rows,
        rows.groupBy(key).count().filter("count > 1").drop("count"),
        key,
        how="left_semi",
    )


class KeySkewEstimate(NamedTuple):
    """Estimated row count, and whether any key has more rows than an average shuffle partition."""

    rows: int
    has_hot_key: bool


def probe_keys(rows: DataFrame, keys: Sequence[str]) -> KeySkewEstimate:
    """Estimate row count and key skew from a sample. Only used to choose an execution plan."""
    key_counts = (
        rows.select(*keys).sample(_SKEW_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    max_key_count, sample_size = key_counts.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    skew_threshold = max(
        sample_size / _get_shuffle_partitions(rows),
        _MIN_SKEW_ROWS * _SKEW_SAMPLE_FRACTION,
    )
    return KeySkewEstimate(
        round(sample_size / _SKEW_SAMPLE_FRACTION), max_key_count > skew_threshold
    )


def compress_duplicates(rows: DataFrame) -> DataFrame:
    """Collapse identical rows into bundles with a copy count.

    Bundle 0 represents the first occurrence; each later bundle represents up to ``_BUNDLE_ROWS`` duplicates.
    """
    row_counts = rows.groupBy(*rows.columns).count()
    bundles = row_counts.selectExpr(
        "*", f"explode(sequence(0, ceil((count - 1) / {_BUNDLE_ROWS}))) AS _bundle"
    )
    copies_expr = f"if(_bundle = 0, 1, least({_BUNDLE_ROWS}, count - 1 - (_bundle - 1) * {_BUNDLE_ROWS})) AS _copies"
    return bundles.selectExpr(*rows.columns, "_bundle", copies_expr)


def expand_duplicates(bundles: DataFrame) -> DataFrame:
    """Restore the rows collapsed by ``compress_duplicates``."""
    return bundles.withColumn(
        "_copies", F.expr("explode(array_repeat(true, int(_copies)))")
    ).drop(*BUNDLE_COLUMNS)


def flag_first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    flag_column: str,
    spread: bool,
) -> DataFrame:
    """Add ``flag_column``, which is true for exactly one row per key: the first by the ``order`` expressions.

    With ``spread``, keys are salted with a hash of the ``order`` expressions, and only the first row per salt is
    ranked in the key's final task. This costs two shuffles; ``has_hot_key`` indicates when it is needed.
    """

    def is_first_expr(*partition_keys: str) -> str:
        return f"{_row_number(partition_keys, order)} = 1"

    if not spread:
        return rows.selectExpr("*", f"{is_first_expr(*keys)} AS {flag_column}")
    salt_expr = f"pmod(hash({', '.join(order)}), {_SALTS_PER_PARTITION * _get_shuffle_partitions(rows)})"
    salted = rows.selectExpr("*", f"{salt_expr} AS _heat").repartition(*keys, "_heat")
    locally_ranked = salted.selectExpr(
        "*", f"if({is_first_expr(*keys, '_heat')}, NULL, _heat) AS _lost_in"
    )
    repartitioned = locally_ranked.repartition(*keys, "_lost_in")
    return repartitioned.selectExpr(
        *rows.columns,
        f"_lost_in IS NULL AND {is_first_expr(*keys, '_lost_in')} AS {flag_column}",
    )


def _row_number(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
