"""Streaming low-stock alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns
from tillhouse.storage.batches import DerivedTable
from tillhouse.streaming.feeds import Feeds, get_live_table_folder, run_stream
from tillhouse.transforms.silver import REORDER_LEVEL, clean_inventory

_STORE_PRODUCT_IDS = ("product_id", "store_id")
_ALERTS_SCHEMA = (
    "store_id bigint, product_id bigint, opened_at timestamp_ntz, closed_at timestamp_ntz, low_counts bigint,"
    " lowest_level int"
)


def stream_reorder_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Open an alert each time a store's stock of a product falls below the reorder level, and close it on recovery.

    Late-arriving stock counts are applied in event-time order, so they may shift, split or close existing alerts.
    """
    table = DerivedTable(
        get_live_table_folder(spark, target, "reorder_alerts"),
        _STORE_PRODUCT_IDS,
        _ALERTS_SCHEMA,
        reorder_alerts,
    )
    inventory = clean_inventory(Feeds(spark, source).lines("inventory"))
    counts = inventory.filter("last_updated IS NOT NULL").select(
        *_STORE_PRODUCT_IDS, "last_updated", "stock_level"
    )
    run_stream(counts.writeStream.foreachBatch(table.apply), table.folder, every)
    return table.read()


def reorder_alerts(counts: DataFrame) -> DataFrame:
    """Return one row per interval of consecutive low stock counts for a store and product, with its recovery time.

    To avoid sorting a hot key's full history, intervals are first built within each day. Only a day's first interval
    and its trailing open interval can span midnight, so only those are merged across days.
    """
    stock_levels = counts.groupBy(*_STORE_PRODUCT_IDS, "last_updated").agg(
        F.min("stock_level").alias("level")
    )
    is_low = f"level < {REORDER_LEVEL}"
    intervals = stock_levels.selectExpr(
        *_STORE_PRODUCT_IDS,
        "date(last_updated) AS day",
        f"if({is_low}, last_updated, NULL) AS opened_at",
        f"if({is_low}, NULL, last_updated) AS closed_at",
        f"int({is_low}) AS low_counts",
        "level AS lowest_level",
    )
    daily_intervals = _merge_alert_intervals(intervals).withColumn(
        "day", F.expr("if(run_no > 0 AND closed_at IS NOT NULL, day, NULL)")
    )
    return (
        _merge_alert_intervals(daily_intervals.drop("run_no"))
        .filter("low_counts > 0")
        .drop("day", "run_no")
    )


def _merge_alert_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each open interval with the next interval for the same store, product and ``day``."""
    preceding_window = "ORDER BY coalesce(opened_at, closed_at) ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    run_no_expr = f"count(closed_at) OVER (PARTITION BY {', '.join(_STORE_PRODUCT_IDS)}, day {preceding_window}) AS run_no"
    grouped_intervals = intervals.selectExpr("*", run_no_expr).groupBy(
        *_STORE_PRODUCT_IDS, "day", "run_no"
    )
    min_exprs = (
        F.min(column).alias(column)
        for column in ("opened_at", "closed_at", "lowest_level")
    )
    return grouped_intervals.agg(*min_exprs, *sum_columns("low_counts"))
