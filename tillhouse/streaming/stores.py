"""Streaming jobs for store traffic and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns, total
from tillhouse.functions.times import hour_start
from tillhouse.layers import open_layers
from tillhouse.operators.screening import accepted
from tillhouse.operators.stacking import union_by_name
from tillhouse.sources.layouts import get_extract_columns
from tillhouse.storage.batches import DELETED_COLUMN, MergedTable
from tillhouse.storage.journal import Journal
from tillhouse.streaming.feeds import (
    Feeds,
    get_live_table_folder,
    merge_updates,
    run_stream,
)
from tillhouse.transforms import silver
from tillhouse.transforms.gold import deduplicate_lines

_STORE_HOUR_KEY = ("store_id", "hour_start")
_HOURLY_TRAFFIC_SCHEMA = "store_id bigint, hour_start timestamp_ntz, transactions bigint, first_time timestamp_ntz, last_time timestamp_ntz"
_STORE_DAY_KEY = ("store_id", "transaction_date")
_DAILY_MEASURES = ("lines", "quantity", "net_amount")
_DAILY_REVENUE_SCHEMA = "store_id bigint, transaction_date date, lines bigint, quantity bigint, net_amount decimal(22,2)"


def stream_hourly_store_traffic(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count distinct receipts per store and clock hour from the header stream.

    The streaming state tracks each receipt and the batch it first appeared in. Unlike ``dropDuplicates``, this
    aggregation also sees the timestamps of resent rows and combines duplicates before the shuffle.
    """
    table = MergedTable(
        get_live_table_folder(spark, target, "hourly_store_traffic"),
        _STORE_HOUR_KEY,
        _HOURLY_TRAFFIC_SCHEMA,
    )

    def build_changes(updated_receipts: DataFrame) -> DataFrame:
        hourly_updates = updated_receipts.groupBy(*_STORE_HOUR_KEY).agg(
            F.expr("count_if(is_new) AS added"),
            F.min("first_time").alias("first"),
            F.max("last_time").alias("last"),
        )
        return table.with_held(hourly_updates).selectExpr(
            *_STORE_HOUR_KEY,
            "added + coalesce(held.transactions, 0) AS transactions",
            "least(first, held.first_time) AS first_time",
            "greatest(last, held.last_time) AS last_time",
            f"false AS {DELETED_COLUMN}",
        )

    headers = silver.with_canonical_transaction_id(
        Feeds(spark, source).table("pos_transactions")
    )
    receipts = (
        silver.with_parsed_timestamp(headers, "transaction_time")
        .dropna(subset=["transaction_id", "store_id", "transaction_time"])
        .selectExpr(
            "*",
            f"{hour_start('transaction_time')} AS hour_start",
            "current_timestamp() AS batch_time",
        )
        .groupBy(*_STORE_HOUR_KEY, "transaction_id")
        .agg(
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
            F.expr("min(transaction_time) AS first_time"),
            F.expr("max(transaction_time) AS last_time"),
        )
    )
    merge_updates(receipts, build_changes, table, every)
    return table.read()


def stream_daily_store_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the receipt line and header streams and aggregate daily revenue per store.

    Either side may arrive first or be corrected later, and a stream-stream join cannot retract its output. Each
    micro-batch therefore retracts its receipts' previous contributions to the totals and adds the recomputed ones.
    """
    table = MergedTable(
        get_live_table_folder(spark, target, "daily_store_revenue"),
        _STORE_DAY_KEY,
        _DAILY_REVENUE_SCHEMA,
    )
    journal = Journal(table.folder / "journal", ["transaction_id"])

    def process_batch(events: DataFrame, batch_id: int) -> None:
        batch_events = journal.append(batch_id, events)
        previous_events = journal.earlier_rows(batch_id, batch_events)
        retractions = _compute_receipt_totals(previous_events).withColumns(
            {name: -F.col(name) for name in _DAILY_MEASURES}
        )
        receipt_changes = union_by_name(
            [
                retractions,
                _compute_receipt_totals(union_by_name([previous_events, batch_events])),
            ]
        )
        daily_deltas = receipt_changes.groupBy(*_STORE_DAY_KEY).agg(
            *sum_columns("lines", "quantity"), total("net_amount")
        )
        total_exprs = (
            f"{name} + coalesce(held.{name}, 0) AS {name}" for name in _DAILY_MEASURES
        )
        daily_totals = table.with_held(daily_deltas).selectExpr(
            *_STORE_DAY_KEY, *total_exprs
        )
        table.merge(
            batch_id, daily_totals.selectExpr("*", f"lines = 0 AS {DELETED_COLUMN}")
        )

    promotions = open_layers(spark, source).silver("promotions")
    lines = accepted(
        silver.clean_transaction_items(
            Feeds(spark, source).table("transaction_items"), promotions
        )
    )
    headers = silver.with_canonical_transaction_id(
        Feeds(spark, source).table("pos_transactions")
    )
    events = union_by_name(
        [lines.drop("sales_amount", "discount_percent", "discount_amount"), headers]
    )
    run_stream(events.writeStream.foreachBatch(process_batch), table.folder, every)
    return table.read()


def _compute_receipt_totals(events: DataFrame) -> DataFrame:
    """Compute each receipt's contribution to its store's daily totals from all its priced lines and raw headers."""
    lines = deduplicate_lines(
        events.filter("line_id IS NOT NULL"), "transaction_id", "line_id"
    )
    totals = lines.groupBy("transaction_id").agg(
        F.count("*").alias("lines"),
        *sum_columns("quantity"),
        total("net_sales_amount", "net_amount"),
    )
    raw_headers = events.filter("line_id IS NULL").selectExpr(
        *get_extract_columns("pos_transactions")
    )
    headers = accepted(silver.clean_pos_transactions(raw_headers))
    return totals.join(headers, "transaction_id").selectExpr(
        *_STORE_DAY_KEY, *_DAILY_MEASURES
    )
