"""Streaming jobs for online orders and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedup import get_latest_records
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.screening import (
    ACCEPTED,
    ROW_STATUS_COLUMN,
    REJECT_REASON_COLUMN,
    with_row_status,
)
from tillhouse.operators.stacking import union_by_name
from tillhouse.sources.layouts import get_extract_columns
from tillhouse.storage.batches import DELETED_COLUMN, DerivedTable, MergedTable
from tillhouse.streaming.feeds import (
    Feeds,
    get_live_table_folder,
    merge_updates,
    run_stream,
)
from tillhouse.transforms.silver import standardise_online_orders, with_parsed_timestamp

_ORDERS_SCHEMA = (
    "order_id bigint, customer_id bigint, warehouse_id bigint, order_time timestamp_ntz, order_date date,"
    " order_status string, order_total decimal(10,2)"
)
_UNPAID_SCHEMA = "order_id bigint, order_time timestamp_ntz, deadline timestamp_ntz"


def stream_csv_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    line_source: str = "payments",
) -> DataFrame:
    """Ingest the lines of a delimited source exactly once as they arrive, quarantining malformed lines."""
    folder = get_live_table_folder(spark, target, line_source)
    columns = ("file_id", "line_no", *get_extract_columns(line_source))
    lines = Feeds(spark, source).screened_lines(line_source)
    output_df = with_row_status(
        lines.selectExpr(
            *columns,
            REJECT_REASON_COLUMN,
            f"if({REJECT_REASON_COLUMN} IS NULL, NULL, line_text) AS reject_line",
        )
    )
    path = (folder / "rows").uri
    run_stream(
        output_df.writeStream.format("parquet")
        .partitionBy(ROW_STATUS_COLUMN)
        .option("path", path),
        folder,
        every,
    )
    return (
        spark.read.schema(output_df.schema)
        .parquet(path)
        .filter(f"{ROW_STATUS_COLUMN} = '{ACCEPTED}'")
        .select(*columns)
    )


def stream_order_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert a stream of new, resent and updated records into a table of current online orders.

    The streaming state holds the latest raw record for each order, even if it is invalid. A late-arriving older
    record therefore has no effect and cannot restore an order that was deleted by an invalid update.
    """
    table = MergedTable(
        get_live_table_folder(spark, target, "online_orders"),
        ["order_id"],
        _ORDERS_SCHEMA,
    )

    def build_changes(orders: DataFrame) -> DataFrame:
        return standardise_online_orders(orders).selectExpr(
            "*",
            f"order_time IS NULL OR {REJECT_REASON_COLUMN} IS NOT NULL AS {DELETED_COLUMN}",
        )

    latest_orders = get_latest_records(
        Feeds(spark, source).table("online_orders"), "order_id"
    )
    merge_updates(latest_orders, build_changes, table, every)
    return table.read()


def stream_unpaid_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flag online orders with no payment within 24 hours, using the order and payment streams.

    An order stays in the table until an on-time payment is ingested, however late that record arrives. Consumers
    must check for themselves whether the ``deadline`` has passed.
    """
    table = DerivedTable(
        get_live_table_folder(spark, target, "unpaid_orders"),
        ["order_id"],
        _UNPAID_SCHEMA,
        unpaid_orders,
    )
    orders = Feeds(spark, source).table("online_orders")
    payments = Feeds(spark, source).lines("payments").filter("payment_amount > 0")
    events = union_by_name(
        [
            orders.selectExpr("order_id", "order_time AS time", "false AS is_payment"),
            payments.selectExpr(
                "order_id", "payment_time AS time", "true AS is_payment"
            ),
        ]
    )
    run_stream(
        with_parsed_timestamp(events, "time")
        .dropna()
        .writeStream.foreachBatch(table.apply),
        table.folder,
        every,
    )
    return table.read()


def unpaid_orders(events: DataFrame) -> DataFrame:
    """Return the order events with no matching payment in the following 24 hours.

    The deadline always falls on the next day, so an order is paid if the last same-day payment is at or after the order
    time, or the first next-day payment meets the deadline. This needs one lookup instead of comparing every payment.
    """
    order_events = events.filter("NOT is_payment").distinct()
    orders = order_events.selectExpr(
        "order_id",
        "time AS order_time",
        "time + INTERVAL 24 HOURS AS deadline",
        "date(time) AS day",
    )
    payments = events.filter("is_payment").selectExpr(
        "order_id", "time", "explode(array(date(time), date_sub(date(time), 1))) AS day"
    )
    daily_payments = payments.groupBy("order_id", "day").agg(
        F.expr("max(time) FILTER (WHERE date(time) = day) AS last_that_day"),
        F.expr("min(time) FILTER (WHERE date(time) > day) AS first_next_day"),
    )
    is_paid = "(last_that_day >= order_time OR first_next_day <= deadline)"
    unpaid_df = lookup_join(
        orders, daily_payments, "order_id", "day", how="left"
    ).filter(f"{is_paid} IS NOT TRUE")
    return unpaid_df.select("order_id", "order_time", "deadline")
