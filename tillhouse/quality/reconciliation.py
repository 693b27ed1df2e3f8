"""Reconciliation checks: control totals vs. staged rows, silver lines vs. fact rows, and orders vs. payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns, total
from tillhouse.functions.text import ascii_lower
from tillhouse.layers import Layers, open_layers
from tillhouse.model import (
    CHANNELS,
    DATE,
    LINE_DIMENSIONS,
    NO_PROMOTION_ID,
    PROMOTION,
    SalesChannel,
    Dimension,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stacking import count_rows, union_by_name
from tillhouse.sources.layouts import CONTROL_SOURCE, SOURCES
from tillhouse.transforms.gold import current_line_value_sql


def check_control_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compare the control totals reported by source systems with the staged row counts."""
    layers = open_layers(spark, source, all_sources=True)
    control_df = layers.bronze(CONTROL_SOURCE).filter(
        "table_name IS NOT NULL AND row_count IS NOT NULL"
    )
    expected_df = control_df.selectExpr(
        f"{ascii_lower('trim(table_name)')} AS table_name", "row_count AS expected_rows"
    )
    staged_df = count_rows(
        {table: layers.bronze(table) for table in SOURCES if table != CONTROL_SOURCE},
        "staged_rows",
    )
    counts_df = (
        union_by_name([expected_df, staged_df])
        .groupBy("table_name")
        .agg(*sum_columns("expected_rows", "staged_rows"))
    )
    return counts_df.selectExpr(
        "*",
        "staged_rows - expected_rows AS difference",
        """CASE WHEN expected_rows IS NULL THEN 'not_announced'
                WHEN staged_rows IS NULL THEN 'unknown_table'
                WHEN staged_rows > expected_rows THEN 'surplus'
                WHEN staged_rows < expected_rows THEN 'short'
                ELSE 'match' END AS verdict""",
    )


def check_lost_fact_lines(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile silver lines with fact rows, reporting the line count and net amount for each load outcome."""
    layers = open_layers(spark, source)
    # Among lines with no exclusion reason, one per grain key is loaded and the rest are duplicates.
    outcomes_df = union_by_name(
        _sum_lines_by_exclusion_reason(layers, channel) for channel in CHANNELS
    ).selectExpr(
        "channel",
        """stack(2, coalesce(fault, 'loaded'), grains, current_amount,
                    coalesce(fault, 'repeated_grain'), lines - grains, repeated_amount)
           AS (outcome, lines, net_amount)""",
    )
    return (
        outcomes_df.filter("lines > 0")
        .groupBy("channel", "outcome")
        .agg(*sum_columns("lines"), total("net_amount"))
    )


def check_promotion_windows(spark: SparkSession, source: str) -> DataFrame:
    """Find discounts applied outside their promotion's date range, which the loads do not validate."""
    layers = open_layers(spark, source)
    by_day = layers.sales().groupBy("promotion_key", "channel", "sale_date")
    daily_df = by_day.agg(F.count("*").alias("lines"), total("discount_amount"))
    classified_df = layers.describe(
        daily_df, PROMOTION, "promotion_id", "start_date", "end_date"
    ).selectExpr(
        "*",
        """CASE WHEN (start_date <= end_date) IS NOT TRUE THEN 'no_window'
                WHEN sale_date < start_date THEN 'early'
                WHEN sale_date > end_date THEN 'late'
                ELSE 'inside' END AS timing""",
        "greatest(datediff(start_date, sale_date), datediff(sale_date, end_date), 0) AS days_outside",
    )
    return (
        classified_df.filter(f"promotion_id <> {NO_PROMOTION_ID}")
        .groupBy("promotion_id", "channel", "timing")
        .agg(
            *sum_columns("lines"),
            total("discount_amount"),
            F.expr(
                "max(days_outside) FILTER (WHERE timing <> 'no_window') AS max_days_outside"
            ),
        )
    )


def check_order_payments(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each online order's total with its line items and payments.

    Duplicate rows are included on purpose so that they surface as mismatches.
    """
    layers = open_layers(spark, source)
    amount_dfs = [
        layers.silver("online_orders").select("order_id", "order_total"),
        layers.silver("online_order_items").select("order_id", "net_sales_amount"),
        layers.silver("payments").select("order_id", "payment_amount"),
    ]
    return (
        union_by_name(amount_dfs)
        .groupBy("order_id")
        .agg(
            F.max("order_total").alias("order_total"),
            total("net_sales_amount", "lines_amount"),
            total("payment_amount", "paid_amount"),
            F.count("payment_amount").alias("payments"),
        )
        .selectExpr(
            "*",
            "lines_amount = order_total AS lines_match",
            """CASE WHEN order_total IS NULL THEN 'no_order'
                    WHEN paid_amount = order_total THEN 'settled'
                    WHEN payments = 0 THEN 'unpaid'
                    WHEN paid_amount < order_total THEN 'underpaid'
                    ELSE 'overpaid' END AS payment_state""",
        )
    )


def _sum_lines_by_exclusion_reason(layers: Layers, channel: SalesChannel) -> DataFrame:
    """Aggregate a channel's silver lines by the first reason, if any, that excludes them from its fact table."""

    def add_unmatched_flags(
        df: DataFrame, dimensions: tuple[Dimension, ...]
    ) -> DataFrame:
        for dimension in dimensions:
            df = layers.resolve(df, dimension, how="left")
        return df.selectExpr(
            "*",
            *(
                f"{dimension.key} IS NULL AS {_format_unmatched_reason(dimension)}"
                for dimension in dimensions
            ),
        )

    lines_df = add_unmatched_flags(layers.silver(channel.lines), LINE_DIMENSIONS)
    grain_totals_df = lines_df.groupBy(
        channel.line_id,
        channel.receipt_id,
        *map(_format_unmatched_reason, LINE_DIMENSIONS),
    ).agg(
        F.expr("count(*) AS lines"),
        F.expr("sum(net_sales_amount) AS amount"),
        F.expr(f"{current_line_value_sql('net_sales_amount')} AS current_amount"),
    )
    headers_df = add_unmatched_flags(
        layers.silver(channel.headers), channel.header_dimensions
    ).selectExpr(
        channel.receipt_id,
        "customer_id IS NULL AS anonymous",
        *map(_format_unmatched_reason, channel.header_dimensions),
    )
    reasons = [
        "anonymous",
        *(
            _format_unmatched_reason(dimension)
            for dimension in channel.dimensions
            if dimension != DATE
        ),
    ]
    when_sql = " ".join(f"WHEN {reason} THEN '{reason}'" for reason in reasons)
    return (
        lookup_join(grain_totals_df, headers_df, channel.receipt_id, how="left")
        .groupBy(
            F.expr(
                f"CASE WHEN anonymous IS NULL THEN 'no_header' {when_sql} END AS fault"
            )
        )
        .agg(
            F.lit(channel.name).alias("channel"),
            F.count("*").alias("grains"),
            *sum_columns("lines"),
            total("current_amount"),
            total("amount - current_amount", "repeated_amount"),
        )
    )


def _format_unmatched_reason(dimension: Dimension) -> str:
    return f"no_{dimension.table.removeprefix('dim_')}"
