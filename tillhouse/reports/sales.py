"""Sales reports by location, time period and salesperson."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import to_total_amount, safe_divide, sum_columns, total
from tillhouse.functions.times import DAY_NAMES, month_index
from tillhouse.layers import open_layers
from tillhouse.model import (
    CUSTOMER,
    EMPLOYEE,
    IN_STORE,
    ONLINE,
    PRODUCT,
    PROMOTION,
    RECEIPT_AMOUNTS,
    STORE,
    WAREHOUSE,
)
from tillhouse.storage.scratch import resolve_target
from tillhouse.storage.tables import export_table

REPORTED_STATUSES = ("Delivered", "Shipped", "Pending", "Cancelled")


def dashboard_sales_extract(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export sale lines from both star schemas as one denormalized table to ``<target>/exports/dashboard_sales``."""
    layers = open_layers(spark, source)
    attributes = {
        CUSTOMER: ("customer_id", "loyalty_level"),
        PRODUCT: ("product_id", "brand_name", "department_name"),
    }
    labels = {
        PROMOTION: ("promo_type",),
        STORE: ("store_name", "state AS store_state"),
        WAREHOUSE: ("warehouse_name", "state AS warehouse_state"),
    }
    sales_df = layers.sales(attributes)
    for dimension, columns in labels.items():
        sales_df = layers.describe(sales_df, dimension, *columns)
    extract_df = sales_df.selectExpr(
        "channel",
        "receipt_number",
        "line_number",
        "sale_date",
        "coalesce(store_name, warehouse_name) AS location_name",
        "coalesce(store_state, warehouse_state) AS location_state",
        "order_status",
        *attributes[CUSTOMER],
        *attributes[PRODUCT],
        *labels[PROMOTION],
        "quantity",
        "gross_sales_amount",
        "discount_amount",
        "net_sales_amount",
    )
    return export_table(
        extract_df, resolve_target(spark, target) / "exports", "dashboard_sales"
    )


def store_sales_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Report store sales per month, with subtotals for each store, each region and the chain."""
    layers = open_layers(spark, source)
    measures = [
        *sum_columns("lines", "transactions", "quantity"),
        *map(total, RECEIPT_AMOUNTS),
    ]
    receipts_df = layers.channel_receipts(IN_STORE).selectExpr("*", "1 AS transactions")
    monthly_df = layers.describe(
        receipts_df.groupBy("store_key", "month").agg(*measures),
        STORE,
        "store_id",
        "region",
    )
    level = F.expr(
        "elt(1 + bit_count(grouping_id()), 'month', 'store', 'region', 'chain') AS level"
    )
    rollup_df = (
        monthly_df.rollup("region", "store_id", "month")
        .agg(level, *measures)
        .filter("lines > 0")
    )
    return rollup_df.selectExpr("level", "* EXCEPT (level)")


def online_sales_by_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Report online sales per warehouse and month, broken down by order status."""
    layers = open_layers(spark, source)
    status_filters = {
        f"{status.lower()}_amount": f"order_status = '{status}'"
        for status in REPORTED_STATUSES
    }
    status_filters["other_amount"] = f"order_status NOT IN {REPORTED_STATUSES}"
    grouped_orders = layers.channel_receipts(ONLINE).groupBy("warehouse_key", "month")
    monthly_df = grouped_orders.agg(
        F.count("*").alias("orders"),
        total("net_amount"),
        *(
            total(f"if({condition}, net_amount, NULL)", name)
            for name, condition in status_filters.items()
        ),
        F.expr("count_if(order_status = 'Cancelled') / count(*) AS cancelled_share"),
    )
    return layers.describe(
        monthly_df, WAREHOUSE, "warehouse_id", "warehouse_name"
    ).selectExpr(
        "warehouse_id",
        "month",
        "warehouse_name",
        "orders",
        "net_amount",
        *status_filters,
        "cancelled_share",
    )


def store_monthly_growth(spark: SparkSession, source: str) -> DataFrame:
    """Report each store's monthly sales with month-over-month and year-over-year ratios."""
    layers = open_layers(spark, source)

    def lagged_amount_sql(months: int) -> str:
        frame = f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING"
        return f"max(net_amount) OVER (PARTITION BY store_id ORDER BY {month_index('month')} {frame})"

    monthly_df = (
        layers.fact(IN_STORE)
        .groupBy("store_key", "month")
        .agg(total("net_sales_amount", "net_amount"))
    )
    comparison_df = layers.describe(monthly_df, STORE, "store_id").selectExpr(
        "store_id",
        "month",
        "net_amount",
        f"{lagged_amount_sql(1)} AS prior_month_amount",
        f"{lagged_amount_sql(12)} AS prior_year_amount",
    )
    return comparison_df.selectExpr(
        "*",
        f"{safe_divide('net_amount', 'prior_month_amount')} AS month_ratio",
        f"{safe_divide('net_amount', 'prior_year_amount')} AS year_ratio",
    )


def daily_sales_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report gap-filled daily sales per channel, with rolling seven-day and year-to-date totals."""
    receipts_df = open_layers(spark, source).receipts()
    daily_df = receipts_df.groupBy("channel", "sale_date").agg(
        F.count("*").alias("receipts"), total("net_amount")
    )
    # The grain is now one row per channel and day. Explode each row to fill the date gap up to the next sale date.
    window = "PARTITION BY channel ORDER BY sale_date"
    spans_df = daily_df.selectExpr(
        "*",
        f"coalesce(datediff(lead(sale_date) OVER ({window}), sale_date), 1) AS span",
    )
    filled_df = spans_df.selectExpr(
        "*", "explode(sequence(0, span - 1)) AS later"
    ).selectExpr(
        "channel",
        "date_add(sale_date, later) AS sale_date",
        "if(later = 0, receipts, 0) AS receipts",
        "if(later = 0, net_amount, 0) AS net_amount",
    )
    week_sql = f"sum(net_amount) OVER ({window} ROWS 6 PRECEDING)"
    ytd_sql = "sum(net_amount) OVER (PARTITION BY channel, year(sale_date) ORDER BY sale_date)"
    return filled_df.selectExpr(
        "*",
        f"{to_total_amount(week_sql)} AS week_amount",
        f"{to_total_amount(ytd_sql)} AS year_to_date_amount",
    )


def employee_sales_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank employees by annual in-store sales within each store where they made sales; ties share a rank."""
    layers = open_layers(spark, source)
    receipts_df = layers.channel_receipts(IN_STORE).selectExpr(
        "*", "year(sale_date) AS sale_year"
    )
    yearly_df = receipts_df.groupBy("store_key", "sale_year", "employee_key").agg(
        F.count("*").alias("transactions"), total("net_amount")
    )
    enriched_df = layers.describe(
        layers.describe(yearly_df, STORE, "store_id"),
        EMPLOYEE,
        "employee_id",
        "employee_name",
    )
    return enriched_df.selectExpr(
        "store_id",
        "sale_year",
        "employee_id",
        "employee_name",
        "transactions",
        "net_amount",
        f"{safe_divide('net_amount', 'transactions')} AS average_receipt",
        "rank() OVER (PARTITION BY store_id, sale_year ORDER BY net_amount DESC) AS store_rank",
    )


def store_hourly_traffic(spark: SparkSession, source: str) -> DataFrame:
    """Count each store's receipts, including anonymous ones, by hour and weekday, and flag its peak hour."""
    receipts_df = open_layers(spark, source).silver("pos_transactions")
    weekday_counts = (
        F.expr(
            f"count_if(dayofweek(transaction_date) = {day_number}) AS {day_name[:3].lower()}"
        )
        for day_number, day_name in enumerate(DAY_NAMES, start=1)
    )
    hourly_df = receipts_df.groupBy(
        "store_id", F.expr("hour(transaction_time) AS hour_of_day")
    ).agg(*weekday_counts, F.count("*").alias("transactions"))
    peak_window = "PARTITION BY store_id ORDER BY transactions DESC, hour_of_day"
    return hourly_df.selectExpr(
        "*", f"row_number() OVER ({peak_window}) = 1 AS is_peak"
    )
