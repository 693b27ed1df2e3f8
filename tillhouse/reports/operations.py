"""Online order fulfilment and store inventory reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide, sum_columns, total
from tillhouse.functions.times import month_start
from tillhouse.layers import Layers, open_layers
from tillhouse.model import IN_STORE, PRODUCT, STORE
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stacking import union_by_name
from tillhouse.reports.products import get_cheapest_offers
from tillhouse.transforms.gold import sum_sales
from tillhouse.transforms.silver import LATEST_STOCK_COUNT_ORDER

DEMAND_DAYS = 28

_STORE_PRODUCT_IDS = ("product_id", "store_id")
_STORE_PRODUCT_KEYS = ("product_key", "store_key")


def order_fulfilment_snapshot(spark: SparkSession, source: str) -> DataFrame:
    """Build an accumulating snapshot of payment, shipping and delivery milestones, with one row per online order."""
    layers = open_layers(spark, source)
    first_payments = (
        layers.silver("payments")
        .groupBy("order_id")
        .agg(F.min("payment_time").alias("first_payment_time"))
    )
    deliveries_by_order = layers.silver("deliveries").groupBy("order_id")
    shipments = deliveries_by_order.agg(
        F.expr("count(DISTINCT delivery_id) AS shipments"),
        F.expr("min(ship_date) AS first_ship_time"),
        F.expr(
            "max(if(delivery_status = 'Delivered', delivery_date, NULL)) AS delivered_time"
        ),
    )
    orders = (
        layers.silver("online_orders")
        .join(first_payments, "order_id", "left")
        .join(shipments, "order_id", "left")
    )
    return orders.selectExpr(
        "order_id",
        "order_time",
        "order_status",
        "first_payment_time",
        "coalesce(shipments, 0) AS shipments",
        "first_ship_time",
        "delivered_time",
        "datediff(date(delivered_time), order_date) AS days_to_delivery",
        """CASE WHEN delivered_time IS NOT NULL THEN 'delivered'
                WHEN first_ship_time IS NOT NULL THEN 'shipped'
                WHEN first_payment_time IS NOT NULL THEN 'paid'
                ELSE 'ordered' END AS stage""",
    )


def delivery_sla_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Compute SLA metrics per delivery provider and order month; undated deliveries count as late.

    Percentiles are exact and are computed from a histogram of delivery durations in days.
    """
    layers = open_layers(spark, source)

    def build_percentile_expr(percent: int) -> str:
        return f"min(days) FILTER (WHERE 100 * dated_so_far >= {percent} * all_dated)"

    order_months = layers.silver("online_orders").selectExpr(
        "order_id", f"{month_start('order_date')} AS month"
    )
    duration_histogram = (
        lookup_join(layers.silver("deliveries"), order_months, "order_id")
        .groupBy("provider_id", "month", F.col("total_delivery_days").alias("days"))
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr("count_if(delivery_status = 'Failed') AS failed"),
            F.expr("count(total_delivery_days) AS dated"),
            F.expr("sum(on_time_flag) AS on_time"),
        )
        .selectExpr(
            "*",
            "sum(dated) OVER (PARTITION BY provider_id, month ORDER BY days) AS dated_so_far",
            "sum(dated) OVER (PARTITION BY provider_id, month) AS all_dated",
        )
    )
    sla_metrics = duration_histogram.groupBy("provider_id", "month").agg(
        *sum_columns("deliveries", "failed"),
        F.expr("sum(deliveries - dated) AS undated"),
        F.expr("sum(on_time) / sum(deliveries) AS on_time_share"),
        F.expr(f"{safe_divide('sum(days * dated)', 'sum(dated)')} AS average_days"),
        F.expr(f"{build_percentile_expr(50)} AS median_days"),
        F.expr(f"{build_percentile_expr(90)} AS p90_days"),
    )
    return sla_metrics.join(
        layers.silver("delivery_providers"), "provider_id", "left"
    ).selectExpr(
        "provider_id",
        "month",
        "coalesce(provider_name, 'Unknown') AS provider_name",
        *sla_metrics.drop("provider_id", "month").columns,
    )


def inventory_reorder_list(spark: SparkSession, source: str) -> DataFrame:
    """List store-product pairs last counted below the reorder level, with recent demand and the cheapest supplier."""
    layers = open_layers(spark, source)
    low_stock = first_per_key(
        layers.silver("inventory"), _STORE_PRODUCT_IDS, LATEST_STOCK_COUNT_ORDER
    ).filter("reorder_flag = 1")
    count_dates = _with_store_product_keys(layers, low_stock).selectExpr(
        *_STORE_PRODUCT_IDS, *_STORE_PRODUCT_KEYS, "date(last_updated) AS count_date"
    )
    demand = (
        lookup_join(layers.fact(IN_STORE), count_dates, *_STORE_PRODUCT_KEYS)
        .filter(f"datediff(count_date, sale_date) BETWEEN 0 AND {DEMAND_DAYS - 1}")
        .groupBy(*_STORE_PRODUCT_IDS)
        .agg(*sum_columns("quantity"))
    )
    reorder_items = lookup_join(
        low_stock.join(demand, list(_STORE_PRODUCT_IDS), "left"),
        get_cheapest_offers(layers),
        "product_id",
        how="left",
    )
    return reorder_items.selectExpr(
        "store_id",
        "product_id",
        "stock_level",
        "last_updated",
        "if(last_updated IS NULL, NULL, coalesce(quantity, 0)) AS recent_quantity",
        "supplier_id",
        "supply_price",
    )


def sales_at_low_stock(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate in-store sales by store, month and stock state as of the time of sale.

    The as-of lookup runs in two steps to avoid sorting all rows of a hot store-product key. Sales first use the latest
    preceding stock count from the same day, which reduces them to at most three rows per key and day. Rows still
    without a count are then forward-filled from the last count of an earlier day.
    """
    layers = open_layers(spark, source)
    partition_keys = ", ".join(_STORE_PRODUCT_KEYS)
    measures = [*sum_columns("lines", "quantity"), total("net_amount")]
    timestamped_counts = layers.silver("inventory").filter("last_updated IS NOT NULL")
    stock_counts = _with_store_product_keys(
        layers,
        first_per_key(
            timestamped_counts,
            [*_STORE_PRODUCT_IDS, "last_updated"],
            LATEST_STOCK_COUNT_ORDER,
        ),
    )
    sales = _aggregate_sales_by_time(
        layers, stock_counts.select(*_STORE_PRODUCT_KEYS).distinct()
    )
    events = union_by_name(
        [
            sales,
            stock_counts.selectExpr(
                *_STORE_PRODUCT_KEYS, "last_updated AS time", "reorder_flag"
            ),
        ]
    )
    same_day_flag = f"last(reorder_flag, true) OVER (PARTITION BY {partition_keys}, day ORDER BY time) AS flag"
    flagged_events = events.selectExpr("*", "date(time) AS day").selectExpr(
        "*", same_day_flag
    )
    daily_totals = flagged_events.groupBy(*_STORE_PRODUCT_KEYS, "day", "flag").agg(
        F.max("time").alias("time"), *measures
    )
    as_of_flag = f"last(flag, true) OVER (PARTITION BY {partition_keys} ORDER BY time)"
    with_stock_state = daily_totals.selectExpr(
        "*",
        f"{month_start('day')} AS month",
        f"CASE {as_of_flag} WHEN 1 THEN 'low' WHEN 0 THEN 'ok' ELSE 'unknown' END AS stock_state",
    )
    monthly_totals = (
        with_stock_state.filter("lines > 0")
        .groupBy("store_key", "month", "stock_state")
        .agg(*measures)
    )
    return layers.describe(monthly_totals, STORE, "store_id").selectExpr(
        "store_id", "* EXCEPT (store_id, store_key)"
    )


def _aggregate_sales_by_time(layers: Layers, inventory_keys: DataFrame) -> DataFrame:
    """Aggregate in-store sales by store, product and ``time``.

    Most store-product pairs have no stock counts; their sales are rolled up to one row per store and month.
    """
    inventory_lookup = inventory_keys.selectExpr("*", "true AS is_counted")
    sales = lookup_join(
        layers.timed_fact(IN_STORE), inventory_lookup, *_STORE_PRODUCT_KEYS, how="left"
    ).withColumns(
        {
            "product_key": F.expr("if(is_counted, product_key, NULL)"),
            "time": F.expr("if(is_counted, sale_time, cast(month AS timestamp_ntz))"),
        }
    )
    return sum_sales(sales, *_STORE_PRODUCT_KEYS, "time")


def _with_store_product_keys(layers: Layers, stock_counts: DataFrame) -> DataFrame:
    """Add store and product surrogate keys. Rows with an unknown store or product have no sales and are dropped."""
    return layers.resolve(layers.resolve(stock_counts, STORE), PRODUCT)
