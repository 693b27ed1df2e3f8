"""Periodic snapshot facts built on the conformed dimensions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_AMOUNT_TYPE, sum_columns
from tillhouse.functions.times import month_index, month_start
from tillhouse.layers import Layers, Warehouse, open_layers
from tillhouse.model import DEFAULT_AS_OF, IN_STORE, PRODUCT, STORE
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.gold import load_gold
from tillhouse.storage.scratch import resolve_target
from tillhouse.storage.tables import replace_table
from tillhouse.transforms.silver import LATEST_STOCK_COUNT_ORDER

_STORE_PRODUCT_IDS = ["store_id", "product_id"]


def inventory_month_end_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write month-end stock level, stock value and units sold per counted store-product pair, up to ``as_of``.

    Months without a stock count are forward-filled from the latest one, with no adjustment for sales. Stock is valued
    at the product's lowest supply price. The table is written under ``<target>/snapshots`` and uses the surrogate keys
    of the gold dimensions.
    """
    layers = dimensions = open_layers(spark, source)
    if not isinstance(layers, Warehouse):
        dimensions = Warehouse.at(spark, None)
        load_gold(layers, dimensions, [STORE.table, PRODUCT.table])
    min_prices = (
        layers.silver("product_suppliers")
        .groupBy("product_id")
        .agg(F.min("supply_price").alias("price"))
    )
    closing_stock = dimensions.resolve(
        dimensions.resolve(_get_month_end_stock(layers, as_of), STORE), PRODUCT
    )
    monthly_stock = lookup_join(
        closing_stock, min_prices, "product_id", how="left"
    ).withColumn(
        "month",
        F.expr(
            "explode(transform(sequence(0, months_in_force - 1), later -> add_months(month, later)))"
        ),
    )
    snapshot = monthly_stock.join(
        _get_monthly_units_sold(layers), [*_STORE_PRODUCT_IDS, "month"], "left"
    ).selectExpr(
        "store_key",
        "product_key",
        "month",
        "stock_level",
        "reorder_flag",
        "datediff(last_day(month), date(last_updated)) AS count_age_days",
        f"cast(stock_level * price AS {TOTAL_AMOUNT_TYPE}) AS stock_value",
        "coalesce(quantity, 0) AS sold_quantity",
    )
    return replace_table(
        snapshot, resolve_target(spark, target) / "snapshots" / "inventory_month_end"
    )


def _get_month_end_stock(layers: Layers, as_of: date) -> DataFrame:
    """Return the latest stock count per store, product and month, with the number of month ends it is valid for.

    Counts are deduplicated before the ``lead`` window, so it sorts one row per month however frequent the counts are.
    """
    stock_counts = layers.silver("inventory").filter(
        f"date(last_updated) < DATE '{as_of}'"
    )
    monthly = stock_counts.withColumn(
        "month", F.expr(month_start("date(last_updated)"))
    )
    next_count_month = f"lead({month_index('month')}) OVER (PARTITION BY {', '.join(_STORE_PRODUCT_IDS)} ORDER BY month)"
    end_month = month_index(f"DATE '{as_of - timedelta(days=1)}'")
    months_valid = f"coalesce({next_count_month}, {end_month} + 1) - {month_index('month')} AS months_in_force"
    return first_per_key(
        monthly, [*_STORE_PRODUCT_IDS, "month"], LATEST_STOCK_COUNT_ORDER
    ).selectExpr("*", months_valid)


def _get_monthly_units_sold(layers: Layers) -> DataFrame:
    units_sold = (
        layers.fact(IN_STORE)
        .groupBy(STORE.key, PRODUCT.key, "month")
        .agg(*sum_columns("quantity"))
    )
    with_business_keys = layers.describe(
        layers.describe(units_sold, STORE, "store_id"), PRODUCT, "product_id"
    )
    return with_business_keys.select(*_STORE_PRODUCT_IDS, "month", "quantity")
