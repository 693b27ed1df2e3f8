"""Approximate aggregations: each task builds fixed-size sketches of its rows, and only the sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns
from tillhouse.functions.times import month_index, month_start
from tillhouse.layers import open_layers
from tillhouse.model import CHANNELS
from tillhouse.operators.stacking import union_by_name

# 2**15 HyperLogLog buckets give a standard error of 0.6 percent.
DISTINCT_SKETCH_BITS = 15

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# This many counters keep each product's count error below 0.05 percent of all lines. A 0.15 percent threshold
# therefore includes every product with at least 0.2 percent of the lines and none with less than 0.1 percent.
TRACKED_PRODUCTS = 10_000
BEST_SELLER_SHARE = 0.0015
# Per-partition sketches are first merged into this many groups, capping the number that the final task merges.
_SKETCH_GROUPS = 1024


def approx_active_customers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct active customers per month and trailing quarter, by channel and overall.

    Builds one HyperLogLog sketch per channel and month, then merges them for the quarterly and all-channel rollups.
    """
    layers = open_layers(spark, source)
    receipts = union_by_name(
        layers.silver(channel.headers).selectExpr(
            f"'{channel.name}' AS channel",
            f"{month_start(channel.receipt_date)} AS month",
            "customer_id",
        )
        for channel in CHANNELS
    )
    sketches = (
        receipts.filter("customer_id IS NOT NULL")
        .groupBy("channel", "month")
        .agg(
            F.count("*").alias("receipts"),
            F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .selectExpr(
            "explode(array(channel, 'all')) AS channel", "month", "receipts", "sketch"
        )
        .groupBy("channel", "month")
        .agg(*sum_columns("receipts"), F.hll_union_agg("sketch").alias("sketch"))
    )
    quarter_window = (
        f"PARTITION BY channel ORDER BY {month_index('month')} RANGE 2 PRECEDING"
    )
    return sketches.selectExpr(
        "channel",
        "month",
        "receipts",
        "hll_sketch_estimate(sketch) AS month_customers",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({quarter_window})) AS quarter_customers",
    )


def approx_basket_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and the upper percentiles of receipt value per channel and month."""
    estimates = F.percentile_approx(
        "net_amount", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    receipts = open_layers(spark, source).receipts()
    monthly_stats = receipts.groupBy("channel", "month").agg(
        F.count("*").alias("receipts"), estimates.alias("estimates")
    )
    return monthly_stats.selectExpr(
        "channel",
        "month",
        "receipts",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(PERCENTILES)),
    )


def approx_best_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Find the most frequent products (heavy hitters) in the bronze POS feed, with approximate line counts."""
    lines = (
        open_layers(spark, source)
        .bronze("transaction_items")
        .filter("product_id IS NOT NULL")
    )
    partial_sketches = lines.groupBy(F.spark_partition_id() % _SKETCH_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(product_id, {TRACKED_PRODUCTS}) AS sketch"),
        F.count("*").alias("lines"),
    )
    merge_expr = f"approx_top_k_combine(sketch, {TRACKED_PRODUCTS})"
    summary = partial_sketches.selectExpr(
        f"{merge_expr} AS sketch", "sum(lines) AS total_lines"
    ).filter("total_lines > 0")
    summary = summary.selectExpr(
        f"approx_top_k_estimate(sketch, {TRACKED_PRODUCTS}) AS leaders", "total_lines"
    )
    products = summary.selectExpr(
        "inline(leaders) AS (product_id, estimated_lines)", "total_lines"
    )
    return products.filter(f"estimated_lines >= {BEST_SELLER_SHARE} * total_lines")
