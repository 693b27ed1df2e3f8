"""Product recommendations.

A product's score for a customer is its buyer count multiplied by the customer's affinity for its department. Affinity
is the customer's purchase count in that department, normalised by department size, plus a constant baseline.

The result is exact without scoring every customer against the full catalogue. Products are ranked by buyer count,
per department and overall. If a customer has bought ``n`` products in a ranking, their top ``count`` unpurchased
products are among its first ``n + count`` entries, so the cost scales with the number of purchases.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.layers import open_layers
from tillhouse.model import CUSTOMER, PRODUCT
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.storage.scratch import stage

# Weight of the chain-wide prior in a customer's affinity, expressed as a number of purchases.
BASE_PURCHASES = 5

_OVERALL = "overall"
_RANKS_PER_ROW = 10_000


def product_recommendations(
    spark: SparkSession, source: str, cut_off: date = date(2024, 7, 1), count: int = 10
) -> DataFrame:
    """Recommend unpurchased products to each customer, based on sales in both channels before ``cut_off``."""
    layers = open_layers(spark, source)
    purchase_keys = (
        layers.sales()
        .filter(f"sale_date < DATE '{cut_off}'")
        .select("customer_key", "product_key")
        .distinct()
    )
    purchases = layers.describe(
        layers.describe(purchase_keys, CUSTOMER, "customer_id"),
        PRODUCT,
        "product_id",
        "department_id",
    )
    return recommend(
        purchases.select("customer_id", "product_id", "department_id"), count
    )


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` unpurchased products for each customer.

    ``purchases`` must contain distinct rows of ``customer_id``, ``product_id`` and ``department_id``.
    """
    purchases = stage(purchases)
    exploded = purchases.selectExpr(
        "*", f"explode(array('{_OVERALL}', string(department_id))) AS chart"
    )
    exploded = exploded.filter("chart IS NOT NULL")
    buyer_counts = exploded.groupBy("chart", "product_id").agg(
        F.count("*").alias("buyers")
    )
    product_ranks = add_row_numbers(
        buyer_counts, "place", ["chart", "-buyers", "product_id"]
    )
    ranking_stats = product_ranks.groupBy("chart").agg(
        F.min("place").alias("top"),
        F.max("place").alias("bottom"),
        F.sum("buyers").alias("chart_purchases"),
    )
    affinity_expr = (
        f"if(chart = '{_OVERALL}', 0, bought * ({purchases.count()} / chart_purchases))"
    )
    affinities = lookup_join(
        exploded.groupBy("customer_id", "chart").agg(F.count("*").alias("bought")),
        ranking_stats,
        "chart",
    )
    affinities = affinities.selectExpr(
        "*",
        f"{BASE_PURCHASES} + {affinity_expr} AS taste",
        f"top + bought + {count - 1} AS place",
    )

    # A ranking that reaches the cut-off rank has enough unpurchased products at or above that score, so prune lower scores.
    rank_ranges = lookup_join(
        affinities, product_ranks.drop("product_id"), "chart", "place", how="left"
    ).selectExpr(
        "customer_id",
        "taste",
        "top",
        "least(place, bottom) AS bottom",
        "coalesce(max(taste * buyers) OVER (PARTITION BY customer_id), 0) AS least_score",
    )
    candidates = lookup_join(
        _explode_rank_ranges(rank_ranges), product_ranks.drop("chart"), "place"
    ).filter("taste * buyers >= least_score")
    scored = candidates.groupBy("customer_id", "product_id").agg(
        F.expr("max(taste * buyers) AS score")
    )
    unpurchased = scored.join(purchases, ["customer_id", "product_id"], "left_anti")
    ranked = top_n_per_key(
        unpurchased, ["customer_id"], ["score DESC", "product_id"], count, "list_rank"
    )
    return ranked.select("customer_id", "list_rank", "product_id")


def _explode_rank_ranges(rank_ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per rank (``place``) from ``top`` to ``bottom``.

    The long ranges of heavy buyers are chunked and repartitioned to avoid skew.
    """
    chunks = rank_ranges.selectExpr(
        "*", f"explode(sequence(top, bottom, {_RANKS_PER_ROW})) AS start"
    )
    rank_expr = f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, bottom))) AS place"
    return chunks.repartition("customer_id", "start").selectExpr("*", rank_expr)
