"""Market basket analysis. A basket is the set of products on the silver line items of one POS transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import open_layers
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stacking import union_by_name


def product_pair_affinity(
    spark: SparkSession, source: str, min_baskets: int = 5
) -> DataFrame:
    """Find product pairs frequently bought together, with confidence in both directions and lift."""
    itemsets = find_frequent_itemsets(
        _read_basket_items(spark, source), min_baskets, max_size=2
    )
    pairs = itemsets.by_size[2].selectExpr(
        "least(item_1, item_2) AS product_a",
        "greatest(item_1, item_2) AS product_b",
        "baskets AS pair_baskets",
    )
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            itemsets.by_size[1].toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        "pair_baskets / baskets_a AS confidence_ab",
        "pair_baskets / baskets_b AS confidence_ba",
        f"double(pair_baskets) * {itemsets.all_baskets} / (double(baskets_a) * baskets_b) AS lift",
    )


def frequent_product_sets(
    spark: SparkSession, source: str, min_baskets: int = 10, max_size: int = 4
) -> DataFrame:
    """Mine frequent itemsets of two or more products and report their support."""
    itemsets = find_frequent_itemsets(
        _read_basket_items(spark, source), min_baskets, max_size
    )
    product_sets = union_by_name(
        itemsets.by_size[size].selectExpr(
            "sort_array(array(* EXCEPT (baskets))) AS products", "baskets"
        )
        for size in range(2, max_size + 1)
    )
    return product_sets.selectExpr(
        "array_join(cast(products AS array<string>), ',') AS product_ids",
        "size(products) AS set_size",
        "baskets",
        f"try_divide(baskets, {itemsets.all_baskets}) AS support",
    )


def _read_basket_items(spark: SparkSession, source: str) -> DataFrame:
    lines = open_layers(spark, source).silver("transaction_items")
    return lines.selectExpr("transaction_id AS basket", "product_id AS item")
