"""Frequent itemset mining with exact support counts, for baskets of any size.

Itemsets grow one item at a time. Within a basket, two frequent itemsets that differ only in their last item form a
candidate of the next size. Items are ordered by ascending support, so best-sellers, which co-occur with nearly
everything, come last and prefix few candidates. Two optimisations handle very large baskets without dropping them:

* An itemset must occur in ``min_baskets`` baskets, so the ``min_baskets - 1`` largest cannot make it frequent on their
  own. They are never expanded: a per-item bitmask identifies which of them contain a candidate generated elsewhere.
* Any other large basket is split into blocks, and each pair of blocks is processed independently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import stage

BLOCK_ITEMS = 200
_MASK_BITS = 63


@dataclass(frozen=True)
class FrequentItemsets:
    """The total basket count and the frequent itemsets of each size.

    ``by_size[n]`` has columns ``item_1`` to ``item_n``, least frequent first, and the support count ``baskets``.
    """

    all_baskets: int
    by_size: dict[int, DataFrame]


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    block_items: int = BLOCK_ITEMS,
) -> FrequentItemsets:
    """Find itemsets that occur in at least ``min_baskets`` baskets, given non-null ``basket`` and ``item`` columns."""
    basket_items = stage(basket_items.distinct())
    basket_count, large_baskets = _measure_baskets(basket_items, block_items)
    largest_baskets = large_baskets.orderBy(F.desc("blocks"), "basket").take(
        min(min_baskets - 1, _MASK_BITS)
    )
    bit_exprs = (
        F.when(F.col("basket") == row.basket, 1 << i)
        for i, row in enumerate(largest_baskets)
    )
    with_bits = basket_items.withColumn(
        "bit", F.coalesce(*bit_exprs, F.lit(0)).cast("bigint")
    )

    item_counts = with_bits.groupBy("item").agg(
        F.count("*").alias("popularity"), F.bit_or("bit").alias("mask")
    )
    frequent_items = stage(item_counts.filter(f"popularity >= {min_baskets}"))
    by_size = {1: frequent_items.selectExpr("item AS item_1", "popularity AS baskets")}

    items_to_expand = lookup_join(
        lookup_join(with_bits.filter("bit = 0"), frequent_items, "item"),
        large_baskets,
        "basket",
        how="left",
    )
    basket_itemsets = items_to_expand.selectExpr(
        "basket",
        "coalesce(blocks, 1) AS blocks",
        "item AS item_1",
        "popularity",
        "mask",
    )
    for size in range(2, max_size + 1):
        item_columns = [f"item_{i}" for i in range(1, size + 1)]
        siblings = _build_sibling_lists(basket_itemsets, item_columns[:-1])
        if size == max_size:
            by_size[size] = _filter_by_min_support(
                _generate_candidates(siblings, item_columns), item_columns, min_baskets
            )
        else:
            candidates = _generate_candidates(stage(siblings), item_columns)
            by_size[size] = stage(
                _filter_by_min_support(candidates, item_columns, min_baskets)
            )
            basket_itemsets = lookup_join(
                candidates,
                by_size[size].drop("baskets"),
                *item_columns,
                how="left_semi",
            )
    return FrequentItemsets(basket_count, by_size)


def _measure_baskets(
    basket_items: DataFrame, block_items: int
) -> tuple[int, DataFrame]:
    """Return the total basket count and the baskets that span multiple ``blocks``."""
    block_counts = basket_items.groupBy("basket").agg(
        F.expr(f"int(ceil(count(*) / {block_items})) AS blocks")
    )
    summary = stage(
        block_counts.groupBy(
            F.expr("if(blocks > 1, basket, NULL) AS basket"), "blocks"
        ).count()
    )
    return summary.selectExpr("coalesce(sum(count), 0)").first()[0], summary.filter(
        "blocks > 1"
    ).drop("count")


def _build_sibling_lists(
    basket_itemsets: DataFrame, item_columns: list[str]
) -> DataFrame:
    """Collect the last items of itemsets that share a basket and a prefix. Each list spans at most two blocks."""
    *prefix, last = item_columns
    replicated = basket_itemsets.selectExpr(
        "*",
        f"pmod(hash({last}), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    block_pairs = replicated.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )
    last_items_expr = F.expr(
        f"sort_array(collect_list(struct(popularity, {last} AS item, mask, block))) AS ends"
    )
    return (
        block_pairs.groupBy("basket", "blocks", *prefix, "low", "high")
        .agg(last_items_expr)
        .filter("size(ends) > 1")
    )


def _generate_candidates(siblings: DataFrame, item_columns: list[str]) -> DataFrame:
    *prefix, next_to_last, last = item_columns
    return (
        siblings.selectExpr("*", "posexplode(ends) AS (place, rarer)")
        .selectExpr("*", "explode(slice(ends, place + 2, size(ends))) AS commoner")
        .filter("low = high OR rarer.block <> commoner.block")
        .selectExpr(
            "basket",
            "blocks",
            *prefix,
            f"rarer.item AS {next_to_last}",
            f"commoner.item AS {last}",
            "commoner.popularity",
            "rarer.mask & commoner.mask AS mask",
        )
    )


def _filter_by_min_support(
    candidates: DataFrame, item_columns: list[str], min_baskets: int
) -> DataFrame:
    support_counts = candidates.groupBy(*item_columns).agg(
        F.expr("count(*) + bit_count(max(mask)) AS baskets")
    )
    return support_counts.filter(f"baskets >= {min_baskets}")
