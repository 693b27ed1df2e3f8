import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillhouse.operators import numbering
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import get_latest_records, flag_first_per_key, probe_keys
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.stacking import count_rows, create_literal_df


def test_get_latest_records_breaks_ties_ascending_with_nulls_last(spark):
    rows = [
        (1, "a", "2024-01-01"),
        (1, None, "2024-01-02"),
        (1, "c", "2024-01-02"),
        (1, "b", "2024-01-02"),
        (2, "a", "2024-01-01"),
        (2, None, "2024-01-02"),
        (None, "a", "2024-01-01"),
    ]
    for input_rows in (rows, rows[::-1]):
        latest_df = get_latest_records(
            create_literal_df(
                spark, "id bigint, name string, extract_date date", input_rows
            ),
            "id",
        )
        assert collect_sorted_rows(latest_df, "id", "name") == [(1, "b"), (2, None)]


@pytest.mark.parametrize("spread", [False, True])
def test_exactly_one_row_per_key_is_flagged_first(spark, spread):
    df = spark.range(0, 900, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "id % 7 AS rank"
    )
    flagged_df = flag_first_per_key(df, ["key"], ["rank"], "is_first", spread)
    assert flagged_df.count() == 900
    min_rank_df = df.groupBy("key").agg(F.min("rank").alias("rank"))
    assert collect_sorted_rows(
        flagged_df.filter("is_first"), "key", "rank"
    ) == collect_sorted_rows(min_rank_df)


def test_probe_keys_detects_hot_key(spark):
    ids_df = spark.range(600_000)
    assert probe_keys(
        ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key"), ["key"]
    ).has_hot_key
    assert probe_keys(ids_df, ["id"]) == (pytest.approx(600_000, rel=0.2), False)


@pytest.mark.parametrize("max_broadcast_pieces", [numbering.MAX_BROADCAST_PIECES, 0])
def test_rows_are_numbered_in_order_across_partitions(
    spark, many_partitions, monkeypatch, max_broadcast_pieces
):
    monkeypatch.setattr(numbering, "MAX_BROADCAST_PIECES", max_broadcast_pieces)
    ids = random.Random(0).sample(range(-(10**12), 10**12), 500)
    numbered_df = numbering.add_row_numbers(
        create_literal_df(spark, "id bigint", zip(ids)), "number", ["id"], first=7
    )
    assert collect_sorted_rows(numbered_df) == list(enumerate(sorted(ids), start=7))


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    df = spark.range(300).selectExpr("id", "id % 7 - 3 AS amount")
    expected = list(accumulate(i % 7 - 3 for i in range(300)))
    totals_df = numbering.add_running_totals(df, ["id"], {"sum": "amount"})
    assert collect_sorted_rows(totals_df, "id", "running_sum", "overall_sum") == [
        (*row, expected[-1]) for row in enumerate(expected)
    ]


def test_quantile_scores_use_count_of_strictly_lower_values(spark, many_partitions):
    values = [0] * 45 + random.Random(0).choices(range(-20, 20), k=58)
    scored_df = numbering.quantile_scores(
        create_literal_df(spark, "x int", zip(values)),
        {"up": "x", "down": "-x"},
        levels=5,
    )
    ranks = [
        (x, sum(y < x for y in values), sum(y > x for y in values))
        for x in sorted(values)
    ]
    assert collect_sorted_rows(scored_df) == [
        (x, 1 + 5 * lower // 103, 1 + 5 * higher // 103) for x, lower, higher in ranks
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    chain = list(range(400))
    star = list(range(1000, 1200))
    pair = [-5, 2**62]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
        (7777, 7777),
    ]
    random.Random(0).shuffle(edges)
    components_df = connected_components(
        create_literal_df(spark, "a bigint, b bigint", edges)
    )
    grouped_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(grouped_df, "nodes") == [(pair,), (chain,), (star,)]


@pytest.mark.parametrize(
    "block_items", [4, 1000], ids=["large_baskets", "ordinary_baskets"]
)
def test_frequent_itemsets_match_brute_force_counts(spark, block_items):
    rng = random.Random(0)
    baskets = [
        rng.sample(range(-3, 22), size) for size in (25, 20, 14, 9, 9, *[3] * 60, 1)
    ]
    basket_items = [
        (f"b{index}", item)
        for index, basket in enumerate(baskets)
        for item in basket * 2
    ]
    result = find_frequent_itemsets(
        create_literal_df(spark, "basket string, item bigint", basket_items),
        3,
        4,
        block_items,
    )
    assert result.all_baskets == len(baskets)
    for size, itemsets_df in result.by_size.items():
        counts = Counter(
            items for basket in baskets for items in combinations(sorted(basket), size)
        )
        expected = sorted(
            (items, count) for items, count in counts.items() if count >= 3
        )
        assert (
            sorted(
                (tuple(sorted(items)), count) for *items, count in itemsets_df.collect()
            )
            == expected
        )


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    basket_items_df = spark.range(200_000).selectExpr(
        "explode(array('huge', string(id div 2))) AS basket", "id AS item"
    )
    pairs_df = find_frequent_itemsets(
        basket_items_df, min_baskets=2, max_size=2
    ).by_size[2]
    assert collect_sorted_rows(pairs_df.groupBy("baskets").count()) == [(2, 100_000)]


def test_count_rows_includes_empty_tables(spark):
    assert collect_sorted_rows(
        count_rows({"full": spark.range(3), "none": spark.range(0)})
    ) == [("full", 3), ("none", 0)]
