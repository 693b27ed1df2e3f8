"""Tests for the block-level comparison that prefilters large fact tables before a row-level diff."""

import shutil

from tests.support import collect_sorted_rows
from tillhouse.layers import Warehouse
from tillhouse.model import CUSTOMER, GOLD, IN_STORE, PRODUCT
from tillhouse.quality import releases


def test_release_diff_compares_only_sales_in_changed_blocks(
    spark, small_warehouse, tmp_path, monkeypatch
):
    warehouse = Warehouse.at(
        spark, str(shutil.copytree(small_warehouse, tmp_path / "warehouse"))
    )
    old_release = warehouse.at_release(1)
    # Swap the two surrogate keys in each dimension. Line 2 keeps its old product key and line 4 its old customer key,
    # so they resolve to different natural keys and count as changed.
    sales_df = old_release.table(GOLD, IN_STORE.fact).selectExpr(
        "* EXCEPT (customer_key, product_key)",
        "if(transaction_line_no = 4, customer_key, 3 - customer_key) AS customer_key",
        "if(transaction_line_no = 2, product_key, 3 - product_key) AS product_key",
    )
    with warehouse.new_release() as draft:
        draft.write(GOLD, IN_STORE.fact, sales_df.filter("transaction_line_no <> 5"))
        for dim in (CUSTOMER, PRODUCT):
            dim_df = old_release.dimension(dim)
            draft.write(
                GOLD, dim.table, dim_df.withColumn(dim.key, 3 - dim_df[dim.key])
            )

    filtered_dfs = releases._filter_to_changed_blocks(
        IN_STORE, old_release, warehouse.at_release(2), 4
    )
    assert [
        [line for (line,) in collect_sorted_rows(df, "transaction_line_no")]
        for df in filtered_dfs
    ] == [[2, 3, 4, 5], [2, 3, 4]]
    monkeypatch.setattr(releases, "MIN_SCREENED_SALES", 0)
    assert collect_sorted_rows(
        releases.gold_release_diff(spark, warehouse.root.uri)
    ) == [
        ("fact_store_sales", "T2", 2, "changed", "product_id", 0),
        ("fact_store_sales", "T3", 4, "changed", "customer_id", 0),
        ("fact_store_sales", "T4", 5, "removed", None, -6),
    ]
