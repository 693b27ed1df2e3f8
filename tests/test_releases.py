"""Incremental loads after a full refresh: which tables are rewritten, which are preserved and what catalog readers see."""

import shutil
from datetime import date
from decimal import Decimal

import pytest

from tests.small_chain import LATER_DAY, header, make_small_tables, store
from tests.support import collect_sorted_rows, write_extracts
from tillhouse.layers import Warehouse
from tillhouse.layers.warehouse import TableNotLoadedError
from tillhouse.model import LAYERS
from tillhouse.plans.gold import gold_dim_store, gold_load
from tillhouse.plans.refresh import warehouse_source_reload
from tillhouse.plans.silver import silver_pos_transactions
from tillhouse.plans.snapshots import inventory_month_end_snapshot
from tillhouse.quality.audits import audit_data_dictionary
from tillhouse.quality.releases import gold_release_diff
from tillhouse.reports.operations import sales_at_low_stock
from tillhouse.reports.sales import dashboard_sales_extract


@pytest.fixture
def target(small_warehouse, tmp_path) -> str:
    return str(shutil.copytree(small_warehouse, tmp_path / "warehouse"))


def write_incremental_extracts(tmp_path, **tables) -> str:
    write_extracts(tmp_path / "in", **make_small_tables())
    return write_extracts(tmp_path / "in", **tables)


def get_table_locations(spark, target) -> set[tuple[str, str]]:
    warehouse = Warehouse.at(spark, target)
    tables = (
        (layer, table) for layer in LAYERS for table in warehouse.table_names(layer)
    )
    return {
        (f"{layer}.{table}", warehouse.table_folder(layer, table).uri)
        for layer, table in tables
    }


def get_rewritten_tables(run_load, spark, target) -> set[str]:
    locations_before = get_table_locations(spark, target)
    run_load()
    return {name for name, _ in get_table_locations(spark, target) - locations_before}


def test_store_rename_leaves_tenure_and_other_tables_unchanged(spark, target, tmp_path):
    source = write_incremental_extracts(
        tmp_path, stores=[store(10, "New Yard", LATER_DAY)]
    )
    rewritten = get_rewritten_tables(
        lambda: gold_dim_store(spark, source, target), spark, target
    )
    assert rewritten == {"silver.stores", "gold.dim_store"}
    assert Warehouse.at(spark, target).release().as_of == date(2030, 1, 1)
    reader_session = spark.newSession()
    assert collect_sorted_rows(
        reader_session.table("gold.dim_employee"), "tenure_years"
    ) == [(10,)]
    assert collect_sorted_rows(
        reader_session.table("gold.dim_store"), "store_name"
    ) == [("New Yard",), ("Yard",)]


def test_reassigned_store_keys_rebuild_fact_but_are_ignored_by_release_diff(
    spark, target, tmp_path
):
    source = write_incremental_extracts(
        tmp_path, stores=[store(1, day=LATER_DAY), store(20, None, LATER_DAY)]
    )
    rewritten = get_rewritten_tables(
        lambda: gold_dim_store(spark, source, target), spark, target
    )
    assert rewritten == {"silver.stores", "gold.dim_store", "gold.fact_store_sales"}
    assert collect_sorted_rows(gold_release_diff(spark, target)) == [
        ("dim_store", "1", None, "added", None, None),
        ("dim_store", "20", None, "removed", None, None),
        ("fact_store_sales", "T4", 5, "removed", None, -6),
    ]


def test_discount_correction_reprices_historical_sales_in_catalog_view(
    spark, target, tmp_path
):
    corrected_promotion = (
        5,
        "Half price",
        Decimal(10),
        "2023-02-01",
        "2023-02-28",
        LATER_DAY,
    )
    source = write_incremental_extracts(tmp_path, promotions=[corrected_promotion])
    assert get_rewritten_tables(
        lambda: warehouse_source_reload(spark, source, target, "promotions"),
        spark,
        target,
    ) == {
        *(
            "bronze.promotions",
            "silver.promotions",
            "silver.transaction_items",
            "silver.online_order_items",
        ),
        *("gold.dim_promotion", "gold.fact_store_sales", "gold.fact_online_sales"),
    }
    assert collect_sorted_rows(
        spark.table("gold.fact_store_sales"), "sum(net_sales_amount)"
    ) == [(Decimal("90.20"),)]
    assert collect_sorted_rows(
        gold_release_diff(spark, target),
        "line_number",
        "changed_columns",
        "net_difference",
    ) == [
        (None, "discount_percent", None),
        (2, "discount_amount,net_sales_amount", 8),
        (3, "discount_amount,net_sales_amount", Decimal("7.20")),
    ]


def test_store_receipt_date_change_does_not_rewrite_online_fact(
    spark, target, tmp_path
):
    source = write_incremental_extracts(
        tmp_path,
        pos_transactions=[header("T3", 10, 10, "2022-01-01 10:00:00", LATER_DAY)],
    )
    rewritten = get_rewritten_tables(
        lambda: warehouse_source_reload(spark, source, target, "pos_transactions"),
        spark,
        target,
    )
    assert rewritten == {
        "bronze.pos_transactions",
        "silver.pos_transactions",
        "gold.dim_date",
        "gold.fact_store_sales",
    }


def test_new_as_of_date_updates_tenure_when_reloading_unrelated_source(
    spark, target, tmp_path
):
    def reload_payments():
        warehouse_source_reload(
            spark,
            write_incremental_extracts(tmp_path),
            target,
            "payments",
            date(2033, 1, 1),
        )

    rewritten = get_rewritten_tables(reload_payments, spark, target)
    assert rewritten == {
        "bronze.payments",
        "silver.payments",
        "silver.employees",
        "gold.dim_employee",
    }
    assert collect_sorted_rows(spark.table("gold.dim_employee"), "tenure_years") == [
        (13,)
    ]
    assert Warehouse.at(spark, target).at_release(1).release().as_of == date(2030, 1, 1)


def test_gold_load_accepts_as_of_date(spark, target):
    gold_load(spark, target, target, date(2040, 1, 1))
    assert collect_sorted_rows(spark.table("gold.dim_employee"), "tenure_years") == [
        (20,)
    ]


def test_reload_and_release_diff_require_previous_release(
    spark, small_warehouse, tmp_path
):
    with pytest.raises(TableNotLoadedError):
        warehouse_source_reload(
            spark,
            write_incremental_extracts(tmp_path),
            str(tmp_path / "empty"),
            "stores",
        )
    with pytest.raises(ValueError, match="Two releases"):
        gold_release_diff(spark, small_warehouse)


def test_published_sale_timestamps_are_unaffected_by_silver_reload(
    spark, target, tmp_path
):
    source = write_incremental_extracts(
        tmp_path,
        pos_transactions=[header("T3", 10, 10, "2022-01-01 10:00:00", LATER_DAY)],
    )
    silver_pos_transactions(spark, source, target)
    stock_states = collect_sorted_rows(
        sales_at_low_stock(spark, target), "stock_state", "net_amount"
    )
    assert stock_states == [
        ("low", 30),
        ("ok", 10),
        ("ok", 20),
        ("unknown", 6),
        ("unknown", 9),
    ]


def test_repeated_export_overwrites_same_path(spark, small_warehouse, tmp_path):
    for _ in range(2):
        dashboard_sales_extract(spark, small_warehouse, str(tmp_path))
    for folder in (tmp_path / "exports" / "dashboard_sales", tmp_path / "exports"):
        assert spark.read.parquet(str(folder), recursiveFileLookup=True).count() == 6


def test_inventory_counts_are_forward_filled_to_each_month_end(spark, small_warehouse):
    snapshots = collect_sorted_rows(
        inventory_month_end_snapshot(spark, small_warehouse).drop(
            "store_key", "product_key"
        )
    )
    assert len(snapshots) == 26
    assert snapshots[0] == (date(2023, 1, 1), 60, 0, 26, 210, 2)
    assert snapshots[12:15] == [
        (date(2024, 1, 1), 60, 0, 391, 210, 0),
        (date(2024, 2, 1), 7, 1, 19, Decimal("24.50"), 3),
        (date(2024, 3, 1), 7, 1, 50, Decimal("24.50"), 0),
    ]


def test_data_dictionary_lists_every_column(spark, small_warehouse):
    columns = {
        ".".join(row[:3]): row[3:]
        for row in audit_data_dictionary(spark, small_warehouse).collect()
    }
    assert columns["bronze.customers.gender"] == ("string", 20, True, False, 0, 0)
    assert columns["bronze.deliveries.ship_date"] == ("string", 50, True, False, 0, 0)
    assert columns["silver.customers.gender"] == ("string", 10, False, False, 0, 0)
    assert columns["silver.pos_transactions.customer_id"] == (
        "bigint",
        None,
        True,
        False,
        0,
        0,
    )
    assert columns["gold.fact_store_sales.store_sales_sk"] == (
        "bigint",
        None,
        False,
        True,
        0,
        0,
    )
    assert sum(name.startswith("gold.fact_store_sales.") for name in columns) == 15
    assert sum(is_key for _, _, _, is_key, _, _ in columns.values()) == 10
