"""Tests for the operational behaviour of loads: logging, reruns, failures, recovery and publishing."""

from datetime import date

import pytest

from tests.odd_rows import make_edge_case_tables
from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    run_reference_query,
    write_extracts,
)
from tillhouse import model
from tillhouse.layers import Extracts, Warehouse
from tillhouse.layers.warehouse import TableNotLoadedError
from tillhouse.model import BRONZE, GOLD, SILVER
from tillhouse.operators import dedup
from tillhouse.plans import gold
from tillhouse.plans.refresh import load_log_report, warehouse_full_refresh
from tillhouse.plans.runner import LoadFailed
from tillhouse.plans.silver import load_silver, silver_employees, silver_resume
from tillhouse.quality import audits
from tillhouse.quality.integrity import IntegrityError, require_integrity
from tillhouse.storage.files import Location
from tillhouse.storage.tables import read_table
from tillhouse.storage.versions import VersionStore
from tillhouse.transforms.silver import SILVER_TABLES


def failing(rows):
    return rows.filter("raise_error('made to fail') IS NULL")


def doubled(rows):
    return rows.union(rows)


def patch_table(layers, reader_name, table, transform):
    """Patch a reader method on ``layers`` to apply ``transform`` when it reads ``table``."""
    original = getattr(layers, reader_name)
    setattr(
        layers,
        reader_name,
        lambda name: transform(original(name)) if name == table else original(name),
    )
    return layers


def test_load_logs_list_all_tables_in_dependency_order(spark, warehouse, extracts):
    entries = {
        (row.layer, row.table_name): row
        for row in load_log_report(spark, warehouse.root.uri).collect()
    }
    for layer in (BRONZE, SILVER, GOLD):
        expected = run_reference_query(extracts, f"{layer}_load").to_pylist()
        layer_entries = [row for row in entries.values() if row.layer == layer]
        assert [row.log_id for row in layer_entries] == list(
            range(1, len(expected) + 1)
        )
        assert {
            (row.table_name, row.rows_inserted, row.status, row.error_message)
            for row in layer_entries
        } == {
            (row["table_name"], row["rows_inserted"], "SUCCESS", None)
            for row in expected
        }
    dependencies = [
        (SILVER, upstream, table)
        for table, spec in SILVER_TABLES.items()
        for upstream in spec.needs
    ]
    dependencies += [
        (GOLD, dim.table, channel.fact)
        for channel in model.CHANNELS
        for dim in channel.dimensions
    ]
    assert all(
        entries[layer, upstream].log_id < entries[layer, table].log_id
        for layer, upstream, table in dependencies
    )
    assert (
        warehouse.log(GOLD)
        .entries()
        .filter("(started_at < ended_at AND duration_seconds > 0) IS NOT TRUE")
        .isEmpty()
    )


def test_all_fact_load_strategies_write_and_log_same_rows(
    spark, tmp_path, monkeypatch, many_partitions
):
    def load_fact(has_hot_key, row_count):
        monkeypatch.setattr(
            gold,
            "probe_keys",
            lambda rows, keys: dedup.KeySkewEstimate(row_count, has_hot_key),
        )
        fact_df = gold.gold_fact_online_sales(
            spark, source, str(tmp_path / str(has_hot_key))
        )
        assert_results_equal(
            fact_df.drop("online_sales_sk"),
            run_reference_query(source, "unnumbered_online_fact"),
        )
        assert collect_sorted_rows(fact_df, "online_sales_sk") == list(
            zip(range(1, fact_df.count() + 1))
        )
        warehouse = Warehouse.at(spark, str(tmp_path / str(has_hot_key)))
        logged_counts = (
            warehouse.log(GOLD)
            .entries()
            .filter(f"table_name = '{model.ONLINE.fact}'")
            .first()
            .counts
        )
        return (
            collect_sorted_rows(warehouse.quarantine(GOLD, model.ONLINE.fact)),
            logged_counts,
        )

    monkeypatch.setattr(dedup, "_BUNDLE_ROWS", 2)
    tables = make_edge_case_tables()
    source = write_extracts(
        tmp_path / "in",
        **tables | {"online_order_items": tables["online_order_items"] * 6},
    )
    quarantined_rows, logged_counts = load_fact(False, 0)
    assert load_fact(True, 10**8) == (quarantined_rows, logged_counts)
    outcomes = run_reference_query(source, "check_lost_fact_lines").to_pylist()
    line_counts = {(row["channel"], row["outcome"]): row["lines"] for row in outcomes}
    assert (
        len(quarantined_rows)
        == logged_counts["rows_quarantined"]
        == line_counts["online", "repeated_grain"]
    )
    assert all("repeated_grain" in row for row in quarantined_rows)


def test_rerun_overwrites_table_and_appends_to_log(spark, tmp_path):
    source = write_extracts(
        tmp_path / "in",
        employees=[(1, "Ash", None, None, 1, "2020-12-31", date(2024, 1, 1))],
    )
    target = str(tmp_path / "out")
    for year in (2021, 2030):
        assert collect_sorted_rows(
            silver_employees(spark, source, target, date(year, 1, 1)), "tenure_years"
        ) == [(year - 2020,)]
    assert collect_sorted_rows(
        Warehouse.at(spark, target).log(SILVER).entries(), "log_id", "load_no"
    ) == [(1, 1), (2, 2)]


def test_full_refresh_stops_at_first_failing_layer(spark, tmp_path):
    source = write_extracts(tmp_path / "in")
    target = str(tmp_path / "out")
    (tmp_path / "in" / "stores.parquet" / "broken.parquet").write_text(
        "made up for the test: not a Parquet file"
    )
    with pytest.raises(LoadFailed, match="load_bronze failed at stores"):
        warehouse_full_refresh(spark, source, target)
    warehouse = Warehouse.at(spark, target)
    assert collect_sorted_rows(
        warehouse.log(BRONZE).entries().filter("status = 'FAILED'"), "table_name"
    ) == [("stores",)]
    assert warehouse.log(SILVER).entries().isEmpty()


def test_failed_silver_load_resumes_without_reloading_completed_tables(
    spark, odd_extracts, tmp_path
):
    warehouse = Warehouse.at(spark, str(tmp_path))
    with pytest.raises(LoadFailed):
        load_silver(
            patch_table(
                Extracts.at(spark, odd_extracts), "bronze", "promotions", failing
            ),
            warehouse,
        )
    failure = warehouse.log(SILVER).entries().filter("status = 'FAILED'").first()
    assert (failure.table_name, failure.rows_inserted) == ("promotions", None)
    assert "made to fail" in failure.error_message
    for table in ("promotions", "transaction_items"):
        with pytest.raises(TableNotLoadedError):
            warehouse.silver(table)

    assert_results_equal(
        silver_resume(spark, odd_extracts, str(tmp_path)),
        run_reference_query(odd_extracts, "silver_load"),
    )
    successful_loads_df = warehouse.log(SILVER).entries().filter("status = 'SUCCESS'")
    assert collect_sorted_rows(successful_loads_df, "table_name") == sorted(
        zip(SILVER_TABLES)
    )


def test_gold_is_published_atomically(spark, odd_extracts, empty_extracts, tmp_path):
    def load_dimensions(source):
        gold.load_gold(
            source, Warehouse.at(spark, str(tmp_path)), ["dim_store", "dim_register"]
        )

    def count_published_rows():
        return [
            Warehouse.at(spark, str(tmp_path)).gold(table).count()
            for table in ("dim_store", "dim_register")
        ]

    load_dimensions(Extracts.at(spark, empty_extracts))
    for transform, failed_step in (
        (failing, "dim_register"),
        (doubled, gold.PUBLISH_STEP),
    ):
        with pytest.raises(LoadFailed, match=failed_step):
            load_dimensions(
                patch_table(
                    Extracts.at(spark, odd_extracts), "silver", "registers", transform
                )
            )
        assert count_published_rows() == [0, 0]
    load_dimensions(Extracts.at(spark, odd_extracts))
    assert count_published_rows() == [
        run_reference_query(odd_extracts, name).num_rows
        for name in ("gold_dim_store", "gold_dim_register")
    ]


def test_reader_pins_release_on_first_read(
    spark, odd_extracts, empty_extracts, tmp_path
):
    gold.gold_dim_date(spark, empty_extracts, str(tmp_path))
    reader = Warehouse.at(spark, str(tmp_path))
    assert reader.gold("dim_date").isEmpty()
    assert not gold.gold_dim_date(spark, odd_extracts, str(tmp_path)).isEmpty()
    assert reader.gold("dim_date").isEmpty()


def test_integrity_checks_detect_orphans_duplicates_and_key_gaps(warehouse):
    corrupted = patch_table(Warehouse(warehouse.root), "fact", model.ONLINE, doubled)
    corrupted = patch_table(
        corrupted,
        "dimension",
        model.STORE,
        lambda stores_df: stores_df.filter("store_key <> 2"),
    )
    assert collect_sorted_rows(
        audits.validate_gold(corrupted).filter("NOT passed"), "subject", "observed"
    ) == [
        ("fact_online_sales", warehouse.fact(model.ONLINE).count()),
        (
            "fact_store_sales -> dim_store",
            warehouse.fact(model.IN_STORE).filter("store_key = 2").count(),
        ),
    ]
    non_dense_keys_df = audits.describe_gold(corrupted).filter("NOT key_is_dense")
    assert collect_sorted_rows(non_dense_keys_df, "table_name") == [
        ("dim_store",),
        ("fact_online_sales",),
    ]
    with pytest.raises(IntegrityError) as exc_info:
        require_integrity(corrupted)
    assert {
        finding.partition(":")[0] for finding in str(exc_info.value).split("; ")
    } == {
        "repeated_keys in fact_online_sales.online_sales_sk",
        "grain_duplicates in fact_online_sales",
        "orphans in fact_store_sales -> dim_store",
    }


def test_audits_write_detail_reports(spark, warehouse, tmp_path):
    def read_report(name):
        return read_table(
            VersionStore(Location(spark, str(tmp_path / audits.AUDIT / name))).latest()
        )

    audits.staging_audit(spark, warehouse.root.uri, str(tmp_path))
    findings = audits.gold_audit(spark, warehouse.root.uri, str(tmp_path)).collect()
    for name in ("staging_columns", "staging_nulls", "staging_samples"):
        assert read_report(name).select("layer", "table_name").distinct().count() == 39
    assert read_report("gold_columns").filter("table_name = 'dim_date'").count() == 12
    assert (
        dict(
            collect_sorted_rows(
                read_report("gold_columns").filter("is_key"),
                "table_name",
                "column_name",
            )
        )
        == model.KEY_COLUMNS
    )
    assert read_report("gold_samples").count() == sum(
        min(10, row.gold_rows) for row in findings
    )
    assert collect_sorted_rows(read_report("gold_totals")) == [
        (8, 2, sum(row.gold_rows for row in findings))
    ]
