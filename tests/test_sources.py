"""Tests for CSV ingestion. The input lines are synthetic, and some are deliberately malformed."""

from datetime import date
from decimal import Decimal
from itertools import groupby

import pytest

from tests.odd_rows import make_edge_case_tables
from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    run_reference_query,
    write_extracts,
)
from tillhouse.layers import Extracts, Warehouse
from tillhouse.model import BRONZE
from tillhouse.plans.bronze import bronze_rejected_lines, load_bronze
from tillhouse.plans.refresh import warehouse_full_refresh
from tillhouse.sources import delimited
from tillhouse.sources.folder import ExtractFolder
from tillhouse.sources.layouts import SOURCES
from tillhouse.storage.files import Location


def write_csv(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\r\n" for line in lines).encode("utf-8-sig"))


def load(spark, folder, table) -> Warehouse:
    warehouse = Warehouse.at(spark, None)
    load_bronze(Extracts.at(spark, str(folder)).folder, warehouse, [table])
    return warehouse


def test_fields_are_mapped_by_position_and_preserved(spark, tmp_path):
    write_csv(
        tmp_path / "TRANSACTION_ITEMS.csv",
        "any,names,at,all,will,do",
        '1, "tx\\1 ,9223372036854775807,,2147483647,0.5',
        ",,,,,",
        "-2,#é,3,0,-1,12",
    )
    assert collect_sorted_rows(
        load(spark, tmp_path, "transaction_items")
        .bronze("transaction_items")
        .drop("extract_date")
    ) == [
        (None,) * 6,
        (-2, "#é", 3, 0, -1, Decimal("12.00")),
        (1, ' "tx\\1 ', 2**63 - 1, None, 2**31 - 1, Decimal("0.50")),
    ]


def test_quarantines_numbers_that_do_not_fit_column_type(spark, tmp_path):
    write_csv(
        tmp_path / "registers.csv",
        "id,store,number",
        "1,1,2147483648",
        "2,1,1.5",
        "3,1,1",
    )
    warehouse = load(spark, tmp_path, "registers")
    assert collect_sorted_rows(warehouse.bronze("registers"), "register_id") == [(3,)]
    assert (
        collect_sorted_rows(warehouse.quarantine(BRONZE, "registers"), "reject_reason")
        == [("bad_number",)] * 2
    )


@pytest.mark.parametrize("max_listed_files", [delimited.MAX_LISTED_FILES, 0])
def test_rejects_entire_file_above_error_threshold(
    spark, tmp_path, monkeypatch, max_listed_files
):
    monkeypatch.setattr(delimited, "MAX_LISTED_FILES", max_listed_files)
    write_csv(
        tmp_path / "brands.csv" / "within.csv",
        "id,name",
        "1,Kept",
        *["x,Bad"] * 9,
        '2,"Quoted, comma"',
    )
    write_csv(
        tmp_path / "brands.csv" / "beyond.csv", "id,name", "3,Lost", *["x,Bad"] * 11
    )
    warehouse = load(spark, tmp_path, "brands")
    assert collect_sorted_rows(
        warehouse.bronze("brands"), "brand_id", "brand_name"
    ) == [(1, "Kept")]
    reason_counts_df = (
        warehouse.quarantine(BRONZE, "brands").groupBy("reject_reason").count()
    )
    assert collect_sorted_rows(reason_counts_df) == [
        ("bad_number", 20),
        ("field_count", 1),
        ("file_refused", 1),
    ]
    counts = warehouse.log(BRONZE).entries().first().counts
    assert (
        counts["rows_inserted"],
        counts["malformed_lines"],
        counts["files_refused"],
    ) == (1, 21, 1)


def test_large_file_is_read_in_splits_and_only_header_is_skipped(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4096"})
    write_csv(
        tmp_path / "brands.csv",
        "0,Header",
        *(f"{brand_id},Brand" for brand_id in range(1, 2001)),
    )
    extracts = Extracts.at(spark, str(tmp_path))
    assert (
        extracts.folder.lines("brands")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 1
    )
    assert collect_sorted_rows(extracts.bronze("brands"), "brand_id") == list(
        zip(range(1, 2001))
    )
    assert (
        extracts.folder.lines("brands")
        .filter("line_text <> concat(line_no - 1, ',Brand')")
        .isEmpty()
    )


def test_blank_lines_count_as_errors_and_are_reported_with_line_numbers(
    spark, tmp_path
):
    write_csv(tmp_path / "brands.csv", "id,name", "1,Oak", *[""] * 11, "2,Elm")
    assert load(spark, tmp_path, "brands").bronze("brands").isEmpty()
    rejected = collect_sorted_rows(
        bronze_rejected_lines(spark, str(tmp_path)), "line_no", "reason", "file_refused"
    )
    assert rejected == [(line_no, "field_count", True) for line_no in range(3, 14)]


def test_extract_date_is_parsed_from_file_path(spark, tmp_path):
    folder = tmp_path / "2001-01-01"
    for brand_id, relative_path in enumerate(
        ["2024-05-06/a.csv", "day=2024-05-06/sent-2024-05-07.csv", "undated.csv"]
    ):
        write_csv(folder / "Brands.csv" / relative_path, "id,name", f"{brand_id},Oak")
    extracts = Extracts(
        ExtractFolder(Location(spark, str(folder)), undated=date(2020, 1, 1))
    )
    extract_dates = [
        day
        for _, day in collect_sorted_rows(
            extracts.bronze("brands"), "brand_id", "extract_date"
        )
    ]
    assert extract_dates == [date(2024, 5, 6), date(2024, 5, 7), date(2020, 1, 1)]


def test_full_refresh_from_csv_matches_reference_sql_on_equivalent_tables(
    spark, tmp_path
):
    def sanitise_for_csv(value, is_raw_line):
        """Replace line feeds; for individual fields, also replace commas and convert empty strings to null."""
        if not isinstance(value, str):
            return value
        return (
            value.replace("\n", "?")
            if is_raw_line
            else value.replace("\n", "?").replace(",", "?") or None
        )

    tables = {
        table: [
            tuple(sanitise_for_csv(value, table == "csv_lines") for value in row)
            for row in rows
        ]
        for table, rows in make_edge_case_tables().items()
    }
    for (file_id, source, extract_date), lines in groupby(
        tables["csv_lines"], lambda line: (*line[:2], line[-1])
    ):
        if source in SOURCES:
            write_csv(
                tmp_path / "csv" / f"{source}.csv" / f"{extract_date}-{file_id}.csv",
                *(line[3] for line in lines),
            )
    for source in tables.keys() & SOURCES:
        for extract_date in {row[-1] for row in tables[source]}:
            rows = (row[:-1] for row in tables[source] if row[-1] == extract_date)
            csv_rows = (
                ["" if value is None else str(value) for value in row] for row in rows
            )
            write_csv(
                tmp_path / "csv" / f"{source}.csv" / f"{extract_date}.csv",
                "header",
                *map(",".join, csv_rows),
            )

    extracts = write_extracts(tmp_path / "tables", **tables)
    target = str(tmp_path / "out")
    start_date = date.today()
    totals_df = warehouse_full_refresh(spark, str(tmp_path / "csv"), target)
    assert_results_equal(
        totals_df, run_reference_query(extracts, "warehouse_full_refresh")
    )
    assert start_date <= Warehouse.at(spark, target).release().as_of <= date.today()
    logged_counts = {
        entry.table_name: entry.counts
        for entry in spark.table("bronze.load_log").collect()
    }
    for expected in run_reference_query(extracts, "bronze_load").to_pylist():
        counts = logged_counts[expected.pop("table_name")]
        assert {name: counts.get(name, 0) for name in expected} == expected
