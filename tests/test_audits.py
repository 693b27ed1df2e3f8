"""Tests for audits whose expected results are derived from the audited tables' reference SQL."""

from collections import Counter

from tests.support import collect_sorted_rows, run_reference_query
from tillhouse.layers import Extracts
from tillhouse.model import GOLD, SILVER
from tillhouse.operators.stacking import create_literal_df
from tillhouse.plans.silver import LOOKUP_TABLES
from tillhouse.quality.declarations import declared_length
from tillhouse.quality.profiles import check_column_constraints
from tillhouse.quality.rules import audit_quarantined_rows, audit_text_lengths
from tillhouse.transforms.silver import SILVER_TABLES


def test_column_constraints_check_nulls_and_length_in_code_points(spark):
    rows = [(None, "😀" * 10, None), (1, "x" * 11, None), (2, None, "Elmton")]
    customers_df = create_literal_df(
        spark, "customer_key bigint, gender string, city string", rows
    )
    assert collect_sorted_rows(
        check_column_constraints({(GOLD, "dim_customer"): customers_df}).drop(
            "layer", "table_name"
        )
    ) == [
        ("city", "string", 100, True, False, 6, 0, 0),
        ("customer_key", "bigint", None, False, True, None, 1, 0),
        ("gender", "string", 10, False, False, 11, 1, 1),
    ]


def test_counts_length_violations_in_every_silver_string_column(spark, odd_extracts):
    layers = Extracts.at(spark, odd_extracts)
    lookups = run_reference_query(odd_extracts, "silver_lookups").to_pylist()

    def get_reference_values(table, column):
        if table not in LOOKUP_TABLES:
            return run_reference_query(odd_extracts, f"silver_{table}")[
                column
            ].to_pylist()
        return [
            row.get(column, row["name"])
            for row in lookups
            if row["table_name"] == table
        ]

    expected = []
    for table in SILVER_TABLES:
        for column in (
            column
            for column, data_type in layers.silver(table).dtypes
            if data_type == "string"
        ):
            limit = declared_length(SILVER, column)
            lengths = [
                len(value)
                for value in get_reference_values(table, column)
                if value is not None
            ]
            violation_count = sum(length > limit for length in lengths)
            expected.append(
                (
                    table,
                    column,
                    limit,
                    max(lengths, default=None),
                    violation_count,
                    violation_count == 0,
                )
            )
    assert ("transaction_items", "transaction_id", 50) in {row[:3] for row in expected}
    assert {row[-1] for row in expected} == {True, False}
    assert collect_sorted_rows(audit_text_lengths(spark, odd_extracts)) == sorted(
        expected
    )


def test_stored_quarantine_counts_match_rejected_rows(spark, warehouse, extracts):
    stored_counts = collect_sorted_rows(
        audit_quarantined_rows(spark, warehouse.root.uri)
    )
    assert stored_counts == collect_sorted_rows(audit_quarantined_rows(spark, extracts))

    lines = run_reference_query(extracts, "delivered_lines").to_pylist()
    rejected_lines = [line for line in lines if line["reason"] or line["file_refused"]]
    assert {
        (table, reason): count
        for layer, table, reason, count in stored_counts
        if layer == "bronze"
    } == Counter(
        (line["source_name"], line["reason"] or "file_refused")
        for line in rejected_lines
    )
    for load_stats in run_reference_query(extracts, "silver_load").to_pylist():
        counts = [
            count
            for layer, table, _, count in stored_counts
            if (layer, table) == ("silver", load_stats["table_name"])
        ]
        assert sum(counts) == load_stats["rows_quarantined"]
