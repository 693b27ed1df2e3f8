"""Tests that approximate aggregates and samples stay within their documented bounds."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from tests.support import run_sql, run_reference_query, write_extracts
from tillhouse.model import CHANNELS
from tillhouse.quality.profiles import audit_sample_rows
from tillhouse.reports.estimates import (
    approx_active_customers,
    approx_basket_percentiles,
    approx_best_sellers,
)
from tillhouse.sources.layouts import LINE_SOURCES, SOURCES


@pytest.fixture(params=["extracts", "odd_extracts"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_customer_estimates_are_within_five_percent(spark, source):
    customers_by_month = defaultdict(list)
    for channel in CHANNELS:
        headers = run_reference_query(source, f"silver_{channel.headers}").select(
            ["customer_id", channel.receipt_date]
        )
        for customer_id, sale_date in zip(
            *headers.drop_null().to_pydict().values(), strict=True
        ):
            for group in (channel.name, "all"):
                customers_by_month[group, sale_date.year * 12 + sale_date.month].append(
                    customer_id
                )

    estimates = approx_active_customers(spark, source).collect()
    assert len(estimates) == len(customers_by_month)
    for row in estimates:
        monthly_customers = [
            customers_by_month[row.channel, row.month.year * 12 + row.month.month - lag]
            for lag in range(3)
        ]
        assert row.receipts == len(monthly_customers[0])
        assert row.month_customers == pytest.approx(
            len(set(monthly_customers[0])), rel=0.05
        )
        assert row.quarter_customers == pytest.approx(
            len(set().union(*monthly_customers)), rel=0.05
        )


def test_basket_percentiles_are_observed_totals_within_rank_tolerance(spark, source):
    receipt_totals = defaultdict(Counter)
    for sale in run_reference_query(source, "sales").to_pylist():
        receipt_totals[sale["channel"], sale["month"]][sale["receipt_number"]] += sale[
            "net_sales_amount"
        ]

    estimates = approx_basket_percentiles(spark, source).collect()
    assert len(estimates) == len(receipt_totals)
    for row in estimates:
        values = sorted(receipt_totals[row.channel, row.month].values())
        tolerance = 0.005 * len(values) + 1
        assert row.receipts == len(values)
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert value in values
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= quantile * len(values)
                <= bisect_right(values, value) + tolerance
            )


def test_finds_best_sellers_when_product_count_exceeds_sketch_capacity(spark, tmp_path):
    product_ids = [*[-1] * 33_000, *[-2] * 200, *[-3] * 99, *range(66_701), None]
    line_items = [
        (None, None, product_id, None, None, None, date(2024, 1, 1))
        for product_id in product_ids
    ]
    best_sellers = approx_best_sellers(
        spark, write_extracts(tmp_path, transaction_items=line_items)
    ).collect()
    assert {
        row.product_id: row.estimated_lines for row in best_sellers
    } == pytest.approx({-1: 33_000, -2: 200}, abs=100)
    assert {row.total_lines for row in best_sellers} == {100_000}


def test_stored_rows_are_sampled_without_replacement(spark, odd_extracts):
    def get_non_null_fields(row):
        return frozenset(
            (column, str(value)) for column, value in row.items() if value is not None
        )

    samples = audit_sample_rows(spark, odd_extracts).collect()
    for table in SOURCES:
        is_csv_source = table in LINE_SOURCES
        stored_table = (
            run_reference_query(odd_extracts, f"bronze_{table}")
            if is_csv_source
            else run_sql(odd_extracts, f"FROM {table}")
        )
        sampled_rows = {
            row.sample_no: json.loads(row.row_json, parse_float=str)
            for row in samples
            if row.table_name == table
        }
        assert sorted(sampled_rows) == list(
            range(1, min(10, stored_table.num_rows) + 1)
        )
        assert Counter(map(get_non_null_fields, sampled_rows.values())) <= Counter(
            map(get_non_null_fields, stored_table.to_pylist())
        )
