"""Tests for the query plans that reports use at high sales volumes, run on small datasets."""

import re

import pytest

from tests.support import assert_results_equal, run_reference_query
from tillhouse.layers import Extracts, extracts
from tillhouse.model import CUSTOMER, IN_STORE, PRODUCT
from tillhouse.operators.dedup import KeySkewEstimate
from tillhouse.reports.sales import dashboard_sales_extract


@pytest.fixture
def probed_as(monkeypatch):
    def stub_skew_estimate(row_count, is_hot=False):
        monkeypatch.setattr(extracts, "MIN_PROBED_BYTES", 0)
        monkeypatch.setattr(
            extracts, "probe_keys", lambda df, keys: KeySkewEstimate(row_count, is_hot)
        )

    return stub_skew_estimate


def get_shuffle_keys(column, df, capsys) -> list[str]:
    """Return the first hash partitioning key of each shuffle whose input includes ``column``."""
    capsys.readouterr()
    df.explain("formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\((\w+)",
        capsys.readouterr().out,
    )
    return [key for columns, key in shuffles if f"{column}#" in columns]


def test_header_join_and_deduplication_share_one_shuffle(
    spark, odd_extracts, probed_as, capsys
):
    probed_as(10**6)
    sales_df = Extracts.at(spark, odd_extracts).described_fact(
        IN_STORE, {CUSTOMER: ["city"], PRODUCT: ["brand_name"]}
    )
    assert get_shuffle_keys("quantity", sales_df, capsys) == ["transaction_number"]


def test_sales_are_not_reshuffled_for_dimensions_too_large_to_broadcast(
    spark, odd_extracts, probed_as, many_partitions, capsys
):
    probed_as(10**6)
    sales_df = Extracts.at(spark, odd_extracts).described_fact(
        IN_STORE, {CUSTOMER: ["city"], PRODUCT: ["brand_name"]}
    )
    keys = [
        key
        for key in get_shuffle_keys("quantity", sales_df, capsys)
        if key != "promotion_id"
    ]
    assert keys == ["product_id", "transaction_number"]


def test_skewed_line_items_are_not_partitioned_by_transaction(
    spark, odd_extracts, probed_as, capsys
):
    probed_as(10**6, is_hot=True)
    assert (
        get_shuffle_keys(
            "quantity", Extracts.at(spark, odd_extracts).fact(IN_STORE), capsys
        )[0]
        == "transaction_line_no"
    )


def test_sales_extract_matches_reference_when_partitioned_by_transaction(
    spark, odd_extracts, probed_as
):
    probed_as(10**6)
    assert_results_equal(
        dashboard_sales_extract(spark, odd_extracts),
        run_reference_query(odd_extracts, "dashboard_sales_extract"),
    )
