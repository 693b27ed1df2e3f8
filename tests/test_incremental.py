"""Incremental and streaming loads produce the same results as a single full load."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tests.odd_rows import make_edge_case_tables
from tests.small_chain import header, make_line_item
from tests.support import (
    assert_results_equal,
    collect_sorted_rows,
    run_reference_query,
    write_extracts,
)
from tillhouse.jobs import find_jobs
from tillhouse.plans.incremental import (
    customer_dim_upsert,
    fact_store_sales_incremental,
)
from tillhouse.streaming.orders import stream_csv_ingest
from tillhouse.streaming.stock import stream_reorder_alerts
from tillhouse.streaming.stores import stream_daily_store_revenue

STREAMING_JOBS = find_jobs("streaming")


def delete_last_checkpoint_commit(target):
    """Simulate a stream crashing after writing its table but before committing the batch to the checkpoint."""
    (commits_dir,) = target.glob("live/*/checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_running_stream_processes_new_files(spark, tmp_path):
    lines = make_edge_case_tables()["csv_lines"]
    source = write_extracts(tmp_path / "in", csv_lines=lines[::2])
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(
            stream_reorder_alerts,
            spark,
            source,
            str(tmp_path / "out"),
            every="1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_extracts(tmp_path / "in", csv_lines=lines[1::2])
            while query.lastProgress.batchId < 1:
                query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_results_equal(
        future.result(), run_reference_query(source, "stream_reorder_alerts")
    )


def test_stream_quarantines_malformed_lines(spark, odd_extracts, tmp_path):
    stream_csv_ingest(spark, odd_extracts, str(tmp_path))
    quarantine_df = spark.read.parquet(
        str(tmp_path / "live" / "payments" / "rows")
    ).filter("fate = 'quarantined'")
    rejected = run_reference_query(odd_extracts, "bronze_rejected_lines").to_pylist()
    expected = [
        (line["line_text"], line["reason"])
        for line in rejected
        if line["source_name"] == "payments"
    ]
    assert collect_sorted_rows(quarantine_df, "reject_line", "reject_reason") == sorted(
        expected
    )


def test_corrected_header_retracts_revenue_from_original_date(spark, tmp_path):
    def run_revenue_stream(**tables):
        source = write_extracts(tmp_path / "in", **tables)
        return collect_sorted_rows(
            stream_daily_store_revenue(spark, source, str(tmp_path / "out")),
            "store_id",
            "net_amount",
        )

    line_item = (1, "T1", 1, None, 2, Decimal("1.50"), date(2024, 1, 2))
    header = ("t1", 7, None, None, None, "2024-01-01", date(2024, 1, 2))
    assert run_revenue_stream(
        transaction_items=[line_item], pos_transactions=[header]
    ) == [(7, 3)]
    assert run_revenue_stream(
        pos_transactions=[("T1", 8, None, None, None, "2024-01-03", date(2024, 1, 4))]
    ) == [(8, 3)]


def test_customer_surrogate_keys_are_stable_across_upserts(spark, tmp_path):
    def run_upsert(extract_date, batch_starts, *customers):
        rows = [
            (customer_id, name, "Birch", None, None, None, None, extract_date)
            for customer_id, name in customers
        ]
        source = write_extracts(tmp_path / "in", customers=rows)
        dim_df = customer_dim_upsert(spark, source, str(tmp_path / "out"), batch_starts)
        return collect_sorted_rows(
            dim_df, "customer_key", "customer_id", "first_name", "last_batch"
        )

    assert run_upsert(date(2024, 1, 1), [], (9, "Ash"), (5, "Elm")) == [
        (1, 5, "Elm", 1),
        (2, 9, "Ash", 1),
    ]
    expected = [(1, 5, "Elm", 1), (2, 9, "Oak", 2), (3, 1, "Yew", 2)]
    assert (
        run_upsert(
            date(2024, 2, 1), [date(2024, 2, 1)], (9, "Oak"), (1, "Yew"), (5, None)
        )
        == expected
    )
    assert run_upsert(date(2024, 2, 1), [date(2024, 2, 1)]) == expected
    assert run_upsert(date(2024, 2, 9), [date(2024, 2, 1)], (0, "Fir")) == [
        *expected,
        (4, 0, "Fir", 2),
    ]
