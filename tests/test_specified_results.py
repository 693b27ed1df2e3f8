"""Check job results against their reference SQL queries, where one exists."""

import pytest

from tests.support import assert_results_equal, run_reference_query
from tillhouse.jobs import find_jobs
from tillhouse.model import CHANNELS, DIMENSIONS, GOLD
from tillhouse.specification import list_specified_results
from tillhouse.transforms.silver import SILVER_TABLES

JOBS = find_jobs()


def filter_jobs_with_reference_sql(jobs):
    return [name for name in jobs if name in list_specified_results()]


@pytest.mark.parametrize(
    "job", filter_jobs_with_reference_sql(find_jobs("quality", "reports"))
)
def test_job_on_stored_warehouse_matches_reference_sql(spark, warehouse, extracts, job):
    assert_results_equal(
        JOBS[job](spark, warehouse.root.uri), run_reference_query(extracts, job)
    )


@pytest.mark.parametrize(
    "table",
    [table for table in SILVER_TABLES if f"silver_{table}" in list_specified_results()],
)
def test_stored_silver_table_matches_reference_sql(warehouse, extracts, table):
    assert_results_equal(
        warehouse.silver(table), run_reference_query(extracts, f"silver_{table}")
    )


@pytest.mark.parametrize("table", DIMENSIONS)
def test_stored_dimension_matches_reference_sql(warehouse, extracts, table):
    assert_results_equal(
        warehouse.table(GOLD, table), run_reference_query(extracts, f"gold_{table}")
    )
