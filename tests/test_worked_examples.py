"""Check reports on the small retail dataset against hand-calculated results."""

from datetime import date

import pytest

from tests.support import collect_sorted_rows
from tillhouse.reports import customers, products, sales

JAN_23 = date(2023, 1, 1)
FEB_23 = date(2023, 2, 1)
FEB_24 = date(2024, 2, 1)

EXPECTED_ROWS_BY_JOB = {
    sales.store_monthly_growth: [
        (10, JAN_23, 20, None, None, None, None),
        (10, FEB_23, 19, 20, None, 19 / 20, None),
        (10, FEB_24, 30, None, 19, None, 30 / 19),
        (20, FEB_24, 6, None, None, None, None),
    ],
    sales.store_sales_rollup: [
        ("chain", None, None, None, 5, 4, 11, 94, 19, 75),
        ("month", "North", 10, JAN_23, 1, 1, 2, 20, 0, 20),
        ("month", "North", 10, FEB_23, 2, 1, 5, 38, 19, 19),
        ("month", "North", 10, FEB_24, 1, 1, 3, 30, 0, 30),
        ("month", "North", 20, FEB_24, 1, 1, 1, 6, 0, 6),
        ("region", "North", None, None, 5, 4, 11, 94, 19, 75),
        ("store", "North", 10, None, 4, 3, 10, 88, 19, 69),
        ("store", "North", 20, None, 1, 1, 1, 6, 0, 6),
    ],
    products.channel_drill_across: [
        (10, JAN_23, 2, 20, 0, 0, 0),
        (10, FEB_23, 2, 10, 0, 0, 0),
        (10, FEB_24, 3, 30, 4, 40, 40 / 70),
        (20, FEB_23, 3, 9, 0, 0, 0),
        (20, FEB_24, 1, 6, 0, 0, 0),
    ],
    products.product_margin: [
        (10, 11, 100, 2, 2, 3.5, 100 - 11 * 3.5),
        (20, 4, 15, 0, None, None, None),
    ],
    # Transaction T1 falls in the 28-day baseline period before February 2023.
    products.promotion_uplift: [(5, 2, 19, 5, 2, 2.5)],
    products.product_abc_classes: [(10, 100, 1, 100 / 115, "A"), (20, 15, 2, 1, "B")],
    customers.customer_cohort_retention: [
        (JAN_23, 0, 1, 1, 20, 1),
        (JAN_23, 13, 1, 1, 36, 1),
        (FEB_23, 0, 1, 1, 19, 1),
        (FEB_23, 12, 1, 1, 40, 1),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB)
def test_report_matches_hand_calculated_results(spark, small_warehouse, job):
    assert collect_sorted_rows(job(spark, small_warehouse)) == EXPECTED_ROWS_BY_JOB[job]
