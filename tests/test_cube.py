"""Tests that the cube counts distinct customers without expanding customer-level rows."""

from tests.small_chain import make_small_tables
from tests.support import collect_sorted_rows, write_extracts
from tillhouse.reports.products import brand_loyalty_cube


def test_cube_does_not_expand_customer_level_rows(spark, tmp_path, capsys):
    cube_df = brand_loyalty_cube(spark, write_extracts(tmp_path, **make_small_tables()))
    cube_df.explain()
    (expand_node,) = (
        plan_line
        for plan_line in capsys.readouterr().out.splitlines()
        if "Expand" in plan_line
    )
    assert "customer_key" not in expand_node
    assert collect_sorted_rows(
        cube_df.filter("loyalty_level IS NULL"),
        "channel",
        "brand_name",
        "lines",
        "customers",
    ) == [
        (None, None, 6, 2),
        (None, "Oak", 6, 2),
        ("online", None, 1, 1),
        ("online", "Oak", 1, 1),
        ("store", None, 5, 2),
        ("store", "Oak", 5, 2),
    ]
