"""Properties of the physical plans that the jobs depend on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tillhouse.layers import Extracts
from tillhouse.model import IN_STORE
from tillhouse.operators.dedup import flag_first_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.quality.profiles import audit_null_profile
from tillhouse.reports.estimates import approx_best_sellers
from tillhouse.reports.operations import inventory_reorder_list, sales_at_low_stock
from tillhouse.reports.products import promotion_uplift, top_products_by_department
from tillhouse.reports.sales import store_monthly_growth
from tillhouse.transforms.gold import fact_rows, validate_sales


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        promotion_uplift,
        top_products_by_department,
        inventory_reorder_list,
        sales_at_low_stock,
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_single_partition_or_python_udf(
    spark, extracts, many_partitions, plan_of, job
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|EvalPython", plan_of(job(spark, extracts))
    )


def test_window_group_limits_are_also_applied_before_shuffle(spark, extracts, plan_of):
    plan = plan_of(top_products_by_department(spark, extracts))
    limits = re.findall(r"WindowGroupLimit .*, (Partial|Final)", plan)
    assert (
        limits.count("Partial")
        == limits.count("Final")
        == plan.count("Window [row_number()")
        > 0
    )


def test_filters_are_pushed_down_and_unused_sources_are_not_scanned(
    spark, extracts, plan_of
):
    plan = plan_of(Extracts.at(spark, extracts).fact(IN_STORE))
    assert re.search(r"PushedFilters: .*GreaterThan\(quantity,0\)", plan)
    assert "csv_lines" not in plan


def test_report_prunes_unused_fact_columns(spark, warehouse, plan_of):
    plan = plan_of(store_monthly_growth(spark, warehouse.root.uri))
    assert "ReadSchema: struct<store_key:bigint,net_sales_amount:decimal(12,2)>" in plan


def test_month_filter_prunes_fact_partitions(warehouse, plan_of):
    plan = plan_of(warehouse.fact(IN_STORE).filter("month = DATE '2024-03-01'"))
    assert re.search(r"PartitionFilters: \[[^]]*2024-03-01", plan)


def test_lookup_join_on_aggregated_table_uses_aqe_skew_join(
    spark, many_partitions, configure, plan_of
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(5000).selectExpr("id % 1000 AS key").groupBy("key").count()
    joined_df = lookup_join(skewed_df, lookup_df, "key").selectExpr(
        "sum(count)", "max(payload)"
    )
    assert joined_df.collect()[0][0] == 5 * 90_000
    assert "skew=true" in plan_of(joined_df)


def test_header_join_and_deduplication_share_one_shuffle(warehouse, plan_of):
    sales_df = validate_sales(
        IN_STORE, warehouse.silver, warehouse.resolve, spread=False
    )
    assert "hashpartitioning(transaction_line_no" not in plan_of(sales_df)


def test_hot_key_is_redistributed_when_input_is_partitioned_by_key(
    spark, many_partitions
):
    skewed_df = (
        spark.range(9000)
        .selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS rank")
        .repartition("key")
    )
    flagged_df = flag_first_per_key(
        skewed_df, ["key"], ["rank"], "is_first", spread=True
    )
    partition_counts_df = flagged_df.groupBy(F.spark_partition_id()).agg(
        F.count("is_first").alias("rows")
    )
    assert max(partition.rows for partition in partition_counts_df.collect()) < 1500


def test_fact_counting_and_row_numbering_reuse_exchange(warehouse, plan_of):
    fact_df = fact_rows(
        IN_STORE, warehouse.silver, warehouse.resolve, spread=False, shards=1
    )
    fact_df.collect()
    assert re.search(r"ReusedExchange .*hashpartitioning\(_bucket", plan_of(fact_df))


def test_null_profile_reads_validated_lines_pruned_by_source(spark, extracts, plan_of):
    plan = plan_of(audit_null_profile(spark, extracts))
    assert "csv_lines.parquet" not in plan
    assert not re.search(r"RLIKE\(line_text", plan)
    assert (
        len(re.findall(r"PartitionFilters: \[[^]]*source_name", plan))
        == plan.count("line_text:string")
        > 0
    )


def test_best_seller_sketches_are_merged_in_two_levels(spark, extracts, plan_of):
    exchanges = re.findall(
        r"Exchange (\w+)", plan_of(approx_best_sellers(spark, extracts))
    )
    assert exchanges == ["SinglePartition", "hashpartitioning"]
