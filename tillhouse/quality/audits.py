"""Post-load audits of a persisted warehouse.

Each job returns its main results and writes its reports under ``<target>/audit``. If the source contains raw
extracts instead of a warehouse, the job first runs a trial load of the layers it audits.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns
from tillhouse.layers import Extracts, Layers, Warehouse, open_layers
from tillhouse.model import (
    BRONZE,
    CHANNELS,
    DATE,
    DIMENSIONS,
    GOLD,
    GOLD_TABLES,
    KEY_COLUMNS,
    SILVER,
    SILVER_SOURCE_TABLES,
    SalesChannel,
)
from tillhouse.operators.stacking import count_rows, create_literal_df, union_by_name
from tillhouse.plans.gold import build_gold
from tillhouse.plans.refresh import refresh
from tillhouse.plans.runner import JobThreads
from tillhouse.plans.silver import load_silver, ensure_bronze
from tillhouse.quality.integrity import (
    compute_key_statistics,
    orphans,
    count_grain_duplicates,
)
from tillhouse.quality.profiles import (
    MAIN_SILVER_TABLES,
    get_column_definitions,
    check_column_constraints,
    count_nulls,
    sample_rows,
)
from tillhouse.sources.layouts import SOURCES
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import resolve_target
from tillhouse.storage.tables import replace_table
from tillhouse.transforms.silver import SILVER_TABLES

AUDIT = "audit"

_logger = logging.getLogger(__name__)


def staging_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compare bronze and silver row counts, and write reports of column definitions, null counts and sample rows."""
    layers = open_layers(spark, source)
    if isinstance(layers, Extracts):
        warehouse = Warehouse.at(spark, None)
        load_silver(ensure_bronze(layers, warehouse), warehouse)
        layers = warehouse
    tables = {(BRONZE, table): layers.bronze(table) for table in SOURCES}
    tables |= {(SILVER, table): layers.silver(table) for table in SILVER_TABLES}
    reports = {
        "staging_nulls": count_nulls(tables),
        "staging_samples": sample_rows(tables),
        "staging_columns": get_column_definitions(tables).drop("table_no"),
    }
    nulls_df = _write_reports(resolve_target(spark, target), reports)["staging_nulls"]
    counts_df = nulls_df.filter(F.col("table_name").isin(*SILVER_TABLES)).select(
        "layer", "table_name", "row_count"
    )
    count_exprs = (
        F.expr(f"sum(if(layer = '{layer}', row_count, 0)) AS {layer}_rows")
        for layer in (BRONZE, SILVER)
    )
    comparison_df = counts_df.distinct().rollup("table_name").agg(*count_exprs)
    return comparison_df.selectExpr(
        "coalesce(table_name, 'TOTAL') AS table_name",
        "bronze_rows",
        "silver_rows",
        "silver_rows - bronze_rows AS difference",
        _assess_row_count_change("bronze_rows", "silver_rows"),
        "silver_rows = 0 AS silver_empty",
    )


def gold_validation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate the gold layer: row counts, silver source counts per fact table, grain uniqueness and foreign keys.

    Each failed check is also logged as an error.
    """
    output_dir = resolve_target(spark, target) / AUDIT / "gold_validation"
    checks_df = replace_table(validate_gold(_ensure_gold(spark, source)), output_dir)
    for failure in checks_df.filter("NOT passed").collect():
        _logger.error(
            "Gold validation failed: %d %s in %s",
            failure.observed,
            failure.check_name,
            failure.subject,
        )
    return checks_df


def validate_gold(layers: Layers) -> DataFrame:
    """Return one row per check and subject. Row counts are informational; duplicate and orphan counts must be 0."""
    row_counts_df = count_rows(
        {table: layers.gold(table) for table in GOLD_TABLES},
        "observed",
        label="subject",
    )
    count_dfs = [row_counts_df.selectExpr("'row_count' AS check_name", "*")]
    count_dfs += [_count_lines_with_header(layers, channel) for channel in CHANNELS]
    default_rows = [
        ("orphans", f"{channel.fact} -> {dim.table}", 0)
        for channel in CHANNELS
        for dim in channel.dimensions
    ]
    defaults_df = create_literal_df(
        layers.spark, "check_name string, subject string, observed bigint", default_rows
    )
    key_stats = compute_key_statistics(
        layers, [(table, dimension.key) for table, dimension in DIMENSIONS.items()]
    )
    violation_dfs = [
        df
        for channel in CHANNELS
        for df in (
            orphans(layers, channel, key_stats),
            count_grain_duplicates(layers, channel),
        )
    ]
    checks_df = (
        union_by_name([defaults_df, *violation_dfs])
        .groupBy("check_name", "subject")
        .agg(*sum_columns("observed"))
    )
    return union_by_name(
        [*count_dfs, checks_df.selectExpr("*", "observed = 0 AS passed")]
    )


def gold_audit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Check each gold table's keys and compare its row count with its silver source.

    Also writes reports of column definitions, sample rows and layer totals.
    """
    warehouse = _ensure_gold(spark, source)
    root = resolve_target(spark, target)
    tables = {(GOLD, table): warehouse.table(GOLD, table) for table in GOLD_TABLES}
    reports = {
        "gold_tables": describe_gold(warehouse),
        "gold_samples": sample_rows(tables),
        "gold_columns": get_column_definitions(tables)
        .drop("table_no")
        .withColumnRenamed("is_primary_key", "is_key"),
    }
    summary_df = _write_reports(root, reports)["gold_tables"]
    totals_df = summary_df.selectExpr(
        "count_if(table_type = 'Dimension') AS dimensions",
        "count_if(table_type = 'Fact') AS facts",
        "sum(gold_rows) AS total_rows",
    )
    _write_reports(root, {"gold_totals": totals_df})
    return summary_df


def audit_data_dictionary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish each column's declared type, length, nullability and primary key flag, with its violation counts.

    The persisted dictionary covers all 49 tables. The returned DataFrame limits silver to ``MAIN_SILVER_TABLES``.
    """
    warehouse = open_layers(spark, source)
    if not isinstance(warehouse, Warehouse):
        warehouse = refresh(spark, source, None)
    tables_by_layer = {BRONZE: SOURCES, SILVER: SILVER_TABLES, GOLD: GOLD_TABLES}
    tables = {
        (layer, table): warehouse.table(layer, table).drop("extract_date", "month")
        for layer, layer_tables in tables_by_layer.items()
        for table in layer_tables
    }
    output_dir = resolve_target(spark, target) / AUDIT / "data_dictionary"
    dictionary_df = replace_table(
        check_column_constraints(tables).drop("longest"), output_dir
    )
    return dictionary_df.filter(
        (F.col("layer") != SILVER) | F.col("table_name").isin(*MAIN_SILVER_TABLES)
    )


def describe_gold(warehouse: Warehouse) -> DataFrame:
    """Return row counts and key statistics for each gold table.

    A key is dense if its values run from 1 to the row count. Date keys are not expected to be dense.
    """
    summary_rows = []
    for (table, key), stats in compute_key_statistics(
        warehouse, list(KEY_COLUMNS.items())
    ).items():
        is_dense = None if table == DATE.table else stats.is_dense
        summary_rows.append(
            (
                table,
                stats.rows,
                SILVER_SOURCE_TABLES[table],
                key,
                stats.distinct_keys,
                is_dense,
            )
        )
    summary_df = create_literal_df(
        warehouse.spark,
        "table_name string, gold_rows bigint, silver_table string, key_column string, distinct_keys bigint,"
        " key_is_dense boolean",
        summary_rows,
    )
    silver_dfs = {
        table: warehouse.silver(table)
        for table in SILVER_SOURCE_TABLES.values()
        if table
    }
    return summary_df.join(
        count_rows(silver_dfs, "silver_rows", label="silver_table"),
        "silver_table",
        "left",
    ).selectExpr(
        "table_name",
        "if(startswith(table_name, 'dim_'), 'Dimension', 'Fact') AS table_type",
        "gold_rows",
        "gold_rows = 0 AS is_empty",
        "silver_table",
        "silver_rows",
        _assess_row_count_change("silver_rows", "gold_rows"),
        "key_column",
        "distinct_keys",
        "key_is_dense",
    )


def _count_lines_with_header(layers: Layers, channel: SalesChannel) -> DataFrame:
    line_counts_df = layers.silver(channel.lines).groupBy(channel.receipt_id).count()
    return line_counts_df.join(
        layers.silver(channel.headers), channel.receipt_id, "left_semi"
    ).selectExpr(
        "'silver_source_rows' AS check_name",
        f"'{channel.fact}' AS subject",
        "coalesce(sum(count), 0) AS observed",
    )


def _assess_row_count_change(source_col: str, target_col: str) -> str:
    """Return SQL that classifies a row count change between layers: OK if equal, NOTE if lower, CHECK if higher."""
    return (
        f"CASE WHEN {target_col} = {source_col} THEN 'OK' WHEN {target_col} < {source_col} THEN 'NOTE'"
        f" WHEN {target_col} > {source_col} THEN 'CHECK' ELSE 'N/A' END AS assessment"
    )


def _ensure_gold(spark: SparkSession, source: str) -> Warehouse:
    layers = open_layers(spark, source)
    return (
        layers
        if isinstance(layers, Warehouse)
        else build_gold(layers, Warehouse.at(spark, None))
    )


def _write_reports(
    root: Location, reports: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    with JobThreads(root.spark) as pool:
        futures = {
            name: pool.submit(replace_table, df, root / AUDIT / name)
            for name, df in reports.items()
        }
    return {name: future.result() for name, future in futures.items()}
