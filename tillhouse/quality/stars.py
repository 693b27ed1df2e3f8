"""Audits that compare the two star schema definitions with the keys their fact tables reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.layers import Layers, open_layers
from tillhouse.model import CHANNELS, DIMENSIONS, IN_STORE, ONLINE, SalesChannel
from tillhouse.operators.stacking import count_values, create_literal_df, union_by_name
from tillhouse.quality.integrity import get_dimension_keys


def audit_conformed_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Report which dimensions are conformed and how many of their members each fact table references."""
    layers = open_layers(spark, source)
    all_keys = union_by_name(
        [_count_key_references(layers), get_dimension_keys(layers, DIMENSIONS.values())]
    )
    key_usage = all_keys.groupBy("dimension_table", "key").agg(
        F.expr("count_if(fact_table IS NULL) AS copies"),
        F.expr(f"bool_or(fact_table <=> '{IN_STORE.fact}') AS in_store"),
        F.expr(f"bool_or(fact_table <=> '{ONLINE.fact}') AS online"),
    )
    members_by_dimension = key_usage.filter("copies > 0").groupBy("dimension_table")
    dimension_usage = members_by_dimension.agg(
        F.expr("sum(copies) AS members"),
        F.expr("count_if(in_store) AS used_in_store"),
        F.expr("count_if(online) AS used_online"),
        F.expr("count_if(in_store AND online) AS used_in_both"),
        F.expr("count_if(NOT (in_store OR online)) AS unused"),
    )
    metadata_rows = []
    for table, dimension in DIMENSIONS.items():
        fact_tables = sorted(
            channel.fact for channel in CHANNELS if dimension in channel.dimensions
        )
        metadata_rows.append(
            (table, len(fact_tables), ", ".join(fact_tables), len(fact_tables) > 1)
        )
    metadata = create_literal_df(
        spark,
        "dimension_table string, fact_count int, fact_tables string, is_conformed boolean",
        metadata_rows,
    )
    return metadata.join(dimension_usage, "dimension_table", "left").fillna(0)


def audit_star_schemas(spark: SparkSession, source: str) -> DataFrame:
    """Describe each star schema and profile its foreign keys: null, matched and most frequent key row counts."""
    layers = open_layers(spark, source)
    dimension_keys = (
        get_dimension_keys(layers, DIMENSIONS.values())
        .distinct()
        .selectExpr("*", "true AS is_member")
    )
    key_stats = (
        _count_key_references(layers)
        .join(dimension_keys, ["dimension_table", "key"], "left")
        .groupBy("fact_table", "dimension_table")
        .agg(
            F.expr("sum(if(key IS NULL, fact_rows, 0)) AS null_keys"),
            F.expr("sum(if(is_member, fact_rows, 0)) AS matched_rows"),
            F.expr("max(if(key IS NULL, 0, fact_rows)) AS busiest_key_rows"),
        )
    )
    metadata_rows = []
    for channel in CHANNELS:
        dimension_tables = sorted(dimension.table for dimension in channel.dimensions)
        summary = (
            len(dimension_tables),
            ", ".join(dimension_tables),
            len(dimension_tables) >= 2,
        )
        metadata_rows += [
            (channel.fact, dimension.key, dimension.table, *summary)
            for dimension in channel.dimensions
        ]
    metadata = create_literal_df(
        spark,
        "fact_table string, key_column string, dimension_table string, dimension_count int,"
        " dimensions_linked string, is_valid_star boolean",
        metadata_rows,
    )
    columns = (*metadata.columns, "null_keys", "matched_rows", "busiest_key_rows")
    return (
        metadata.join(key_stats, ["fact_table", "dimension_table"], "left")
        .fillna(0)
        .selectExpr(*columns)
    )


def _count_key_references(layers: Layers) -> DataFrame:
    """Count the rows in each fact table that reference each dimension key.

    Each fact table is scanned once for all its foreign keys. Aggregating before any join reduces hot keys to one row.
    """

    def count_channel_references(channel: SalesChannel) -> DataFrame:
        counts = count_values(
            layers.fact(channel),
            {dim.table: f"bigint({dim.key})" for dim in channel.dimensions},
        )
        return counts.selectExpr(
            f"'{channel.fact}' AS fact_table",
            "name AS dimension_table",
            "value AS key",
            "count AS fact_rows",
        )

    return union_by_name(map(count_channel_references, CHANNELS))
