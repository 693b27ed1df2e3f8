"""Data profiling: column definitions, null counts, string lengths, sample rows and late-arriving data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import month_start, parse_date
from tillhouse.layers import open_layers
from tillhouse.model import BRONZE, GOLD, GOLD_TABLES, SILVER
from tillhouse.operators.stacking import count_rows, create_literal_df, union_by_name
from tillhouse.quality.declarations import declared_length, is_nullable, is_primary_key
from tillhouse.sources.layouts import SOURCES, TABLE_SOURCES, TEXT
from tillhouse.transforms.silver import SILVER_TABLES

# DataFrames keyed by (layer, table name).
Tables = Mapping[tuple[str, str], DataFrame]

SAMPLE_ROWS = 10

MAIN_SILVER_TABLES = (
    "customers",
    "products",
    "promotions",
    "product_suppliers",
    "pos_transactions",
    "transaction_items",
    "online_orders",
    "online_order_items",
    "inventory",
    "deliveries",
    "payments",
)

# The event time column of each event source.
EVENT_TIMES = {
    "pos_transactions": "transaction_time",
    "online_orders": "order_time",
    "payments": "payment_time",
    "inventory": "last_updated",
}

# The maximum lag in days for each class; larger lags are classified as 'older'.
LAG_CLASSES = {"future": -1, "on_time": 1, "week": 7, "month": 30}


def get_column_definitions(tables: Tables) -> DataFrame:
    """Return each column's position, name, type, declared length, nullability and primary key flag.

    ``table_no`` is the index of the column's table in ``tables``.
    """
    definitions = [
        (
            *(table_no, layer, table, column_no, column, data_type),
            declared_length(layer, column) if data_type == TEXT else None,
            is_nullable(layer, table, column),
            is_primary_key(layer, table, column),
        )
        for table_no, ((layer, table), df) in enumerate(tables.items())
        for column_no, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    schema = (
        "table_no int, layer string, table_name string, column_no int, column_name string, data_type string,"
        " declared_length int, is_nullable boolean, is_primary_key boolean"
    )
    return create_literal_df(
        next(iter(tables.values())).sparkSession, schema, definitions
    )


def check_column_constraints(tables: Tables) -> DataFrame:
    """Return column definitions with ``longest`` (maximum length), ``null_violations`` and ``length_violations``.

    Each value is encoded as its length, or -1 if null, so one small aggregation covers all tables.
    """

    def unpivot_lengths(table_no: int, df: DataFrame) -> DataFrame:
        lengths_sql = ", ".join(
            f"if({column} IS NULL, -1, {f'length({column})' if data_type == TEXT else 'NULL'})"
            for column, data_type in df.dtypes
        )
        return df.selectExpr(
            f"{table_no} AS table_no",
            f"posexplode(array({lengths_sql})) AS (place, length)",
        ).dropna()

    lengths_df = union_by_name(
        unpivot_lengths(table_no, df) for table_no, df in enumerate(tables.values())
    )
    counts_df = lengths_df.groupBy(
        "table_no", F.expr("place + 1 AS column_no"), "length"
    ).count()
    definitions_df = get_column_definitions(tables)
    return (
        definitions_df.join(counts_df, ["table_no", "column_no"], "left")
        .groupBy(*definitions_df.drop("table_no", "column_no").columns)
        .agg(
            F.expr("max(nullif(length, -1)) AS longest"),
            F.expr(
                "sum(if(length = -1 AND NOT is_nullable, count, 0)) AS null_violations"
            ),
            F.expr("sum(if(length > declared_length, count, 0)) AS length_violations"),
        )
    )


def count_nulls(tables: Tables) -> DataFrame:
    """Count the rows and nulls in each column.

    Each row is encoded as a null bitmask with one bit per column, so one small aggregation covers all tables.
    """

    def build_null_mask_sql(df: DataFrame) -> str:
        return " | ".join(
            f"if({column} IS NULL, {1 << index}L, 0L)"
            for index, column in enumerate(df.columns)
        )

    null_masks_df = union_by_name(
        df.selectExpr(f"{table_no} AS table_no", f"{build_null_mask_sql(df)} AS nulls")
        for table_no, df in enumerate(tables.values())
    )
    return (
        get_column_definitions(tables)
        .join(null_masks_df.groupBy("table_no", "nulls").count(), "table_no", "left")
        .groupBy("layer", "table_name", "column_name")
        .agg(
            F.expr("coalesce(sum(count), 0) AS row_count"),
            F.expr(
                "coalesce(sum(count * getbit(nulls, column_no - 1)), 0) AS null_count"
            ),
        )
    )


def compute_column_statistics(tables: Tables) -> DataFrame:
    """Compute non-null counts, exact distinct counts, lengths and padding per bronze column, in one scan per table."""

    def unpivot_values(table_no: int, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"{index}, {_encode_cell_sql(*field)}"
            for index, field in enumerate(df.dtypes, start=1)
        )
        stack_sql = (
            f"stack({len(df.columns)}, {stack_args}) AS (column_no, number, text)"
        )
        return df.selectExpr(f"{table_no} AS table_no", stack_sql).filter(
            "number IS NOT NULL OR text IS NOT NULL"
        )

    unpivoted_df = union_by_name(
        unpivot_values(table_no, df) for table_no, df in enumerate(tables.values())
    )
    value_counts_df = unpivoted_df.groupBy(
        "table_no", "column_no", "number", "text"
    ).count()
    stats_df = value_counts_df.groupBy("table_no", "column_no").agg(
        F.expr("sum(count) AS filled_rows"),
        F.expr("count(*) AS distinct_values"),
        F.expr("min(length(text)) AS min_length"),
        F.expr("max(length(text)) AS max_length"),
        F.expr("sum(if(text <> trim(text), count, 0)) AS padded_rows"),
    )
    profile_df = get_column_definitions(tables).join(
        stats_df, ["table_no", "column_no"], "left"
    )
    return profile_df.selectExpr(
        "layer",
        "table_name",
        "column_name",
        "column_no",
        "data_type",
        "coalesce(filled_rows, 0) AS filled_rows",
        "coalesce(distinct_values, 0) AS distinct_values",
        "min_length",
        "max_length",
        "if(data_type = 'string', coalesce(padded_rows, 0), NULL) AS padded_rows",
    )


def sample_rows(tables: Tables, count: int = SAMPLE_ROWS) -> DataFrame:
    """Return up to ``count`` arbitrary rows from each table, serialized as JSON."""
    samples_df = union_by_name(
        df.limit(count).selectExpr(
            f"'{layer}' AS layer",
            f"'{table}' AS table_name",
            "to_json(struct(*)) AS row_json",
        )
        for (layer, table), df in tables.items()
    )
    sample_no_sql = "row_number() OVER (PARTITION BY layer, table_name ORDER BY row_json) AS sample_no"
    return samples_df.selectExpr("layer", "table_name", sample_no_sql, "row_json")


def audit_layer_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count the tables, empty tables and rows in each layer."""
    layers = open_layers(spark, source, all_sources=True)
    tables = {f"{BRONZE}.{table}": layers.bronze(table) for table in SOURCES}
    tables |= {f"{SILVER}.{table}": layers.silver(table) for table in SILVER_TABLES}
    tables |= {f"{GOLD}.{table}": layers.gold(table) for table in GOLD_TABLES}
    by_layer = count_rows(tables).groupBy(
        F.expr("split_part(table_name, '.', 1) AS layer")
    )
    return by_layer.agg(
        F.expr("count(*) AS tables"),
        F.expr("count_if(row_count = 0) AS empty_tables"),
        F.expr("sum(row_count) AS total_rows"),
    )


def audit_null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count the nulls in every column of the bronze tables and the main silver tables."""
    layers = open_layers(spark, source, all_sources=True)
    tables = {(BRONZE, table): layers.bronze(table) for table in SOURCES}
    tables |= {(SILVER, table): layers.silver(table) for table in MAIN_SILVER_TABLES}
    return count_nulls(tables).filter("column_name <> 'extract_date'")


def audit_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each column of the typed sources: declared type, distinct count, lengths and padding."""
    layers = open_layers(spark, source)
    return compute_column_statistics(
        {(BRONZE, table): layers.bronze(table) for table in TABLE_SOURCES}
    ).drop("layer")


def audit_sample_rows(
    spark: SparkSession, source: str, count: int = SAMPLE_ROWS
) -> DataFrame:
    """Return sample rows from every bronze table for spot checks."""
    layers = open_layers(spark, source)
    return sample_rows(
        {(BRONZE, table): layers.bronze(table) for table in SOURCES}, count
    ).drop("layer")


def audit_late_arrivals(spark: SparkSession, source: str) -> DataFrame:
    """Measure arrival lag and count unparseable event times, to help size incremental loads."""
    layers = open_layers(spark, source)
    arrivals_df = union_by_name(
        layers.bronze(table).selectExpr(
            f"'{table}' AS source_name",
            f"{month_start('extract_date')} AS extract_month",
            f"{event_time_col} IS NULL AS no_time",
            f"datediff(extract_date, {parse_date(event_time_col)}) AS lag_days",
        )
        for table, event_time_col in EVENT_TIMES.items()
    )
    lag_counts_df = arrivals_df.groupBy(*arrivals_df.columns).count()
    when_sql = " ".join(
        f"WHEN lag_days <= {max_days} THEN '{name}'"
        for name, max_days in LAG_CLASSES.items()
    )
    lag_class_sql = f"CASE WHEN no_time THEN 'missing' WHEN lag_days IS NULL THEN 'unreadable' {when_sql} ELSE 'older' END"
    return lag_counts_df.groupBy(
        "source_name", "extract_month", F.expr(f"{lag_class_sql} AS lag_class")
    ).agg(F.sum("count").alias("row_count"), F.max("lag_days").alias("max_lag_days"))


def _encode_cell_sql(column: str, data_type: str) -> str:
    """Return SQL that encodes a value as a (bigint, string) pair, with the unused element set to null.

    Grouping by integers is much faster than grouping by their string representations.
    """
    if data_type == "string":
        return f"bigint(NULL), {column}"
    conversions = {"date": f"unix_date({column})", "decimal": f"{column} * 100"}
    return (
        f"bigint({conversions.get(data_type.partition('(')[0], column)}), string(NULL)"
    )
