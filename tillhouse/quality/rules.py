"""Data quality checks for not-null, length, uniqueness and foreign key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.layers import Layers, open_layers
from tillhouse.model import BRONZE, CHANNELS, NO_PROMOTION_ID, SILVER, SalesChannel
from tillhouse.operators.dedup import find_duplicates
from tillhouse.operators.screening import REJECT_REASON_COLUMN
from tillhouse.operators.stacking import count_values, create_literal_df, union_by_name
from tillhouse.quality.declarations import declared_length
from tillhouse.quality.profiles import check_column_constraints
from tillhouse.sources.layouts import SOURCES, TEXT
from tillhouse.transforms.silver import SILVER_TABLES, with_canonical_transaction_id

# Not-null columns and unique keys of the sales and master data tables.
REQUIRED_COLUMNS = {
    "customers": ("customer_id", "first_name", "last_name"),
    "products": ("product_id", "sku", "product_name"),
    "pos_transactions": ("transaction_id", "store_id", "transaction_time"),
    "online_orders": (
        "order_id",
        "customer_id",
        "warehouse_id",
        "order_time",
        "order_status",
    ),
    "transaction_items": ("line_id", "transaction_id", "product_id"),
    "online_order_items": ("order_item_id", "order_id", "product_id"),
}
UNIQUE_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "pos_transactions": "transaction_id",
    "online_orders": "order_id",
}

# String columns that pass through to silver unchanged, so their length is validated before loading.
LENGTH_LIMITED_COLUMNS = {
    "customers": ("first_name", "last_name", "city", "email"),
    "products": ("sku", "product_name", "package_size"),
    "pos_transactions": ("transaction_id",),
    "online_orders": ("order_status",),
}

# Foreign key columns of each silver table, and the parent table in which each column is unique.
FOREIGN_KEYS = {
    "transaction_items": ("transaction_id", "product_id", "promotion_id"),
    "pos_transactions": ("store_id", "register_id", "employee_id", "customer_id"),
    "online_order_items": ("order_id", "product_id", "promotion_id"),
    "online_orders": ("customer_id", "warehouse_id"),
    "payments": ("order_id",),
    "deliveries": ("order_id", "provider_id"),
    "inventory": ("store_id", "product_id"),
    "product_suppliers": ("product_id", "supplier_id"),
    "products": ("brand_id", "department_id"),
    "registers": ("store_id",),
    "employees": ("store_id",),
}
PARENT_TABLES = {
    "transaction_id": "pos_transactions",
    "order_id": "online_orders",
    "customer_id": "customers",
    "product_id": "products",
    "promotion_id": "promotions",
    "store_id": "stores",
    "register_id": "registers",
    "employee_id": "employees",
    "warehouse_id": "warehouses",
    "provider_id": "delivery_providers",
    "supplier_id": "suppliers",
    "brand_id": "brands",
    "department_id": "departments",
}


def audit_contract_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count not-null, length and uniqueness violations in bronze before a silver load."""
    layers = open_layers(spark, source)

    def count_violations(table: str) -> DataFrame:
        count_exprs = {
            (column, "not_null"): f"count_if({column} IS NULL)"
            for column in REQUIRED_COLUMNS[table]
        }
        for column in LENGTH_LIMITED_COLUMNS.get(table, ()):
            count_exprs[column, "max_length"] = (
                f"count_if(length(trim({column})) > {declared_length(SILVER, column)})"
            )
        if key := UNIQUE_KEYS.get(table):
            count_exprs[key, "unique"] = f"count({key}) - count(DISTINCT {key})"
        result_structs = ", ".join(
            f"struct('{column}' AS column_name, '{rule}' AS rule, {count_expr} AS violations)"
            for (column, rule), count_expr in count_exprs.items()
        )
        results = _read_bronze_with_canonical_key(layers, table).selectExpr(
            f"array({result_structs}) AS results"
        )
        return results.selectExpr(f"'{table}' AS table_name", "inline(results)")

    return union_by_name(map(count_violations, REQUIRED_COLUMNS)).selectExpr(
        "*", "violations = 0 AS passed"
    )


def audit_text_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Count silver values that exceed their declared column length and would not fit a downstream system."""
    layers = open_layers(spark, source, all_sources=True)
    text_tables = {}
    for table in SILVER_TABLES:
        if text_columns := [
            column
            for column, data_type in layers.silver(table).dtypes
            if data_type == TEXT
        ]:
            text_tables[SILVER, table] = layers.silver(table).select(*text_columns)
    return check_column_constraints(text_tables).selectExpr(
        "table_name",
        "column_name",
        "declared_length AS max_length",
        "longest",
        "length_violations AS violations",
        "length_violations = 0 AS passed",
    )


def audit_quarantined_rows(spark: SparkSession, source: str) -> DataFrame:
    """Count quarantined bronze and silver rows by table and reject reason, to show which sources need attention."""
    layers = open_layers(spark, source, all_sources=True)
    reasons = union_by_name(
        layers.quarantine(layer, table).selectExpr(
            f"'{layer}' AS layer", f"'{table}' AS table_name", REJECT_REASON_COLUMN
        )
        for layer, tables in ((BRONZE, SOURCES), (SILVER, SILVER_TABLES))
        for table in tables
    )
    return reasons.groupBy(*reasons.columns).agg(F.count("*").alias("row_count"))


def check_repeated_keys(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate keys in bronze and the columns in which their rows conflict before deduplication."""
    layers = open_layers(spark, source)

    def get_duplicate_rows(table: str) -> DataFrame:
        key, *value_columns = SOURCES[table]
        return find_duplicates(
            _read_bronze_with_canonical_key(layers, table), key
        ).selectExpr(
            f"'{table}' AS table_name",
            f"string({key}) AS key_value",
            f"'{','.join(value_columns)}' AS names",
            *(
                f"string({column}) AS value_{index}"
                for index, column in enumerate(value_columns, start=1)
            ),
        )

    def build_differing_column_expr(index: int) -> str:
        differs = f"min(value_{index}) <> max(value_{index}) OR count(value_{index}) NOT IN (0, count(*))"
        return f"if({differs}, split_part(names, ',', {index}), NULL)"

    duplicates = union_by_name(map(get_duplicate_rows, UNIQUE_KEYS))
    indices = range(1, max(len(SOURCES[table]) for table in UNIQUE_KEYS))
    variants_by_key = (
        duplicates.groupBy(*duplicates.columns)
        .count()
        .groupBy("table_name", "key_value", "names")
    )
    return variants_by_key.agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("variants"),
        F.expr(
            f"concat_ws(',', {', '.join(map(build_differing_column_expr, indices))}) AS differing_columns"
        ),
    ).drop("names")


def check_grain_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate receipt lines in silver; a single variant means the line was resent unchanged."""
    layers = open_layers(spark, source)
    grain = ("channel", "receipt_number", "line_number")
    value_columns = ("product_id", "promotion_id", "quantity", "unit_price")

    def read_channel_lines(channel: SalesChannel) -> DataFrame:
        return layers.silver(channel.lines).selectExpr(
            f"'{channel.name}' AS channel",
            f"string({channel.receipt_id}) AS receipt_number",
            f"{channel.line_id} AS line_number",
            *value_columns,
            "extract_date AS first_extract",
            "extract_date AS last_extract",
        )

    date_aggs = (
        F.min("first_extract").alias("first_extract"),
        F.max("last_extract").alias("last_extract"),
    )
    variants = (
        union_by_name(map(read_channel_lines, CHANNELS))
        .groupBy(*grain, *value_columns)
        .agg(F.count("*").alias("copies"), *date_aggs)
    )
    lines = variants.groupBy(*grain).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("variants"), *date_aggs
    )
    return lines.filter("copies > 1")


def check_silver_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Count null and orphaned values for every foreign key between silver tables."""
    layers = open_layers(spark, source, all_sources=True)
    foreign_keys = [
        (table, column) for table, columns in FOREIGN_KEYS.items() for column in columns
    ]
    text_keys = [
        (table, column)
        for table, column in foreign_keys
        if SOURCES[table][column] == TEXT
    ]
    numeric_keys = [
        foreign_key for foreign_key in foreign_keys if foreign_key not in text_keys
    ]
    zero_counts = create_literal_df(
        spark, "child_table string, column_name string", foreign_keys
    ).selectExpr("*", "0L AS count")
    return (
        union_by_name(
            [
                zero_counts,
                _check_foreign_keys(layers, text_keys),
                _check_foreign_keys(layers, numeric_keys),
            ]
        )
        .groupBy("child_table", "column_name")
        .agg(
            F.expr("sum(count) AS child_rows"),
            F.expr("sum(if(is_null, count, 0)) AS null_rows"),
            F.expr("sum(if(is_orphan, count, 0)) AS orphan_rows"),
            F.expr("count_if(is_orphan) AS orphan_keys"),
        )
    )


def _check_foreign_keys(
    layers: Layers, foreign_keys: list[tuple[str, str]]
) -> DataFrame:
    """Return one row per foreign key and value, aggregated before the parent join. Keys must share a data type."""

    def count_key_values(child_table: str) -> DataFrame:
        counts = count_values(
            layers.silver(child_table),
            {column: column for table, column in foreign_keys if table == child_table},
        )
        return counts.selectExpr(
            f"'{child_table}' AS child_table", "name AS column_name", "value", "count"
        )

    parent_keys = union_by_name(
        layers.silver(PARENT_TABLES[column]).selectExpr(
            f"'{column}' AS column_name", f"{column} AS value", "true AS found"
        )
        for column in dict.fromkeys(column for _, column in foreign_keys)
    )
    joined = union_by_name(map(count_key_values, dict(foreign_keys))).join(
        parent_keys, ["column_name", "value"], "left"
    )
    is_no_promotion = f"column_name = 'promotion_id' AND value = '{NO_PROMOTION_ID}'"
    return joined.selectExpr(
        "child_table",
        "column_name",
        "count",
        "value IS NULL AS is_null",
        f"value IS NOT NULL AND found IS NULL AND NOT ({is_no_promotion}) AS is_orphan",
    )


def _read_bronze_with_canonical_key(layers: Layers, table: str) -> DataFrame:
    """Read a bronze table, normalising ``transaction_id`` if it is the table's unique key."""
    df = layers.bronze(table)
    return (
        with_canonical_transaction_id(df)
        if UNIQUE_KEYS.get(table) == "transaction_id"
        else df
    )
