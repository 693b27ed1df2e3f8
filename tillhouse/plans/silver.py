"""Silver load: clean, deduplicate and enrich bronze tables, either all at once or individually."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers import Extracts, Layers, Warehouse, open_layers
from tillhouse.model import SILVER
from tillhouse.operators.stacking import count_rows, union_by_name
from tillhouse.plans.bronze import load_bronze
from tillhouse.plans.runner import load_tables
from tillhouse.storage.load_log import SUCCESS
from tillhouse.transforms.silver import SILVER_TABLES, clean_table

LOOKUP_TABLES = ("suppliers", "delivery_providers", "brands", "departments")


def load_silver(
    source: Layers,
    target: Warehouse,
    as_of: date | None = None,
    tables: Collection[str] = SILVER_TABLES,
    resume: bool = False,
) -> None:
    """Rebuild the given silver tables in ``target`` from the bronze tables of ``source``.

    Dependencies not listed in ``tables`` are read from ``source``. ``as_of`` defaults to the target's own value.
    With ``resume``, tables logged as finished in the most recent load are skipped.
    """
    unknown = set(tables) - set(SILVER_TABLES)
    if unknown:
        raise ValueError(f"No such silver tables: {', '.join(sorted(unknown))}")

    def read_silver(table: str) -> DataFrame:
        return (target if table in tables else source).silver(table)

    def load_table(table: str) -> dict[str, int]:
        return target.write(
            SILVER, table, clean_table(table, source.bronze(table), read_silver, as_of)
        )

    target.create()
    as_of = as_of or target.as_of
    if any(SILVER_TABLES[table].takes_as_of for table in tables):
        target.keep_as_of(as_of)
    log = target.log(SILVER)
    attempt = (
        log.resume_load("load_silver") if resume else log.start_load("load_silver")
    )
    dependencies = {
        table: spec.needs for table, spec in SILVER_TABLES.items() if table in tables
    }
    load_tables(target.spark, attempt, dependencies, load_table)


def ensure_bronze(source: Layers, warehouse: Warehouse) -> Layers:
    """Return ``source`` if it is already staged. Otherwise, load its raw extracts into ``warehouse`` and return that."""
    if not isinstance(source, Extracts):
        return source
    load_bronze(source.folder, warehouse)
    return warehouse


def silver_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild all nineteen silver tables, and reconcile bronze row counts with rows inserted, quarantined and dropped.

    Raw extracts are staged as bronze tables first.
    """
    warehouse = Warehouse.at(spark, target)
    staged = ensure_bronze(open_layers(spark, source), warehouse)
    load_silver(staged, warehouse, as_of)
    return _reconcile_row_counts(staged, warehouse)


def silver_resume(
    spark: SparkSession, source: str, target: str, as_of: date | None = None
) -> DataFrame:
    """Resume a failed silver load, skipping tables already logged as finished."""
    staged = open_layers(spark, source)
    warehouse = Warehouse.at(spark, target)
    load_silver(staged, warehouse, as_of, resume=True)
    return _reconcile_row_counts(staged, warehouse)


def silver_lookups(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild brands, departments, suppliers and delivery providers, and return the union of their rows."""
    warehouse = _rebuild(spark, source, target, *LOOKUP_TABLES)

    def read_lookup(table: str) -> DataFrame:
        df = warehouse.silver(table)
        id_col, name_col, *other_cols = df.columns
        return df.selectExpr(
            f"'{table}' AS table_name",
            f"{id_col} AS lookup_id",
            f"{name_col} AS name",
            *other_cols,
        )

    return union_by_name(map(read_lookup, LOOKUP_TABLES))


def silver_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild customers: keep the latest record per id, trim strings and standardise gender and loyalty tier."""
    return _rebuild_table(spark, source, target, "customers")


def silver_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild products: keep the latest record per id and add brand and department names."""
    return _rebuild_table(spark, source, target, "products")


def silver_promotions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild promotions: keep the latest record per id, parse dates and derive the duration."""
    return _rebuild_table(spark, source, target, "promotions")


def silver_stores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild stores: keep the latest record per id, trim strings and parse the opening date."""
    return _rebuild_table(spark, source, target, "stores")


def silver_registers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild registers: keep the latest record per id if it has a store id."""
    return _rebuild_table(spark, source, target, "registers")


def silver_employees(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild employees: keep the latest record per id, standardise gender and derive tenure at ``as_of``."""
    return _rebuild(spark, source, target, "employees", as_of=as_of).silver("employees")


def silver_warehouses(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the warehouses that online orders ship from: keep the latest record per id and trim strings."""
    return _rebuild_table(spark, source, target, "warehouses")


def silver_product_suppliers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild supplier offers: keep rows with a product id, a supplier id and a positive price."""
    return _rebuild_table(spark, source, target, "product_suppliers")


def silver_pos_transactions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild POS receipt headers: keep the latest record per canonical id if its timestamp can be parsed."""
    return _rebuild_table(spark, source, target, "pos_transactions")


def silver_transaction_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild POS receipt lines: keep valid sales, apply promotions and round amounts to the cent."""
    return _rebuild_table(spark, source, target, "transaction_items")


def silver_online_orders(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild online orders: keep the latest record per id, parse the timestamp and standardise the status."""
    return _rebuild_table(spark, source, target, "online_orders")


def silver_online_order_items(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild online order lines: keep valid sales, apply promotions and round amounts to the cent."""
    return _rebuild_table(spark, source, target, "online_order_items")


def silver_inventory(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild stock counts, flagging those below the reorder level."""
    return _rebuild_table(spark, source, target, "inventory")


def silver_deliveries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild deliveries: derive the days from order to shipment and to delivery, and the SLA flag."""
    return _rebuild_table(spark, source, target, "deliveries")


def silver_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild payments: keep rows with a positive amount, trim the payment method and parse the timestamp."""
    return _rebuild_table(spark, source, target, "payments")


def _reconcile_row_counts(staged: Layers, warehouse: Warehouse) -> DataFrame:
    bronze_counts = count_rows(
        {table: staged.bronze(table) for table in SILVER_TABLES}, "bronze_rows"
    )
    successful_loads = warehouse.log(SILVER).last_load().filter(f"status = '{SUCCESS}'")
    return bronze_counts.join(successful_loads, "table_name").selectExpr(
        "table_name",
        "bronze_rows",
        "rows_inserted",
        "counts['rows_quarantined'] AS rows_quarantined",
        "bronze_rows - rows_inserted - counts['rows_quarantined'] AS rows_dropped",
    )


def _rebuild(
    spark: SparkSession,
    source: str,
    target: str | None,
    *tables: str,
    as_of: date | None = None,
) -> Warehouse:
    warehouse = Warehouse.at(spark, target)
    load_silver(open_layers(spark, source), warehouse, as_of, tables)
    return warehouse


def _rebuild_table(
    spark: SparkSession, source: str, target: str | None, table: str
) -> DataFrame:
    return _rebuild(spark, source, target, table).silver(table)
