"""Full refresh: load raw extracts through all layers and publish two star schemas."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_columns, total
from tillhouse.layers import Extracts, Layers, Warehouse, open_layers
from tillhouse.layers.warehouse import TableNotLoadedError
from tillhouse.model import DEFAULT_AS_OF, LAYERS, RECEIPT_AMOUNTS, SILVER_INPUTS
from tillhouse.operators.stacking import union_by_name
from tillhouse.plans.bronze import load_bronze
from tillhouse.plans.gold import summarise_gold, load_gold
from tillhouse.plans.silver import load_silver
from tillhouse.sources.folder import ExtractFolder
from tillhouse.sources.layouts import SOURCES
from tillhouse.transforms.silver import SILVER_TABLES


def refresh(
    spark: SparkSession, source: str, target: str | None, as_of: date | None = None
) -> Warehouse:
    """Run ``load_layers`` from the ``source`` path to the ``target`` path."""
    return load_layers(
        Extracts.at(spark, source).folder, Warehouse.at(spark, target), as_of
    )


def load_layers(
    extracts: ExtractFolder, warehouse: Warehouse, as_of: date | None = None
) -> Warehouse:
    """Load bronze, silver and gold in order, each from the previous step's output. Stop at the first failure."""
    load_bronze(extracts, warehouse)
    load_silver(warehouse, warehouse, as_of or date.today())
    load_gold(warehouse, warehouse)
    return warehouse


def reload_source(
    extracts: ExtractFolder, warehouse: Warehouse, name: str, as_of: date | None = None
) -> Warehouse:
    """Reload one source into bronze, and rebuild only the tables that depend on it or on a changed ``as_of``."""
    if name not in SOURCES:
        raise ValueError(f"No such source: {name}")
    if not warehouse.release():
        raise TableNotLoadedError(f"{warehouse.root.uri} needs a full refresh first")
    as_of_changed = as_of is not None and {
        warehouse.as_of,
        warehouse.release().as_of,
    } != {as_of}
    stale_tables: set[str] = set()
    for table, spec in SILVER_TABLES.items():
        if (
            table == name
            or stale_tables.intersection(spec.needs)
            or (spec.takes_as_of and as_of_changed)
        ):
            stale_tables.add(table)
    load_bronze(extracts, warehouse, [name])
    if stale_tables:
        load_silver(warehouse, warehouse, as_of, stale_tables)
    if gold_tables := [
        table
        for table, inputs in SILVER_INPUTS.items()
        if stale_tables.intersection(inputs)
    ]:
        load_gold(warehouse, warehouse, gold_tables)
    return warehouse


def warehouse_full_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Refresh the whole warehouse, and return the published sales totals by channel and month.

    Tenure is computed at ``as_of``, which defaults to the load date.
    """
    return compute_monthly_totals(refresh(spark, source, target, as_of))


def warehouse_source_reload(
    spark: SparkSession,
    source: str,
    target: str,
    source_name: str,
    as_of: date | None = None,
) -> DataFrame:
    """Reload one of the twenty sources into a refreshed warehouse, and summarise the gold tables.

    Tables that do not depend on the source are left unchanged. ``as_of`` defaults to the stored date.
    """
    extracts = Extracts.at(spark, source).folder
    warehouse = Warehouse.at(spark, target)
    return summarise_gold(reload_source(extracts, warehouse, source_name, as_of))


def compute_monthly_totals(layers: Layers) -> DataFrame:
    """Aggregate sales by channel and month.

    Each receipt has one customer, so a two-stage aggregation gives the distinct counts of both.
    """
    measures = [*sum_columns("lines", "quantity"), *map(total, RECEIPT_AMOUNTS)]
    receipts = layers.receipts()
    by_customer = receipts.groupBy("channel", "month", "customer_key").agg(
        F.count("*").alias("receipts"), *measures
    )
    by_month = by_customer.groupBy("channel", "month").agg(
        F.count("*").alias("customers"), *sum_columns("receipts"), *measures
    )
    return by_month.select(
        "channel",
        "month",
        "lines",
        "receipts",
        "customers",
        "quantity",
        *RECEIPT_AMOUNTS,
    )


def load_log_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the load logs of all three layers in order. Raw extracts are first loaded into a scratch warehouse."""
    warehouse = open_layers(spark, source)
    if not isinstance(warehouse, Warehouse):
        warehouse = refresh(spark, source, None, DEFAULT_AS_OF)
    entries = union_by_name(
        warehouse.log(layer)
        .entries()
        .selectExpr(f"{layer_index} AS place", f"'{layer}' AS layer", "*")
        for layer_index, layer in enumerate(LAYERS)
    )
    columns = (
        "layer",
        "table_name",
        "log_id",
        "rows_inserted",
        "status",
        "error_message",
    )
    return entries.orderBy("place", "log_id").select(*columns)
