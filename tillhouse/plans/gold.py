"""Gold load: build dimensions and facts from silver, validate them and publish them atomically."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import TOTAL_AMOUNT_TYPE
from tillhouse.layers import Extracts, Layers, Warehouse, open_layers
from tillhouse.model import (
    DATE,
    DIMENSIONS,
    EMPLOYEE,
    FACTS,
    GOLD,
    GOLD_INPUTS,
    GOLD_TABLES,
    KEY_COLUMNS,
    SILVER,
    SILVER_INPUTS,
    SalesChannel,
    Dimension,
)
from tillhouse.operators.dedup import probe_keys
from tillhouse.operators.joins import choose_shard_count
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.operators.stacking import union_by_name
from tillhouse.plans.runner import JobThreads, load_tables, logging_failure
from tillhouse.plans.silver import load_silver
from tillhouse.quality.integrity import require_integrity
from tillhouse.transforms import gold
from tillhouse.transforms.silver import with_tenure

# Step name recorded in the load log when the pre-publish checks fail.
PUBLISH_STEP = "integrity_checks"

# Each month partition of a fact gets one extra file per this many total lines. A month with a third of the lines
# then has about 8M rows per file, and each of 24 equally sized months has about 1M rows per file.
LINES_PER_SHARD = 24_000_000

# Target lines per join task. Facts with more lines than this are written directly from the join tasks.
LINES_PER_TASK = 2_000_000


def load_gold(
    source: Layers,
    target: Warehouse,
    tables: Iterable[str] = GOLD_TABLES,
    as_of: date | None = None,
) -> None:
    """Publish a new gold release in ``target``, with ``tables`` built from the silver tables of ``source``.

    Other tables are carried over without copying, unless that would break referential integrity: a fact is rebuilt
    if the keys of one of its dimensions changed, and a dimension is built if a new fact needs it and it is missing
    or, for the date dimension, incomplete. Tenure is computed at ``as_of``, which defaults to the source's. If a table
    fails, or the release has duplicate keys, grain violations or orphan rows, the previous release stays published.
    """
    to_build = set(tables)
    if unknown := to_build - set(GOLD_TABLES):
        raise ValueError(f"No such gold tables: {', '.join(sorted(unknown))}")
    target.create()
    attempt = target.log(GOLD).start_load("load_gold")
    previous = Warehouse(target.root)
    retained = set(previous.table_names(GOLD)) - to_build
    # Date keys are computed rather than looked up, so building a fact does not require dim_date.
    to_build |= {
        dim.table
        for fact in to_build & set(FACTS)
        for dim in FACTS[fact].dimensions
        if dim != DATE
    } - retained
    as_of = (as_of or source.as_of) if EMPLOYEE.table in to_build else None

    with target.new_release(as_of) as draft, JobThreads(target.spark) as pool:
        builders = {
            fact: pool.submit(_choose_fact_builder, FACTS[fact], source)
            for fact in FACTS
            if fact in to_build
        }

        def load_table(table: str) -> dict[str, int]:
            if table in DIMENSIONS:
                return draft.write(
                    GOLD,
                    table,
                    _build_keyed_dimension(DIMENSIONS[table], source, as_of),
                )
            fact_df = builders[table].result()(
                FACTS[table], source.silver, draft.resolve
            )
            return draft.write(GOLD, table, fact_df, partition_by=["month"])

        def load_all(names: Iterable[str]) -> None:
            load_tables(
                target.spark,
                attempt,
                dict.fromkeys(names, ()),
                load_table,
                all_or_none=True,
            )

        load_all(table for table in DIMENSIONS if table in to_build)
        for fact in retained & set(FACTS):
            rebuilt_dims = (
                dim for dim in FACTS[fact].dimensions if dim.table in to_build
            )
            if not all(
                _is_fact_still_valid(FACTS[fact], dim, previous, draft)
                for dim in rebuilt_dims
            ):
                builders[fact] = pool.submit(_choose_fact_builder, FACTS[fact], source)
        if builders and DATE.table in retained and _has_missing_dates(previous, source):
            load_all([DATE.table])
        load_all(builders)
        with logging_failure(attempt, PUBLISH_STEP):
            require_integrity(
                draft,
                [
                    *(
                        table
                        for table in draft.table_names(GOLD)
                        if table in DIMENSIONS
                    ),
                    *builders,
                ],
            )


def _build_keyed_dimension(
    dimension: Dimension, source: Layers, as_of: date | None
) -> DataFrame:
    if dimension == DATE:
        return gold.build_date_dimension(source.silver)
    members = add_row_numbers(
        gold.get_dimension_members(dimension, source.silver),
        dimension.key,
        gold.get_member_sort_order(dimension),
    )
    return with_tenure(members, as_of) if dimension == EMPLOYEE else members


def _choose_fact_builder(
    channel: SalesChannel, source: Layers
) -> Callable[..., DataFrame]:
    """Choose the fact builder. Only small facts and those with a skewed receipt key are reshuffled by month."""
    key_stats = probe_keys(source.silver(channel.lines), [channel.receipt_id])
    if key_stats.has_hot_key or key_stats.rows <= LINES_PER_TASK:
        return partial(
            gold.fact_rows,
            spread=key_stats.has_hot_key,
            shards=key_stats.rows // LINES_PER_SHARD + 1,
        )
    headers = (
        source.bronze(channel.headers)
        if isinstance(source, Extracts)
        else source.silver(channel.headers)
    )
    row_count = max(key_stats.rows, headers.count())
    return partial(
        gold.sharded_fact_rows,
        shards=choose_shard_count(source.spark, row_count, LINES_PER_TASK),
    )


def _is_fact_still_valid(
    channel: SalesChannel, dimension: Dimension, previous: Warehouse, draft: Warehouse
) -> bool:
    """Return whether the published fact is consistent with a rebuilt dimension.

    Date keys are deterministic, so they only need to exist. Other dimensions must have identical key mappings,
    because adding or removing a member can change which sales the fact includes.
    """
    if dimension == DATE:
        date_keys = previous.fact(channel).select(DATE.key).distinct()
        return date_keys.join(draft.dimension(DATE), DATE.key, "left_anti").isEmpty()
    all_keys = union_by_name(
        [previous.member_keys(dimension), draft.member_keys(dimension)]
    )
    return all_keys.groupBy(*all_keys.columns).count().filter("count <> 2").isEmpty()


def _has_missing_dates(previous: Warehouse, source: Layers) -> bool:
    return (
        not gold.build_date_dimension(source.silver)
        .join(previous.dimension(DATE), DATE.key, "left_anti")
        .isEmpty()
    )


def summarise_gold(warehouse: Warehouse) -> DataFrame:
    """Return the row count and key range of each of the ten published tables, plus net sales for the facts."""
    return union_by_name(
        warehouse.gold(table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS rows_inserted",
            f"bigint(min({key})) AS min_key",
            f"bigint(max({key})) AS max_key",
            f"cast({'sum(net_sales_amount)' if table in FACTS else 'NULL'} AS {TOTAL_AMOUNT_TYPE}) AS net_amount",
        )
        for table, key in KEY_COLUMNS.items()
    )


def build_gold(
    source: Layers, warehouse: Warehouse, as_of: date | None = None
) -> Warehouse:
    """Publish all ten gold tables in ``warehouse``. Raw extracts are cleaned into silver tables first."""
    if isinstance(source, Extracts):
        load_silver(source, warehouse, as_of, GOLD_INPUTS)
        source = warehouse
    load_gold(source, warehouse, as_of=as_of)
    return warehouse


def gold_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild and publish all eight dimensions and both facts, and return a summary of the release."""
    return summarise_gold(
        build_gold(open_layers(spark, source), Warehouse.at(spark, target), as_of)
    )


def gold_dim_date(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the conformed date dimension from the receipt dates of both channels."""
    return _rebuild_table(spark, source, target, "dim_date")


def gold_dim_customer(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the conformed customer dimension, with surrogate keys assigned from 1 in customer id order."""
    return _rebuild_table(spark, source, target, "dim_customer")


def gold_dim_product(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the conformed product dimension, with surrogate keys assigned from 1 in product id order."""
    return _rebuild_table(spark, source, target, "dim_product")


def gold_dim_promotion(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the conformed promotion dimension, whose first member is the default for sales without a promotion."""
    return _rebuild_table(spark, source, target, "dim_promotion")


def gold_dim_store(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean the stores and publish them as a dimension."""
    return _rebuild_table(spark, source, target, "dim_store")


def gold_dim_register(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean the registers and publish them as a dimension."""
    return _rebuild_table(spark, source, target, "dim_register")


def gold_dim_employee(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Clean the employees, derive their tenure at ``as_of`` and publish them as a dimension."""
    return _rebuild_table(spark, source, target, "dim_employee", as_of)


def gold_dim_warehouse(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean the warehouses that online orders ship from and publish them as a dimension."""
    return _rebuild_table(spark, source, target, "dim_warehouse")


def gold_fact_store_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the store sales fact: one row per POS receipt line, with seven dimension keys and five measures."""
    return _rebuild_table(spark, source, target, "fact_store_sales")


def gold_fact_online_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build the online sales fact: one row per online order line, with five dimension keys and the order status."""
    return _rebuild_table(spark, source, target, "fact_online_sales")


def _rebuild_table(
    spark: SparkSession,
    source: str,
    target: str | None,
    table: str,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild and return one gold table. A fact is rebuilt together with its dimensions.

    Building a dimension from raw extracts also overwrites its silver table. If the target already has all silver
    inputs, the affected ones are overwritten first, so its silver layer remains the single source for gold.
    """
    layers = open_layers(spark, source)
    warehouse = Warehouse.at(spark, target)
    tables = (
        [table, *(dim.table for dim in FACTS[table].dimensions if dim != DATE)]
        if table in FACTS
        else [table]
    )
    if isinstance(layers, Extracts):
        as_of = as_of or warehouse.as_of
        has_all_inputs = set(GOLD_INPUTS) <= set(warehouse.table_names(SILVER))
        if has_all_inputs or len(SILVER_INPUTS[table]) == 1:
            load_silver(
                layers,
                warehouse,
                as_of,
                {name for gold_table in tables for name in SILVER_INPUTS[gold_table]},
            )
            if has_all_inputs or not set(FACTS) & set(warehouse.table_names(GOLD)):
                layers = warehouse
    load_gold(layers, warehouse, tables, as_of)
    return warehouse.table(GOLD, table).drop("month")
