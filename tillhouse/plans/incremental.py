"""Incremental loads, and dimension history that a full refresh would overwrite."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.layers import Extracts, Layers, open_layers
from tillhouse.model import CUSTOMER, DATE, IN_STORE, PROMOTION, Dimension
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.operators.screening import accepted
from tillhouse.operators.stacking import union_by_name
from tillhouse.plans.runner import JobThreads
from tillhouse.sources.layouts import get_extract_columns
from tillhouse.storage.batches import DELETED_COLUMN, DerivedTable, MergedTable
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import resolve_target
from tillhouse.storage.tables import replace_table
from tillhouse.storage.versions import read_metadata, write_metadata
from tillhouse.transforms import gold
from tillhouse.transforms.history import build_customer_versions
from tillhouse.transforms.silver import (
    clean_pos_transactions,
    clean_transaction_items,
    with_canonical_transaction_id,
)

INCREMENTAL = "incremental"

# Default batch boundaries: the extract dates on which a new batch starts.
CUSTOMER_BATCH_STARTS = (date(2023, 7, 1), date(2024, 7, 1))
SALES_BATCH_STARTS = (date(2024, 7, 1), date(2024, 12, 1))

_CUSTOMER_SCHEMA = (
    "customer_key bigint, customer_id bigint, first_name string, last_name string, full_name string, gender string,"
    " city string, loyalty_level string, email string, first_batch int, last_batch int"
)
_STORE_SALES_SCHEMA = (
    "date_key int, customer_key bigint, product_key bigint, store_key bigint, register_key bigint,"
    " employee_key bigint, promotion_key bigint, transaction_number string, transaction_line_no bigint, quantity int,"
    " unit_price decimal(10,2), gross_sales_amount decimal(12,2), discount_amount decimal(12,2),"
    " net_sales_amount decimal(12,2)"
)


class CustomerDimension(MergedTable):
    """SCD Type 1 customer dimension: surrogate keys are stable and attributes are overwritten."""

    def __init__(self, root: Location):
        super().__init__(
            root / INCREMENTAL / CUSTOMER.table, ["customer_id"], _CUSTOMER_SCHEMA
        )

    def upsert(self, customers: DataFrame, batch_no: int) -> None:
        """Upsert a batch of silver customers. New customers get the next surrogate keys in id order.

        The latest batch can be reprocessed, for example after late rows arrive. Older batches are ignored because
        they would restore stale attributes.
        """
        existing = self.read()
        next_key, last_batch = existing.selectExpr(
            "coalesce(max(customer_key), 0) + 1", "max(last_batch)"
        ).first()
        if last_batch is not None and batch_no < last_batch:
            return
        members = existing.select("customer_id", "customer_key", "first_batch")
        new_first_order = ["customer_key IS NOT NULL", "customer_id"]
        numbered = add_row_numbers(
            customers.join(members, "customer_id", "left"),
            "new_key",
            new_first_order,
            next_key,
        )
        changes = numbered.selectExpr(
            "coalesce(customer_key, new_key) AS customer_key",
            *customers.columns,
            f"coalesce(first_batch, {batch_no}) AS first_batch",
            f"{batch_no} AS last_batch",
            f"false AS {DELETED_COLUMN}",
        )
        self.merge(self.last_batch_no() + 1, changes)


class StableDimensions:
    """Store sales dimensions whose surrogate keys stay stable, even for members removed from silver.

    The constructor merges in the current members of ``source``. Each row's ``restated_in`` records the last merge
    that affected the member's sales: an insert, a soft delete or a discount change.
    """

    def __init__(self, root: Location, source: Layers):
        self._folder = root / INCREMENTAL / "members"
        with JobThreads(root.spark) as pool:
            futures = {
                dim: pool.submit(self._merge, dim, source)
                for dim in IN_STORE.dimensions
                if dim != DATE
            }
        self._tables = {
            dimension: future.result() for dimension, future in futures.items()
        }

    def merges(self) -> dict[str, int]:
        """Return the latest merge number for each dimension."""
        return {
            dimension.table: table.last_batch_no()
            for dimension, table in self._tables.items()
        }

    def restated_since(self, watermarks: Mapping[str, int]) -> Iterator[DataFrame]:
        """For each dimension merged since its watermark, yield the business keys whose sales need recomputing."""
        for dimension, table in self._tables.items():
            if table.last_batch_no() > (
                watermark := watermarks.get(dimension.table, -1)
            ):
                yield table.read().filter(f"restated_in > {watermark}").select(
                    dimension.business_key
                )

    def dimension(self, dimension: Dimension) -> DataFrame:
        return (
            self._tables[dimension]
            .read()
            .filter("is_member")
            .drop("is_member", "restated_in")
        )

    def resolve(self, df: DataFrame, dimension: Dimension) -> DataFrame:
        key_lookup = self.dimension(dimension).select(
            dimension.business_key, dimension.key
        )
        return lookup_join(df, key_lookup, dimension.business_key)

    def _merge(self, dimension: Dimension, source: Layers) -> MergedTable:
        members = gold.get_dimension_members(dimension, source.silver)
        key = dimension.key
        business_key = dimension.business_key
        columns_ddl = ", ".join(map(" ".join, members.dtypes))
        schema = f"{key} bigint, {columns_ddl}, is_member boolean, restated_in int"
        table = MergedTable(self._folder / dimension.table, [business_key], schema)
        merge_no = table.last_batch_no() + 1
        row_expr = f"struct({', '.join(members.columns)})"

        existing = table.read().selectExpr(
            business_key, key, "restated_in", f"if(is_member, {row_expr}, NULL) AS held"
        )
        incoming = members.selectExpr(business_key, f"{row_expr} AS sent")
        changed = incoming.join(existing, business_key, "full").filter(
            "NOT sent <=> held"
        )
        next_key = (
            existing.selectExpr(f"coalesce(max({key}), 0) + 1").first()[0]
            if merge_no
            else 1
        )
        numbered = add_row_numbers(
            changed,
            "new_key",
            [f"{key} IS NOT NULL", *gold.get_member_sort_order(dimension)],
            next_key,
        )
        tracked_column = "discount_percent" if dimension == PROMOTION else business_key
        changes = numbered.selectExpr(
            f"coalesce({key}, new_key) AS {key}",
            *(
                column if column == business_key else f"sent.{column}"
                for column in members.columns
            ),
            "sent IS NOT NULL AS is_member",
            f"if(sent.{tracked_column} <=> held.{tracked_column}, restated_in, {merge_no}) AS restated_in",
            f"false AS {DELETED_COLUMN}",
        )
        if not changes.isEmpty():
            table.merge(merge_no, changes)
        return table


class StoreSalesFact(DerivedTable):
    """The store sales fact, without its surrogate key, maintained incrementally per receipt.

    The journal retains every raw line and header, so a line can be reprocessed when its header, product or another
    dependency arrives late. A corrected line replaces its row, and a corrected header updates or deletes the rows of
    its receipt.
    """

    def __init__(self, root: Location, dimensions: Layers | StableDimensions):
        super().__init__(
            root / INCREMENTAL / "store_sales",
            ["transaction_number"],
            _STORE_SALES_SCHEMA,
            self._sales,
        )
        self._dimensions = dimensions

    def add(self, headers: DataFrame, lines: DataFrame, batch_no: int) -> None:
        """Apply a batch of bronze headers and lines."""
        self.apply(_build_receipt_events(headers, lines), batch_no)

    def catch_up(
        self, headers: DataFrame, lines: DataFrame, batch_ends: Sequence[date]
    ) -> Iterator[DataFrame]:
        """Apply new data from the full bronze headers and lines, yielding the fact after each batch of extract dates.

        Extracts are append-only, so a date is reprocessed whenever its row count has grown. Reapplying rows is
        idempotent. Restated dimension members are processed in the final, open-ended batch.
        """
        events = _build_receipt_events(headers, lines)
        progress = {"days": {}, "merges": {}} | read_metadata(self.folder / "progress")
        if not self._journal.has_batch(0):
            progress["merges"] = self._dimensions.merges()
        row_counts = {
            str(day): count
            for day, count in events.groupBy("extract_date").count().collect()
        }
        for batch_end in [*batch_ends, None]:
            days = [
                day for day in row_counts if batch_end is None or day < str(batch_end)
            ]
            pending = [
                day
                for day in days
                if row_counts[day] != progress["days"].get(day, {}).get("rows")
            ]
            event_dfs = (
                [
                    events.filter(
                        F.col("extract_date").isin(*map(date.fromisoformat, pending))
                    )
                ]
                if pending
                else []
            )
            if batch_end is None:
                event_dfs += self._receipts_naming(
                    self._dimensions.restated_since(progress["merges"]), events
                )
                progress["merges"] = self._dimensions.merges()
            if event_dfs:
                batch_no = self.apply_next(union_by_name([events.limit(0), *event_dfs]))
                progress["days"] |= {
                    day: {"rows": row_counts[day], "applied_in": batch_no}
                    for day in pending
                }
            write_metadata(self.folder / "progress", progress)
            max_batch_no = max(
                (progress["days"][day]["applied_in"] for day in days), default=-1
            )
            yield self.read(max_batch_no) if batch_end else self.read()

    def _receipts_naming(
        self, restated_ids: Iterator[DataFrame], events: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield key-only events for the receipts that reference restated members.

        The id range filter is pushed down, so most files are skipped when the ids are new.
        """
        for ids in restated_ids:
            (column,) = ids.columns
            min_id, max_id = ids.agg(F.min(column), F.max(column)).first()
            if min_id is not None:
                candidates = self._journal.all_rows(events.schema).filter(
                    F.col(column).between(min_id, max_id)
                )
                yield lookup_join(candidates, ids, column, how="left_semi").select(
                    *self.keys
                ).distinct()

    def _sales(self, events: DataFrame) -> DataFrame:
        def get_raw_rows(table: str) -> DataFrame:
            df = events.filter(f"origin = '{table}'").withColumnRenamed(
                "transaction_number", "transaction_id"
            )
            return df.select(*get_extract_columns(table))

        resolve = self._dimensions.resolve
        priced = accepted(
            clean_transaction_items(
                get_raw_rows(IN_STORE.lines), self._dimensions.dimension(PROMOTION)
            )
        )
        lines = gold.deduplicate_lines(
            gold.resolve_lines(IN_STORE, priced, resolve), *IN_STORE.grain
        )
        headers = accepted(clean_pos_transactions(get_raw_rows(IN_STORE.headers)))
        return gold.join_headers(
            IN_STORE, lines, gold.resolve_headers(IN_STORE, headers, resolve)
        )


def customer_dim_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_starts: Sequence[date] = CUSTOMER_BATCH_STARTS,
) -> DataFrame:
    """Upsert the customer extracts into a dimension with stable surrogate keys, batched by extract date.

    The last batch is open-ended, so a later run on the same ``target`` reprocesses it with any newly arrived data.
    """
    dimension = CustomerDimension(resolve_target(spark, target))
    for batch_no, batch in _batches(Extracts.at(spark, source), batch_starts):
        dimension.upsert(batch.silver("customers"), batch_no)
    return dimension.read()


def customer_dim_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's city and loyalty tier, with validity dates."""
    versions = build_customer_versions(open_layers(spark, source).bronze("customers"))
    return replace_table(
        versions, resolve_target(spark, target) / INCREMENTAL / "dim_customer_history"
    )


def fact_store_sales_incremental(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batch_starts: Sequence[date] = SALES_BATCH_STARTS,
) -> DataFrame:
    """Load the store sales fact in batches by extract date, and return its daily totals after each batch.

    A later run on the same ``target`` picks up newly arrived rows for any date, along with new or changed dimension
    members. The fact then contains the same sales as a full load, with stable dimension keys.
    """
    extracts = Extracts.at(spark, source)
    root = resolve_target(spark, target)
    fact = StoreSalesFact(root, StableDimensions(root, extracts))
    snapshots = fact.catch_up(
        extracts.bronze(IN_STORE.headers), extracts.bronze(IN_STORE.lines), batch_starts
    )
    batch_dfs = [
        df.selectExpr(f"{batch_no} AS batch_no", "*")
        for batch_no, df in enumerate(snapshots, start=1)
    ]
    daily_groups = union_by_name(batch_dfs).groupBy("batch_no", "date_key")
    return daily_groups.agg(
        F.count("*").alias("lines"),
        F.count_distinct("transaction_number").alias("transactions"),
        F.sum("quantity").alias("quantity"),
        total("net_sales_amount", "net_amount"),
    )


def _build_receipt_events(headers: DataFrame, lines: DataFrame) -> DataFrame:
    tables = {IN_STORE.headers: headers, IN_STORE.lines: lines}
    events = union_by_name(
        df.withColumn("origin", F.lit(table)) for table, df in tables.items()
    )
    return with_canonical_transaction_id(events).withColumnRenamed(
        "transaction_id", "transaction_number"
    )


def _batches(
    extracts: Extracts, starts: Sequence[date]
) -> Iterator[tuple[int, Extracts]]:
    for batch_no, (start_date, end_date) in enumerate(
        zip([None, *starts], [*starts, None], strict=True), start=1
    ):
        yield batch_no, extracts.between(start_date, end_date)
