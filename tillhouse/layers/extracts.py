"""Bronze, silver and gold views over raw extracts, for running a report without loading a warehouse first."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import normalise_id
from tillhouse.layers.base import DimensionAttributes, Layers
from tillhouse.model import (
    BRONZE,
    DATE,
    DEFAULT_AS_OF,
    LINE_DIMENSIONS,
    PRODUCT,
    SILVER,
    SalesChannel,
    Dimension,
)
from tillhouse.operators.dedup import probe_keys
from tillhouse.operators.joins import (
    lookup_join,
    sharded_lookup_join,
    choose_shard_count,
)
from tillhouse.operators.screening import accepted, quarantined
from tillhouse.sources.folder import ExtractFolder
from tillhouse.storage.files import Location
from tillhouse.transforms import gold
from tillhouse.transforms.silver import clean_table, validate_products

# Target number of receipt lines per task when joining lines to headers.
LINES_PER_TASK = 500_000

# Below this input size, shuffling the lines twice is cheaper than probing for a hot receipt key.
MIN_PROBED_BYTES = 8 * 2**20


class Extracts(Layers):
    """Applies the same rules as the loads but writes nothing, so Spark computes only what a query uses.

    Generating surrogate keys requires a sort that no report needs, so here each business key doubles as the
    dimension key and the facts have no surrogate key.
    """

    def __init__(self, folder: ExtractFolder, as_of: date = DEFAULT_AS_OF):
        super().__init__(folder.location.spark)
        self.folder = folder
        self.as_of = as_of
        self._silver_plans: dict[str, DataFrame] = {}
        self._id_plans: dict[Dimension, DataFrame] = {}
        self._shard_counts: dict[SalesChannel, int] = {}

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Extracts:
        return cls(ExtractFolder(Location(spark, location)))

    def between(self, since: date | None, before: date | None) -> Extracts:
        """Filter to extracts from ``since`` (inclusive) to ``before`` (exclusive); None leaves that end unbounded."""
        return Extracts(
            ExtractFolder(self.folder.location, since, before, self.folder.undated),
            self.as_of,
        )

    def bronze(self, table: str) -> DataFrame:
        return accepted(self.folder.screened(table))

    def silver(self, table: str) -> DataFrame:
        if table not in self._silver_plans:
            self._silver_plans[table] = accepted(self._screened_silver(table))
        return self._silver_plans[table]

    def quarantine(self, layer: str, table: str) -> DataFrame:
        """Return a table's quarantined rows. Only the bronze and silver layers are supported."""
        get_screened = {BRONZE: self.folder.screened, SILVER: self._screened_silver}[
            layer
        ]
        return quarantined(get_screened(table))

    def dimension(self, dimension: Dimension) -> DataFrame:
        if dimension == DATE:
            return gold.build_date_dimension(self.silver)
        members = gold.get_dimension_members(dimension, self.silver)
        return members.selectExpr(f"{dimension.business_key} AS {dimension.key}", "*")

    def fact(self, channel: SalesChannel) -> DataFrame:
        return self.timed_fact(channel).drop("sale_time")

    def timed_fact(self, channel: SalesChannel) -> DataFrame:
        return self._sales(channel, {})

    def described_fact(
        self, channel: SalesChannel, attributes: DimensionAttributes
    ) -> DataFrame:
        """Return the fact table with dimension attributes, selected during the key lookups to avoid extra joins."""
        lookup_attrs = {
            dim: [name for name in names if name != dim.business_key]
            for dim, names in attributes.items()
        }
        key_exprs = (
            f"{dim.key} AS {dim.business_key}"
            for dim, names in attributes.items()
            if dim.business_key in names
        )
        return self._sales(channel, lookup_attrs).selectExpr(
            "* EXCEPT (sale_time)", *key_exprs
        )

    def channel_receipts(self, channel: SalesChannel) -> DataFrame:
        """Aggregate lines per receipt before joining the headers, so both sides of the join are co-partitioned."""
        totals = gold.sum_sales(self._current_lines(channel), channel.receipt_number)
        return totals.join(
            self._headers(channel).drop("date_key", "sale_time"), channel.receipt_number
        )

    def describe(
        self, rows: DataFrame, dimension: Dimension, *attributes: str
    ) -> DataFrame:
        if dimension != DATE and attributes == (dimension.business_key,):
            return rows.selectExpr("*", f"{dimension.key} AS {dimension.business_key}")
        return super().describe(rows, dimension, *attributes)

    def member_keys(self, dimension: Dimension) -> DataFrame:
        if dimension == DATE:
            return super().member_keys(dimension)
        return self._member_ids(dimension).selectExpr(
            "*", f"{dimension.business_key} AS {dimension.key}"
        )

    def resolve(
        self, rows: DataFrame, dimension: Dimension, how: str = "inner"
    ) -> DataFrame:
        if how != "inner":
            return super().resolve(rows, dimension, how)
        matched = lookup_join(
            rows, self._member_ids(dimension), dimension.business_key, how="left_semi"
        )
        return matched.selectExpr("*", f"{dimension.business_key} AS {dimension.key}")

    def _screened_silver(self, table: str) -> DataFrame:
        return clean_table(table, self.bronze(table), self.silver, self.as_of)

    def _member_ids(self, dimension: Dimension) -> DataFrame:
        if dimension not in self._id_plans:
            if dimension == PRODUCT:
                members = accepted(validate_products(self.bronze(PRODUCT.silver_table)))
            else:
                members = gold.get_dimension_members(dimension, self.silver)
            self._id_plans[dimension] = members.selectExpr(dimension.business_key)
        return self._id_plans[dimension]

    def _sales(
        self, channel: SalesChannel, attributes: DimensionAttributes
    ) -> DataFrame:
        """Join lines to headers and deduplicate them. Both steps share one shuffle unless a receipt key is hot."""

        def resolve(rows: DataFrame, dimension: Dimension) -> DataFrame:
            if not attributes.get(dimension):
                return self.resolve(rows, dimension)
            members = self.dimension(dimension).select(
                dimension.business_key, dimension.key, *attributes[dimension]
            )
            return lookup_join(rows, members, dimension.business_key)

        line_attrs, header_attrs = (
            [
                column
                for dimension in dimensions
                for column in attributes.get(dimension, ())
            ]
            for dimensions in (LINE_DIMENSIONS, channel.header_dimensions)
        )
        lines = gold.resolve_lines(
            channel, self.silver(channel.lines), resolve, *line_attrs
        )
        headers = gold.resolve_headers(
            channel, self.silver(channel.headers), resolve, *header_attrs
        )
        if (num_shards := self._shard_count(channel)) > 1:
            sales = gold.deduplicate_lines(
                sharded_lookup_join(lines, headers, channel.receipt_number, num_shards),
                *channel.grain,
            )
        else:
            sales = gold.join_headers(
                channel, gold.deduplicate_lines(lines, *channel.grain), headers
            )
        return sales.selectExpr(
            *channel.fact_columns,
            "month",
            "sale_date",
            "sale_time",
            *line_attrs,
            *header_attrs,
        )

    def _shard_count(self, channel: SalesChannel) -> int:
        """Return the shard count for joining lines by receipt; 1 if the input is small or has a hot receipt key."""
        if channel not in self._shard_counts:
            num_shards = 1
            if self.folder.size(channel.lines) >= MIN_PROBED_BYTES:
                receipt_expr = normalise_id(f"string({channel.receipt_id})")
                key_stats = probe_keys(
                    self.bronze(channel.lines).selectExpr(f"{receipt_expr} AS receipt"),
                    ["receipt"],
                )
                num_shards = (
                    1
                    if key_stats.has_hot_key
                    else choose_shard_count(self.spark, key_stats.rows, LINES_PER_TASK)
                )
            self._shard_counts[channel] = num_shards
        return self._shard_counts[channel]

    def _current_lines(self, channel: SalesChannel) -> DataFrame:
        return gold.deduplicate_lines(
            gold.resolve_lines(channel, self.silver(channel.lines), self.resolve),
            *channel.grain,
        )

    def _headers(self, channel: SalesChannel) -> DataFrame:
        return gold.resolve_headers(channel, self.silver(channel.headers), self.resolve)
