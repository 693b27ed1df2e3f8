"""The interface that reports and data quality checks use to read the three layers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import (
    CHANNELS,
    DIMENSIONS,
    FACTS,
    MEASURES,
    RECEIPT_AMOUNTS,
    SalesChannel,
    Dimension,
)
from tillhouse.operators.joins import lookup_join, nullable_lookup_join
from tillhouse.operators.stacking import union_by_name
from tillhouse.session import apply_job_settings
from tillhouse.transforms.gold import sum_sales

# The attribute columns to select from each dimension.
DimensionAttributes = Mapping[Dimension, Sequence[str]]


class Layers(ABC):
    """Base class for reading bronze, silver and gold tables by name.

    Surrogate keys are only valid within the instance that produced them. Reports aggregate by key before calling
    ``describe``, so that dimensions are joined to the aggregates rather than the full fact tables.
    """

    as_of: date

    def __init__(self, spark: SparkSession):
        apply_job_settings(spark)
        self.spark = spark

    @abstractmethod
    def bronze(self, table: str) -> DataFrame:
        """Return a source's raw rows."""

    @abstractmethod
    def silver(self, table: str) -> DataFrame:
        """Return a source's cleaned rows."""

    @abstractmethod
    def quarantine(self, layer: str, table: str) -> DataFrame:
        """Return a table's quarantined rows with their ``reject_reason``."""

    @abstractmethod
    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return a dimension table, including its surrogate key."""

    @abstractmethod
    def fact(self, channel: SalesChannel) -> DataFrame:
        """Return a channel's sales fact table, with ``sale_date`` and ``month`` columns added."""

    @abstractmethod
    def timed_fact(self, channel: SalesChannel) -> DataFrame:
        """Return ``fact`` with the receipt timestamp added as ``sale_time``."""

    def gold(self, table: str) -> DataFrame:
        return (
            self.fact(FACTS[table])
            if table in FACTS
            else self.dimension(DIMENSIONS[table])
        )

    def described_fact(
        self, channel: SalesChannel, attributes: DimensionAttributes
    ) -> DataFrame:
        """Return ``fact`` enriched with the requested customer, product or promotion attributes."""
        fact_df = self.fact(channel)
        for dimension, columns in attributes.items():
            fact_df = self.describe(fact_df, dimension, *columns)
        return fact_df

    def sales(self, attributes: DimensionAttributes | None = None) -> DataFrame:
        """Union both channels' sales into a common schema; channel-specific columns are null for the other channel.

        Pass ``attributes`` when a report needs them at row level rather than after aggregation.
        """
        attributes = attributes or {}
        return union_by_name(
            self.described_fact(channel, attributes).selectExpr(
                f"'{channel.name}' AS channel",
                f"string({channel.receipt_number}) AS receipt_number",
                f"{channel.line_number} AS line_number",
                "sale_date",
                "month",
                *(dimension.key for dimension in channel.dimensions),
                *channel.header_attributes,
                *MEASURES,
                *(column for columns in attributes.values() for column in columns),
            )
            for channel in CHANNELS
        )

    def channel_receipts(self, channel: SalesChannel) -> DataFrame:
        """Aggregate a channel's sales to one row per receipt, keeping the header-level dates, keys and attributes."""
        header_columns = (
            "sale_date",
            "month",
            *(dim.key for dim in channel.header_dimensions),
            *channel.header_attributes,
        )
        return sum_sales(self.fact(channel), channel.receipt_number, *header_columns)

    def receipts(self) -> DataFrame:
        """Union both channels' receipts, keeping their common columns."""
        columns = (
            "sale_date",
            "month",
            "customer_key",
            "lines",
            "quantity",
            *RECEIPT_AMOUNTS,
        )
        return union_by_name(
            self.channel_receipts(ch).selectExpr(f"'{ch.name}' AS channel", *columns)
            for ch in CHANNELS
        )

    def describe(
        self, df: DataFrame, dimension: Dimension, *attributes: str
    ) -> DataFrame:
        """Left-join dimension attributes to ``df`` on the surrogate key."""
        return lookup_join(
            df,
            self.dimension(dimension).selectExpr(dimension.key, *attributes),
            dimension.key,
            how="left",
        )

    def member_keys(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's mapping from business key to surrogate key."""
        return self.dimension(dimension).selectExpr(
            dimension.business_key, dimension.key
        )

    def resolve(
        self, df: DataFrame, dimension: Dimension, how: str = "inner"
    ) -> DataFrame:
        """Add a dimension's surrogate key by joining on its business key; unmatched rows are dropped by default."""
        if how == "left":
            return nullable_lookup_join(
                df, self.member_keys(dimension), dimension.business_key
            )
        return lookup_join(
            df, self.member_keys(dimension), dimension.business_key, how=how
        )
