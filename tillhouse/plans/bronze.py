"""Bronze load: raw ingestion of every source."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers.warehouse import Warehouse
from tillhouse.model import BRONZE
from tillhouse.operators.screening import (
    ACCEPTED,
    ROW_STATUS_COLUMN,
    REJECT_REASON_COLUMN,
)
from tillhouse.plans.runner import load_tables
from tillhouse.sources.delimited import FILE_REJECTED_COLUMN, flag_rejected_files
from tillhouse.sources.folder import ExtractFolder
from tillhouse.sources.layouts import LINE_SOURCES, SOURCES
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import stage

REJECTED_LINES = "rejected_lines"


def load_bronze(
    extracts: ExtractFolder, target: Warehouse, tables: Collection[str] = SOURCES
) -> None:
    """Overwrite bronze tables with their source rows, without trimming or deduplication.

    Malformed lines and all lines from rejected files are written to the table's quarantine.
    """

    def load_table(table: str) -> dict[str, int]:
        null_count_expr = " + ".join(
            f"int({column} IS NULL)" for column in SOURCES[table]
        )
        metrics = {
            "null_cells": f"sum(if({ROW_STATUS_COLUMN} = '{ACCEPTED}', {null_count_expr}, 0))"
        }
        if not extracts.comes_as_text(table):
            return target.write(BRONZE, table, extracts.table(table), measures=metrics)
        if table in LINE_SOURCES:
            extracts.sort_lines(tables)
        metrics["malformed_lines"] = (
            f"count_if({REJECT_REASON_COLUMN} <> '{FILE_REJECTED_COLUMN}')"
        )
        counts = target.write(BRONZE, table, extracts.screened(table), measures=metrics)
        return counts | {"files_refused": extracts.refused_files(table).count(table)}

    target.create()
    load_tables(
        target.spark,
        target.log(BRONZE).start_load("load_bronze"),
        dict.fromkeys(tables, ()),
        load_table,
    )


def bronze_load(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest all twenty sources and report per-source counts of rows, null cells, malformed lines and rejected files."""
    warehouse = Warehouse.at(spark, target)
    load_bronze(ExtractFolder(Location(spark, source)), warehouse)
    metric_names = ("null_cells", "malformed_lines", "files_refused")
    return (
        warehouse.log(BRONZE)
        .last_load()
        .selectExpr(
            "table_name",
            "rows_inserted",
            *(f"coalesce(counts['{name}'], 0) AS {name}" for name in metric_names),
        )
    )


def bronze_rejected_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return every malformed input line with its reject reason, for reporting back to the data provider."""
    warehouse = Warehouse.at(spark, target)
    malformed = stage(ExtractFolder(Location(spark, source)).malformed_lines())
    warehouse.write(BRONZE, REJECTED_LINES, flag_rejected_files(malformed))
    return warehouse.bronze(REJECTED_LINES)
