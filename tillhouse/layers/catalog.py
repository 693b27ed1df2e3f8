"""Stable names such as ``gold.fact_store_sales``, for readers that share the catalog but know nothing of the loads.

A name is a view of the published version's folder. Views are resolved at every query, so no session keeps reading
files that it listed earlier.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession

from tillhouse.storage.files import Location
from tillhouse.storage.load_log import LOG_SCHEMA
from tillhouse.storage.tables import get_accepted_folder, read_table_schema


def register_log_view(layer: str, folder: Location) -> None:
    query = f"SELECT inline(array(from_json(value, '{LOG_SCHEMA}'))) FROM text.{_quote_path(folder)}"
    _create_view(folder.spark, layer, folder.name, query)


def register_table_view(layer: str, table: str, folder: Location) -> None:
    data_dir = get_accepted_folder(folder)
    fields = [field for field in read_table_schema(folder) if field.name != "sale_time"]
    if data_dir.exists():
        query = f"SELECT {', '.join(field.name for field in fields)} FROM parquet.{_quote_path(data_dir)}"
    else:
        null_exprs = (
            f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        )
        query = f"SELECT {', '.join(null_exprs)} LIMIT 0"
    _create_view(folder.spark, layer, table, query)


def _create_view(spark: SparkSession, layer: str, view_name: str, query: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    spark.sql(f"CREATE OR REPLACE VIEW {layer}.{view_name} AS {query}")


def _quote_path(folder: Location) -> str:
    return f"`{unquote(folder.full_uri()).replace('`', '``')}`"
