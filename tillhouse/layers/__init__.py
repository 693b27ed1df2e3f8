"""Access to the bronze, silver and gold tables, whether they are stored or derived from extracts on the fly."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.layers.base import Layers
from tillhouse.layers.extracts import Extracts
from tillhouse.layers.warehouse import Warehouse

__all__ = ["Extracts", "Layers", "Warehouse", "open_layers"]


def open_layers(
    spark: SparkSession, location: str, all_sources: bool = False
) -> Layers:
    """Open the warehouse at ``location``, falling back to the extracts in that folder if none exists.

    Set ``all_sources`` when reading most sources, so that raw extract lines are partitioned by source once up front.
    """
    warehouse = Warehouse.at(spark, location)
    if warehouse.exists():
        return warehouse
    extracts = Extracts.at(spark, location)
    if all_sources:
        extracts.folder.sort_lines()
    return extracts
