"""Read and write tables and their quarantined rows."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.screening import (
    ACCEPTED,
    ROW_STATUS_COLUMN,
    QUARANTINED,
    REJECT_REASON_COLUMN,
    is_evidence,
    quarantined,
    with_row_status,
)
from tillhouse.storage.files import Location
from tillhouse.storage.parquet import build_parquet_writer
from tillhouse.storage.versions import VersionStore

_SCHEMA_FILE = "_schema.json"


def write_table(
    rows: DataFrame,
    folder: Location,
    partition_by: Sequence[str] = (),
    metrics: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Write accepted and quarantined rows to a new folder in a single pass and return the row counts.

    ``metrics`` maps names to additional SQL aggregates to collect during the write. The schema is stored alongside
    the data because an empty table may have no Parquet file to infer it from.
    """
    metrics = {
        "rows_inserted": f"count_if({ROW_STATUS_COLUMN} = '{ACCEPTED}')",
        "rows_quarantined": f"count_if({ROW_STATUS_COLUMN} = '{QUARANTINED}')",
        **(metrics or {}),
    }
    observation = Observation()
    observed_df = with_row_status(rows).observe(
        observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
    )
    if REJECT_REASON_COLUMN in rows.columns:
        build_parquet_writer(observed_df).partitionBy(
            ROW_STATUS_COLUMN, *partition_by
        ).parquet(folder.uri)
    else:
        build_parquet_writer(observed_df.drop(ROW_STATUS_COLUMN)).partitionBy(
            *partition_by
        ).parquet(get_accepted_folder(folder).uri)
    (folder / _SCHEMA_FILE).create_file(rows.schema.json())
    return {name: value or 0 for name, value in observation.get.items()}


def get_accepted_folder(folder: Location) -> Location:
    """Return the plain Parquet subfolder of ``folder`` that holds the accepted rows."""
    return folder / f"{ROW_STATUS_COLUMN}={ACCEPTED}"


def read_table(folder: Location) -> DataFrame:
    """Read the accepted rows from ``folder``."""
    return _read(get_accepted_folder(folder), read_table_schema(folder))


def read_table_schema(folder: Location) -> StructType:
    return StructType(
        [field for field in _read_stored_schema(folder) if not is_evidence(field.name)]
    )


def read_quarantine(folder: Location) -> DataFrame:
    """Read the quarantined rows and their reject reasons from ``folder``."""
    return quarantined(
        _read(
            folder / f"{ROW_STATUS_COLUMN}={QUARANTINED}", _read_stored_schema(folder)
        )
    )


def replace_table(
    rows: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish ``rows`` as the next version of a standalone table and read it back."""
    with VersionStore(folder).publishing() as version:
        write_table(rows, version, partition_by)
    return read_table(version)


def export_table(rows: DataFrame, folder: Location, name: str) -> DataFrame:
    """Overwrite ``folder/name`` with ``rows`` as plain Parquet, for tools that read directly from a path.

    The rows are staged first, so a failed write leaves the previous export in place. The replaced export is archived
    under ``_history``, which Parquet readers ignore.
    """
    export_folder = folder / name
    history_folder = folder / "_history" / name
    with VersionStore(history_folder).publishing() as version:
        rows.write.parquet((version / "new").uri)
        if export_folder.exists():
            export_folder.move_to(version / "replaced")
        (version / "new").move_to(export_folder)
    return _read(export_folder, rows.schema)


def _read_stored_schema(folder: Location) -> StructType:
    return StructType.fromJson(json.loads((folder / _SCHEMA_FILE).read_text()))


def _read(folder: Location, schema: StructType) -> DataFrame:
    paths = [folder.uri] if folder.exists() else []
    return folder.spark.read.schema(schema).parquet(*paths)
