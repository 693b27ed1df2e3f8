"""Read extracts as streams and run streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.screening import accepted
from tillhouse.session import apply_job_settings
from tillhouse.sources.delimited import get_data_lines, parse_lines
from tillhouse.sources.layouts import LINES_TABLE, get_extract_schema
from tillhouse.storage.batches import MergedTable
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import resolve_target

FEED_OPTIONS = {
    # Split a backlog into micro-batches of this size, so a failure loses at most one batch of work.
    "maxBytesPerTrigger": 256 * 2**30,
    # By default, Spark ignores new files with a timestamp more than a week older than the latest file.
    "maxFileAge": "36500d",
}


class Feeds:
    """Streaming readers for a folder of extracts. Each table is a landing folder of Parquet files or a single file."""

    def __init__(self, spark: SparkSession, source: str):
        self._folder = Location(spark, source)

    def table(self, name: str) -> DataFrame:
        # The braces turn the path into a glob, which unlike a plain path can also refer to a single file.
        pattern = self._folder / f"{{{name}.parquet}}"
        return (
            self._folder.spark.readStream.schema(get_extract_schema(name))
            .options(**FEED_OPTIONS)
            .parquet(pattern.uri)
        )

    def screened_lines(self, source: str) -> DataFrame:
        """Parse a delimited source into typed rows and flag malformed ones. Streams never reject entire files."""
        return parse_lines(get_data_lines(self.table(LINES_TABLE), source), source)

    def lines(self, source: str) -> DataFrame:
        """Return the well-formed rows of a delimited source."""
        return accepted(self.screened_lines(source))


def get_live_table_folder(
    spark: SparkSession, target: str | None, table_name: str
) -> Location:
    """Return the folder that holds a live table and its streaming checkpoint."""
    return resolve_target(spark, target) / "live" / table_name


def run_stream(writer: DataStreamWriter, folder: Location, every: str | None) -> None:
    """Process the available files and stop, or run indefinitely if ``every`` is an interval such as '1 minute'."""
    apply_job_settings(folder.spark)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = triggered_writer.option(
        "checkpointLocation", (folder / "checkpoint").uri
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_updates(
    aggregated_df: DataFrame,
    build_changes: Callable[[DataFrame], DataFrame],
    table: MergedTable,
    every: str | None,
) -> None:
    """Run a streaming aggregation and merge each micro-batch's updated groups into ``table``."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark commits a batch's state only when its rows are consumed, even for a replay after a restart.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_id, build_changes(batch_df))

    run_stream(
        aggregated_df.writeStream.outputMode("update").foreachBatch(merge_batch),
        table.folder,
        every,
    )
