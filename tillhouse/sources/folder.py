"""Discover and read the source extracts in a folder."""

from __future__ import annotations

import threading
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.operators.stacking import union_by_name
from tillhouse.sources.delimited import (
    MALFORMED_COLUMN,
    RejectedFiles,
    get_data_lines,
    malformed_lines,
    read_csv_files,
    validate_files,
)
from tillhouse.sources.layouts import (
    GROWING_LINE_SOURCES,
    LINE_SOURCES,
    LINES_TABLE,
    SOURCES,
    get_extract_schema,
)
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import stage


class ExtractFolder:
    """Locates each source in a folder and reads it with its declared schema.

    A source is read from ``<source>.csv`` (a file or a folder of files, matched case-insensitively) if it exists.
    Otherwise table sources are read from ``<source>.parquet`` and line sources from ``csv_lines.parquet``.
    A CSV file with no date in its name or subfolder uses ``undated`` as its extract date, which defaults to today.
    ``since`` (inclusive) and ``before`` (exclusive) filter all reads by extract date.

    File listings are cached per instance, so reads of a table stay consistent even while new files arrive.
    """

    def __init__(
        self,
        location: Location,
        since: date | None = None,
        before: date | None = None,
        undated: date | None = None,
    ):
        self.location = location
        self.undated = undated or date.today()
        bounds = {">=": since, "<": before}
        self._period = " AND ".join(
            f"extract_date {operator} DATE '{day}'"
            for operator, day in bounds.items()
            if day
        )
        self._csv_names = {
            name[:-4].lower(): name
            for name in location.names()
            if name.lower().endswith(".csv")
        }
        self._delivered = [
            source for source in LINE_SOURCES if source not in self._csv_names
        ]
        self._tables: dict[str, DataFrame] = {}
        self._refused: dict[tuple[str, ...], RejectedFiles] = {}
        self._locks = {name: threading.RLock() for name in (*SOURCES, LINES_TABLE)}

    def sort_lines(self, sources: Iterable[str] = SOURCES) -> None:
        """If several ``sources`` share ``csv_lines``, validate it in one scan and stage it partitioned by source.

        Each source then reads only its own partition, and finding rejected files scans only the malformed lines.
        """
        if len(set(sources).intersection(self._delivered)) > 1:
            with self._locks[LINES_TABLE]:
                if MALFORMED_COLUMN not in self.table(LINES_TABLE).columns:
                    lines_df = get_data_lines(self.table(LINES_TABLE), *self._delivered)
                    self._tables[LINES_TABLE] = stage(
                        lines_df, "source_name", MALFORMED_COLUMN
                    )

    def malformed_lines(self) -> DataFrame:
        """Return the malformed lines of all text sources. ``file_id`` is a string if any source uses CSV files."""
        dfs = [
            malformed_lines(self.table(source), source)
            for source in SOURCES
            if source in self._csv_names
        ]
        if self._delivered and (
            not dfs or (self.location / f"{LINES_TABLE}.parquet").exists()
        ):
            malformed_df = malformed_lines(self.table(LINES_TABLE), *self._delivered)
            dfs.append(
                malformed_df.withColumn("file_id", malformed_df.file_id.cast("string"))
                if dfs
                else malformed_df
            )
        return union_by_name(dfs)

    def screened(self, source: str) -> DataFrame:
        """Return the source's rows, with malformed lines and rejected files flagged for quarantine."""
        if not self.comes_as_text(source):
            return self.table(source)
        return validate_files(self.lines(source), source, self.refused_files(source))

    def comes_as_text(self, source: str) -> bool:
        return source in self._csv_names or source in LINE_SOURCES

    def size(self, source: str) -> int:
        """Return the size in bytes of a source stored in its own files."""
        return (self.location / self._csv_names.get(source, f"{source}.parquet")).size()

    def lines(self, source: str) -> DataFrame:
        """Return the data lines of a text source."""
        return get_data_lines(
            self.table(source if source in self._csv_names else LINES_TABLE), source
        )

    def refused_files(self, source: str) -> RejectedFiles:
        """Return the rejected files. In ``csv_lines``, large sources share one scan and small sources share another."""
        table, source_group = source, (source,)
        if source in self._delivered:
            is_large = source in GROWING_LINE_SOURCES
            table = LINES_TABLE
            source_group = tuple(
                other
                for other in self._delivered
                if (other in GROWING_LINE_SOURCES) == is_large
            )
        with self._locks[table]:
            if source_group not in self._refused:
                self._refused[source_group] = RejectedFiles(
                    get_data_lines(self.table(table), *source_group)
                )
            return self._refused[source_group]

    def table(self, name: str) -> DataFrame:
        """Return the rows of one of the folder's Parquet tables, or the raw lines of a source's CSV files."""
        with self._locks[name]:
            if name not in self._tables:
                df = self._read(name)
                self._tables[name] = df.filter(self._period) if self._period else df
            return self._tables[name]

    def _read(self, name: str) -> DataFrame:
        spark = self.location.spark
        if name in self._csv_names:
            return read_csv_files(
                spark, (self.location / self._csv_names[name]).uri, name, self.undated
            )
        return spark.read.schema(get_extract_schema(name)).parquet(
            (self.location / f"{name}.parquet").uri
        )
