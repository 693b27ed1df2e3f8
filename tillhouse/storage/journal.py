"""The event journal of an incrementally derived table."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import lookup_join
from tillhouse.storage.files import Location
from tillhouse.storage.versions import VersionStore

BATCHES_PER_COMPACTION = 8
ROWS_PER_FILE = 2_000_000

_INDEX_FILE = "_files.json"


class _SortedFile(NamedTuple):
    """An index entry: a file's min and max values of the leading key, and its path relative to the archive."""

    low: int | str
    high: int | str
    path: str


class Journal:
    """An append-only history of ingested rows, used to recompute the keys affected by later batches.

    Recent batches are stored as received. Older rows are compacted into archive files with non-overlapping ranges of
    the leading key. A batch reads the recent batches and only the files covering its keys, so an outlier or very old
    key costs one extra file rather than a scan of the range in between. Rows with a null leading key are never looked
    up and are excluded from compaction.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        batches_per_filing: int = BATCHES_PER_COMPACTION,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.keys = keys
        self._batches = VersionStore(folder)
        self._archive = VersionStore(folder / "archive")
        self._batches_per_filing = batches_per_filing
        self._rows_per_file = rows_per_file

    def has_batch(self, batch_no: int) -> bool:
        return batch_no in self._batches.complete

    def append(self, batch_no: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it already exists, and read it back."""
        if not self.has_batch(batch_no):
            files, uncompacted_batches = self._before(batch_no)
            if len(uncompacted_batches) >= self._batches_per_filing:
                self._file(
                    batch_no - 1, files, self._read(df.schema, [], uncompacted_batches)
                )
            with self._batches.publishing(batch_no) as folder:
                df.write.parquet(folder.uri)
        return self._read(df.schema, [], [self._batches.complete[batch_no]])

    def all_rows(self, schema: StructType) -> DataFrame:
        return self._read(schema, *self._before(float("inf")))

    def earlier_rows(self, batch_no: int, batch_df: DataFrame) -> DataFrame:
        """Return the rows from batches before ``batch_no`` whose keys appear in ``batch_df``."""
        files, uncompacted_batches = self._before(batch_no)
        if not files and not uncompacted_batches:
            return batch_df.limit(0)
        history_df = self._read(
            batch_df.schema, self._touched(files, batch_df), uncompacted_batches
        )
        return lookup_join(
            history_df,
            batch_df.select(*self.keys).distinct(),
            *self.keys,
            how="left_semi",
        )

    def _before(self, batch_no: float) -> tuple[list[_SortedFile], list[Location]]:
        """Return the archive files (in key order) and uncompacted batch folders that precede ``batch_no``."""
        archive_version = max(
            (version for version in self._archive.complete if version < batch_no),
            default=-1,
        )
        index = (
            json.loads(
                (self._archive.complete[archive_version] / _INDEX_FILE).read_text()
            )
            if archive_version >= 0
            else []
        )
        uncompacted_batches = [
            folder
            for version, folder in self._batches.complete.items()
            if archive_version < version < batch_no
        ]
        return [_SortedFile(*entry) for entry in index], uncompacted_batches

    def _touched(self, files: list[_SortedFile], df: DataFrame) -> list[_SortedFile]:
        """Prune ``files`` to those whose range contains a key in ``df``. Collects at most two rows per file."""
        if not files:
            return []
        start_index = self._place([file.high for file in files], "left")
        end_index = self._place([file.low for file in files], "right")
        index_ranges = (
            df.select(self.keys[0])
            .dropna()
            .select(start_index, end_index)
            .distinct()
            .collect()
        )
        return [
            files[i]
            for i in sorted(
                {i for index_range in index_ranges for i in range(*index_range)}
            )
        ]

    def _file(
        self, last_batch_no: int, files: list[_SortedFile], uncompacted_df: DataFrame
    ) -> None:
        """Compact rows into the archive, rewriting only the files whose ranges contain their keys."""
        key = self.keys[0]
        affected_files = self._touched(files, uncompacted_df)
        retained_files = sorted(set(files) - set(affected_files))
        merged_df = uncompacted_df.dropna(subset=key).union(
            self._read(uncompacted_df.schema, affected_files, [])
        )
        # The hash spreads a skewed key over several files. Partitioning by gap stops new files spanning retained ones.
        partitioned_df = merged_df.repartitionByRange(
            merged_df.count() // self._rows_per_file + 1,
            key,
            F.xxhash64(*merged_df.columns),
        )
        output_df = partitioned_df.withColumn(
            "gap", self._place([file.high for file in retained_files], "left")
        )
        with self._archive.publishing(last_batch_no) as folder:
            output_df.sortWithinPartitions("gap", *self.keys).write.partitionBy(
                "gap"
            ).parquet(folder.uri)
            written_df = folder.spark.read.schema(output_df.schema).parquet(folder.uri)
            key_ranges = (
                written_df.groupBy("gap", "_metadata.file_name")
                .agg(F.min(key), F.max(key))
                .collect()
            )
            new_files = [
                _SortedFile(low, high, f"{folder.name}/gap={gap}/{name}")
                for gap, name, low, high in key_ranges
            ]
            (folder / _INDEX_FILE).create_file(
                json.dumps(sorted(retained_files + new_files))
            )

    def _place(self, bounds: list, side: str) -> Column:
        """Return a column with the leading key's insertion index in the sorted ``bounds``."""

        # Defined locally so the UDF is serialized with the job and executors do not need this package installed.
        @F.arrow_udf("bigint")
        def search_sorted(keys: pa.Array) -> pa.Array:
            values = keys.to_numpy(zero_copy_only=False)
            return pa.array(
                np.searchsorted(np.array(bounds, values.dtype), values, side)
            )

        return search_sorted(self.keys[0])

    def _read(
        self,
        schema: StructType,
        files: Sequence[_SortedFile],
        batches: Sequence[Location],
    ) -> DataFrame:
        locations = [*(self._archive.folder / file.path for file in files), *batches]
        return self._batches.folder.spark.read.schema(schema).parquet(
            *(location.uri for location in locations)
        )
