"""Incrementally updated tables. Each batch is committed under its batch number, so retries are idempotent."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stacking import union_by_name
from tillhouse.storage.files import Location
from tillhouse.storage.journal import Journal
from tillhouse.storage.versions import VersionStore

DELETED_COLUMN = "is_deleted"
BATCHES_PER_SNAPSHOT = 50


class MergedTable:
    """A merge-on-read table in which each batch replaces all rows for its keys. Batch numbers must increase.

    A batch writes only its changes, which readers merge with the latest snapshot. To keep reads cheap, a new
    snapshot is written every ``batches_per_snapshot`` batches.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        schema: str,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self.folder = folder
        self.keys = keys
        self._schema = StructType.fromDDL(schema)
        self._changes_schema = StructType.fromDDL(
            f"{schema}, {DELETED_COLUMN} boolean, _batch bigint"
        )
        self._batches_per_copy = batches_per_snapshot
        self._copies = VersionStore(folder / "copies")
        self._changes = VersionStore(folder / "changes")

    def last_batch_no(self) -> int:
        """Return the last merged batch number, or -1 if no batch has been merged."""
        return max((*self._copies.complete, *self._changes.complete), default=-1)

    def has_batch(self, batch_no: int) -> bool:
        return batch_no <= self.last_batch_no()

    def merge(self, batch_no: int, changes_df: DataFrame) -> None:
        """Upsert a batch. A row flagged ``is_deleted`` is a tombstone that only removes earlier rows for its key."""
        if self.has_batch(batch_no):
            return
        last_snapshot_no = max(self._copies.complete, default=None)
        if last_snapshot_no is None:
            self._write_copy(
                batch_no, changes_df.filter(f"NOT {DELETED_COLUMN}").to(self._schema)
            )
            return
        with self._changes.publishing(batch_no) as folder:
            changes_df.selectExpr("*", f"{batch_no} AS _batch").to(
                self._changes_schema
            ).write.parquet(folder.uri)
        if (
            sum(version > last_snapshot_no for version in self._changes.complete)
            >= self._batches_per_copy
        ):
            self._write_copy(batch_no, self.read())

    def read(self, through: float = float("inf")) -> DataFrame:
        """Read the table as of batch ``through`` (inclusive), defaulting to its current state."""
        spark = self.folder.spark
        snapshots = {
            version: folder
            for version, folder in self._copies.complete.items()
            if version <= through
        }
        if not snapshots:
            return spark.createDataFrame([], self._schema).limit(0)
        snapshot_df = spark.read.schema(self._schema).parquet(
            snapshots[max(snapshots)].uri
        )
        change_paths = [
            folder.uri
            for version, folder in self._changes.complete.items()
            if max(snapshots) < version <= through
        ]
        if not change_paths:
            return snapshot_df
        changes_df = spark.read.schema(self._changes_schema).parquet(*change_paths)
        latest_batches_df = changes_df.groupBy(*self.keys).agg(
            F.max("_batch").alias("_batch")
        )
        upserts_df = lookup_join(
            changes_df.filter(f"NOT {DELETED_COLUMN}"),
            latest_batches_df,
            *self.keys,
            "_batch",
            how="left_semi",
        )
        return union_by_name(
            [
                lookup_join(
                    snapshot_df, latest_batches_df, *self.keys, how="left_anti"
                ),
                upserts_df,
            ]
        ).selectExpr(*snapshot_df.columns)

    def with_held(self, df: DataFrame) -> DataFrame:
        """Left join each key's existing row as the struct ``held``, null if absent. Assumes one stored row per key."""
        return df.join(
            self.read().selectExpr(*self.keys, "struct(*) AS held"),
            list(self.keys),
            "left",
        )

    def _write_copy(self, batch_no: int, df: DataFrame) -> None:
        with self._copies.publishing(batch_no) as folder:
            df.write.parquet(folder.uri)


class DerivedTable(MergedTable):
    """A table whose rows for each key are derived from that key's full event history, regardless of arrival order.

    Each batch of events is appended to a journal, and only the affected keys are recomputed.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        schema: str,
        derive: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(folder, keys, schema)
        self._journal = Journal(folder / "journal", keys)
        self._derive = derive

    def apply_next(self, events_df: DataFrame) -> int:
        """Recover any partially applied batch, then apply the events as a new batch and return its number."""
        if self._journal.has_batch(self.last_batch_no() + 1):
            self.apply(events_df, self.last_batch_no() + 1)
        self.apply(events_df, self.last_batch_no() + 1)
        return self.last_batch_no()

    def apply(self, events_df: DataFrame, batch_no: int) -> None:
        """Apply a batch. If the journal already contains ``batch_no``, replay it instead of ``events_df``."""
        if self.has_batch(batch_no):
            return
        batch_df = self._journal.append(batch_no, events_df)
        derived_df = self._derive(
            union_by_name([batch_df, self._journal.earlier_rows(batch_no, batch_df)])
        )
        tombstones_df = (
            batch_df.select(*self.keys)
            .distinct()
            .selectExpr("*", f"true AS {DELETED_COLUMN}")
        )
        self.merge(
            batch_no,
            union_by_name(
                [
                    derived_df.selectExpr("*", f"false AS {DELETED_COLUMN}"),
                    tombstones_df,
                ]
            ),
        )
