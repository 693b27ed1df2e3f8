"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir`` so they outlive executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import Location


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions may fall back to a temporary folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


class ScratchFolder(Location):
    """A uniquely named temporary folder, deleted when its ``with`` block exits or the application ends."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark,
            f"{get_checkpoint_root(spark).rstrip('/')}/tillhouse-{uuid.uuid4().hex}",
        )
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def stage(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` to a new subfolder as Parquet and read it back."""
        path = (self / uuid.uuid4().hex).uri
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise ``df`` and truncate its lineage.

    Unlike ``checkpoint()``, staging as Parquet provides size statistics for join planning and allows column pruning.
    """
    return ScratchFolder(df.sparkSession).stage(df, *partition_by)


def resolve_target(spark: SparkSession, target: str | None) -> Location:
    """Return a job's output location: ``target``, or a scratch folder for a trial run without a target."""
    return Location(spark, target) if target else ScratchFolder(spark)
