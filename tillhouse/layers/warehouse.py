"""The persisted warehouse and its directory layout.

::

    <root>/bronze/<table>/<version>/     each table is versioned independently
    <root>/silver/<table>/<version>/
    <root>/gold/<version>/<table>/       tables are published together, as one release
    <root>/gold/<version>/_release.json  manifest: the as-of date and the version that holds each table
    <root>/<layer>/load_log/
"""

from __future__ import annotations

import copy
import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import date_from_key
from tillhouse.layers import catalog
from tillhouse.layers.base import Layers
from tillhouse.model import (
    BRONZE,
    DEFAULT_AS_OF,
    GOLD,
    LAYERS,
    PRODUCT,
    SILVER,
    SalesChannel,
    Dimension,
)
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.storage.files import Location
from tillhouse.storage.load_log import LoadLog
from tillhouse.storage.scratch import ScratchFolder, resolve_target
from tillhouse.storage.tables import read_quarantine, read_table, write_table
from tillhouse.storage.versions import VersionStore, read_metadata, write_metadata

LOAD_LOG = "load_log"

_RELEASE_FILE = "_release.json"


class TableNotLoadedError(LookupError):
    """Raised when a table is requested before any load has published it."""


@dataclass
class Release:
    """A snapshot of the gold layer. ``homes`` maps each table to the release that wrote it: this or an earlier one."""

    folder: Location
    as_of: date
    homes: dict[str, str]

    @classmethod
    def read(cls, folder: Location) -> Release:
        if not (folder / _RELEASE_FILE).exists():
            # Version 0.1 rewrote every table in each release and had no manifest.
            return cls(
                folder, DEFAULT_AS_OF, dict.fromkeys(folder.names(), folder.name)
            )
        manifest = json.loads((folder / _RELEASE_FILE).read_text())
        return cls(folder, date.fromisoformat(manifest["as_of"]), manifest["homes"])

    def save(self) -> None:
        (self.folder / _RELEASE_FILE).create_file(
            json.dumps({"as_of": str(self.as_of), "homes": self.homes})
        )


class Warehouse(Layers):
    """Reads and replaces the tables under one root folder, and keeps their catalog entries up to date.

    An instance is pinned to the gold release that it first read, or that it published itself, so a report never
    mixes tables from two releases. Reopen the warehouse to see releases that other writers have published since.
    """

    def __init__(self, root: Location):
        super().__init__(root.spark)
        self.root = root
        # A trial run must not overwrite the catalog entries of a real warehouse.
        self._is_trial = isinstance(root, ScratchFolder)
        self._release: Release | None = None
        self._versions_read: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, location: str | None) -> Warehouse:
        """Open the warehouse at ``location``, or if None, a trial warehouse that lasts until the application exits."""
        return cls(resolve_target(spark, location))

    @property
    def as_of(self) -> date:
        """The reference date last used to compute tenure. Before any load: today, or a fixed date in a trial run."""
        if metadata := read_metadata(self.root / "as_of"):
            return date.fromisoformat(metadata["day"])
        return DEFAULT_AS_OF if self._is_trial else date.today()

    def keep_as_of(self, as_of: date) -> None:
        write_metadata(self.root / "as_of", {"day": str(as_of)})

    def exists(self) -> bool:
        return (self.root / GOLD / LOAD_LOG).exists()

    def create(self) -> None:
        """Create the three layers and their load logs if they do not exist."""
        for layer in LAYERS:
            (self.root / layer / LOAD_LOG).make_folder()
            if not self._is_trial:
                catalog.register_log_view(layer, self.root / layer / LOAD_LOG)

    def enter_in_catalog(self) -> None:
        """Register all load logs and published tables in a catalog that the loads did not update."""
        for layer in LAYERS:
            catalog.register_log_view(layer, self.root / layer / LOAD_LOG)
            for table in self.table_names(layer):
                catalog.register_table_view(
                    layer, table, self.table_folder(layer, table)
                )

    def release(self) -> Release | None:
        """Return the gold release that this instance is pinned to."""
        if self._release is None and (
            latest := VersionStore(self.root / GOLD).latest()
        ):
            self._release = Release.read(latest)
        return self._release

    def release_numbers(self) -> list[int]:
        return list(VersionStore(self.root / GOLD).complete)

    def at_release(self, release_number: int) -> Warehouse:
        """Return a copy of this instance pinned to the given published gold release."""
        reader = copy.copy(self)
        reader._release = Release.read(
            VersionStore(self.root / GOLD).complete[release_number]
        )
        return reader

    def log(self, layer: str) -> LoadLog:
        return LoadLog(self.root / layer / LOAD_LOG)

    def table_names(self, layer: str) -> list[str]:
        """List the published tables in a layer."""
        if layer == GOLD:
            return sorted(self.release().homes) if self.release() else []
        names = (name for name in (self.root / layer).names() if name != LOAD_LOG)
        return [
            name for name in names if VersionStore(self.root / layer / name).latest()
        ]

    def table_folder(self, layer: str, table: str) -> Location:
        """Return the location of a table's published version."""
        if layer == GOLD:
            version = self.release() and self.release().homes.get(table)
            folder = self.root / GOLD / version / table if version else None
        else:
            folder = VersionStore(self.root / layer / table).latest()
        if folder is None or not folder.exists():
            raise TableNotLoadedError(
                f"{layer}.{table} has not been loaded into {self.root.uri}"
            )
        return folder

    def table(self, layer: str, table: str) -> DataFrame:
        """Read a published table without ``sale_time``, which is available through ``timed_fact``."""
        return self._stored(layer, table).drop("sale_time")

    def quarantine(self, layer: str, table: str) -> DataFrame:
        return read_quarantine(self.table_folder(layer, table))

    def bronze(self, table: str) -> DataFrame:
        return self.table(BRONZE, table)

    def silver(self, table: str) -> DataFrame:
        return self.table(SILVER, table)

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.table(GOLD, dimension.table)

    def fact(self, channel: SalesChannel) -> DataFrame:
        return self.timed_fact(channel).drop("sale_time")

    def timed_fact(self, channel: SalesChannel) -> DataFrame:
        return self._stored(GOLD, channel.fact).selectExpr(
            "*", f"{date_from_key('date_key')} AS sale_date"
        )

    def resolve(
        self, rows: DataFrame, dimension: Dimension, how: str = "inner"
    ) -> DataFrame:
        """Look up dimension keys. Every line has a product, so even a large key broadcast is cheaper than a shuffle."""
        if dimension == PRODUCT and how == "inner":
            return lookup_join(
                rows,
                broadcast_if_small(self.member_keys(PRODUCT)),
                PRODUCT.business_key,
            )
        return super().resolve(rows, dimension, how)

    def write(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        measures: Mapping[str, str] | None = None,
    ) -> dict[str, int]:
        """Replace a bronze or silver table, or add a gold table to a ``new_release``; return its counts.

        If the write fails, readers keep seeing the previous contents.
        """
        if layer == GOLD:
            counts = write_table(
                df, self._release.folder / table, partition_by, measures
            )
            self._release.homes[table] = self._release.folder.name
            return counts
        with VersionStore(self.root / layer / table).publishing() as version:
            counts = write_table(df, version, partition_by, measures)
        if not self._is_trial:
            catalog.register_table_view(layer, table, version)
        return counts

    @contextmanager
    def new_release(self, as_of: date | None = None) -> Iterator[Warehouse]:
        """Yield a warehouse pinned to a draft of the next release, and publish the draft if the block succeeds.

        The draft inherits the latest release's tables without copying them and, by default, its as-of date.
        """
        releases = VersionStore(self.root / GOLD)
        draft = copy.copy(self)
        latest = (
            Release.read(releases.latest())
            if releases.latest()
            else Release(releases.folder, self.as_of, {})
        )
        with releases.publishing() as folder:
            release = draft._release = Release(
                folder, as_of or latest.as_of, dict(latest.homes)
            )
            yield draft
            release.save()
        self._release = release
        if as_of:
            self.keep_as_of(as_of)
        if not self._is_trial:
            for table in release.homes:
                catalog.register_table_view(GOLD, table, self.table_folder(GOLD, table))

    def _stored(self, layer: str, table: str) -> DataFrame:
        folder = self.table_folder(layer, table)
        # Versions are immutable, so their files only need to be listed once.
        if folder.uri not in self._versions_read:
            self._versions_read[folder.uri] = read_table(folder)
        return self._versions_read[folder.uri]
