"""The append-only log of a layer's table loads."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from itertools import takewhile

from pyspark.sql import DataFrame

from tillhouse.storage.files import Location

SUCCESS = "SUCCESS"
FAILED = "FAILED"

LOG_SCHEMA = (
    "log_id bigint, job_name string, load_no int, attempt int, table_name string, started_at timestamp,"
    " ended_at timestamp, duration_seconds double, rows_inserted bigint, status string, error_message string,"
    " counts map<string, bigint>"
)

_logger = logging.getLogger(__name__)


class LoadLog:
    """Stores one JSON file per entry, so each entry is durable as soon as its table load finishes.

    ``load_no`` numbers a layer's loads and ``attempt`` numbers the attempts of one load. Only one load runs at a time.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def entries(self) -> DataFrame:
        """Return all entries; ``log_id`` numbers them from 1 in completion order."""
        paths = [self.folder.uri] if self.folder.exists() else []
        return self.folder.spark.read.schema(LOG_SCHEMA).json(paths)

    def last_load(self) -> DataFrame:
        """Return the entries of the most recent load, across all its attempts."""
        return self.entries().filter(f"load_no = {self._last_entry()['load_no']}")

    def start_load(self, job_name: str) -> LoadAttempt:
        last_entry = self._last_entry()
        return LoadAttempt(
            self.folder,
            job_name,
            last_entry["load_no"] + 1,
            attempt=1,
            finished=frozenset(),
        )

    def resume_load(self, job_name: str) -> LoadAttempt:
        """Start a new attempt of the most recent load, carrying over the tables that already succeeded."""
        last_entry = self._last_entry()
        if not last_entry["load_no"]:
            return self.start_load(job_name)
        entries = takewhile(
            lambda entry: entry["load_no"] == last_entry["load_no"],
            self._newest_first(),
        )
        finished = frozenset(
            entry["table_name"] for entry in entries if entry["status"] == SUCCESS
        )
        return LoadAttempt(
            self.folder,
            job_name,
            last_entry["load_no"],
            last_entry["attempt"] + 1,
            finished,
        )

    def _last_entry(self) -> dict:
        return next(self._newest_first(), {"load_no": 0})

    def _newest_first(self) -> Iterator[dict]:
        """Iterate over entries newest first, skipping empty files left by a writer killed before it could write."""
        contents = (
            (self.folder / name).read_text() for name in reversed(self.folder.names())
        )
        return (json.loads(content) for content in contents if content)


class LoadAttempt:
    """Appends the log entries of one attempt. Thread-safe, so concurrent table loads can share an instance."""

    def __init__(
        self,
        folder: Location,
        job_name: str,
        load_no: int,
        attempt: int,
        finished: frozenset[str],
    ):
        self.job_name = job_name
        self.finished = finished
        self._folder = folder
        self._identity = {"job_name": job_name, "load_no": load_no, "attempt": attempt}
        self._entries = len(folder.names())
        self._lock = threading.Lock()

    def succeeded(
        self, table: str, started_at: datetime, counts: Mapping[str, int]
    ) -> None:
        self._append(
            table,
            started_at,
            status=SUCCESS,
            rows_inserted=counts["rows_inserted"],
            counts=counts,
        )
        _logger.info(
            "%s: %s loaded, %d rows", self.job_name, table, counts["rows_inserted"]
        )

    def failed(self, table: str, started_at: datetime, error: Exception) -> None:
        self._append(
            table,
            started_at,
            status=FAILED,
            error_message=f"{type(error).__name__}: {error}",
        )

    def _append(self, table: str, started_at: datetime, **outcome: object) -> None:
        with self._lock:
            ended_at = datetime.now(timezone.utc)
            entry = {
                "log_id": self._entries + 1,
                **self._identity,
                "table_name": table,
                "started_at": started_at.isoformat(),
                "ended_at": ended_at.isoformat(),
                "duration_seconds": (ended_at - started_at).total_seconds(),
                **outcome,
            }
            (self._folder / f"{entry['log_id']:010d}.json").create_file(
                json.dumps(entry)
            )
            self._entries += 1
