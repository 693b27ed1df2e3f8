"""Load a layer's tables concurrently and write a log entry for each."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillhouse.storage.load_log import LoadAttempt

# Concurrent loads let small tables use the cores left idle by a large table's straggler tasks.
MAX_CONCURRENT_TABLES = 8

_CANCEL_INTERVAL_SECONDS = 0.2


class LoadFailed(RuntimeError):
    """Raised when a table fails to load. The original error is written to the layer's log and chained as the cause."""

    def __init__(self, job_name: str, table: str):
        super().__init__(f"{job_name} failed at {table}")
        self.table = table


class JobThreads(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group, tags and scheduler pool."""

    def __init__(self, spark: SparkSession):
        super().__init__(MAX_CONCURRENT_TABLES)
        self._spark = spark

    def submit(self, fn: Callable, /, *args: object) -> Future:
        return super().submit(inheritable_thread_target(self._spark)(fn), *args)


@contextmanager
def logging_failure(attempt: LoadAttempt, table: str) -> Iterator[datetime]:
    """Yield the start time of a step. If the step raises, log the failure and raise ``LoadFailed``."""
    started_at = datetime.now(timezone.utc)
    try:
        yield started_at
    except Exception as error:
        attempt.failed(table, started_at, error)
        raise LoadFailed(attempt.job_name, table) from error


def load_tables(
    spark: SparkSession,
    attempt: LoadAttempt,
    dependencies: Mapping[str, Iterable[str]],
    load_table: Callable[[str], Mapping[str, int]],
    all_or_none: bool = False,
) -> None:
    """Call ``load_table`` for each table that the attempt has not finished, once its upstream tables are loaded.

    ``dependencies`` must be in topological order. After a failure no new loads start, but running loads finish and
    their output is kept. With ``all_or_none`` that output would be discarded, so they are cancelled and not logged.
    """
    stopped = threading.Event()
    sc = spark.sparkContext
    job_tag = f"{attempt.job_name}-{uuid.uuid4().hex}"
    cancelled = threading.Event()

    def run_load(table: str, upstream_futures: list[Future]) -> None:
        wait(upstream_futures)
        if stopped.is_set():
            return
        with logging_failure(attempt, table) as started_at:
            sc.addJobTag(job_tag)
            try:
                attempt.succeeded(table, started_at, load_table(table))
            except Exception:
                stopped.set()
                if not cancelled.is_set():
                    raise
            finally:
                sc.removeJobTag(job_tag)

    futures: dict[str, Future] = {}
    with JobThreads(spark) as pool:
        for table, upstream_tables in dependencies.items():
            if table not in attempt.finished:
                upstream_futures = [
                    futures[name] for name in upstream_tables if name in futures
                ]
                futures[table] = pool.submit(run_load, table, upstream_futures)
        running = wait(futures.values(), return_when=FIRST_EXCEPTION).not_done
        # Cancel repeatedly: a load runs several Spark jobs, and a single cancellation could fall between two of them.
        while all_or_none and running:
            cancelled.set()
            sc.cancelJobsWithTag(job_tag)
            running = wait(running, _CANCEL_INTERVAL_SECONDS).not_done
    for future in futures.values():
        future.result()
