"""Tests for cancellation of in-progress table loads when another table fails."""

import threading

import pytest

from tests.support import collect_sorted_rows
from tillhouse.plans.runner import LoadFailed, load_tables
from tillhouse.storage.files import Location
from tillhouse.storage.load_log import LoadLog


@pytest.mark.parametrize(
    ("all_or_none", "naps", "kept"),
    [(True, 300, []), (False, 5, [("slow", "SUCCESS")])],
)
def test_failure_cancels_other_tables_only_in_atomic_load(
    spark, tmp_path, all_or_none, naps, kept
):
    log = LoadLog(Location(spark, str(tmp_path)))
    started = threading.Event()

    def load_table(table):
        if table == "faulty":
            started.wait()
            raise ValueError("made to fail")
        started.set()
        for _ in range(naps):
            spark.range(0, 1, 1, 1).selectExpr(
                "java_method('java.lang.Thread', 'sleep', 100L + id)"
            ).collect()
        return {"rows_inserted": naps}

    with pytest.raises(LoadFailed, match="failed at faulty"):
        load_tables(
            spark,
            log.start_load("load"),
            {"slow": (), "faulty": ()},
            load_table,
            all_or_none,
        )
    assert collect_sorted_rows(log.entries(), "table_name", "status") == [
        ("faulty", "FAILED"),
        *kept,
    ]
