from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import collect_sorted_rows
from tillhouse.operators.screening import validate_rows
from tillhouse.operators.stacking import create_literal_df
from tillhouse.storage.batches import DerivedTable, MergedTable
from tillhouse.storage.files import Location
from tillhouse.storage.journal import Journal
from tillhouse.storage.scratch import ScratchFolder, get_checkpoint_root, stage
from tillhouse.storage.tables import (
    read_quarantine,
    read_table,
    replace_table,
    write_table,
)
from tillhouse.storage.versions import VersionStore


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "table"))


def test_write_table_splits_valid_and_quarantined_rows(spark, folder):
    df = create_literal_df(
        spark, "id int, name string", [(1, "a"), (2, None), (-3, "c")]
    )
    counts = write_table(
        validate_rows(df, required=["name"], faults={"negative": "id < 0"}), folder
    )
    assert counts == {"rows_inserted": 1, "rows_quarantined": 2}
    assert collect_sorted_rows(read_table(folder)) == [(1, "a")]
    assert collect_sorted_rows(read_quarantine(folder)) == [
        (-3, "c", "negative"),
        (2, None, "missing_name"),
    ]


def test_failed_write_preserves_previous_version_and_needs_no_cleanup(spark, folder):
    replace_table(spark.range(2), folder)
    with pytest.raises(PySparkException, match="broken"):
        replace_table(
            spark.range(8).selectExpr("if(id = 7, raise_error('broken'), id) AS id"),
            folder,
        )
    assert read_table(VersionStore(folder).latest()).count() == 2
    assert replace_table(spark.range(3), folder).count() == 3


def test_stage_writes_to_session_checkpoint_dir(spark):
    assert all(
        get_checkpoint_root(spark).removeprefix("file:") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_spark)


def test_scratch_folder_cleanup_preserves_checkpoint_root(spark):
    with ScratchFolder(spark) as scratch:
        assert scratch.stage(spark.range(3)).count() == 3
    assert not scratch.exists()
    assert Path(get_checkpoint_root(spark).removeprefix("file:")).exists()


@pytest.mark.parametrize("batches_per_copy", [2, 50])
def test_merge_upserts_and_deletes_rows_by_key(spark, folder, batches_per_copy):
    table = MergedTable(folder, ["id"], "id int, value string", batches_per_copy)
    batches_and_results = [
        (
            [(1, "a", False), (1, "b", False), (2, "c", False), (3, None, True)],
            [(1, "a"), (1, "b"), (2, "c")],
        ),
        ([(1, "d", False), (4, "e", False)], [(1, "d"), (2, "c"), (4, "e")]),
        ([(2, None, True), (4, None, True)], [(1, "d")]),
        ([(4, "f", False)], [(1, "d"), (4, "f")]),
    ]
    assert collect_sorted_rows(table.read()) == []
    for batch_id, (changes, _) in enumerate(batches_and_results):
        for replayed_batch_id in (batch_id, batch_id, 0):
            table.merge(
                replayed_batch_id,
                create_literal_df(
                    spark, "id int, value string, is_deleted boolean", changes
                ),
            )
    for batch_id, (_, expected) in enumerate(batches_and_results):
        assert collect_sorted_rows(table.read(through=batch_id)) == expected


def test_journal_returns_history_only_for_keys_in_batch(spark, folder):
    journal = Journal(folder, ["id"])
    journal.append(0, spark.range(10))
    journal.append(0, spark.range(99))
    batch_df = journal.append(1, spark.range(4, 20, 4))
    journal.append(2, spark.range(20))
    assert collect_sorted_rows(journal.earlier_rows(1, batch_df)) == [(4,), (8,)]


def test_scan_size_per_batch_stays_bounded_as_journal_grows(spark, folder):
    """Each batch has 40 new keys, 10 from the previous batch, the very first key and an outlier that sorts last."""
    journal = Journal(folder, ["id"], batches_per_filing=4, rows_per_file=50)
    file_counts = []
    row_counts = []
    for batch_id in range(24):
        ids = [
            f"K{number:05d}"
            for number in {0, *range(40 * batch_id, 40 * batch_id + 50)}
        ] + [f"odd{batch_id}"]
        batch_df = journal.append(
            batch_id, create_literal_df(spark, "id string", zip(ids))
        )
        history_df = journal.earlier_rows(batch_id, batch_df)
        file_counts.append(len(history_df.inputFiles()))
        row_counts.append(
            sum(
                pq.read_metadata(urlparse(path).path).num_rows
                for path in history_df.inputFiles()
            )
        )
        if batch_id % 4 == 0:
            assert history_df.count() == batch_id + 10 * bool(batch_id)
    assert max(file_counts[12:]) <= max(file_counts[:12])
    assert max(row_counts[12:]) <= 1.1 * max(row_counts[:12])
    assert journal.all_rows(batch_df.schema).count() == 24 * 52 - 1


def test_journal_returns_all_rows_for_key_spanning_multiple_files(spark, folder):
    journal = Journal(folder, ["id"], batches_per_filing=1, rows_per_file=20)
    for batch_id in range(2):
        journal.append(
            batch_id,
            spark.range(100).selectExpr("if(id % 2 = 0, 50, id) AS id", "id AS value"),
        )
    batch_df = journal.append(2, spark.range(50, 52).selectExpr("id", "id AS value"))
    assert collect_sorted_rows(
        journal.earlier_rows(2, batch_df).groupBy("id").count()
    ) == [(50, 100), (51, 2)]


def test_recovers_unmerged_journal_batch_without_skipping_next_batch(spark, folder):
    Journal(folder / "journal", ["id"]).append(0, spark.range(1))
    table = DerivedTable(folder, ["id"], "id bigint", lambda events_df: events_df)
    assert table.apply_next(spark.range(1, 2)) == 1
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
