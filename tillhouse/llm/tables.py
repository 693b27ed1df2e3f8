"""Helpers for reading corpus tables and processing their text in Python in size-bounded blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.dedup import first_per_key
from tillhouse.session import apply_job_settings
from tillhouse.storage.scratch import stage

# Small blocks keep per-character arrays in the CPU cache; large blocks contain more repeated words.
SMALL_BLOCK_BYTES = 1 << 18
LARGE_BLOCK_BYTES = 12 << 20
# Limit Arrow batches by bytes as well as rows, so that each fits in one large block.
_TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "10m"}

# A row of two ids takes 16 bytes, so the broadcast stays within 64 MB.
MAX_BROADCAST_IDS = 4_000_000

_CELLS_PER_SLICE = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table whose few small files would leave cores idle. Larger tables are returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        0 < len(df.inputFiles()) < parallelism
        and df.rdd.getNumPartitions() <= parallelism
    )
    return df.repartition(parallelism) if is_small else df


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    apply_job_settings(docs.sparkSession, _TEXT_SPARK_CONF)
    return docs.selectExpr(
        "cast(doc_id AS bigint) AS doc_id", "coalesce(cast(text AS string), '') AS text"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts first for each non-null ``doc_id``. Text is shuffled only if duplicates exist."""
    valid_docs = docs.where("doc_id IS NOT NULL")
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    row_structs = valid_docs.selectExpr("doc_id", "struct(*) AS row")
    return first_per_key(row_structs, ["doc_id"], ["row.text", "to_json(row)"]).select(
        "row.*"
    )


def materialise_ids(ids: DataFrame) -> DataFrame:
    """Materialise one or two id columns, adding a broadcast hint if small enough so joins avoid shuffling text."""
    staged = stage(ids)
    return F.broadcast(staged) if staged.count() <= MAX_BROADCAST_IDS else staged


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized blocks of rows, each with at most ``block_bytes`` of text before its last row.

    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 64
            end_offsets = np.cumsum(sizes)
            block_ids = (
                (end_offsets - sizes)
                * -(-end_offsets[-1] // block_bytes)
                // end_offsets[-1]
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(block_ids)) + 1), batch.num_rows]
            ):
                yield _replace_invalid_utf8(batch.slice(start, end - start))


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    columns_ddl: str,
    block_bytes: int = SMALL_BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to text blocks without a shuffle, returning ``doc_id`` and the computed columns per document."""
    schema = StructType.fromDDL(f"doc_id bigint, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            yield pa.record_batch(
                [block["doc_id"], *func(block["text"])], schema=arrow_schema
            )

    return select_texts(docs).mapInArrow(map_batches, schema)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep rows whose text satisfies ``predicate``, preserving all columns. Null text is passed as an empty string."""
    apply_job_settings(docs.sparkSession, _TEXT_SPARK_CONF)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = iter_text_blocks(
                [pa.record_batch({"text": batch["text"].cast("string").fill_null("")})],
                SMALL_BLOCK_BYTES,
            )
            yield batch.filter(
                np.concatenate([predicate(block["text"]) for block in blocks])
            )

    renamed = docs.toDF(
        *(
            name if name == "text" else f"column{n}"
            for n, name in enumerate(docs.columns)
        )
    )
    return renamed.mapInArrow(filter_batches, renamed.schema).toDF(*docs.columns)


def sum_over_batches(
    df: DataFrame,
    compute_terms: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the arrays returned by ``compute_terms`` across all batches.

    Each partition emits its partial sum in slices, which are aggregated on the executors so that the driver collects
    only one array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (term for batch in batches for term in compute_terms(batch)),
            np.zeros(shape),
        ).ravel()
        if total.any():
            bounds = np.append(np.arange(0, len(total), _CELLS_PER_SLICE), len(total))
            yield pa.record_batch(
                {"start": bounds[:-1], "cells": pa.ListArray.from_arrays(bounds, total)}
            )

    slices = df.mapInArrow(sum_partition, "start bigint, cells array<double>").groupBy(
        "start"
    )
    total = np.zeros(shape)
    for start, cells in slices.agg(Summarizer.sum(array_to_vector("cells"))).collect():
        total.flat[start : start + len(cells)] = cells.toArray()
    return total


def _replace_invalid_utf8(block: pa.RecordBatch) -> pa.RecordBatch:
    texts = block["text"]
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        repaired = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return block.set_column(
            block.schema.get_field_index("text"), "text", pa.array(repaired, texts.type)
        )
    return block
