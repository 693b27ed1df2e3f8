"""Sampling and deduplication of labelled texts for classifier training."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.permutations import Banding, compute_signatures
from tillhouse.llm.tables import (
    SMALL_BLOCK_BYTES,
    materialise_ids,
    iter_text_blocks,
    select_texts,
)
from tillhouse.llm.words import NOT_WHITE_SPACE, HashedWords
from tillhouse.storage.scratch import ScratchFolder

MAX_LABELS = 2_000

_NEAR_DUPLICATE_BANDING = Banding(bands=8, rows=3)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null IDs."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def join_labels(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Join on ``doc_id``, returning ``text`` with each distinct non-null value of the integer column ``label_col``."""
    valid_labels = materialise_ids(
        labels.select("doc_id", label_col).dropna().distinct()
    )
    return select_texts(docs).join(valid_labels, "doc_id").select("text", label_col)


def balanced_sample(
    examples: DataFrame, max_rows: int, scratch: ScratchFolder
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows of ``text`` and non-null ``label``, roughly balanced across labels.

    The sampling key ``lot`` is the text's hash scaled by its class size. Rows with the lowest keys are selected, so the
    sample is independent of row order, rare classes are kept in full, and duplicate texts count once.
    """
    labelled = examples.selectExpr("string(text) AS text", "label").filter(
        "label IS NOT NULL"
    )
    class_counts = labelled.groupBy("label").count().take(MAX_LABELS + 1)
    if len(class_counts) > MAX_LABELS:
        raise ValueError(f"A classifier can learn at most {MAX_LABELS} labels.")
    class_size = (
        F.create_map(*(F.lit(value) for row in class_counts for value in row))[
            F.col("label")
        ]
        if class_counts
        else F.lit(0)
    )
    keyed = labelled.withColumn(
        "lot", (F.xxhash64("text") / 2.0**64 + 0.5) * class_size
    )
    sample = scratch.stage(
        keyed.filter(F.col("lot") < max_rows / max(len(class_counts), 1)).distinct()
    )
    first_excluded = sample.select("lot").orderBy("lot").offset(max_rows).first()
    return (
        sample.filter(F.col("lot") < first_excluded.lot) if first_excluded else sample
    )


def drop_sample_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates, keeping rows that have the lowest ``lot`` in all of their MinHash buckets.

    Otherwise, a text with many edited copies would make all of its words appear predictive of its label.
    """

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, SMALL_BLOCK_BYTES):
            shingles = HashedWords(block["text"], NOT_WHITE_SPACE).shingles(5)
            bucket_keys = _NEAR_DUPLICATE_BANDING.keys(
                compute_signatures(
                    *shingles,
                    _NEAR_DUPLICATE_BANDING.bands * _NEAR_DUPLICATE_BANDING.rows,
                )
            ).view(np.int64)
            sampling_keys = np.repeat(
                block["lot"].to_numpy(), _NEAR_DUPLICATE_BANDING.bands
            )
            yield pa.record_batch({"lot": sampling_keys, "bucket": bucket_keys.ravel()})

    bucket_entries = sample.mapInArrow(assign_buckets, "lot double, bucket bigint")
    min_key_counts = (
        bucket_entries.groupBy("bucket")
        .agg(F.min("lot").alias("lot"))
        .groupBy("lot")
        .count()
    )
    return sample.join(
        materialise_ids(
            min_key_counts.filter(
                F.col("count") >= _NEAR_DUPLICATE_BANDING.bands
            ).select("lot")
        ),
        "lot",
        "left_semi",
    )
