"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.packing_plan import Configuration, plan_sequences
from tillhouse.llm.ragged import (
    lengths_to_bounds,
    bounds_to_row_indices,
    places,
    to_binary,
)
from tillhouse.llm.tables import LARGE_BLOCK_BYTES, iter_text_blocks, select_texts
from tillhouse.llm.vocabulary import DocumentEncoder
from tillhouse.operators.numbering import add_running_totals
from tillhouse.storage.scratch import stage


def chunk_documents(
    docs: DataFrame, encode: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenise and split texts into pieces: ``doc_id``, ``piece``, ``start`` offset, ``length`` and binary ``ids``.

    Each piece has ``capacity`` tokens, except a document's first, which may be shorter. Every row produces pieces,
    including rows with duplicate or null ids. A null or empty text produces one piece with the end-of-text token.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, LARGE_BLOCK_BYTES // 2):
            ids, bounds = encode(block["text"])
            token_counts = np.diff(bounds)
            piece_bounds = lengths_to_bounds(-(-token_counts // capacity))
            doc_idx = bounds_to_row_indices(piece_bounds)
            piece_idx = places(piece_bounds)
            start = np.maximum(
                piece_idx * capacity - -token_counts[doc_idx] % capacity, 0
            )
            split_offsets = np.append(bounds[doc_idx] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": np.diff(split_offsets),
                    "ids": to_binary(ids, split_offsets).cast(pa.binary()),
                }
            )

    return select_texts(docs).mapInArrow(
        chunk_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, replacing those columns if present.

    Only the ``length`` histogram is collected and only the resulting plan is broadcast; both are bounded by the
    capacity. Pieces and slots are both numbered in length order and the n-th piece gets the n-th slot, so a skewed
    length is spread across tasks. Other columns, such as the token ids, are staged once and joined back at the end.
    Empty input returns no rows. Raises ValueError if a length is null or outside 1 to ``capacity``.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    staged = stage(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"), "length", row_id
        )
    )
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in (
        staged.groupBy(F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)"))
        .count()
        .collect()
    ):
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length between 1 and {capacity}.")
    numbered = add_running_totals(
        staged.select("length", "row"), ["length", "row"], {"pieces": "1"}
    )
    slot_runs = pieces.sparkSession.sparkContext.broadcast(
        _compute_slot_runs(plan_sequences(demand))
    )

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_slots(piece_indices: pa.Array) -> pa.Array:
        first_slots, first_sequences, offsets = slot_runs.value
        slot_idx = piece_indices.to_numpy()
        run_idx = np.searchsorted(first_slots, slot_idx, "right") - 1
        sequence_ids = first_sequences[run_idx] + slot_idx - first_slots[run_idx]
        return pa.StructArray.from_arrays(
            [sequence_ids, offsets[run_idx]], ["sequence_id", "offset"]
        )

    assignments = numbered.select(
        "row", assign_slots(F.col("running_pieces") - 1).alias("place")
    )
    return staged.join(assignments, "row").select("piece.*", "place.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, binary ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    ids_expr = (
        "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids"
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id", ids_expr, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def _compute_slot_runs(
    plan: Counter[Configuration],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's first slot, first sequence and offset. A run is one offset across a configuration's sequences."""
    runs, first_sequence = [], 0
    for lengths, num_sequences in plan.items():
        for length, offset in zip(
            lengths, accumulate(lengths, initial=0), strict=False
        ):
            runs.append((length, first_sequence, offset, num_sequences))
        first_sequence += num_sequences
    _, first_sequences, offsets, sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 4).T
    )
    return lengths_to_bounds(sizes)[:-1], first_sequences, offsets
