from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest

from tests.llm.support import (
    documents,
    ids_to_bytes,
    ids_crc32,
    encode_with_tokenizers,
    make_edge_case_rows,
    read_documents,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from tillhouse.llm.packing_plan import solve_knapsack, plan_sequences, solve_relaxation
from tillhouse.llm.queries import packed_pieces
from tillhouse.llm.vocabulary import DocumentEncoder, resolve_tokenizer_path

TOKENIZER_NAME = "byte_bpe_50k.json"


def expected_pieces(rows, capacity):
    for (doc_id, _), ids in zip(
        rows,
        encode_with_tokenizers(TOKENIZER_NAME, [text for _, text in rows]),
        strict=True,
    ):
        ids = [*ids, 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, ids[start:end]


def validate_and_group_pieces(pieces, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, end = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [piece.offset for piece in sequence_pieces] == offsets
        assert end <= capacity
    return sequences


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


def test_knapsack_finds_maximum_value_for_every_capacity():
    prices = np.array([0, 0, 1.5, 3.1, 0, 5.3, 5.9, 0, 8.0, 0, 0, 0])
    candidates = [
        items
        for count in range(6)
        for items in combinations_with_replacement((2, 3, 5, 6, 8), count)
    ]
    expected = [
        max(prices[list(items)].sum() for items in candidates if sum(items) <= capacity)
        for capacity in range(len(prices))
    ]
    assert solve_knapsack(prices)[0] == pytest.approx(expected)


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    lengths = ([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12) * 10
    assert best_fit_decreasing(lengths, 100) == 110
    assert plan_sequences(np.bincount(lengths, minlength=101)).total() == 90


@pytest.mark.parametrize(
    ("shortest", "longest"),
    [(1, 200), (20, 100), (45, 80), (60, 140), (101, 200), (7, 7)],
)
def test_plan_has_one_slot_per_piece_and_is_no_worse_than_best_fit(shortest, longest):
    lengths = (
        np.random.default_rng(longest).integers(shortest, longest + 1, 2_000).tolist()
    )
    plan = plan_sequences(np.bincount(lengths, minlength=201))
    assert Counter(
        length for configuration in plan.elements() for length in configuration
    ) == Counter(lengths)
    assert max(map(sum, plan)) <= 200
    assert plan.total() <= best_fit_decreasing(lengths, 200)


def test_plan_is_compact_and_near_optimal_for_billions_of_pieces():
    demand = np.append(
        0, np.random.default_rng(0).integers(10**9, 10**10, 256) // np.arange(1, 257)
    )
    plan = plan_sequences(demand)
    slot_counts = np.zeros_like(demand)
    for configuration, num_sequences in plan.items():
        np.add.at(slot_counts, list(configuration), num_sequences)
    assert slot_counts.tolist() == demand.tolist()
    assert len(solve_relaxation(demand)) <= 256
    assert plan.total() <= 1.001 * (demand @ np.arange(257)) / 256


def test_chunks_packs_and_assembles_edge_case_rows(spark, many_partitions):
    pieces_df = chunk_documents(
        documents(spark, make_edge_case_rows()),
        DocumentEncoder(spark, resolve_tokenizer_path(TOKENIZER_NAME), 0),
        64,
    )
    packed_df = pack_pieces(pieces_df, 64)
    actual = packed_df.collect()
    expected = [
        (*piece, ids_to_bytes(ids))
        for *piece, ids in expected_pieces(make_edge_case_rows(), 64)
    ]
    assert Counter(row[:5] for row in actual) == Counter(expected)
    expected_sequences = {
        sequence_id: b"".join(piece.ids for piece in sequence_pieces)
        for sequence_id, sequence_pieces in validate_and_group_pieces(
            actual, 64
        ).items()
    }
    assert (
        dict(collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
        == expected_sequences
    )


def test_packs_all_identical_pieces_and_preserves_extra_columns(spark, many_partitions):
    pieces_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 6, 2) AS length", "'kept' AS row", "'replaced' AS offset"
    )
    actual = pack_pieces(pieces_df, 10).collect()
    assert Counter(row[:2] for row in actual) == {(6, "kept"): 300, (2, "kept"): 600}
    assert sorted(validate_and_group_pieces(actual, 10)) == list(range(300))


def test_empty_input_returns_no_pieces(spark):
    pieces_df = chunk_documents(
        documents(spark, []),
        DocumentEncoder(spark, resolve_tokenizer_path(TOKENIZER_NAME), 0),
        64,
    )
    assert pack_pieces(pieces_df, 64).collect() == []


def test_rejects_oversized_or_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.sql("SELECT explode(array(3, 11, NULL)) AS length"), 10)


def test_packs_corpus_within_one_sequence_of_lower_bound(spark, extracts):
    actual = packed_pieces(spark, extracts).collect()
    rows = [(doc["doc_id"], doc["text"]) for doc in read_documents(extracts)]
    expected = [(*piece, ids_crc32(ids)) for *piece, ids in expected_pieces(rows, 2048)]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert (
        len(validate_and_group_pieces(actual, 2048))
        <= np.ceil(sum(row.length for row in actual) / 2048) + 1
    )
