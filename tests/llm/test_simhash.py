import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    reference_connected_components,
    read_documents,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.hamming import (
    allocate_thresholds,
    partition_bits,
    find_hamming_edges,
)
from tillhouse.llm.queries import simhash_components
from tillhouse.llm.simhash import simhash_fingerprints, simhash_groups
from tillhouse.storage.scratch import ScratchFolder


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    ).tolist()


def reference_simhash_groups(rows):
    rows = sorted(
        (doc_id, plain_fingerprint(text)) for doc_id, text in rows if doc_id is not None
    )
    components = reference_connected_components(
        range(len(rows)), find_close_pairs([value for _, value in rows], 3)
    )
    return [(*row, rows[components[i]][0]) for i, row in enumerate(rows)]


def test_shingles_span_chunk_boundaries_in_long_texts(spark):
    gap = " " * 150_000
    texts = [
        make_random_text(0, 50_000),
        gap,
        f"one{gap}two",
        gap.join("abcd") + gap,
        f"a {'B' * 250_000} c d",
    ]
    actual = collect_sorted_rows(
        simhash_fingerprints(documents(spark, list(enumerate(texts))))
    )
    assert [value % (1 << 64) for _, value in actual] == list(
        map(plain_fingerprint, texts)
    )


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.insert(
        np.random.default_rng(0).exponential(size=(3, 50, 4)).cumsum(axis=2),
        0,
        0,
        axis=2,
    )
    feasible = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for i, actual in enumerate(allocate_thresholds(costs).T):
        assert tuple(actual) == min(
            feasible,
            key=lambda allocation: costs[range(3), i, np.add(allocation, 1)].sum(),
        )


def test_assigns_correlated_bits_to_same_partition():
    bits = np.random.default_rng(0).integers(2, size=(2_000, 65)).astype(float)
    bits[:1_000, 0:64:4], bits[:, 64] = bits[:1_000, :1], 1
    partitions = partition_bits(bits.T @ bits, 4)
    assert sorted(bit for partition in partitions for bit in partition) == list(
        range(64)
    )
    assert list(range(0, 64, 4)) in map(sorted, partitions)


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_hamming_edge_components_match_brute_force(spark, many_partitions, distance):
    rng = np.random.default_rng(distance)

    def flip_random_bits(value, bit_width, num_flips):
        return value ^ sum(
            1 << int(bit) for bit in rng.choice(bit_width, num_flips, replace=False)
        )

    base_values = rng.integers(1 << 64, size=600, dtype=np.uint64).tolist()
    neighbours = [
        flip_random_bits(value, 64, distance + i % 2)
        for i, value in enumerate(base_values)
    ]
    dense_cluster = [flip_random_bits(base_values[0], 26, 7) for _ in range(600)]
    values = np.unique(
        np.array(
            [0, 1 << 63, (1 << 64) - 1, *base_values, *neighbours, *dense_cluster],
            np.uint64,
        )
    )
    signed = values.view(np.int64).tolist()
    with ScratchFolder(spark) as scratch:
        fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed}))
        edges = find_hamming_edges(
            fingerprints_df, distance, scratch, tile_size=8
        ).collect()
    expected_edges = (
        (signed[a], signed[b]) for a, b in find_close_pairs(values, distance)
    )
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected_edges)


def test_groups_edge_case_rows_and_large_duplicate_cluster(spark, many_partitions):
    original = make_random_text(0, 400)
    rows = (
        make_edge_case_rows()
        + [(200 + n, original) for n in range(50)]
        + [(300 + n, f"{original} {n}") for n in range(50)]
    )
    actual = simhash_groups(documents(spark, rows)).collect()
    assert sorted(
        (doc_id, value % (1 << 64), group) for doc_id, value, group in actual
    ) == reference_simhash_groups(rows)


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_corpus_groups_match_brute_force(spark, extracts):
    expected = reference_simhash_groups(
        (doc["doc_id"], doc["text"]) for doc in read_documents(extracts)
    )
    assert collect_sorted_rows(simhash_components(spark, extracts)) == [
        (n, f"{value:016x}", group) for n, value, group in expected
    ]
