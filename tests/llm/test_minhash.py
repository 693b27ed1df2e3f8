import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    reference_connected_components,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.minhash import MinHash, signature_to_hex, likeness
from tillhouse.llm.permutations import Banding
from tillhouse.llm.words import LETTERS, HashedWords


def shingle_set(text):
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_word_hash_is_independent_of_case_and_position():
    words = HashedWords(pa.array(["Émile's 😀 cat", "", "CAT, émile; act"]), LETTERS)
    assert words.bounds.tolist() == [0, 3, 3, 6]
    assert words.spans(0).tolist() == [[0, 5], [6, 7], [10, 13]]
    assert [words.hashes.tolist().index(value) for value in words.hashes] == [
        0,
        1,
        2,
        2,
        0,
        5,
    ]
    assert HashedWords(pa.array(["cat"]), LETTERS).hashes[0] == words.hashes[2]


def test_chooses_most_selective_banding_within_false_negative_limit():
    assert Banding.catching(0.8, 128, 1e-3) == (18, 5)
    with pytest.raises(ValueError, match="cannot catch"):
        Banding.catching(0.01, 16, 1e-3)


def test_signature_similarity_approximates_jaccard(spark):
    original = make_random_text(0, 500)
    texts = [
        original.upper(),
        make_random_text(1, 500),
        None,
        *(mutate_text(original, count, count) for count in (2, 10, 40, 90)),
    ]
    signatures = MinHash().fingerprints("text", F.lit(original))
    pairs_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", signatures.alias("prints")
    )
    actual = collect_sorted_rows(
        pairs_df.select(
            "doc_id", likeness(F.col("prints")[0], F.col("prints")[1]).alias("likeness")
        )
    )
    expected = [
        jaccard_similarity(shingle_set(original), shingle_set(text)) for text in texts
    ]
    assert actual[:3] == [(0, 1.0), (1, 0.0), (2, 0.0)]
    assert [similarity for _, similarity in actual] == pytest.approx(expected, abs=0.12)


def test_signatures_are_equal_iff_shingle_sets_are_equal(spark):
    signatures_df = documents(spark, make_edge_case_rows()).select(
        "text", MinHash().fingerprints("text")[0].alias("signature")
    )
    actual = signatures_df.select(
        "text", signature_to_hex(F.col("signature"))
    ).collect()
    assert all(len(bytes.fromhex(hex_signature)) == 512 for _, hex_signature in actual)
    assert all(
        (a == b) == (shingle_set(text_a) == shingle_set(text_b))
        for (text_a, a), (text_b, b) in combinations(actual, 2)
    )


def test_duplicate_clusters_match_brute_force(spark):
    """Cover a large near-duplicate cluster, a chain of edits, and texts sharing a passage where only some match."""
    base_text = make_random_text(1, 200)
    edit_chain = [make_random_text(2, 100)]
    shared_passage = make_random_text(3, 80)
    for step in range(15):
        edit_chain.append(mutate_text(edit_chain[-1], step, 2))
    suffixes = [make_random_text(100 + i // 2, 14) + f" end{i}" * 4 for i in range(60)]
    texts = [
        *[base_text] * 30,
        *(mutate_text(base_text, n, 1 + n % 6) for n in range(60)),
        *edit_chain,
    ]
    texts += [f"{shared_passage} {suffix}" for suffix in suffixes]
    random.Random(0).shuffle(texts)
    rows = make_edge_case_rows() + list(enumerate(texts, 1_000))

    rows_with_id = sorted(
        ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
        reverse=True,
    )
    shingles = {doc_id: shingle_set(text) for doc_id, text in rows_with_id}
    components = reference_connected_components(
        shingles,
        (
            (a, b)
            for a, b in combinations(shingles, 2)
            if jaccard_similarity(shingles[a], shingles[b]) >= 0.8
        ),
    )
    actual = collect_sorted_rows(
        MinHash(block_size=8).duplicates(documents(spark, rows))
    )
    assert actual == sorted(pair for pair in components.items() if pair[0] != pair[1])


def test_finds_all_duplicates_when_long_texts_fill_blocks(spark):
    """All texts share a passage, but only those with the same random suffix are near-duplicates."""
    shared_passage = make_random_text(0, 30_000)
    rows = [
        (
            doc_id,
            f"{shared_passage} {make_random_text(1 + doc_id // 2, 4_500)} end{doc_id}",
        )
        for doc_id in range(10)
    ]
    actual = collect_sorted_rows(
        MinHash(block_size=6).duplicates(documents(spark, rows))
    )
    assert actual == [(doc_id, doc_id - 1) for doc_id in range(1, 10, 2)]


def test_empty_input_returns_no_duplicates(spark):
    assert MinHash().duplicates(documents(spark, [])).collect() == []
