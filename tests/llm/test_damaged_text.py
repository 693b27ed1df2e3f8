"""Tests for invalid UTF-8, which a crawled corpus can contain because Parquet does not validate strings."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import make_random_text
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.tables import filter_by_text, read_table

# Synthetic test data: invalid bytes, a lone surrogate, an overlong encoding and a truncated multi-byte sequence.
CORRUPT_SUFFIXES = [
    b"",
    b"caf\xe9 \xff\x80 au lait",
    b"\xed\xa0\x80",
    b"a\xc0\xafb All rights reserved",
    b"5 \xe2\x82",
]
TEXTS = [
    make_random_text(seed, 30).encode()
    + b" idiot " * (seed % 2)
    + CORRUPT_SUFFIXES[seed % 5]
    for seed in range(60)
]


def write_corpus(corpus_dir, texts):
    ids = range(len(texts))
    pq.write_table(
        pa.table({"doc_id": ids, "text": texts, "lang": ["aa"] * len(ids)}),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": [n % 2 for n in ids]}),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def damaged(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("damaged"), pa.array(TEXTS).view(pa.string())
    )


@pytest.fixture(scope="module")
def repaired(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("repaired"),
        [text.decode(errors="replace") for text in TEXTS],
    )


def signatures(spark, source):
    return read_table(spark, source, "documents").select(
        "doc_id", MinHash().fingerprints("text").alias("prints")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.stored_token_ids,
        queries.byte_pair_round_trip,
        queries.simhash_components,
        queries.token_counts,
        queries.document_licences,
        signatures,
    ],
)
def test_invalid_utf8_is_treated_as_replacement_characters(
    spark, damaged, repaired, query
):
    assert sorted(query(spark, damaged).collect()) == sorted(
        query(spark, repaired).collect()
    )


def test_packing_handles_invalid_utf8(spark, damaged, repaired):
    actual_df, expected_df = (
        queries.packed_pieces(spark, corpus) for corpus in (damaged, repaired)
    )
    assert collect_sorted_rows(actual_df, "doc_id", "ids_crc32") == collect_sorted_rows(
        expected_df, "doc_id", "ids_crc32"
    )


def test_classifiers_train_on_invalid_utf8(spark, damaged):
    assert collect_sorted_rows(
        queries.document_languages(spark, damaged), "lang_pred"
    ) == [("aa",)] * len(TEXTS)
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, damaged), "doc_id", "predicted"
    ) == [(n, n % 2) for n in range(60)]


def test_filter_by_text_preserves_invalid_utf8_bytes(spark, damaged):
    filtered_df = filter_by_text(
        read_table(spark, damaged, "documents"),
        lambda texts: list(map(bool, texts.to_pylist())),
    )
    assert sorted(
        bytes(text) for (text,) in filtered_df.selectExpr("binary(text)").collect()
    ) == sorted(TEXTS)
