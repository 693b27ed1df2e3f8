from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import (
    documents,
    ids_to_bytes,
    ids_crc32,
    encode_with_tokenizers,
    make_edge_case_rows,
    make_random_text,
    read_documents,
    edge_case_text_strategy,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import vocabulary
from tillhouse.llm.addressable_codes import SegmentReader, choose_widths, write_segment
from tillhouse.llm.queries import stored_token_ids
from tillhouse.llm.token_store import TokenStore
from tillhouse.llm.vocabulary import DocumentEncoder, resolve_tokenizer_path

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encoders(spark):
    return {
        name: DocumentEncoder(spark, resolve_tokenizer_path(name), end_id=1)
        for name in (WORDS, BYTES)
    }


def serialize_segment(ids, levels):
    sink = pa.BufferOutputStream()
    write_segment(sink, np.array([-5]), ids, np.array([0, len(ids)]), levels)
    return sink.getvalue()


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, derandomize=True)
@given(texts=strategies.lists(edge_case_text_strategy, min_size=1, max_size=8))
def test_per_word_encoding_matches_full_text_encoding(encoders, name, texts):
    ids, offsets = encoders[name](pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        [*text_ids, 1] for text_ids in encode_with_tokenizers(name, texts)
    ]


@pytest.mark.parametrize(
    ("memory_bytes", "asked_again"), [(1_000, ["c"]), (0, ["c", "a"])]
)
def test_words_are_cached_until_cache_is_full(monkeypatch, memory_bytes, asked_again):
    def encode_uppercase(words):
        calls.append(words.to_pylist())
        return pa.array([word.upper() for word in calls[-1]], pa.large_binary())

    monkeypatch.setattr(vocabulary, "_MEMORY_BYTES", memory_bytes)
    calls = []
    cached_encode = vocabulary.memoise_by_word(encode_uppercase, {})
    actual = [
        cached_encode(pa.array(list(words), pa.large_string())).to_pylist()
        for words in ("ab", "ca")
    ]
    assert actual == [[b"A", b"B"], [b"C", b"A"]]
    assert calls == [["a", "b"], asked_again]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_latin_greek_and_cyrillic_ids_match_reference_tokenizer(encoders, name):
    text = make_random_text(
        0, 20_000, list(filter(str.isalpha, map(chr, range(0x600))))
    )
    assert encoders[name](pa.array([text]))[0].tolist() == [
        *encode_with_tokenizers(name, [text])[0],
        1,
    ]


def test_alphabetic_added_token_is_matched_inside_word(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    tokenizer.add_special_tokens(["STOP"])
    tokenizer.save(str(tmp_path / "added.json"))
    ids, _ = DocumentEncoder(spark, str(tmp_path / "added.json"), end_id=0)(
        pa.array(["go nonSTOP on"])
    )
    assert ids.tolist() == [*tokenizer.encode("go nonSTOP on").ids, 0]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    ids, _ = DocumentEncoder(spark, str(tmp_path / "prefixed.json"), end_id=0)(
        pa.array(["one, two.\nthree"])
    )
    assert ids.tolist() == [*tokenizer.encode("one, two.\nthree").ids, 0]


@pytest.mark.parametrize("levels", [1, 2, 3, 6])
@pytest.mark.parametrize(
    ("count", "bits"), [(1, 0), (64, 9), (512, 16), (513, 32), (20_000, 17)]
)
def test_ids_round_trip_with_random_access_and_bulk_reads(levels, count, bits):
    rng = np.random.default_rng(count)
    ids = (
        rng.integers(1 << bits, size=count) >> rng.integers(bits + 1, size=count)
    ).astype(np.uint32)
    segment = SegmentReader(pa.BufferReader(serialize_segment(ids, levels)))
    positions = rng.permutation(count)
    assert len(segment.levels) <= levels
    assert segment.all_ids().tolist() == ids.tolist()
    assert segment.ids_at(positions).tolist() == ids[positions].tolist()
    assert [array.tolist() for array in segment.documents()] == [[-5], [0, count]]
    with pytest.raises(IndexError):
        segment.ids_at([count])


def test_rare_large_ids_use_separate_level():
    assert choose_widths(np.array([15] * 1000 + [50_000], np.uint32), 3) == [4, 12]


def test_single_id_lookup_reads_few_pages_of_large_file():
    class ByteCountingReader:
        read = 0

        def read_at(self, size, offset):
            self.read += size
            return data.slice(offset, min(size, data.size - offset))

    ids = np.minimum(np.random.default_rng(0).zipf(1.2, 1_000_000), 50_000).astype(
        np.uint32
    )
    data = serialize_segment(ids, 3)
    file = ByteCountingReader()
    position = np.flatnonzero(ids == 50_000)[-1]
    assert SegmentReader(file).ids_at([position]).tolist() == [50_000]
    assert file.read < 50_000 < 1_000_000 < data.size < 2 * len(ids)


def test_edge_case_rows_are_stored_in_order_and_readable_by_position(
    spark, encoders, many_partitions, tmp_path
):
    store = TokenStore(spark, str(tmp_path / "a store"))
    store.write(
        documents(spark, make_edge_case_rows()), encoders[WORDS], text_bytes=200
    )
    stored_docs = sorted(store.documents().collect(), key=lambda row: row.start)
    doc_ids, texts = zip(
        *(row for row in make_edge_case_rows() if row[0] is not None), strict=True
    )
    expected = zip(
        doc_ids,
        (ids_to_bytes([*ids, 1]) for ids in encode_with_tokenizers(WORDS, texts)),
        strict=True,
    )
    assert sorted((row.doc_id, row.ids) for row in stored_docs) == sorted(expected)
    assert [row.doc_id for row in stored_docs] == sorted(doc_ids)
    assert [row.start for row in stored_docs] == [
        0,
        *accumulate(row.n_tokens for row in stored_docs[:-1]),
    ]

    token_ids = np.frombuffer(b"".join(row.ids for row in stored_docs), "<u4").tolist()
    positions_df = spark.range(-2, len(token_ids) + 2).selectExpr(
        "explode(array(id, id, NULL)) AS position"
    )
    assert collect_sorted_rows(store.tokens_at(positions_df)) == list(
        enumerate(token_ids)
    )

    # Orphaned files left by a failed task must be ignored.
    (tmp_path / "a store" / "segments" / "abandoned.dac").write_bytes(b"half a file")
    assert store.documents().count() == len(stored_docs)
    with pytest.raises(FileExistsError):
        store.write(documents(spark, []), encoders[WORDS])


def test_empty_input_produces_empty_store(spark, encoders, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), encoders[WORDS])
    assert store.documents().collect() == []


def test_stored_corpus_matches_reference_tokenizer(spark, extracts):
    docs = sorted(read_documents(extracts), key=lambda doc: doc["doc_id"])
    expected, start = [], 0
    for doc, ids in zip(
        docs, encode_with_tokenizers(WORDS, [doc["text"] for doc in docs]), strict=True
    ):
        expected.append((doc["doc_id"], start, len(ids) + 1, ids_crc32([*ids, 1])))
        start += len(ids) + 1
    assert collect_sorted_rows(stored_token_ids(spark, extracts)) == expected
