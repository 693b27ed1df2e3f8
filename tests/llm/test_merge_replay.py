import random
from collections import Counter
from hashlib import sha256
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_documents,
    make_tiktoken_encoding,
    edge_case_text_strategy,
)
from tillhouse.llm.merge_replay import (
    BytePairCodec,
    encode_texts,
    build_merge_tables,
    read_ranks,
)
from tillhouse.llm.queries import byte_pair_round_trip
from tillhouse.llm.vocabulary import resolve_tokenizer_path


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return make_tiktoken_encoding(ranks)


@pytest.fixture(scope="module")
def codec(spark, ranks):
    return BytePairCodec(spark, ranks)


def test_edge_case_token_ids_match_tiktoken(ranks, library):
    merge_tables = build_merge_tables(ranks)

    @settings(deadline=None, derandomize=True)
    @given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=8))
    def assert_ids_match(texts):
        assert encode_texts(pa.array(texts), merge_tables).to_pylist() == [
            library.encode_ordinary(text) for text in texts
        ]

    assert_ids_match()


@pytest.mark.parametrize("seed", range(12))
def test_encoding_matches_tiktoken_with_shuffled_ranks(seed):
    """In a shuffled vocabulary, a merge can create a lower-ranked pair and some tokens are unreachable by merging."""
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(token)
        for length in (2, 3, 4, 5)
        for token in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 45)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aaaabbb ", k=rng.randrange(60))) for _ in range(300)]
    expected = list(map(make_tiktoken_encoding(ranks).encode_ordinary, texts))
    assert (
        encode_texts(pa.array(texts), build_merge_tables(ranks)).to_pylist() == expected
    )


def test_edge_case_rows_round_trip(spark, codec, library):
    actual = (
        codec.encode(documents(spark, make_edge_case_rows()))
        .withColumn("decoded", codec.decode("ids"))
        .collect()
    )
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    expected = [
        (doc_id, tuple(library.encode_ordinary(text)), text.encode())
        for doc_id, text in texts
    ]
    assert Counter(
        (doc_id, tuple(ids), decoded) for doc_id, ids, decoded in actual
    ) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, codec, rows):
    actual = (
        codec.encode(documents(spark, rows))
        .select("ids", codec.decode("ids"))
        .collect()
    )
    assert actual == [([], b"")] * len(rows)


def test_invalid_token_ids_decode_to_null(spark, codec, ranks):
    id_arrays_expr = f"array(array({ranks[b'a']}), array(), NULL, array(1, NULL), array(-1), array(1, 9999999))"
    decoded = (
        spark.sql(f"SELECT explode({id_arrays_expr}) AS ids")
        .select(codec.decode("ids"))
        .collect()
    )
    assert [row[0] for row in decoded] == [b"a", b"", None, None, None, None]


def test_corpus_round_trips(spark, extracts, library):
    expected = []
    for doc in read_documents(extracts):
        ids = library.encode_ordinary(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(byte_pair_round_trip(spark, extracts).collect()) == sorted(expected)
