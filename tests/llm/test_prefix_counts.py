from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_tokenizers,
    make_edge_case_rows,
    make_random_text,
    read_documents,
    edge_case_text_strategy,
)
from tillhouse.llm.prefix_counts import (
    PrefixCounter,
    chars_within,
    prefix_token_counts,
    read_merges,
    tokens_in_prefix,
)
from tillhouse.llm.queries import token_counts
from tillhouse.llm.vocabulary import resolve_tokenizer_path

TOKENIZER_NAME = "byte_bpe_50k.json"


def encoded_again(text):
    return [
        len(ids)
        for ids in encode_with_tokenizers(
            TOKENIZER_NAME, [text[:end] for end in range(len(text) + 1)]
        )
    ]


def test_prefix_counts_match_encoding_each_prefix_separately():
    counter = PrefixCounter(**read_merges(resolve_tokenizer_path(TOKENIZER_NAME)))

    def assert_counts_match(texts):
        assert counter.count(pa.array(texts)).to_pylist() == list(
            map(encoded_again, texts)
        )

    assert_counts_match(
        [(text or "")[:300] for text in EDGE_CASE_TEXTS]
        + [make_random_text(0, 80), make_random_text(1, 40).replace(" ", ""), "-=" * 90]
    )
    settings(deadline=None, derandomize=True)(
        given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=8))(
            assert_counts_match
        )
    )()


def test_counts_total_bytes_and_tokens_for_edge_case_rows(spark):
    counts_df = prefix_token_counts(
        documents(spark, make_edge_case_rows()), resolve_tokenizer_path(TOKENIZER_NAME)
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_tokenizers(TOKENIZER_NAME, [text])[0]),
        )
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(
        map(tuple, counts_df.select("doc_id", "n_bytes", tokens_in_prefix()).collect())
    ) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_null_or_empty_text(spark, rows):
    actual = prefix_token_counts(
        documents(spark, rows), resolve_tokenizer_path(TOKENIZER_NAME)
    ).collect()
    assert actual == [(doc_id, 0, [0]) for doc_id, _ in rows]


def test_token_budget_and_prefix_lookups_match_reference(spark):
    text = "Internationalization isn't easy,  naïvely."
    expected_counts = encoded_again(text)
    assert expected_counts != sorted(expected_counts)
    budgets = range(-1, max(expected_counts) + 2)
    lookup_columns = [
        *map(chars_within, budgets),
        *map(tokens_in_prefix, (-3, 0, 7, 1000)),
    ]
    actual = (
        prefix_token_counts(
            documents(spark, [(1, text)]), resolve_tokenizer_path(TOKENIZER_NAME)
        )
        .select(*lookup_columns)
        .first()
    )
    max_prefix_lengths = [
        max(
            (end for end, count in enumerate(expected_counts) if count <= budget),
            default=None,
        )
        for budget in budgets
    ]
    assert list(actual) == [
        *max_prefix_lengths,
        0,
        0,
        expected_counts[7],
        expected_counts[-1],
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_merges(resolve_tokenizer_path("word_bpe_49k.json"))


def test_corpus_token_counts_match_reference_tokenizer(spark, extracts):
    docs = read_documents(extracts)
    counts = map(
        len, encode_with_tokenizers(TOKENIZER_NAME, [doc["text"] for doc in docs])
    )
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 512)
        for doc, n in zip(docs, counts, strict=True)
    ]
    assert sorted(token_counts(spark, extracts).collect()) == sorted(expected)
