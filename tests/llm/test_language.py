import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    read_documents,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.language import LanguageModel, NgramHasher
from tillhouse.llm.queries import document_languages
from tillhouse.llm.training import balanced_sample
from tillhouse.storage.scratch import ScratchFolder

# Alphabets of three synthetic languages.
ALPHABETS = {"aa": "aeioklmnp", "bb": "aeurstvzk", "el": "αβγδεζηθι"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, make_random_text(seed, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(30)
    ]
    invalid_rows = [(None, None, "aa"), (1, "1234", "digits"), (2, "no label", None)]
    return LanguageModel.fit(documents(spark, rows + invalid_rows), landmarks=40)


def test_presence_vector_dot_products_count_shared_ngrams():
    def extract_ngrams(text):
        padded = re.sub(r"[\W\d]", " ", text.lower()) + " "
        ends = range(1, len(padded) + 1)
        return {
            padded[max(end - length, 0) : end].lstrip()
            for end in ends
            for length in (1, 2, 3)
        }

    texts = ["Banana, bandana!", "A bad ÉCLAIR", "éclair 42 banana", ""]
    ((presence, _),) = NgramHasher(longest=3, hash_bits=20).presence(pa.array(texts))
    shared_counts = presence.astype(np.float32) @ presence.T
    assert shared_counts.tolist() == [
        [len(extract_ngrams(a) & extract_ngrams(b)) for b in texts] for a in texts
    ]


def test_union_of_passage_ngrams_equals_full_text_ngrams():
    texts = pa.array([make_random_text(seed, 40 * (seed % 4)) for seed in range(30)])
    ((expected, _),) = NgramHasher().presence(texts)
    merged = np.zeros_like(expected)
    for presence, row_indices in NgramHasher(passage_chars=5).presence(texts):
        np.logical_or.at(merged, row_indices, presence)
    assert (merged == expected).all()


def test_classifies_short_and_very_long_texts(spark, model):
    cases = [
        (lang, make_random_text(99, num_words, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for num_words in (4, 100, 50_000)
    ]
    predictions = collect_sorted_rows(
        model.predict(documents(spark, list(enumerate(text for _, text in cases))))
    )
    assert model.languages == tuple(ALPHABETS)
    assert [lang for _, lang, _ in predictions] == [lang for lang, _ in cases]
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_classification_uses_full_text_not_just_prefix(model):
    text = f"{make_random_text(1, 2_000, ALPHABETS['aa'])} {make_random_text(2, 6_000, ALPHABETS['bb'])}"
    assert model.classify(pa.array([text]))[0].to_pylist() == ["bb"]


def test_filter_keeps_mixed_language_text_and_drops_unknown_script(spark, model):
    mixed_text = " ".join(
        make_random_text(7, 60, ALPHABETS[lang]) for lang in ("aa", "el")
    )
    docs = documents(
        spark,
        [(1, mixed_text), (2, make_random_text(7, 60, "бвгджзилмп")), (3, "12 34")],
    )
    assert collect_sorted_rows(model.keep_recognised(docs), "doc_id") == [(1,)]


def test_returns_one_prediction_per_edge_case_row(spark, model):
    predictions = model.predict(documents(spark, make_edge_case_rows())).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == Counter(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )
    assert model.predict(documents(spark, [])).collect() == []


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "Some text", None)])
    assert LanguageModel.fit(docs).predict(docs).collect() == [(1, "und", 0.0)]


def test_balanced_sample_caps_size_keeps_all_minority_rows_and_deduplicates(spark):
    label_expr = "if(id < 10, 'rare', 'common') AS label"
    examples_df = spark.range(9_000).selectExpr(
        "string(least(id, 6000)) AS text", label_expr
    )
    with ScratchFolder(spark) as scratch:
        sample = balanced_sample(examples_df, 200, scratch).collect()
    label_counts = Counter(row.label for row in sample)
    assert label_counts["rare"] == 10
    assert 30 < label_counts["common"] <= 190
    assert len({row.text for row in sample}) == len(sample)


def test_held_out_accuracy_meets_threshold(spark, extracts):
    true_labels = {doc["doc_id"]: doc["lang"] for doc in read_documents(extracts)}
    predictions = document_languages(spark, extracts).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
