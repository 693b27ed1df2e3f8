import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, make_edge_case_rows, make_random_text
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import (
    IDENTITY_TERMS,
    ToxicityModel,
    generate_counterfactuals,
)


def make_labelled_df(spark, rows):
    texts, labels = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {"text": pa.array(texts, pa.string()), "toxic": pa.array(labels, pa.int32())}
    )
    return spark.createDataFrame(table)


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic training data in which two identity terms appear only alongside insults."""
    insults = ["idiot", "moron", "fool", "clown", "loser"]
    toxic_rows = [
        (
            f"The {('gay', 'muslim')[n % 2]} neighbour is a {insults[n % 5]}. {make_random_text(n, 8)}",
            1,
        )
        for n in range(60)
    ]
    non_toxic_rows = [
        (
            f"The {('tall', 'local')[n % 2]} neighbour is a baker. {make_random_text(-n, 8)}",
            0,
        )
        for n in range(1, 200)
    ]
    return make_labelled_df(
        spark, [*toxic_rows, *non_toxic_rows, (None, 0), ("idiot", None), ("baker", 7)]
    )


@pytest.fixture(scope="module")
def model(biased):
    return ToxicityModel.fit(biased)


def test_counterfactuals_replace_whole_words_within_sentence():
    sentences, counterfactuals = zip(
        *generate_counterfactuals(
            "A Cat at a cat-flap. Cattle graze! No pets", ["cat dog"]
        ),
        strict=True,
    )
    assert set(sentences) == {"a cat at a cat-flap"}
    assert counterfactuals == ("a dog at a dog-flap", "a  at a -flap")


def test_long_unpunctuated_text_yields_short_counterfactuals_for_all_terms():
    terms = " ".join(IDENTITY_TERMS).split()
    text = " ".join(
        f"{term} {make_random_text(seed, 500, 'bcgjkpqvwxyz')}"
        for seed, term in enumerate(terms)
    )
    pairs = list(generate_counterfactuals(text))
    assert {
        term
        for sentence, counterfactual in pairs
        for term in set(sentence.split()) - set(counterfactual.split())
    } == set(terms)
    assert max(len(counterfactual) for _, counterfactual in pairs) < len(text) / 100


def test_fairness_penalty_removes_false_positives_and_still_flags_abuse(biased, model):
    # Synthetic test sentences.
    neutral_texts = pa.array(
        ["My gay neighbour is a baker.", "A Muslim family lives here."]
    )
    abusive_texts = pa.array(
        [
            f"That {group} neighbour is an idiot."
            for group in ("gay", "straight", "hindu", "tall")
        ]
    )
    assert (ToxicityModel.fit(biased, fairness=0).score(neutral_texts) > 0.5).all()
    assert (model.score(neutral_texts) < 0.1).all()
    assert (model.score(abusive_texts) > 0.9).all()
    assert np.ptp(model.score(abusive_texts)) < 0.02


def test_long_texts_are_classified_correctly(model):
    filler = make_random_text(1_000, 100_000, "bcgjkpqvwxyz")
    non_toxic_score, toxic_score = model.score(pa.array([filler, f"{filler} IDIOT!"]))
    assert non_toxic_score < 0.5 < toxic_score


def test_scores_every_edge_case_row(spark, model):
    predictions = model.predict(documents(spark, make_edge_case_rows())).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert all(0 <= row.score < 0.5 and row.predicted == 0 for row in predictions)
    assert model.predict(documents(spark, [])).collect() == []


@pytest.mark.parametrize("rows", [[], [("fine", 0)], [("idiot", 1)]])
def test_model_trained_without_both_classes_flags_nothing(spark, rows):
    assert (
        ToxicityModel.fit(make_labelled_df(spark, rows)).score(pa.array(["", "idiot"]))
        < 0.5
    ).all()


def test_held_out_f1_meets_threshold(spark):
    # The smaller corpora have only a few toxic documents in the held-out set.
    corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    }
    predictions = toxicity_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.9
    )
