"""Toxicity classifier trained with a counterfactual fairness penalty on identity terms.

Identity terms often co-occur with abuse in labelled data, so a naive classifier learns to flag any mention of them.
To counter this, each labelled sentence with an identity term is paired with copies in which the term is swapped, and
the loss penalises the squared logit difference (Garg et al., "Counterfactual fairness in text classification through
robustness", 2019).

The model is a logistic regression on saturated term frequencies of words and stems. Stems generalise to word forms
missing from the training data. Only strongly predictive terms are selected and weights are non-negative, so benign
words neither accumulate into a false positive in a long text nor mask abusive content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.ragged import bounds_to_row_indices, sorted_distinct
from tillhouse.llm.tables import (
    SMALL_BLOCK_BYTES,
    filter_by_text,
    map_texts,
    spread,
    sum_over_batches,
    iter_text_blocks,
)
from tillhouse.llm.training import balanced_sample, drop_sample_near_duplicates
from tillhouse.llm.words import LETTERS, HashTable, HashedWords
from tillhouse.storage.scratch import ScratchFolder

THRESHOLD = 0.5

# Lowercase identity terms. Terms in the same entry are interchangeable when generating counterfactuals.
IDENTITY_TERMS = (
    "african american arab asian black chinese european hispanic indian indigenous latino mexican white",
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "bisexual gay heterosexual homosexual lesbian nonbinary queer straight trans transgender",
    "autistic blind deaf disabled elderly female male young",
    "boy foreigner girl immigrant jew man refugee woman",
    "africans americans arabs asians atheists christians foreigners gays hindus immigrants jews lesbians men mexicans"
    " muslims refugees women",
)

_STEM_LENGTHS = (4, 5, 6, 7)
# Reference text length. Shorter texts upweight terms by up to 2x; longer ones downweight stems, which benign words share.
_USUAL_WORDS = 250
# Total loss weight of the clean and toxic classes, regardless of class size.
_CLASS_WEIGHTS = np.array([0.55, 0.45])
_ITERATIONS = 500
# Each sentence is copied once per swap, so long unpunctuated text is split into several sentences.
_SENTENCE_PATTERN = r"[^.!?\n]{1,1000}\w{0,50}"
_PAIRS_PER_MATMUL = 512


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model holding sorted word and stem hashes, their weights, and the intercept."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        max_rows: int = 10_000,
        max_terms: int = 2_000,
        min_llr: float = 5.0,
        l2_penalty: float = 1e-4,
        fairness: float = 1.0,
        identity_terms: Sequence[str] = IDENTITY_TERMS,
    ) -> ToxicityModel:
        """Train on at most ``max_rows`` rows of ``text`` and ``toxic``, skipping labels other than 0 and 1.

        Spark selects up to ``max_terms`` terms with a log-likelihood ratio of at least ``min_llr``, and only their
        counts in the sample are collected. ``l2_penalty`` sets the regularisation strength and ``fairness`` weights the
        counterfactual penalty. If either class is missing, the model predicts a constant score below the threshold.
        """
        labelled = examples.filter("toxic IN (0, 1)").selectExpr(
            "coalesce(text, '') AS text", "int(toxic) AS label"
        )
        identity_vocab = HashTable(
            np.unique(
                HashedWords(pa.array(identity_terms, pa.string()), LETTERS).hashes
            )
        )
        with ScratchFolder(examples.sparkSession) as scratch:
            sample = drop_sample_near_duplicates(
                spread(balanced_sample(labelled, max_rows, scratch))
            )
            doc_freqs = scratch.stage(_compute_document_frequencies(sample))
            clean_total, toxic_total = doc_freqs.selectExpr(
                "sum(clean)", "sum(toxic)"
            ).first()
            if not clean_total or not toxic_total:
                return cls(
                    np.zeros(0, np.uint64),
                    np.zeros(0),
                    np.log(_CLASS_WEIGHTS[1] / _CLASS_WEIGHTS[0]),
                )
            selected = _select_predictive_terms(
                doc_freqs, toxic_total / (clean_total + toxic_total), min_llr, max_terms
            )
            vocabulary = HashTable(np.union1d(selected, identity_vocab.keys))
            features = _collect_features(sample, vocabulary)
            fairness_matrix = fairness * _compute_counterfactual_moments(
                sample, identity_vocab, identity_terms
            )
        weights, intercept = _minimise_loss(
            features,
            vocabulary,
            l2_penalty,
            vocabulary.find(identity_vocab.keys)[1],
            fairness_matrix,
        )
        return cls(vocabulary.keys, weights, intercept)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1) per row, including duplicate and null IDs.

        Texts are not truncated. Null or empty texts get the model's minimum score.
        """
        scored = map_texts(docs, lambda texts: [self.score(texts)], "score double")
        return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def keep_harmless(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic."""
        return filter_by_text(docs, lambda texts: self.score(texts) < THRESHOLD)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return toxicity scores for a block of non-null texts."""
        doc_idx, term_idx, values = _extract_features(texts, HashTable(self.words))
        return _sigmoid(
            self.intercept
            + np.bincount(doc_idx, self.weights[term_idx] * values, len(texts))
        )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[str] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield lowercased (sentence, counterfactual) pairs, each with one identity term swapped or removed."""
    replacements = {
        term: [*group.split(), ""] for group in identity_terms for term in group.split()
    }
    for sentence in re.findall(_SENTENCE_PATTERN, text.lower()):
        tokens = re.split(r"([\W\d_]+)", sentence)
        for term in sorted(replacements.keys() & tokens):
            for replacement in replacements[term]:
                if replacement != term:
                    yield sentence, "".join(
                        replacement if token == term else token for token in tokens
                    )


def _iter_terms(words: HashedWords) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Yield ``(hashes, word_indices, is_stem)`` for whole words, then for each stem length."""
    yield words.hashes, np.arange(len(words.hashes)), False
    for length in _STEM_LENGTHS:
        yield *words.stems(length), True


def _extract_features(
    texts: pa.Array, vocabulary: HashTable
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse document-term matrix in COO format: document indices, term indices and values.

    Values are 1 for a weighted count of one and saturate towards 3. Stems count only for out-of-vocabulary words.
    """
    words = HashedWords(texts, LETTERS)
    cell_keys = []
    increments = []
    is_oov = np.ones(len(words.hashes), bool)
    for hashes, word_indices, is_stem in _iter_terms(words):
        match_idx, term_idx = vocabulary.find(hashes)
        matched_word_idx = word_indices[match_idx]
        doc_idx = np.searchsorted(words.bounds, matched_word_idx, "right") - 1
        cell_keys.append(doc_idx << 32 | term_idx)
        length_norm = _USUAL_WORDS / np.diff(words.bounds)[doc_idx]
        increments.append(
            is_oov[matched_word_idx] * np.clip(length_norm, 0 if is_stem else 1, 2)
        )
        is_oov[matched_word_idx] &= is_stem
    unique_keys, inverse = np.unique(np.concatenate(cell_keys), return_inverse=True)
    counts = np.bincount(inverse, np.concatenate(increments))
    return *np.divmod(unique_keys, 1 << 32), 3 * counts / (counts + 2)


def _compute_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` documents that contain each ``term``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 8 * SMALL_BLOCK_BYTES):
            words = HashedWords(block["text"], LETTERS)
            for hashes, word_indices, is_stem in _iter_terms(words):
                unique_terms, term_idx = np.unique(
                    hashes.view(np.int64), return_inverse=True
                )
                doc_idx, term_idx = np.divmod(
                    sorted_distinct(
                        bounds_to_row_indices(words.bounds)[word_indices] << 32
                        | term_idx
                    ),
                    1 << 32,
                )
                counts = np.bincount(
                    2 * term_idx + block["label"].to_numpy()[doc_idx],
                    minlength=2 * len(unique_terms),
                )
                columns = [
                    unique_terms,
                    np.full(len(unique_terms), is_stem),
                    counts[::2],
                    counts[1::2],
                ]
                yield pa.record_batch(
                    columns, names=["term", "is_stem", "clean", "toxic"]
                )

    counts = sample.mapInArrow(
        count_terms, "term bigint, is_stem boolean, clean bigint, toxic bigint"
    )
    return counts.groupBy("term", "is_stem").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _select_predictive_terms(
    doc_freqs: DataFrame, toxic_share: float, min_llr: float, max_terms: int
) -> np.ndarray:
    """Select the top toxic terms by log-likelihood ratio. Stem scores are halved because a word has several stems."""
    toxic, clean = F.col("toxic"), F.col("clean")
    expected = (toxic + clean) * toxic_share
    llr = toxic * F.log(toxic / expected) + clean * F.log(
        F.greatest(clean, F.lit(1)) / (toxic + clean - expected)
    )
    adjusted_llr = F.when(F.col("is_stem"), llr / 2).otherwise(llr)
    scored = doc_freqs.withColumn("evidence", F.when(toxic > expected, adjusted_llr))
    top_terms = (
        scored.filter(F.col("evidence") >= min_llr)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    return top_terms.toArrow()["term"].to_numpy().view(np.uint64)


def _collect_features(sample: DataFrame, vocabulary: HashTable) -> pa.Table:
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, SMALL_BLOCK_BYTES):
            doc_idx, term_idx, values = _extract_features(block["text"], vocabulary)
            bounds = np.searchsorted(doc_idx, np.arange(block.num_rows + 1))
            columns = [
                pa.ListArray.from_arrays(bounds, arr)
                for arr in (term_idx.astype("i4"), values.astype("f4"))
            ]
            yield pa.record_batch(
                [block["lot"], block["label"], *columns],
                names=["lot", "label", "words", "values"],
            )

    features = sample.mapInArrow(
        featurise, "lot double, label int, words array<int>, values array<float>"
    )
    return features.toArrow().sort_by("lot")


def _compute_counterfactual_moments(
    sample: DataFrame, identity_vocab: HashTable, identity_terms: Sequence[str]
) -> np.ndarray:
    """Compute the matrix M such that w'Mw is the mean squared logit difference over the counterfactual pairs."""

    def compute_moments(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for block in iter_text_blocks([batch], SMALL_BLOCK_BYTES):
            identity_texts = (
                block["text"]
                .take(np.unique(_extract_features(block["text"], identity_vocab)[0]))
                .to_pylist()
            )
            pairs = (
                pair
                for text in identity_texts
                for pair in generate_counterfactuals(text, identity_terms)
            )
            while chunk := list(islice(pairs, _PAIRS_PER_MATMUL)):
                sentence_idx, term_idx, values = _extract_features(
                    pa.array(chain.from_iterable(chunk), pa.string()), identity_vocab
                )
                # The trailing column of ones counts the pairs.
                deltas = np.zeros((len(chunk), len(identity_vocab.keys) + 1))
                deltas[:, -1] = 1
                np.add.at(
                    deltas,
                    (sentence_idx // 2, term_idx),
                    np.where(sentence_idx % 2, values, -values),
                )
                yield deltas.T @ deltas

    sums = sum_over_batches(
        sample, compute_moments, (len(identity_vocab.keys) + 1,) * 2
    )
    return sums[:-1, :-1] / max(sums[-1, -1], 1)


def _minimise_loss(
    features: pa.Table,
    vocabulary: HashTable,
    l2_penalty: float,
    identity_idx: np.ndarray,
    fairness_matrix: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Run accelerated projected gradient descent. The intercept is the last parameter, fitted as a constant feature."""
    labels = features["label"].to_numpy()
    num_params = len(vocabulary.keys) + 1
    term_lists, value_lists = (
        features[name].combine_chunks() for name in ("words", "values")
    )
    doc_idx = np.append(term_lists.value_parent_indices(), np.arange(len(labels)))
    term_idx = np.append(term_lists.flatten(), np.full(len(labels), num_params - 1))
    values = np.append(value_lists.flatten(), np.ones(len(labels)))
    sample_weights = (_CLASS_WEIGHTS / np.bincount(labels))[labels]

    # Absolute row sums bound the curvature, giving a safe per-parameter step size.
    curvature = (
        np.bincount(
            term_idx,
            values * (sample_weights * np.bincount(doc_idx, values))[doc_idx],
            num_params,
        )
        / 4
        + l2_penalty
    )
    curvature[identity_idx] += 2 * np.abs(fairness_matrix).sum(axis=1)
    params = lookahead = np.zeros(num_params)
    for iteration in range(_ITERATIONS):
        errors = sample_weights * (
            _sigmoid(np.bincount(doc_idx, lookahead[term_idx] * values)) - labels
        )
        gradient = np.bincount(term_idx, errors[doc_idx] * values, num_params)
        gradient[identity_idx] += 2 * fairness_matrix @ lookahead[identity_idx]
        gradient[:-1] += l2_penalty * lookahead[:-1]
        next_params = lookahead - gradient / curvature
        next_params[:-1] = np.maximum(next_params[:-1], 0)
        params, lookahead = next_params, next_params + iteration / (iteration + 3) * (
            next_params - params
        )
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
