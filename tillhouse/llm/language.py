"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, of every length up to a limit, that two passages
share, divided by the geometric mean of their counts (Ionescu, Popescu and Cahill, "String kernels for native language
identification", 2016). A one-vs-rest kernel ridge regression is fitted per language. The Nyström method restricts
the regressions to a few hundred landmark passages, so the normal equations can be summed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.ragged import (
    lengths_to_bounds,
    from_binary,
    bounds_to_row_indices,
    places,
    to_binary,
)
from tillhouse.llm.tables import (
    SMALL_BLOCK_BYTES,
    filter_by_text,
    map_texts,
    sum_over_batches,
    iter_text_blocks,
)
from tillhouse.llm.training import balanced_sample
from tillhouse.llm.words import LETTERS, to_lowercase_code_points
from tillhouse.storage.scratch import ScratchFolder

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PASSAGES_PER_MATMUL = 64


@dataclass(frozen=True)
class NgramHasher:
    """Hashes a passage's n-grams to ``2 ** hash_bits`` features, ignoring case and treating all non-letters as equal.

    Texts are split evenly into passages of at most ``passage_chars``, since a long text would set nearly every feature.
    """

    longest: int = 4
    hash_bits: int = 14
    passage_chars: int = 4096

    def presence(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield binary feature matrices with one row per passage, along with the index of each row's source text."""
        code_points, bounds = to_lowercase_code_points(texts, LETTERS)
        passage_counts = -(-np.diff(bounds) // self.passage_chars)
        text_idx = bounds_to_row_indices(lengths_to_bounds(passage_counts))
        starts = (
            bounds[text_idx]
            + np.diff(bounds)[text_idx]
            * places(lengths_to_bounds(passage_counts))
            // passage_counts[text_idx]
        )
        passage_bounds = np.append(starts, len(code_points))
        for i in range(0, len(text_idx), _PASSAGES_PER_MATMUL):
            rows = text_idx[i : i + _PASSAGES_PER_MATMUL]
            batch_bounds = passage_bounds[i : i + _PASSAGES_PER_MATMUL + 1]
            row_starts = np.repeat(
                np.arange(len(rows)) << self.hash_bits, np.diff(batch_bounds)
            )
            # Include left context, since a passage's first n-grams start in the previous passage.
            start = max(batch_bounds[0] - self.longest, 0)
            features = np.zeros(len(rows) << self.hash_bits, bool)
            for columns in self._columns(
                code_points[start : batch_bounds[-1]],
                np.maximum(bounds[rows] - start, 0),
            ):
                features[row_starts + columns[batch_bounds[0] - start :]] = True
            yield features.reshape(len(rows), -1), rows

    def _columns(
        self, code_points: np.ndarray, text_starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the feature index of the n-gram ending at each character."""
        hashes = np.zeros(len(code_points), np.uint32)
        for _ in range(self.longest):
            # Extend the n-gram ending at the previous character; treat each text as left-padded with non-letters.
            hashes = np.roll(hashes, 1)
            hashes[text_starts] = 0
            hashes = ((hashes ^ hashes >> 15) + code_points) * _HASH_MULTIPLIER
            yield hashes >> 32 - self.hash_bits


@dataclass(frozen=True)
class LanguageModel:
    """A kernel ridge language classifier.

    ``weights`` is the landmark matrix times the coefficients, so one matrix product evaluates all kernel expansions.
    """

    spectrum: NgramHasher
    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_rows: int = 8_000,
        landmarks: int = 512,
        reg_param: float = 0.05,
        hasher: NgramHasher = NgramHasher(),
    ) -> LanguageModel:
        """Train on ``text`` and ``lang`` from at most ``max_rows`` documents. Rows with a null in either are skipped.

        The training set is augmented with a short snippet of each document so the model also handles short texts.
        """
        with ScratchFolder(docs.sparkSession) as scratch:
            sample = balanced_sample(
                docs.selectExpr("text", "cast(lang AS string) AS label"),
                max_rows,
                scratch,
            )
            snippet = "substr(text, length(text) div 2, 12 + pmod(hash(text), 100))"
            examples = sample.selectExpr(
                "label", "lot", f"explode(array(text, {snippet})) AS text"
            )
            examples = examples.filter(F.col("text").rlike(r"\p{L}"))
            languages = tuple(
                sorted(
                    row.label for row in examples.select("label").distinct().collect()
                )
            )
            if not languages:
                return cls(
                    hasher,
                    (UNDETERMINED,),
                    np.zeros((1 << hasher.hash_bits, 1), np.float32),
                )
            landmark_bits = _select_landmarks(examples, landmarks, hasher)
            moments = _compute_kernel_moments(
                examples, landmark_bits, languages, hasher
            )
        basis = _normalise_rows(np.unpackbits(landmark_bits, axis=1))
        penalty = basis @ basis.T + 1e-3 * np.eye(len(basis))
        coefficients = np.linalg.solve(
            moments[:, : len(basis)] + reg_param * penalty, moments[:, len(basis) :]
        )
        return cls(hasher, languages, basis.T @ coefficients.astype(np.float32))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row, even with a duplicate or null id.

        The score is the highest regression output, which estimates the probability of that language. All passages of
        a text are weighted equally, and ties are broken alphabetically. Null texts and texts without letters get
        ``und`` with score 0, as does every text if the model had no training examples.
        """
        return map_texts(docs, self.classify, "lang_pred string, score double")

    def keep_recognised(self, docs: DataFrame, min_score: float = 0.25) -> DataFrame:
        """Keep rows whose text contains a letter and, if any language was learned, scores at least ``min_score``.

        The default keeps texts that mix two or three known languages, and drops those that resemble none of them.
        """
        threshold = 0 if self.languages == (UNDETERMINED,) else min_score
        return filter_by_text(
            docs,
            lambda texts: _has_letter(texts) & (self.classify(texts)[1] >= threshold),
        )

    def classify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted languages and scores for a block of non-null texts; see ``predict``."""
        scores = np.zeros((len(texts), len(self.languages)))
        passage_counts = np.zeros((len(texts), 1))
        weights_and_ones = np.column_stack(
            [self.weights, np.ones(len(self.weights), np.float32)]
        )
        for features, rows in self.spectrum.presence(texts):
            sums = features.astype(np.float32) @ weights_and_ones
            np.add.at(scores, rows, sums[:, :-1] / np.sqrt(sums[:, -1:]))
            np.add.at(passage_counts, rows, 1)
        labels = pa.array(self.languages).take(scores.argmax(axis=1))
        has_letter = _has_letter(texts)
        return pc.if_else(has_letter, labels, UNDETERMINED), has_letter * (
            scores / passage_counts
        ).max(axis=1).clip(0, 1)


def _select_landmarks(
    examples: DataFrame, num_landmarks: int, hasher: NgramHasher
) -> np.ndarray:
    """Return bit-packed features for the first passage of the ``num_landmarks`` examples with the lowest ``lot``."""

    def encode_first_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, SMALL_BLOCK_BYTES):
            packed, rows = zip(
                *(
                    (np.packbits(features, axis=1), rows)
                    for features, rows in hasher.presence(block["text"])
                )
            )
            first_passages = np.concatenate(packed)[
                np.unique(np.concatenate(rows), return_index=True)[1]
            ]
            bits = to_binary(
                first_passages.ravel(),
                np.arange(len(first_passages) + 1) * first_passages.shape[1],
            )
            yield pa.record_batch({"bits": bits.cast(pa.binary())})

    cutoff = (
        examples.select("lot")
        .orderBy("lot")
        .limit(num_landmarks)
        .agg(F.max("lot"))
        .first()[0]
    )
    sample = (
        examples.filter(F.col("lot") <= cutoff)
        .orderBy("lot", "text")
        .limit(num_landmarks)
    )
    bits = (
        sample.mapInArrow(encode_first_passages, "bits binary")
        .toArrow()["bits"]
        .combine_chunks()
    )
    return np.unique(from_binary(bits)[0].reshape(len(bits), -1), axis=0)


def _compute_kernel_moments(
    examples: DataFrame,
    landmark_bits: np.ndarray,
    languages: tuple,
    hasher: NgramHasher,
) -> np.ndarray:
    """Return K'K and K'Y stacked horizontally, for the passage-by-landmark kernel matrix K and one-hot targets Y."""

    def compute_batch_moments(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        basis = _normalise_rows(np.unpackbits(landmark_bits, axis=1))
        for block in iter_text_blocks([batch], SMALL_BLOCK_BYTES):
            targets = np.eye(len(languages))[
                pc.index_in(block["label"], pa.array(languages)).to_numpy()
            ]
            for features, rows in hasher.presence(block["text"]):
                kernel = (_normalise_rows(features) @ basis.T).astype(float)
                yield kernel.T @ np.hstack([kernel, targets[rows]])

    repartitioned = examples.repartition(
        min(examples.sparkSession.sparkContext.defaultParallelism, 16)
    )
    return sum_over_batches(
        repartitioned,
        compute_batch_moments,
        (len(landmark_bits), len(landmark_bits) + len(languages)),
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _normalise_rows(features: np.ndarray) -> np.ndarray:
    rows = features.astype(np.float32)
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    return rows
