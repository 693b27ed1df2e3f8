"""Detect licence text anywhere in a document, ignoring case, punctuation and line breaks.

Each text is split into sliding windows of eight two-word shingles with 50% overlap, so any five consecutive shingles
fall within one window. Templates are indexed by the MinHash LSH bands of all their five-shingle runs. A window that
contains a ``threshold`` fraction of a run has a known minimum Jaccard similarity with it, and the banding is tuned to
that similarity. Each candidate template is then verified against the actual words.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.licence_texts import TEMPLATES
from tillhouse.llm.permutations import Banding, permute_shingles
from tillhouse.llm.tables import map_texts
from tillhouse.llm.words import LETTERS_AND_DIGITS, HashTable, HashedWords

# The index is serialised into the task closure and takes about 1 KB per word.
MAX_TEMPLATE_WORDS = 100_000

_STRIDE = 4
_WINDOW_SIZE = 2 * _STRIDE
_RUN_LENGTH = _STRIDE + 1
_NUM_PERMUTATIONS = 96
_MATCHES_SCHEMA = "matches array<struct<start bigint, end bigint, licence string, containment double>>"


class LicenceMatch(NamedTuple):
    start: int
    end: int
    licence: str
    containment: float


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    miss: float = 1e-4,
) -> DataFrame:
    """Return ``doc_id``, sorted ``licences`` and ``matches`` for every row, including duplicate and null ids.

    ``templates`` are (licence, text) pairs of at least two words each. A match is a span from ``start`` to ``end``, in
    code points and at most 1.5 times the template length, whose ``containment`` of the template's shingles is at least
    ``threshold``. Overlapping matches are resolved by highest containment, then longest template, then shortest and
    earliest span. ``miss`` bounds the false negative probability of retrieval for each shingle run, and most templates
    have several runs. Null or empty texts have no matches. No shuffle is required.
    """
    index = TemplateIndex(templates, threshold, miss)
    matches_df = map_texts(docs, lambda texts: [index.matches(texts)], _MATCHES_SCHEMA)
    return matches_df.selectExpr(
        "doc_id", "array_sort(array_distinct(matches.licence)) AS licences", "matches"
    )


class TemplateIndex:
    """LSH index from the band keys of shingle runs to their templates, with one hash table per banding."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], threshold: float, miss: float
    ):
        words = HashedWords(
            pa.array([text for _, text in templates], pa.string()), LETTERS_AND_DIGITS
        )
        if len(words.hashes) > MAX_TEMPLATE_WORDS or (np.diff(words.bounds) < 2).any():
            raise ValueError(
                f"Templates need two words each, and may have {MAX_TEMPLATE_WORDS} together."
            )
        self._threshold = threshold
        self._templates = []
        shingles, bounds = words.shingles(2)
        postings: dict[Banding, dict[int, set[int]]] = defaultdict(
            lambda: defaultdict(set)
        )
        for template_id, (licence, text) in enumerate(templates):
            hashes = shingles[bounds[template_id] : bounds[template_id + 1]]
            self._templates.append(
                (
                    licence,
                    set(_iter_bigrams(text, words.spans(template_id))),
                    len(hashes) * 3 // 2,
                )
            )
            runs = np.lib.stride_tricks.sliding_window_view(
                hashes, min(_RUN_LENGTH, len(hashes))
            ).copy()
            min_distinct = min(len(set(run)) for run in runs.tolist())
            overlap = ceil(threshold * min_distinct)
            banding = Banding.catching(
                overlap / (_WINDOW_SIZE + min_distinct - overlap),
                _NUM_PERMUTATIONS,
                miss,
            )
            for keys in _compute_band_keys(
                (
                    values.min(axis=1)
                    for values in permute_shingles(runs, _NUM_PERMUTATIONS)
                ),
                banding,
            ):
                for key in keys.tolist():
                    postings[banding][key].add(template_id)
        self._tables = [
            (
                banding,
                HashTable(np.array(sorted(keys), np.uint64)),
                [tuple(keys[key]) for key in sorted(keys)],
            )
            for banding, keys in postings.items()
        ]

    def matches(self, texts: pa.Array) -> list[list[LicenceMatch]]:
        """Return the matches for each text, as defined in ``scan_licences``. ``texts`` must not contain nulls."""
        words = HashedWords(texts, LETTERS_AND_DIGITS)
        results = [[] for _ in range(len(texts))]
        for text_idx, candidates in self._retrieve(words).items():
            text, spans = texts[text_idx].as_py(), words.spans(text_idx)
            verified = {
                (
                    -match.containment,
                    -len(self._templates[template_id][1]),
                    match.end - match.start,
                    match,
                )
                for template_id, window_starts in candidates.items()
                for match in self._verify(text, spans, template_id, window_starts)
            }
            is_matched = np.zeros(len(text), bool)
            for *_, match in sorted(verified):
                if not is_matched[match.start : match.end].any():
                    is_matched[match.start : match.end] = True
                    results[text_idx].append(match)
        return list(map(sorted, results))

    def _retrieve(self, words: HashedWords) -> dict[int, dict[int, set[int]]]:
        """Return the starting word offsets of candidate windows, keyed by text index and template id.

        Windows cross text boundaries within a block, so one window may be a candidate for several texts.
        """
        shingles, bounds = words.shingles(2)
        strides = (
            np.pad(shingles, (0, _WINDOW_SIZE - len(shingles) % _STRIDE))
            .reshape(-1, _STRIDE)
            .T.copy()
        )
        num_permutations = max(
            (banding.bands * banding.rows for banding, _, _ in self._tables), default=0
        )
        stride_minhashes = (
            values.min(axis=0) for values in permute_shingles(strides, num_permutations)
        )
        window_minhashes = [
            np.minimum(hashes[:-1], hashes[1:]) for hashes in stride_minhashes
        ]
        collisions = defaultdict(set)
        for banding, table, template_ids in self._tables:
            for keys in _compute_band_keys(iter(window_minhashes), banding):
                for window_idx, key_idx in zip(
                    *(indices.tolist() for indices in table.find(keys)), strict=True
                ):
                    collisions[window_idx * _STRIDE].update(template_ids[key_idx])
        candidates = defaultdict(lambda: defaultdict(set))
        for start, template_ids in collisions.items():
            first, end = np.searchsorted(bounds[:-1], [start + 1, start + _WINDOW_SIZE])
            for text_idx in range(first - 1, end):
                for template_id in template_ids:
                    candidates[text_idx][template_id].add(start - int(bounds[text_idx]))
        return candidates

    def _verify(
        self, text: str, spans: np.ndarray, template_id: int, window_starts: set[int]
    ) -> Iterator[LicenceMatch]:
        """Scan around candidate windows and yield the shortest best-scoring match ending at each template shingle."""
        licence, template_bigrams, max_span = self._templates[template_id]
        hits, counts, scan_end = deque(), Counter(), 0
        for window_start in sorted(window_starts):
            scan_start = max(window_start - max_span, scan_end)
            scan_end = window_start + _WINDOW_SIZE + max_span
            for position, bigram in enumerate(
                _iter_bigrams(text, spans[scan_start : scan_end + 1]), scan_start
            ):
                if bigram in template_bigrams:
                    hits.append((position, bigram))
                    counts[bigram] += 1
                    while hits[0][0] <= position - max_span or counts[hits[0][1]] > 1:
                        _, evicted = hits.popleft()
                        counts[evicted] -= 1
                        if not counts[evicted]:
                            del counts[evicted]
                    if len(counts) / len(template_bigrams) >= self._threshold:
                        start = spans[hits[0][0], 0]
                        end = spans[position + 1, 1]
                        yield LicenceMatch(
                            int(start),
                            int(end),
                            licence,
                            len(counts) / len(template_bigrams),
                        )


def _compute_band_keys(
    minhashes: Iterator[np.ndarray], banding: Banding
) -> Iterator[np.ndarray]:
    """Compute each band's keys by summing the MinHash values of its permutations."""
    return (sum(islice(minhashes, banding.rows)) for _ in range(banding.bands))


def _iter_bigrams(text: str, spans: np.ndarray) -> Iterator[tuple[str, str]]:
    return pairwise(text[start:end].lower() for start, end in spans.tolist())
