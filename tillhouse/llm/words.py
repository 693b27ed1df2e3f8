"""Vectorised 64-bit hashing of words and word shingles, without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.ragged import (
    lengths_to_bounds,
    from_binary,
    bounds_to_row_indices,
    places,
)

# Odd base for polynomial hashing, and the two multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

LETTERS = r"[\p{L}\p{M}]"
LETTERS_AND_DIGITS = r"[\p{L}\p{M}\p{N}]"
NOT_WHITE_SPACE = r"[^\t-\r\x{85}\p{Z}]"


def to_lowercase_code_points(
    texts: pa.Array, char_class: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-terminated lowercase code points and per-text bounds. Characters outside ``char_class`` become 0."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    code_points = np.frombuffer(
        str(from_binary(terminated)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    charset = np.union1d(np.arange(128), code_points[code_points >= 128])
    characters = pa.array(list(map(chr, charset.tolist())))
    lowered = np.array(list(map(ord, pc.utf8_lower(characters).to_pylist())))
    lookup = np.zeros(charset[-1] + 1, np.uint32)
    lookup[charset] = lowered * pc.match_substring_regex(
        characters, char_class
    ).to_numpy(zero_copy_only=False)
    return lookup.take(code_points), lengths_to_bounds(
        pc.utf8_length(terminated).to_numpy()
    )


class HashedWords:
    """Case-insensitive word hashes, where a word is a maximal run matching the single-character regex ``char_class``.

    ``hashes`` and ``lengths`` have one entry per word, and ``bounds`` holds each text's offsets into them.
    """

    def __init__(self, texts: pa.Array, char_class: str):
        code_points, self._text_bounds = to_lowercase_code_points(texts, char_class)
        edges = np.flatnonzero(np.diff(code_points > 0, prepend=False))
        self._starts = edges[::2]
        self.lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(self._starts, self._text_bounds)
        # Weight by descending powers of the base, so a span's polynomial hash is a rescaled difference of prefix sums.
        self._powers = np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(code_points * self._powers[::-1], out=self._sums[1:])
        self.hashes = self._hash(self._starts, edges[1::2])

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the first ``length`` characters of each longer word, returning the hashes and word indices."""
        word_indices = np.flatnonzero(self.lengths > length)
        return (
            ~self._hash(
                self._starts[word_indices], self._starts[word_indices] + length
            ),
            word_indices,
        )

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``length``-word shingles, including duplicates, and their per-text bounds.

        A shorter text produces one shingle containing all its words, and a text with no words produces none.
        """
        counts = np.diff(self.bounds)
        padded_starts = self.bounds[:-1] + length * np.arange(len(counts))
        padded = np.insert(self.hashes, np.repeat(self.bounds[1:], length), 0)
        hashes = padded.copy()
        for offset in range(1, length):
            hashes *= np.uint64(_HASH_BASE)
            hashes[:-offset] += padded[offset:]
        bounds = lengths_to_bounds(np.maximum(counts - length + 1, counts > 0))
        return (
            mix_bits(
                hashes[padded_starts[bounds_to_row_indices(bounds)] + places(bounds)]
            ),
            bounds,
        )

    def spans(self, doc_idx: int) -> np.ndarray:
        """Return the start and end offsets, in code points, of each word in the given text."""
        word_slice = slice(self.bounds[doc_idx], self.bounds[doc_idx + 1])
        starts = self._starts[word_slice] - self._text_bounds[doc_idx]
        return np.column_stack([starts, starts + self.lengths[word_slice]])

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        scale = self._powers[ends] * np.uint64(
            pow(_HASH_BASE, -len(self._powers), 1 << 64)
        )
        return mix_bits((self._sums[ends] - self._sums[starts]) * scale)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that each input bit affects all 64 output bits."""
    values = (values ^ values >> 30) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ values >> 27) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ values >> 31


class HashTable:
    """Bulk hash lookup against a small set of sorted ``keys``. A prefilter on the low bits rejects most misses."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._mask = (1 << min(len(keys).bit_length() + 8, 24)) - 1
        self._is_possible = np.zeros(self._mask + 1, bool)
        self._is_possible[keys & self._mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matches in ``hashes`` and their corresponding indices in ``keys``."""
        candidate_idx = np.flatnonzero(
            self._is_possible.take((hashes & self._mask).astype(np.intp))
        )
        key_idx = np.minimum(
            np.searchsorted(self.keys, hashes[candidate_idx]), len(self.keys) - 1
        )
        is_match = self.keys[key_idx] == hashes[candidate_idx]
        return candidate_idx[is_match], key_idx[is_match]
