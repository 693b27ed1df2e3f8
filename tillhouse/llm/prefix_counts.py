"""Exact token counts for every prefix of a text, so that length queries do not require re-encoding.

Dropping the last token of a BPE encoding leaves the encoding of the shorter text. The last token of each prefix is
therefore the unique token that ends there and is compatible with the last token of the preceding prefix, and the count
is that preceding prefix's count plus one (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
"""

from __future__ import annotations

import json
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.ragged import lengths_to_bounds, from_binary, to_binary
from tillhouse.llm.tables import LARGE_BLOCK_BYTES, map_texts
from tillhouse.llm.vocabulary import (
    SPLIT_PATTERN,
    is_wordwise,
    map_distinct,
    memoise_by_word,
    split_words,
)

# Bytes that a byte-level vocabulary maps to themselves; the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_LONG_CONTRACTIONS = {"'re", "'ve", "'ll"}
_WHITE_SPACE = regex.compile(r"\s+")
_MAX_CACHE_SIZE = 300_000


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens`` for every row, including those with duplicate or null ids.

    ``prefix_tokens[n]`` is the number of tokens the ``tokenizers`` library produces for the first ``n`` code points
    alone, for every ``n`` from 0 to the text length. The tokenizer file must describe a byte-level BPE. As in the
    library, a special token string counts as one token. A null or empty text yields ``[0]``.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"merges": read_merges(tokenizer_path)}
    )

    def count_tokens(texts: pa.Array) -> list[pa.Array]:
        # Workers reuse the broadcast value across tasks, so storing the counter in it preserves its caches.
        if "counter" not in broadcast_state.value:
            broadcast_state.value["counter"] = PrefixCounter(
                **broadcast_state.value["merges"]
            )
        return [pc.binary_length(texts), broadcast_state.value["counter"].count(texts)]

    return map_texts(
        docs,
        count_tokens,
        "n_bytes bigint, prefix_tokens array<int>",
        LARGE_BLOCK_BYTES // 2,
    )


def tokens_in_prefix(chars: Column | int | None = None) -> Column:
    """Count the tokens in the first ``chars`` code points, or the whole text if it is shorter or ``chars`` is None."""
    last_index = F.size("prefix_tokens") - 1
    return F.get(
        "prefix_tokens",
        F.greatest(F.least(F.lit(chars), last_index), F.lit(0)).cast("int"),
    )


def chars_within(budget: Column | int) -> Column:
    """Return the length, in code points, of the longest prefix with at most ``budget`` tokens.

    The result is null for a null or negative budget. Counts are not monotonic, since completing a word can reduce
    the number of tokens, so the search starts from the end.
    """
    within_budget = F.transform(
        F.reverse("prefix_tokens"), lambda n_tokens: n_tokens <= budget
    )
    return F.size("prefix_tokens") - F.nullif(
        F.array_position(within_budget, True), F.lit(0)
    )


def read_merges(tokenizer_path: str) -> dict:
    """Load a byte-level BPE's tokens in merge order, the pair merged to form each, and its special token strings."""
    config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and is_wordwise(config)
    if (
        not is_byte_level
        or config["normalizer"]
        or model["type"] != "BPE"
        or model.get("ignore_merges")
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE.")
    unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    ranks = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }
    tokens = [bytes([byte]) for byte in range(256)]
    parts = [None] * 256
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        ranks[left + right] = len(tokens)
        parts.append((ranks[left], ranks[right]))
        tokens.append(tokens[ranks[left]] + tokens[ranks[right]])
    return {
        "tokens": tokens,
        "parts": parts,
        "specials": [token["content"] for token in config["added_tokens"]],
    }


class _BoundedCache(dict):
    """Memoisation cache that evicts all entries when it reaches ``_MAX_CACHE_SIZE``."""

    def __init__(self, function):
        self._function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        self[key] = value = self._function(key)
        return value


class PrefixCounter:
    """Count tokens per prefix by dynamic programming, sorting a block's distinct words to reuse common prefixes."""

    def __init__(
        self,
        tokens: list[bytes],
        parts: list[tuple[int, int] | None],
        specials: list[str],
    ):
        self._parts = parts
        self._numbers = {token: rank for rank, token in enumerate(tokens)}
        self._merged = {pair: rank for rank, pair in enumerate(parts)}
        self._beginnings = {
            token[:end] for token in tokens for end in range(1, len(token) + 1)
        }
        self._pieces_of = regex.compile(SPLIT_PATTERN).findall
        self._special = re.compile(
            "|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or "(?!)"
        )
        self._endings, self._follows = _BoundedCache(self._find_endings), _BoundedCache(
            self._can_follow
        )
        self._word_steps = memoise_by_word(self._steps, {})
        # Dynamic programming table for the most recent piece, with one entry per prefix.
        self._piece = b""
        self._tails = [b""]
        self._last_tokens = [None]
        self._counts = [0]

    def count(self, texts: pa.Array) -> pa.Array:
        deltas, bounds = from_binary(
            map_distinct(*split_words(texts), self._word_steps), "i4"
        )
        totals = np.insert(deltas, bounds[:-1], 0)
        bounds = bounds + np.arange(len(bounds))
        np.cumsum(totals, out=totals)
        totals -= np.repeat(totals[bounds[:-1]], np.diff(bounds))
        return pa.ListArray.from_arrays(bounds, totals)

    def _steps(self, words: pa.Array) -> pa.Array:
        """Return the token count delta at each code point of each word."""
        order = pc.sort_indices(words).to_numpy()
        sorted_words = words.take(order)
        by_byte = array("i")
        for word in sorted_words.to_numpy(zero_copy_only=False):
            by_byte.fromlist(
                self._word_counts(word)
                if self._special.search(word)
                else self._ordinary_counts(word)
            )
        data, _ = from_binary(sorted_words)
        counts = np.asarray(by_byte)[np.append(data[1:] & 0xC0 != 0x80, True)]
        bounds = lengths_to_bounds(pc.utf8_length(sorted_words).to_numpy())
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[bounds[:-1]] = counts[bounds[:-1]]
        return to_binary(deltas, bounds).take(order.argsort())

    def _word_counts(self, word: str) -> list[int]:
        """Return the token count after each byte, treating an incomplete special token as ordinary text."""
        counts, start = [0], 0
        for special in self._special.finditer(word):
            base_count, partial_counts = counts[-1], self._word_counts(
                word[start : special.end() - 1]
            )
            special_offset = (
                len(counts) - 1 + len(word[start : special.start()].encode())
            )
            counts += [base_count + count for count in partial_counts]
            counts += [counts[special_offset] + 1] * len(special[0][-1].encode())
            start = special.end()
        return counts[1:] + [
            counts[-1] + count for count in self._ordinary_counts(word[start:])
        ]

    def _ordinary_counts(self, word: str) -> list[int]:
        pieces = self._pieces_of(word)
        if len(pieces) == 1 and word not in _LONG_CONTRACTIONS:
            return self._piece_counts(word)
        counts, total, prev_total, prev_piece = [], 0, 0, ""
        for piece in pieces:
            piece_totals = [total + count for count in self._piece_counts(piece)]
            next_total = piece_totals[-1]
            # Truncated text is pre-tokenized differently in two cases: "'r" splits into two pieces, and a whitespace
            # run includes its last character, which is split off when more text follows.
            if piece in _LONG_CONTRACTIONS:
                piece_totals[1] = total + 2
            elif prev_piece.isspace() and _WHITE_SPACE.fullmatch(prev_piece + piece[0]):
                piece_totals[len(piece[0].encode()) - 1] = (
                    prev_total + self._piece_counts(prev_piece + piece[0])[-1]
                )
            counts += piece_totals
            prev_total, total, prev_piece = total, next_total, piece
        return counts

    def _piece_counts(self, text: str) -> list[int]:
        piece = text.encode()
        suffixes = self._tails
        last_tokens = self._last_tokens
        counts = self._counts
        min_length = min(len(piece), len(self._piece))
        diff_bits = int.from_bytes(piece[:min_length], "big") ^ int.from_bytes(
            self._piece[:min_length], "big"
        )
        n_reusable = min_length - (diff_bits.bit_length() + 7) // 8 + 1
        del suffixes[n_reusable:], last_tokens[n_reusable:], counts[n_reusable:]
        self._piece, suffix, suffix_cache, can_follow = (
            piece,
            suffixes[-1],
            self._endings,
            self._follows,
        )
        for end in range(n_reusable, len(piece) + 1):
            suffix, candidates = suffix_cache[suffix + piece[end - 1 : end]]
            for length, token in candidates:
                if length == end or can_follow[last_tokens[end - length] << 32 | token]:
                    break
            suffixes.append(suffix)
            last_tokens.append(token)
            counts.append(counts[end - length] + 1)
        return counts[1:]

    def _find_endings(self, tail: bytes) -> tuple[bytes, tuple[tuple[int, int], ...]]:
        """Return the longest suffix of ``tail`` that is a token prefix, and the tokens it ends with, longest first."""
        if tail not in self._beginnings:
            return self._endings[tail[1:]]
        suffixes = (tail[start:] for start in range(len(tail)))
        return tail, tuple(
            (len(suffix), self._numbers[suffix])
            for suffix in suffixes
            if suffix in self._numbers
        )

    def _can_follow(self, packed_pair: int) -> bool:
        """Undo two tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        left, right = divmod(packed_pair, 1 << 32)
        rank_limit = len(self._parts)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False
