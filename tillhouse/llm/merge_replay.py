"""Byte-level BPE encoding and decoding, with merges vectorised over a whole block of the corpus.

The distinct pieces of a block are concatenated into one linked list of tokens. An inverted index maps each rank to
the positions of the pairs that would merge into it. Ranks are processed in ascending order. Each merge is applied at
all its positions in one step, and only the ranks of neighbouring pairs are recomputed.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.ragged import (
    lengths_to_bounds,
    concatenate_rows,
    from_binary,
    to_binary,
)
from tillhouse.llm.tables import LARGE_BLOCK_BYTES, iter_text_blocks, select_texts
from tillhouse.llm.vocabulary import (
    ID_TYPE,
    map_distinct,
    memoise_by_word,
    split_pieces,
    split_words,
)

_NONE = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a mapping from token to rank. The rank is also the token id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """BPE codec matching tiktoken without special tokens: merges within each ``SPLIT_PATTERN`` match, in rank order.

    ``ranks`` must contain all 256 single bytes. The merge tables built from it are broadcast and take a few megabytes.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self._tables = spark.sparkContext.broadcast(build_merge_tables(ranks))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` per row, keeping duplicate and null doc ids. Null or empty text gives []."""
        tables = self._tables

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            blocks = iter_text_blocks(
                [pa.record_batch({"text": texts})], LARGE_BLOCK_BYTES
            )
            return pa.concat_arrays(
                [encode_texts(block["text"], tables.value) for block in blocks]
            )

        return select_texts(docs).select("doc_id", encode("text").alias("ids"))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Return null if the array is null or has a null or unknown id."""
        tables = self._tables

        @F.arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            return decode_lists(id_lists, tables.value["tokens"])

        return decode(ids)


def build_merge_tables(ranks: dict[bytes, int]) -> dict:
    """Build lookup tables from id to token, from byte to id, and from mergeable token pair to rank."""
    tokens = [None] * (max(ranks.values()) + 1)
    pairs = {np.iinfo(np.int64).max: _NONE}
    for token, rank in ranks.items():
        tokens[rank] = token
        for split in range(1, len(token)):
            if token[:split] in ranks and token[split:] in ranks:
                pairs[ranks[token[:split]] << 32 | ranks[token[split:]]] = rank
    keys = sorted(pairs)
    byte_pairs = [
        ranks.get(bytes((first, second)), _NONE)
        for first in range(256)
        for second in range(256)
    ]
    return {
        "tokens": pa.array(tokens, pa.large_binary()),
        "byte_ids": np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
        "byte_pair_ranks": np.array(byte_pairs, np.int32).reshape(256, 256),
        "pairs": np.array(keys),
        "pair_ranks": np.array([pairs[key] for key in keys], np.int32),
        "memory": {},
    }


def encode_texts(texts: pa.Array, tables: dict) -> pa.Array:
    def encode_words(words: pa.Array) -> pa.Array:
        return map_distinct(*split_pieces(words), partial(_encode_pieces, tables))

    ids, bounds = from_binary(
        map_distinct(
            *split_words(texts), memoise_by_word(encode_words, tables["memory"])
        ),
        ID_TYPE,
    )
    return pa.ListArray.from_arrays(bounds, ids.view(np.int32))


def decode_lists(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(_NONE).to_numpy()
    bounds = lengths_to_bounds(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    is_valid = id_lists.is_valid().to_numpy(zero_copy_only=False)
    is_valid[
        np.searchsorted(
            bounds, pc.indices_nonzero(token_bytes.is_null()).to_numpy(), "right"
        )
        - 1
    ] = False
    return pc.if_else(
        is_valid,
        concatenate_rows(token_bytes.fill_null(b""), bounds).cast(pa.binary()),
        None,
    )


def _encode_pieces(tables: dict, pieces: pa.Array) -> pa.Array:
    state = _MergeState(tables, pieces.cast(pa.large_binary()))
    for rank, positions in state.index:
        state.merge(rank, positions)
    token_positions = np.flatnonzero(state.token != _NONE)
    return to_binary(
        state.token[token_positions].astype(ID_TYPE),
        np.searchsorted(token_positions, state.bounds),
    )


class _PairIndex:
    """Inverted index from merge rank to pair start positions. Entries are never invalidated, so some may be stale."""

    def __init__(self):
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        mergeable = np.flatnonzero(ranks != _NONE)
        if not len(mergeable):
            return
        order = mergeable[ranks[mergeable].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None], strict=True
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._ranks, rank)
            self._positions[rank].append(positions[start:end])

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop the lowest rank and its positions until the index is empty, including ranks added during iteration."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            yield rank, np.concatenate(self._positions.pop(rank))


class _MergeState:
    """Pieces as a doubly linked list with one position per byte. The last position is a "no neighbour" sentinel."""

    def __init__(self, tables: dict, pieces: pa.Array):
        self._pairs = tables["pairs"]
        self._pair_ranks = tables["pair_ranks"]
        data, self.bounds = from_binary(pieces)
        heads = self.bounds[:-1]
        tails = self.bounds[1:] - 1
        positions = np.arange(len(data) + 1, dtype=np.int32)
        self.token = np.append(tables["byte_ids"][data], np.int32(_NONE))
        self._before = positions - 1
        self._after = positions + 1
        self._rank = np.pad(
            tables["byte_pair_ranks"][data[:-1], data[1:]],
            (0, 2),
            constant_values=_NONE,
        )
        self._before[heads] = self._after[tails] = self._rank[tails] = _NONE

        # A piece already in the vocabulary is encoded as that token, even if no sequence of merges produces it.
        vocab_ids = pc.index_in(pieces, tables["tokens"]).fill_null(_NONE).to_numpy()
        matched_positions = np.flatnonzero(
            np.repeat(vocab_ids != _NONE, np.diff(self.bounds))
        )
        self.token[matched_positions] = self._rank[matched_positions] = _NONE
        self.token[heads] = np.where(vocab_ids != _NONE, vocab_ids, self.token[heads])

        self.index = _PairIndex()
        self.index.add(self._rank, positions)

    def merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge the pairs at ``positions`` that still have this rank. Equivalent to merging left to right."""
        candidates = np.sort(positions[self._rank[positions] == rank])
        if not len(candidates):
            return
        left = self._without_overlaps(candidates)
        before, after = self._before[left], self._after[self._after[left]]
        rank_before, rank_after = self._rank_of(
            self.token[before], rank
        ), self._rank_of(rank, self.token[after])
        adjacent = np.flatnonzero(after[:-1] == left[1:])
        min_new_rank = np.minimum(
            rank_before.view(np.uint32), rank_after.view(np.uint32)
        ).min()
        if (
            min_new_rank < rank
            or len(adjacent)
            and _NONE < self._rank_of(rank, rank) < rank
        ):
            # A new pair has a lower rank and takes priority, so merge only each piece's first pair and defer the rest.
            first = np.unique(
                np.searchsorted(self.bounds, left, "right"), return_index=True
            )[1]
            deferred = np.setdiff1d(candidates, left[first])
            self.index.add(self._rank[deferred], deferred)
            left, before, after, rank_before, rank_after = (
                values[first]
                for values in (left, before, after, rank_before, rank_after)
            )
        elif len(adjacent):
            rank_after[adjacent], rank_before[adjacent + 1] = (
                self._rank_of(rank, rank),
                _NONE,
            )

        right = self._after[left]
        self.token[left], self.token[right] = rank, _NONE
        self._after[left], self._before[after] = after, left
        self._rank[before], self._rank[left], self._rank[right] = (
            rank_before,
            rank_after,
            _NONE,
        )
        self.index.add(
            np.concatenate([rank_before, rank_after]), np.concatenate([before, left])
        )

    def _without_overlaps(self, left: np.ndarray) -> np.ndarray:
        """Keep every other pair in each chain of overlapping pairs, as in "aaaa", starting with the first."""
        overlaps = self._after[left[:-1]] == left[1:]
        if not overlaps.any():
            return left
        indices = np.arange(len(left))
        chain_start = np.maximum.accumulate(
            np.where(np.insert(overlaps, 0, False), 0, indices)
        )
        return left[(indices - chain_start) % 2 == 0]

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = np.int64(left) << 32 | right
        indices = self._pairs.searchsorted(keys)
        return np.where(
            self._pairs[indices] == keys, self._pair_ranks[indices], np.int32(_NONE)
        )
