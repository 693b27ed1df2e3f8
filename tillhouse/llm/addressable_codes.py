"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): the file format of a token store.

Each id is split into chunks, low bits first, and level k holds the k-th chunk of every id that has one. A level's
bitmap holds one continuation bit per id, and the number of set bits before an id (its rank) is its index in the next
level. A rank directory stores the rank of every 512th bit, so random access to an id reads only a few words per level.

A file is a sequence of little-endian 64-bit words::

    magic, document count, level count, then the chunk width and chunk count of each level
    the id of each document, then the end token offset of each document
    per level: its chunks and, except for the last level, its bitmap and rank directory
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_WORD_DTYPE = "<u8"
_MAGIC = int.from_bytes(b"TOKDAC01", "little")
_RANK_WORDS = 8
_PAGE_WORDS = 512


class Level(NamedTuple):
    """A level's chunk width and count, and the word offsets of its chunks, bitmap and rank directory."""

    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


def choose_widths(ids: np.ndarray, max_levels: int) -> list[int]:
    """Return the chunk widths that minimise the encoded size of ``ids``, including bitmaps and rank directories."""
    num_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    chunk_counts = [
        len(ids),
        *(np.count_nonzero(ids >= 1 << bit) for bit in range(1, num_bits)),
    ]
    overhead_bits = 1 + 1 / _RANK_WORDS
    # Dynamic programming: best[bit] is the cheapest encoding from that bit up. Each pass allows one more level.
    best = [
        (chunk_counts[bit] * (num_bits - bit), [num_bits - bit])
        for bit in range(num_bits)
    ]
    for _ in range(max_levels - 1):
        for bit in range(num_bits):
            for end in range(bit + 1, num_bits):
                cost = chunk_counts[bit] * (end - bit + overhead_bits) + best[end][0]
                best[bit] = min(best[bit], (cost, [end - bit, *best[end][1]]))
    return best[0][1]


def write_segment(
    file: pa.NativeFile,
    doc_ids: np.ndarray,
    ids: np.ndarray,
    bounds: np.ndarray,
    max_levels: int,
) -> None:
    """Write the documents' token ``ids`` as a segment with at most ``max_levels`` levels."""
    widths = choose_widths(ids, max_levels)
    header = [_MAGIC, len(doc_ids), len(widths)]
    sections = [doc_ids, bounds[1:]]
    for level_number, width in enumerate(widths, 1):
        header += [width, len(ids)]
        sections.append(_pack_bits(ids & (1 << width) - 1, width))
        if level_number < len(widths):
            has_next_chunk = ids >= 1 << width
            packed_flags = np.packbits(has_next_chunk, bitorder="little")
            bitmap = np.pad(
                packed_flags, (0, -len(packed_flags) % (8 * _RANK_WORDS))
            ).view(_WORD_DTYPE)
            block_popcounts = (
                np.bitwise_count(bitmap).reshape(-1, _RANK_WORDS).sum(axis=1)
            )
            sections += [bitmap, np.cumsum(block_popcounts) - block_popcounts]
            ids = ids.compress(has_next_chunk) >> width
    for section in (header, *sections):
        file.write(np.asarray(section).astype(_WORD_DTYPE).tobytes())


class SegmentReader:
    """Reads an open segment file. Only the header is read up front."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, self._documents, num_levels = self._words(0, 3).tolist()
        if magic != _MAGIC:
            raise ValueError("This is not a token segment.")
        self._index_at = 3 + 2 * num_levels
        self.levels: list[Level] = []
        chunks_offset = self._index_at + 2 * self._documents
        for width, count in self._words(3, 2 * num_levels).reshape(-1, 2).tolist():
            bitmap_offset = chunks_offset + -(-count // 64) * width
            num_blocks = -(-count // (64 * _RANK_WORDS))
            self.levels.append(
                Level(
                    width,
                    count,
                    chunks_offset,
                    bitmap_offset,
                    bitmap_offset + num_blocks * _RANK_WORDS,
                )
            )
            chunks_offset = self.levels[-1].ranks_at + num_blocks

    def documents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ids and their token bounds."""
        doc_ids, end_offsets = (
            self._words(self._index_at, 2 * self._documents)
            .astype(np.int64)
            .reshape(2, -1)
        )
        return doc_ids, np.insert(end_offsets, 0, 0)

    def all_ids(self) -> np.ndarray:
        """Decode all ids in order. A full scan needs no rank lookups."""
        high_bits = None
        for level in reversed(self.levels):
            ids = _unpack_bits(
                self._words(level.chunks_at, level.bitmap_at - level.chunks_at),
                level.width,
            )[: level.count]
            if high_bits is not None:
                bitmap = self._words(level.bitmap_at, level.ranks_at - level.bitmap_at)
                has_next_chunk = np.unpackbits(
                    bitmap.view(np.uint8), bitorder="little"
                ).view(bool)
                ids[np.flatnonzero(has_next_chunk)] |= high_bits << level.width
            high_bits = ids
        return high_bits

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        """Decode only the ids at the given positions."""
        indices = np.asarray(positions).astype(np.uint64)
        if (indices >= self.levels[0].count).any():
            raise IndexError("A position lies outside the segment.")
        ids = np.zeros(len(indices), np.uint64)
        pending = np.arange(len(indices))
        shift = 0
        for level in self.levels:
            word, bit = np.divmod(indices * level.width, 64)
            last_word = (indices * level.width + level.width - 1) // 64
            low, high = self._words_at(level.chunks_at + np.stack([word, last_word]))
            ids[pending] |= (
                (low >> bit | high << 1 << 63 - bit) & (1 << level.width) - 1
            ) << shift
            shift += level.width
            if level is not self.levels[-1]:
                has_next_chunk = (
                    self._words_at(level.bitmap_at + indices // 64) >> indices % 64 & 1
                    == 1
                )
                pending = pending[has_next_chunk]
                indices = self._rank(level, indices[has_next_chunk])
        return ids.astype(np.uint32)

    def _rank(self, level: Level, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index: a rank directory entry plus the popcount of at most eight words."""
        block, bit = np.divmod(indices.astype(np.int64), 64 * _RANK_WORDS)
        word_offsets = np.arange(_RANK_WORDS)
        bitmap = self._words_at(
            level.bitmap_at + block[:, None] * _RANK_WORDS + word_offsets
        )
        bits_before = np.clip(bit[:, None] - 64 * word_offsets, 0, 64).astype(np.uint64)
        popcounts = np.bitwise_count(bitmap << 64 - bits_before).sum(
            axis=1, where=bits_before > 0
        )
        return self._words_at(level.ranks_at + block) + popcounts

    def _words(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * count, 8 * offset), _WORD_DTYPE)

    def _words_at(self, offsets: np.ndarray) -> np.ndarray:
        """Fetch the words at the given offsets, reading each required 4 KB page once."""
        page_ids, offsets_in_page = np.divmod(offsets.astype(np.int64), _PAGE_WORDS)
        unique_page_ids = np.unique(page_ids)
        pages = np.zeros((len(unique_page_ids), _PAGE_WORDS), np.uint64)
        for page, page_id in zip(pages, unique_page_ids.tolist(), strict=True):
            words = self._words(page_id * _PAGE_WORDS, _PAGE_WORDS)
            page[: len(words)] = words
        return pages[np.searchsorted(unique_page_ids, page_ids), offsets_in_page]


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks contiguously; every 64 chunks occupy ``width`` words."""
    lanes = (
        np.pad(chunks, (0, -len(chunks) % 64))
        .reshape(-1, 64)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for lane_index, lane in enumerate(lanes):
        word, bit = divmod(lane_index * width, 64)
        words[word] |= lane << bit
        if bit + width > 64:
            words[word + 1] |= lane >> 64 - bit
    return words.T.ravel()


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, width).T)
    lanes = np.empty((64, words.shape[1]), np.uint32)
    for lane_index, lane in enumerate(lanes):
        word, bit = divmod(lane_index * width, 64)
        chunks = words[word] >> bit
        if bit + width > 64:
            chunks |= words[word + 1] << 64 - bit
        lane[:] = chunks & (1 << width) - 1
    return lanes.T.ravel()
