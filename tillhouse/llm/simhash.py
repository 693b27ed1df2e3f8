"""SimHash near-duplicate detection: group documents whose 64-bit fingerprints are within a small Hamming distance."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.hamming import find_hamming_edges
from tillhouse.llm.linking import assign_component_ids
from tillhouse.llm.tables import map_texts
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import ScratchFolder, stage

SEED = 42

# Long texts are hashed in chunks that end on a word boundary and whose shingle counts fit in 16 bits.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,100000}\S*")


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint``, stored as a bigint, for every row.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is 1 if it is set in more than half of
    the shingles' XXH64 hashes, including duplicates. A text with fewer than ``shingle_words`` words is a single
    shingle. A null text or one with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return [np.frombuffer(packed, "<i8")]

    return map_texts(docs, compute_fingerprints, "fingerprint bigint")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Every pair within Hamming distance ``max_distance`` is connected. Fingerprints are deduplicated before the search.
    Rows with a null ``doc_id`` are dropped. Rows with a duplicate id are matched on their own text and all returned.
    """
    fingerprints = stage(
        simhash_fingerprints(docs.filter("doc_id IS NOT NULL"), shingle_words)
    )
    with ScratchFolder(docs.sparkSession) as scratch:
        vertices = scratch.stage(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
        )
        edges = find_hamming_edges(
            vertices.select("fingerprint"), max_distance, scratch
        )
        components = stage(assign_component_ids(edges, vertices, "fingerprint"))
    joined = lookup_join(fingerprints, components, "fingerprint")
    return joined.select("doc_id", "fingerprint", "component_id")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.min_scalar_type(len(hashes)))
        )
        n_shingles += len(hashes)
    return np.packbits(bit_counts > n_shingles // 2).tobytes()


def _iter_shingles(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Iterable[bytes]]]:
    """Yield the shingles ending in each text chunk. A text with fewer than ``shingle_words`` words is one shingle."""
    words, is_short = [], True
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        if len(words) >= shingle_words:
            is_short = False
            yield zip(
                *(words[offset:] for offset in range(shingle_words)), strict=False
            )
    if is_short and words:
        yield [words]
