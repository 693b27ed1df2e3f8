"""MinHash signatures and near-duplicate clustering with locality-sensitive hashing (LSH).

Words are split on whitespace and compared case-insensitively. A text shorter than the shingle size is one shingle.
Null, empty and whitespace-only texts have no shingles; they match each other and no other text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.linking import EDGE_SCHEMA, assign_component_ids
from tillhouse.llm.permutations import Banding, compute_signatures
from tillhouse.llm.ragged import lengths_to_bounds, sorted_distinct
from tillhouse.llm.tables import (
    SMALL_BLOCK_BYTES,
    materialise_ids,
    map_texts,
    deduplicate_by_id,
    iter_text_blocks,
    select_texts,
)
from tillhouse.llm.words import NOT_WHITE_SPACE, HashedWords
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import ScratchFolder, stage

_EDGES_PER_BATCH = 10_000
# Number of shingles per additional slot that a text uses in a block, so blocks hold fewer long texts.
_SHINGLES_PER_PLACE = 1 << 14


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detector that links documents whose shingle sets have Jaccard similarity >= ``threshold``.

    Every edge is verified against the shingle sets. A pair exactly at the threshold is a false negative (shares no
    band) with probability at most ``miss``, which drops sharply for more similar pairs. A task compares at most two
    blocks of about ``block_size`` documents at a time; a very long document counts as several.
    """

    shingle_words: int = 5
    permutations: int = 128
    threshold: float = 0.8
    miss: float = 1e-3
    block_size: int = 256

    def fingerprints(self, *text_cols: Column | str) -> Column:
        """Return an array with one MinHash signature (an array of ints) per text column.

        Each distinct text in a batch of rows is hashed only once, across all columns.
        """

        @F.arrow_udf("array<array<int>>")
        def fingerprint(text_lists: pa.Array) -> pa.Array:
            encoded = text_lists.flatten().fill_null("").dictionary_encode()
            blocks = iter_text_blocks(
                [pa.record_batch({"text": encoded.dictionary})], SMALL_BLOCK_BYTES
            )
            shingled = (self._shingles(block["text"]) for block in blocks)
            minhashes = np.concatenate(
                [
                    compute_signatures(*shingles, self.permutations)
                    for shingles in shingled
                ]
            )
            values = minhashes[encoded.indices.to_numpy()].view(np.int32).ravel()
            signatures = pa.ListArray.from_arrays(
                np.arange(len(encoded) + 1) * self.permutations, values
            )
            return pa.ListArray.from_arrays(
                lengths_to_bounds(text_lists.value_lengths().to_numpy()), signatures
            )

        return fingerprint(F.array(*text_cols))

    def duplicates(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``class_id`` (the cluster's minimum id) for each document where the two differ.

        Rows with a null ``doc_id`` are dropped, and the minimum text is used for duplicate ids. Documents with
        identical shingle sets are deduplicated before the search. Bucket members are first verified against the hub
        (the member with the minimum id), which resolves large groups of near duplicates in linear time. Only members
        still in different clusters are then compared pairwise.
        """
        with ScratchFolder(docs.sparkSession) as scratch:
            texts = deduplicate_by_id(select_texts(docs))
            keyed = scratch.stage(
                map_texts(
                    texts,
                    self._keys,
                    "content binary, places int, buckets array<bigint>",
                )
            )
            groups = keyed.groupBy("content").agg(
                F.min("doc_id").alias("a"), F.count("*").alias("copies")
            )
            exact_pairs = lookup_join(
                keyed.selectExpr("content", "doc_id AS b"),
                groups.filter("copies > 1"),
                "content",
            )
            exact_edges = scratch.stage(exact_pairs.filter("a <> b").select("a", "b"))
            unique_docs = keyed.join(
                materialise_ids(exact_edges.selectExpr("b AS doc_id")),
                "doc_id",
                "left_anti",
            )

            entries = unique_docs.selectExpr(
                "doc_id", "places", "explode(buckets) AS bucket"
            )
            buckets = entries.groupBy("bucket").agg(
                F.min("doc_id").alias("hub"), F.count("*").alias("members")
            )
            members = scratch.stage(
                entries.join(
                    materialise_ids(buckets.filter("members > 1").drop("members")),
                    "bucket",
                )
            )
            candidates = scratch.stage(
                texts.join(
                    materialise_ids(members.select("doc_id").distinct()),
                    "doc_id",
                    "left_semi",
                )
            )

            non_hubs = members.filter("doc_id <> hub")
            hub_edges = self._verified(
                self._hub_tiles(non_hubs.drop("bucket").distinct()), candidates
            )
            clusters = scratch.stage(
                _assign_class_ids(scratch.stage(hub_edges.union(exact_edges)))
            )
            labelled = lookup_join(non_hubs, clusters, "doc_id", how="left")
            labelled = labelled.withColumn("class_id", F.coalesce("class_id", "doc_id"))
            pairwise_edges = scratch.stage(
                self._verified(self._bucket_tiles(scratch.stage(labelled)), candidates)
            )
            return stage(
                _assign_class_ids(pairwise_edges.union(clusters)).filter(
                    "doc_id <> class_id"
                )
            )

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return HashedWords(texts, NOT_WHITE_SPACE).shingles(self.shingle_words)

    def _keys(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, pa.Array]:
        """Return each text's shingle set digest, number of block slots and LSH bucket keys."""
        shingles, bounds = self._shingles(texts)
        banding = Banding.catching(self.threshold, self.permutations, self.miss)
        keys = banding.keys(
            compute_signatures(shingles, bounds, self.permutations)
        ).view(np.int64)
        digests = [
            xxhash.xxh3_128_digest(sorted_distinct(shingles[start:end]))
            for start, end in pairwise(bounds)
        ]
        slot_counts = np.minimum(
            np.diff(bounds) // _SHINGLES_PER_PLACE + 1, self.block_size
        ).astype(np.int32)
        return (
            digests,
            slot_counts,
            pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * banding.bands, keys.ravel()
            ),
        )

    def _hub_tiles(self, pairs: DataFrame) -> DataFrame:
        """Build tiles pairing each hub (left) with each block of documents that share a bucket with it (right)."""
        with_sizes = lookup_join(
            pairs, pairs.groupBy("hub").agg(F.sum("places").alias("size")), "hub"
        )
        right = with_sizes.selectExpr(
            "hub", f"xxhash64(hub, {self._block('size')}) AS tile", "doc_id"
        )
        left = right.selectExpr("tile", "hub AS doc_id", "true AS is_left").distinct()
        return left.union(right.selectExpr("tile", "doc_id", "false")).selectExpr(
            "*", "doc_id AS class_id"
        )

    def _bucket_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles pairing each block outside a bucket's largest cluster (left) with each block of all members."""
        sizes = (
            members.groupBy("bucket", "class_id")
            .agg(F.sum("places").alias("places"))
            .groupBy("bucket")
        )
        buckets = sizes.agg(
            F.expr("max(struct(places, class_id)) AS largest"),
            F.sum("places").alias("size"),
        )
        stats = buckets.selectExpr(
            "bucket",
            "size",
            "largest.class_id AS main",
            "size - largest.places AS strays",
        )
        candidates = lookup_join(members, stats.filter("strays > 0"), "bucket")

        def build_side(
            df: DataFrame, left_block: str, right_block: str, is_left: bool
        ) -> DataFrame:
            blocks = df.selectExpr(
                "*", f"{left_block} AS left_block", f"{right_block} AS right_block"
            )
            tile_expr = "xxhash64(bucket, left_block, right_block) AS tile"
            return blocks.selectExpr(
                tile_expr, "doc_id", f"{is_left} AS is_left", "class_id"
            )

        left = build_side(
            candidates.filter("class_id <> main"),
            self._block("strays"),
            self._all_blocks("size"),
            True,
        )
        return left.union(
            build_side(
                candidates, self._all_blocks("strays"), self._block("size"), False
            )
        )

    def _block(self, size_col: str) -> str:
        return f"pmod(xxhash64(doc_id), {size_col} div {self.block_size} + 1)"

    def _all_blocks(self, size_col: str) -> str:
        return f"explode(sequence(0L, {size_col} div {self.block_size}))"

    def _verified(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges that connect the clusters of all similar documents on opposite sides of a tile."""

        def verify_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            def iter_members() -> Iterator[tuple]:
                for block in iter_text_blocks(batches, SMALL_BLOCK_BYTES):
                    shingles, bounds = self._shingles(block["text"])
                    shingle_sets = (
                        sorted_distinct(shingles[start:end])
                        for start, end in pairwise(bounds)
                    )
                    labels = (
                        block[name].to_pylist()
                        for name in ("tile", "is_left", "class_id")
                    )
                    yield from zip(*labels, shingle_sets, strict=True)

            edges = (
                edge
                for _, tile in groupby(iter_members(), itemgetter(0))
                for edge in self._tile_links(list(tile))
            )
            while edge_batch := list(islice(edges, _EDGES_PER_BATCH)):
                yield pa.record_batch(
                    list(np.array(edge_batch, np.int64).T), names=["a", "b"]
                )

        tile_texts = (
            lookup_join(tiles, texts, "doc_id")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return tile_texts.mapInArrow(verify_partition, EDGE_SCHEMA)

    def _tile_links(self, members: list[tuple]) -> Iterator[tuple[int, int]]:
        """Yield at most one edge per cluster, merging clusters as they match. Comparisons stop when one remains."""
        _, is_left, labels, shingle_sets = zip(*members, strict=True)
        is_left = np.array(is_left)
        labels = np.array(labels)
        sizes = np.array(list(map(len, shingle_sets)))
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        starts = np.cumsum(sizes) - sizes
        for idx in np.flatnonzero(is_left):
            if (labels != labels[idx]).any():
                in_left_doc = np.zeros(len(unique_shingles), bool)
                in_left_doc[shingle_ids[starts[idx] : starts[idx] + sizes[idx]]] = True
                overlap = np.add.reduceat(
                    in_left_doc[shingle_ids], starts, dtype=np.int32
                )
                for label in set(
                    labels[overlap / (sizes + sizes[idx] - overlap) >= self.threshold]
                ) - {labels[idx]}:
                    yield labels[idx], label
                    labels[labels == label] = labels[idx]


def likeness(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts as the fraction of matching values in their signatures."""
    return F.size(
        F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False)
    ) / F.size(left)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a string with eight lowercase hexadecimal digits per value."""
    return F.lower(
        F.array_join(
            F.transform(
                signature, lambda value: F.right(F.hex(value + (1 << 33)), F.lit(8))
            ),
            "",
        )
    )


def _assign_class_ids(edges: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every document that appears in ``edges``."""
    nodes = edges.selectExpr("explode(array(a, b)) AS doc_id").distinct()
    return assign_component_ids(edges, nodes, "doc_id").withColumnRenamed(
        "component_id", "class_id"
    )
