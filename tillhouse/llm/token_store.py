"""Binary storage for a corpus's token ids, with random access to individual tokens.

A store is a directory containing ``segments`` in the ``addressable_codes`` format and a Parquet ``manifest`` listing
each segment's starting token offset. Every task attempt writes to new file names, and a file joins the store only when
Spark commits the manifest, so a lost executor at worst leaves orphan files that are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.addressable_codes import SegmentReader, write_segment
from tillhouse.llm.ragged import to_binary
from tillhouse.llm.tables import LARGE_BLOCK_BYTES, iter_text_blocks, select_texts
from tillhouse.llm.vocabulary import ID_TYPE, DocumentEncoder
from tillhouse.operators.numbering import add_running_totals
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import ScratchFolder

_SEGMENTS_PER_TASK = 8
_LOOKUP_SPAN = 1 << 20


class TokenStore:
    """A token store on any file system accessible to both Spark and Arrow, such as a shared disk, HDFS or S3."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Location(spark, path)
        self._segments_uri = (
            (self._folder / "segments").full_uri().replace("s3a://", "s3://", 1)
        )

    def write(
        self,
        docs: DataFrame,
        encoder: DocumentEncoder,
        levels: int = 3,
        text_bytes: int = LARGE_BLOCK_BYTES,
    ) -> None:
        """Encode full documents and write their token ids in ascending ``doc_id`` order.

        Each segment covers about ``text_bytes`` of text. A null or empty text is stored as just the end token id.
        Rows with a null ``doc_id`` are dropped. Rows with a duplicate id are all stored, ordered by text hash.
        Empty input produces an empty store. Raises ``FileExistsError`` if the directory already contains a store.
        """
        if (self._folder / "manifest").exists():
            raise FileExistsError(f"{self._folder.uri} already holds a token store.")
        (self._folder / "segments").make_folder()
        uri = self._segments_uri

        def write_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, folder = FileSystem.from_uri(uri)
            for block in iter_text_blocks(batches, text_bytes):
                doc_ids = block["doc_id"].to_numpy()
                filename = f"{uuid.uuid4().hex}.dac"
                ids, bounds = encoder(block["text"])
                with fs.open_output_stream(f"{folder}/{filename}") as file:
                    write_segment(file, doc_ids, ids, bounds, levels)
                row = [
                    block["place"][:1],
                    [filename],
                    doc_ids[:1],
                    doc_ids[-1:],
                    [len(ids)],
                ]
                yield pa.record_batch(
                    row,
                    names=["place", "file", "first_doc_id", "last_doc_id", "n_tokens"],
                )

        # Shuffle text rather than token ids; otherwise sampling for range partitioning would encode everything twice.
        sorted_docs = (
            select_texts(docs)
            .filter("doc_id IS NOT NULL")
            .orderBy("doc_id", F.xxhash64("text"))
        )
        segments = sorted_docs.withColumn(
            "place", F.monotonically_increasing_id()
        ).mapInArrow(
            write_segments,
            "place bigint, file string, first_doc_id bigint, last_doc_id bigint, n_tokens bigint",
        )
        with ScratchFolder(self._spark) as scratch:
            running_totals = add_running_totals(
                scratch.stage(segments), ["place"], {"tokens": "n_tokens"}
            )
            start_expr = "running_tokens - n_tokens AS start"
            manifest = running_totals.selectExpr(
                "file", "first_doc_id", "last_doc_id", start_expr, "n_tokens"
            )
            manifest.write.parquet((self._folder / "manifest").uri)

    def manifest(self) -> DataFrame:
        """Return one row per segment: ``file``, ``first_doc_id``, ``last_doc_id``, ``start`` and ``n_tokens``."""
        return self._spark.read.parquet((self._folder / "manifest").uri)

    def documents(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and binary ``ids``."""
        uri = self._segments_uri

        def read_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, folder = FileSystem.from_uri(uri)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_file(f"{folder}/{entry['file']}") as file:
                    reader = SegmentReader(file)
                    doc_ids, bounds = reader.documents()
                    ids = to_binary(
                        reader.all_ids().astype(ID_TYPE, copy=False), bounds
                    ).cast(pa.binary())
                columns = [doc_ids, entry["start"] + bounds[:-1], np.diff(bounds), ids]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "n_tokens", "ids"]
                )

        manifest = self.manifest()
        n_partitions = max(
            manifest.count() // _SEGMENTS_PER_TASK,
            self._spark.sparkContext.defaultParallelism,
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return manifest.repartition(n_partitions).mapInArrow(read_segments, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct zero-based ``position``, dropping null and out-of-range ones."""
        uri = self._segments_uri

        def read_tokens(lookups: pa.Table) -> pa.Table:
            fs, folder = FileSystem.from_uri(uri)
            with fs.open_input_file(f"{folder}/{lookups['file'][0]}") as file:
                ids = SegmentReader(file).ids_at(
                    lookups["position"].to_numpy() - lookups["start"][0].as_py()
                )
            return pa.table(
                {"position": lookups["position"], "token_id": ids.astype(np.int64)}
            )

        spans_expr = f"sequence(start div {_LOOKUP_SPAN}, (start + n_tokens - 1) div {_LOOKUP_SPAN})"
        segments = self.manifest().selectExpr(
            "file", "start", "n_tokens", f"explode({spans_expr}) AS span"
        )
        distinct_positions = positions.selectExpr(
            "cast(position AS bigint) AS position"
        ).distinct()
        joined = distinct_positions.withColumn(
            "span", F.expr(f"position div {_LOOKUP_SPAN}")
        ).join(segments, "span")
        in_range = joined.filter(
            "position >= start AND position < start + n_tokens"
        ).select("file", "start", "position")
        return in_range.groupBy("file").applyInArrow(
            read_tokens, "position bigint, token_id bigint"
        )
