"""Exact top-k inner product search using distributed histogram selection.

The full score matrix is never stored or shuffled. Each pass scores all vectors against a block of queries and builds a
per-query histogram over the range known to contain the k-th highest score. The bin containing that score becomes the
next pass's range, until it narrows to a single value. A final pass keeps the candidates at or above that threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.ragged import lengths_to_bounds, places
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.numbering import add_running_totals
from tillhouse.storage.scratch import ScratchFolder

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_BIN_BITS = 8
_SCORES_PER_MATMUL = 1 << 20
# Keeps each broadcast block of queries within 64 MB.
_COMPONENTS_PER_BLOCK = 1 << 23
# Below this squared norm, scores and their differences fit in 64 bits; below the second limit, doubles are exact.
_MAX_SQUARED_NORM = 2.0**60
_MAX_EXACT_DOUBLE_INT = 2**53


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each ``embedding`` as floor(scale * x), returning ``vec_id`` and the integer ``vector``.

    A row is dropped if its id or embedding is null, if any component is null or non-finite, or if its norm is so
    large (2 ** 30 or more after scaling) that scores could overflow 64 bits.
    """
    vector_expr = f"transform(embedding, x -> {scale} * double(x)) AS vector"
    scaled = embeddings.selectExpr("bigint(vec_id) AS vec_id", vector_expr)
    valid = scaled.filter(
        F.col("vec_id").isNotNull()
        & (F.expr(_squared_norm("vector")) < _MAX_SQUARED_NORM)
    )
    return valid.selectExpr("vec_id", "transform(vector, x -> floor(x)) AS vector")


def top_k_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_size: int = 4096
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantise``. Ties are broken by ascending ``vec_id``, and a query never matches its own
    id. Shorter vectors are zero-padded. Duplicate candidates are ranked separately, and duplicate queries each get
    their own results. Queries are broadcast ``block_size`` at a time; candidates are never shuffled.
    """
    spark = queries.sparkSession
    output_dir, paths = ScratchFolder(spark), []
    with ScratchFolder(spark) as scratch:
        candidates = scratch.stage(candidates.select("vec_id", "vector"))
        max_norm = np.sqrt(
            candidates.selectExpr(
                f"coalesce(max({_squared_norm('vector')}), 0)"
            ).first()[0]
        )
        numbered = scratch.stage(
            add_running_totals(
                queries.select("vec_id", "vector"), ["vec_id"], {"queries": "1"}
            )
        )
        n_queries, max_dim = numbered.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        step = max(min(block_size, _COMPONENTS_PER_BLOCK // max_dim), 1)
        for start in range(1, n_queries + 1, step):
            query_table = numbered.filter(
                F.col("running_queries").between(start, start + step - 1)
            ).toArrow()
            ids, matrix = query_table["vec_id"].to_numpy(), _to_matrix(
                query_table["vector"].combine_chunks()
            )
            # By Cauchy-Schwarz, a score's magnitude is at most the product of the two norms.
            score_bounds = (
                np.linalg.norm(matrix, axis=1) * max_norm * (1 + 1e-9) + 1
            ).astype(np.int64)
            exact_dtype = (
                np.float64 if score_bounds.max() < _MAX_EXACT_DOUBLE_INT else np.int64
            )
            block = spark.sparkContext.broadcast((ids, matrix.astype(exact_dtype)))
            paths.append((output_dir / str(start)).uri)
            _select_top_k(
                candidates,
                block,
                _find_kth_scores(candidates, block, score_bounds, k),
                k,
            ).write.parquet(paths[-1])
            block.destroy()
    return spark.read.schema(_RESULT_SCHEMA).parquet(*paths)


def _find_kth_scores(
    candidates: DataFrame, block: Broadcast, score_bounds: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's k-th highest score, or a value below all its scores if it has fewer than ``k``."""
    low = -score_bounds
    ranks = np.full(len(score_bounds), k)
    n_passes = -(-int(2 * score_bounds.max()).bit_length() // _BIN_BITS)
    for shift in reversed(range(0, n_passes * _BIN_BITS, _BIN_BITS)):
        counts = _compute_histograms(candidates, block, low, shift, ranks)
        counts_above = _counts_above(counts)
        target_bins = np.maximum(
            (counts_above + counts >= ranks[:, None]).sum(axis=1) - 1, 0
        )
        low, ranks = (
            low + (target_bins << shift),
            ranks - counts_above[np.arange(len(low)), target_bins],
        )
    return low


def _compute_histograms(
    candidates: DataFrame,
    block: Broadcast,
    low: np.ndarray,
    shift: int,
    ranks: np.ndarray,
) -> np.ndarray:
    """Count scores per query in bins of width 2 ** ``shift``, starting at ``low``.

    Counts are exact from the top bin down to the bin containing each query's target rank.
    """
    shape = (len(low), 1 << _BIN_BITS)

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for query_idx, _, scores in _iter_scores_at_least(low, batches, block):
            bins = scores - low[query_idx] >> shift
            in_range = bins < shape[1]
            np.add.at(
                counts.ravel(), query_idx[in_range] * shape[1] + bins[in_range], 1
            )
        # Skip bins below this partition's score at the target rank; they cannot contain the global one.
        cells = np.flatnonzero((counts > 0) & (_counts_above(counts) < ranks[:, None]))
        yield pa.record_batch({"cell": cells, "count": counts.ravel()[cells]})

    totals = (
        candidates.mapInArrow(count_bins, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(shape, np.int64)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _select_top_k(
    candidates: DataFrame, block: Broadcast, kth_scores: np.ndarray, k: int
) -> DataFrame:
    def select_local_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for query_idx, vec_ids, scores in _iter_scores_at_least(
            kth_scores, batches, block
        ):
            # Any number of vectors may tie at the k-th score, so keep at most k rows per query.
            order = np.lexsort((vec_ids, -scores, query_idx))
            top_idx = order[places(lengths_to_bounds(np.bincount(query_idx))) < k]
            columns = [
                query_idx[top_idx],
                block.value[0][query_idx[top_idx]],
                vec_ids[top_idx],
                scores[top_idx],
            ]
            yield pa.record_batch(
                columns, names=["query", "query_id", "vec_id", "score"]
            )

    matches = candidates.mapInArrow(
        select_local_top_k, "query bigint, query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_n_per_key(matches, ["query"], ["score DESC", "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _iter_scores_at_least(
    thresholds: np.ndarray, batches: Iterator[pa.RecordBatch], block: Broadcast
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Score all pairs and yield the query indices, ``vec_id`` values and scores of those meeting ``thresholds``."""
    query_ids, queries = block.value
    step = max(_SCORES_PER_MATMUL // max(queries.shape), 1)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            chunk = batch.slice(start, step)
            ids = chunk["vec_id"].to_numpy()
            vectors = _to_matrix(chunk["vector"]).astype(queries.dtype)
            common_dim = min(queries.shape[1], vectors.shape[1])
            scores = (queries[:, :common_dim] @ vectors[:, :common_dim].T).astype(
                np.int64
            )
            query_idx, row_idx = np.nonzero(
                (scores >= thresholds[:, None]) & (query_ids[:, None] != ids)
            )
            yield query_idx, ids[row_idx], scores[query_idx, row_idx]


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _counts_above(counts: np.ndarray) -> np.ndarray:
    return counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)


def _squared_norm(vector_col: str) -> str:
    return f"aggregate({vector_col}, 0D, (total, x) -> total + double(x) * x)"
