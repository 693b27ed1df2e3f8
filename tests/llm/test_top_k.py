import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_results_equal, collect_sorted_rows
from tillhouse.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tillhouse.llm.top_k import quantise, top_k_neighbours


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return quantise(
        spark.createDataFrame(table)
        .selectExpr("*", "1 AS vector", "2 AS score", "3 AS x")
        .coalesce(3)
    )


def brute_force_top_k(rows, k):
    quantised = [
        (vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows
    ]
    neighbours = []
    for query_id, query in quantised:
        candidates = (
            (vec_id, vector) for vec_id, vector in quantised if vec_id != query_id
        )
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(neighbours)


def test_ranks_ties_and_duplicate_vectors_across_query_blocks(spark, many_partitions):
    rng = np.random.default_rng(0)
    rows = [
        (n, [1.0, 0.5, 0.0] if n % 3 == 0 else (rng.integers(-2, 3, 3) / 2).tolist())
        for n in range(-20, 100)
    ]
    vectors_df = make_vectors_df(spark, rows)
    assert collect_sorted_rows(
        top_k_neighbours(vectors_df, vectors_df, 7, block_size=70)
    ) == brute_force_top_k(rows, 7)


def test_ranks_edge_case_vectors_and_drops_invalid_ones(spark):
    valid_rows = [
        (1, [0.3, -0.7]),
        (2, [-0.0001]),
        (3, []),
        (4, [0.0, 0.0]),
        (5, [1.0, 2.0, 3.0]),
        *[(6, [-1.0])] * 2,
    ]
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (11, [1e300]),
        (None, [1.0]),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + invalid_rows)
    assert collect_sorted_rows(
        top_k_neighbours(vectors_df, vectors_df, 10)
    ) == brute_force_top_k(valid_rows, 10)


def test_scores_beyond_double_precision_are_exact(spark):
    rows = [(n, [900_000.001, n / 1024]) for n in range(1, 8)]
    vectors_df = make_vectors_df(spark, rows)
    assert collect_sorted_rows(
        top_k_neighbours(vectors_df, vectors_df, 2)
    ) == brute_force_top_k(rows, 2)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert top_k_neighbours(vectors_df, vectors_df, 3).collect() == []


def test_nearest_embeddings_match_reference_sql(spark, extracts):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{extracts}/embeddings.parquet'"
        )
        assert_results_equal(
            nearest_embeddings(spark, extracts),
            connection.sql(NEAREST_EMBEDDINGS_SQL).to_arrow_table(),
        )
