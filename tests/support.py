"""Test helpers for writing small extracts and comparing results against reference SQL."""

import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse.sources.layouts import LINES_TABLE, TABLE_SOURCES, get_extract_columns
from tillhouse.specification import build_specification_query

EXTRACT_TABLES = (*TABLE_SOURCES, LINES_TABLE)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}


def write_extracts(extracts_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each extract table in ``extracts_dir``. Omitted tables get an empty file."""
    for table in EXTRACT_TABLES:
        schema = pa.schema(
            {
                column: _ARROW_TYPES[data_type]
                for column, data_type in get_extract_columns(table).items()
            }
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(table, [])
        ]
        path = extracts_dir / f"{table}.parquet" / f"{uuid.uuid4().hex}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        # Spark skips hidden files, so a running stream never reads a partially written file.
        pq.write_table(pa.Table.from_pylist(rows, schema), path.with_name(".landing"))
        path.with_name(".landing").rename(path)
    return str(extracts_dir)


def run_sql(extracts_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the extract tables in ``extracts_dir``."""
    with duckdb.connect() as connection:
        for table in EXTRACT_TABLES:
            path = Path(extracts_dir, f"{table}.parquet")
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(query).to_arrow_table()


def run_reference_query(extracts_dir: str, result_name: str) -> pa.Table:
    return run_sql(extracts_dir, build_specification_query(result_name))


def assert_results_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match in any row order. Doubles are compared to ten significant digits."""
    actual = actual_df.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (expected_field.name, expected_field.type) for expected_field in expected.schema
    ]
    actual_rows = _to_row_counter(actual)
    expected_rows = _to_row_counter(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


def collect_sorted_rows(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect the given expressions (all columns by default) as tuples in ascending order."""
    selected_df = df.selectExpr(*(expressions or df.columns))
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]


def _to_row_counter(table: pa.Table) -> Counter:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return Counter(
        tuple(
            float(f"{value:.9e}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )
