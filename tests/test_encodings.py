"""Tests for the Parquet encodings of stored tables, verified independently with PyArrow."""

import pyarrow.parquet as pq
import pytest

from tillhouse.operators.screening import validate_rows
from tillhouse.storage.files import Location
from tillhouse.storage.tables import write_table


@pytest.mark.parametrize("is_screened", [False, True])
def test_only_categorical_columns_are_dictionary_encoded(spark, tmp_path, is_screened):
    columns = (
        "xxhash64(id) AS line_id",
        "concat('T', id div 4) AS transaction_id",
        "string(id % 2) AS status",
    )
    df = spark.range(0, 1000, 1, 1).selectExpr(
        *columns, "cast(nullif(id % 7, 0) AS decimal(12,2)) AS amount"
    )
    write_table(
        validate_rows(df, ["line_id"]) if is_screened else df,
        Location(spark, str(tmp_path / "lines")),
    )
    (parquet_file,) = map(pq.ParquetFile, tmp_path.rglob("*.parquet"))
    column_chunks = map(
        parquet_file.metadata.row_group(0).column, range(len(df.columns))
    )
    assert [
        column.path_in_schema for column in column_chunks if column.has_dictionary_page
    ] == ["status"]
    assert parquet_file.read(df.columns).to_pylist() == [
        row.asDict() for row in df.collect()
    ]
