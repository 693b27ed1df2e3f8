"""Parse comma-separated lines into typed columns by field position.

Input files do not use quoting: every comma is a delimiter, quotes are literal characters and an empty field is null.
A line is malformed if it has the wrong field count or a number that is invalid for its column type. A file that exceeds
the malformed-line limit is rejected entirely, since it was probably truncated or exported incorrectly.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import evaluate_once
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.screening import REJECT_REASON_COLUMN
from tillhouse.sources.layouts import LINE_SOURCES, SOURCES
from tillhouse.storage.scratch import stage

MAX_MALFORMED_LINES_PER_FILE = 10
FILE_REJECTED_COLUMN = "file_refused"
MALFORMED_COLUMN = "is_malformed"
MAX_LISTED_FILES = 1_000

# Accepted format for each numeric type; every match fits the type. Possessive quantifiers avoid backtracking.
_NUMBER_PATTERNS = {
    "bigint": r"-?+\d{1,18}+",
    "int": r"-?+\d{1,9}+",
    "decimal(10,2)": r"-?+\d{1,8}+(?:\.\d{1,2}+)?+",
    "decimal(5,2)": r"-?+\d{1,3}+(?:\.\d{1,2}+)?+",
}
_FILE_KEY = ("file_id", "source_name")
_FIELDS_SQL = "split(line_text, ',')"
_ROW_POSITION_SQL = "monotonically_increasing_id() AS place"


def read_csv_files(
    spark: SparkSession, path: str, source: str, undated: date
) -> DataFrame:
    """Read CSV files as raw lines, including blank ones, using the schema of the delivered-lines table.

    Large files are read in splits. Lines are staged once with their position in the split, then numbered using the
    row counts of the preceding splits. A file's extract date is the last yyyy-MM-dd in its path below ``path``,
    falling back to ``undated``.
    """
    split_key = ("file_id", "split_start")
    metadata_exprs = (
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split_start",
    )
    lines = stage(
        spark.read.text(path, recursiveFileLookup=True).selectExpr(
            *metadata_exprs, _ROW_POSITION_SQL, "value AS line_text"
        )
    )
    split_sizes_df = lines.groupBy(*split_key).agg(
        F.min("place").alias("first_place"), F.count("*").alias("size")
    )
    path_date_sql = (
        rf"regexp_extract(file_id, r'(?i).*/{source}\.csv(?:/.*(\d{{4}}-\d\d-\d\d))?')"
    )
    split_offsets_df = split_sizes_df.selectExpr(
        *split_key,
        "sum(size) OVER (PARTITION BY file_id ORDER BY split_start) - size - first_place + 1 AS shift",
        f"coalesce(try_cast({path_date_sql} AS date), DATE '{undated}') AS extract_date",
    )
    output_exprs = (
        "file_id",
        f"'{source}' AS source_name",
        "place + shift AS line_no",
        "line_text",
        "extract_date",
    )
    return lookup_join(lines, split_offsets_df, *split_key).selectExpr(*output_exprs)


def get_data_lines(lines: DataFrame, *sources: str) -> DataFrame:
    """Return the lines of the given sources, excluding file headers, with an ``is_malformed`` flag."""
    data_lines_df = lines.filter(
        f"source_name IN ({', '.join(map(repr, sources))}) AND line_no > 1"
    )
    if MALFORMED_COLUMN in lines.columns:
        return data_lines_df
    return data_lines_df.selectExpr(
        "*",
        f"NOT {_case_by_source_sql(_is_well_formed_sql, sources)} AS {MALFORMED_COLUMN}",
    )


def parse_lines(lines: DataFrame, source: str) -> DataFrame:
    """Add typed columns to data lines and set a reject reason on each malformed line. Supports streaming DataFrames."""
    field_exprs = (
        f"try_cast(nullif(get(_fields, {index}), '') AS {data_type}) AS {column}"
        for index, (column, data_type) in enumerate(SOURCES[source].items())
    )
    is_malformed_sql = (
        MALFORMED_COLUMN
        if MALFORMED_COLUMN in lines.columns
        else f"NOT {_is_well_formed_sql(source)}"
    )
    reason_sql = f"if({is_malformed_sql}, {_reject_reason_sql(source)}, NULL) AS {REJECT_REASON_COLUMN}"
    return lines.selectExpr("*", f"{evaluate_once(_FIELDS_SQL)} AS _fields").selectExpr(
        *lines.columns, *field_exprs, reason_sql
    )


class RejectedFiles:
    """Files that exceed the malformed-line limit, computed lazily in a single scan of the data lines.

    A small result is collected to the driver and used in an ``isin`` check to avoid a join. A large one is staged and joined.
    """

    def __init__(self, lines: DataFrame):
        self._files = _find_files_over_error_limit(lines.filter(MALFORMED_COLUMN))
        self._listed: list[Row] | None = None
        self._lock = threading.Lock()

    def mark(self, lines: DataFrame, source: str) -> DataFrame:
        """Flag each line of a source with whether its file is rejected."""
        if self._is_short():
            rejected_file_ids = [
                file.file_id for file in self._listed if file.source_name == source
            ]
            return lines.withColumn(
                FILE_REJECTED_COLUMN, F.col("file_id").isin(rejected_file_ids)
            )
        return _flag_rejected_by_join(lines, self._files)

    def count(self, source: str) -> int:
        if self._is_short():
            return sum(file.source_name == source for file in self._listed)
        return self._files.filter(F.col("source_name") == source).count()

    def _is_short(self) -> bool:
        with self._lock:
            if self._listed is None:
                self._listed = self._files.take(MAX_LISTED_FILES + 1)
                if len(self._listed) > MAX_LISTED_FILES:
                    self._files = stage(self._files)
        return len(self._listed) <= MAX_LISTED_FILES


def validate_files(
    lines: DataFrame, source: str, rejected_files: RejectedFiles
) -> DataFrame:
    """Convert a source's data lines to bronze rows, marking malformed lines and all lines of ``rejected_files`` as rejected."""
    flagged_df = rejected_files.mark(parse_lines(lines, source), source)
    is_valid_sql = f"{REJECT_REASON_COLUMN} IS NULL AND NOT {FILE_REJECTED_COLUMN}"
    reject_line_sql = f"struct(file_id, line_no, line_text, {FILE_REJECTED_COLUMN})"
    return flagged_df.selectExpr(
        *SOURCES[source],
        "extract_date",
        f"if({is_valid_sql}, NULL, coalesce({REJECT_REASON_COLUMN}, '{FILE_REJECTED_COLUMN}')) AS {REJECT_REASON_COLUMN}",
        f"if({is_valid_sql}, NULL, {reject_line_sql}) AS reject_line",
    )


def malformed_lines(lines: DataFrame, *sources: str) -> DataFrame:
    """Return the malformed lines of the given sources with their reject reason and first invalid column, in a single scan."""
    return (
        get_data_lines(lines, *sources)
        .filter(MALFORMED_COLUMN)
        .selectExpr(
            "file_id",
            "line_no",
            "source_name",
            "line_text",
            f"{_case_by_source_sql(_reject_reason_sql, sources)} AS reason",
            f"{_case_by_source_sql(_first_invalid_number_sql, sources)} AS column_name",
        )
    )


def flag_rejected_files(malformed_df: DataFrame) -> DataFrame:
    """Flag each malformed line with whether its file exceeds the malformed-line limit."""
    return _flag_rejected_by_join(
        malformed_df, _find_files_over_error_limit(malformed_df)
    )


def _find_files_over_error_limit(malformed_df: DataFrame) -> DataFrame:
    return (
        malformed_df.groupBy(*_FILE_KEY)
        .count()
        .filter(f"count > {MAX_MALFORMED_LINES_PER_FILE}")
    )


def _flag_rejected_by_join(lines: DataFrame, rejected_files_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(lines, rejected_files_df, *_FILE_KEY, how="left")
    return joined_df.selectExpr(
        *lines.columns, f"count IS NOT NULL AS {FILE_REJECTED_COLUMN}"
    )


def _case_by_source_sql(build_sql: Callable[[str], str], sources: Iterable[str]) -> str:
    return f"CASE source_name {' '.join(f'WHEN {source!r} THEN {build_sql(source)}' for source in sources)} END"


def _get_field_pattern(data_type: str) -> str:
    return (
        f"(?:{_NUMBER_PATTERNS[data_type]})?+"
        if data_type in _NUMBER_PATTERNS
        else "[^,]*+"
    )


def _is_well_formed_sql(source: str) -> str:
    matches_pattern_sql = rf"line_text RLIKE r'\A{','.join(map(_get_field_pattern, SOURCES[source].values()))}\z'"
    if source in LINE_SOURCES:
        return f"({matches_pattern_sql})"
    return f"({matches_pattern_sql} OR {_has_all_fields_sql(source)} AND {_first_invalid_number_sql(source)} IS NULL)"


def _has_all_fields_sql(source: str) -> str:
    return f"size({_FIELDS_SQL}) = {len(SOURCES[source])}"


def _reject_reason_sql(source: str) -> str:
    return f"if({_has_all_fields_sql(source)}, 'bad_number', 'field_count')"


def _first_invalid_number_sql(source: str) -> str:
    when_clauses = " ".join(
        f"WHEN NOT ({_matches_type_sql(f'get({_FIELDS_SQL}, {index})', data_type, source)}) THEN '{column}'"
        for index, (column, data_type) in enumerate(SOURCES[source].items())
        if data_type in _NUMBER_PATTERNS
    )
    return f"if({_has_all_fields_sql(source)}, CASE {when_clauses} END, NULL)"


def _matches_type_sql(field_sql: str, data_type: str, source: str) -> str:
    """Build a SQL predicate that checks whether a field is valid for ``data_type``.

    Partner feeds must match the agreed formats, but exports of typed tables may use the full range of the type.
    """
    matches_pattern_sql = rf"{field_sql} RLIKE r'\A{_get_field_pattern(data_type)}\z'"
    if source in LINE_SOURCES:
        return matches_pattern_sql
    return rf"{matches_pattern_sql} OR {field_sql} RLIKE r'\A-?\d+\z' AND try_cast({field_sql} AS {data_type}) IS NOT NULL"
