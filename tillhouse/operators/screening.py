"""Row-level validation and quarantine.

A validated DataFrame holds both valid and invalid rows, distinguished by ``reject_reason``, so both can be written in
a single pass over the input. Columns prefixed with ``reject_`` are rejection metadata and appear only in quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

REJECT_REASON_COLUMN = "reject_reason"
ROW_STATUS_COLUMN = "fate"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def validate_rows(
    df: DataFrame, required: Sequence[str], faults: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``reject_reason`` with each row's first failure: a null ``required`` column or a matching ``faults`` condition."""
    conditions = {
        f"missing_{column}": f"{column} IS NULL" for column in required
    } | dict(faults or {})
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in conditions.items()
    )
    return df.selectExpr("*", f"CASE {when_clauses} END AS {REJECT_REASON_COLUMN}")


def is_evidence(column: str) -> bool:
    return column.startswith("reject_")


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows that are not quarantined, without the rejection metadata columns."""
    columns = df.columns
    if REJECT_REASON_COLUMN not in columns:
        return df
    return df.filter(f"{REJECT_REASON_COLUMN} IS NULL").drop(
        *filter(is_evidence, columns)
    )


def quarantined(df: DataFrame) -> DataFrame:
    """Return the quarantined rows with their reject reason. The result is empty if ``df`` has not been validated."""
    with_reason = (
        df
        if REJECT_REASON_COLUMN in df.columns
        else df.selectExpr("*", f"string(NULL) AS {REJECT_REASON_COLUMN}")
    )
    return with_reason.filter(f"{REJECT_REASON_COLUMN} IS NOT NULL")


def with_row_status(df: DataFrame) -> DataFrame:
    """Add the status column that writers use to partition rows into accepted and quarantined."""
    is_valid = (
        f"{REJECT_REASON_COLUMN} IS NULL"
        if REJECT_REASON_COLUMN in df.columns
        else "true"
    )
    return df.selectExpr(
        "*", f"if({is_valid}, '{ACCEPTED}', '{QUARANTINED}') AS {ROW_STATUS_COLUMN}"
    )
