"""A plain SQL reference implementation of the jobs' expected results.

Each package has a ``sql`` folder with one DuckDB statement per result. The statements reference the raw extract tables
and one another by name. They share no logic with the Spark jobs, so tests can use them as an independent check.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

_ISO_DATE_SQL = (
    r"regexp_replace(trim($text, ' '), '^(\d\d)/(\d\d)/(\d{4})', '\3-\1-\2')"
)
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?"
)

# Macros that the statements can apply to a column.
_SQL_MACROS = {
    "read_time": (
        f"(CASE WHEN regexp_full_match({_ISO_DATE_SQL}, '{_TIMESTAMP_PATTERN}') AND {_ISO_DATE_SQL} >= '1753'"
        f" THEN try_cast({_ISO_DATE_SQL} AS TIMESTAMP) END)"
    ),
    "upper_trimmed": f"translate(trim($text, ' '), '{ascii_lowercase}', '{ascii_uppercase}')",
    "lower_trimmed": f"translate(trim($text, ' '), '{ascii_uppercase}', '{ascii_lowercase}')",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\((\w+)\)")
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def list_specified_results() -> list[str]:
    """Return the sorted names of all results that have a SQL statement."""
    return sorted(_load_statements())


def build_specification_query(result_name: str) -> str:
    """Build a self-contained DuckDB query for ``result_name`` over views named after the extract tables."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        statement = _load_statements()[name]
        for table in _TABLE_REFERENCE_PATTERN.findall(statement):
            if table in _load_statements() and table not in ctes:
                add_cte(table)
        ctes[name] = _MACRO_CALL_PATTERN.sub(
            lambda match: _SQL_MACROS[match[1]].replace("$text", match[2]), statement
        )

    add_cte(result_name)
    cte_sql = ",\n".join(
        f"{name} AS (\n{statement})" for name, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {result_name}"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
