"""Exact money arithmetic. Amounts are decimals throughout; only ratios are doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_AMOUNT_TYPE = "decimal(12,2)"
TOTAL_AMOUNT_TYPE = "decimal(22,2)"


def gross_amount(quantity: str, unit_price: str) -> str:
    """Compute the line amount before discount; null if it overflows ``LINE_AMOUNT_TYPE``."""
    return f"try_cast({quantity} * {unit_price} AS {LINE_AMOUNT_TYPE})"


def discount_amount(gross: str, discount_percent: str) -> str:
    """Compute the discount, rounded to cents with ties away from zero; null on overflow."""
    return f"if({discount_percent} = 0, 0.00, {_percent_of(gross, discount_percent)})"


def net_amount(gross: str, discount_percent: str) -> str:
    """Compute the net amount from the unrounded discount, so discount plus net can exceed gross by one cent."""
    return f"if({discount_percent} = 0, {gross}, {_percent_of(gross, f'(100 - {discount_percent})')})"


def to_total_amount(amount: str) -> str:
    """Cast an amount to ``TOTAL_AMOUNT_TYPE``, replacing null with 0."""
    return f"cast(coalesce({amount}, 0) AS {TOTAL_AMOUNT_TYPE})"


def total(amount: str, name: str | None = None) -> Column:
    """Sum ``amount`` into a report total, aliased as ``name`` (by default, the input column name)."""
    return F.expr(f"{to_total_amount(f'sum({amount})')} AS {name or amount}")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each integer column, preserving its name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles; null if the denominator is null or 0."""
    return f"try_divide(double({numerator}), double({denominator}))"


def _percent_of(amount: str, percent: str) -> str:
    return f"try_cast({amount} * {percent} * 0.01 AS {LINE_AMOUNT_TYPE})"
