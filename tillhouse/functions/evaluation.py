"""Avoid repeated evaluation of expensive Spark expressions."""


def evaluate_once(expr: str) -> str:
    """Wrap an expensive select expression so that downstream filters do not re-evaluate it.

    Predicate pushdown would inline a plain column's expression into each filter. A generator blocks that pushdown.
    """
    return f"explode(array({expr}))"
