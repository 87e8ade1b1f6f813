"""Helpers for safely composing Spark SQL expressions.

Rules and filters compile to SQL strings because a projection of twenty rules then takes twenty
JVM calls, compared with several thousand when it is built from Column objects.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # The brace is escaped so that Spark does not substitute ${variables} in the text.
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    if isinstance(value, float):
        return f"DOUBLE('{value}')"
    return str(int(value))


def listed(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND, or return ``true`` if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]
