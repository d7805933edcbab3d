"""Quoting and escaping of identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable

Scalar = str | int | float | bool | None


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Format a Python value as a SQL literal. Floats are typed as doubles rather than decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"double('{value}')"
    return str(value)


def literal_list(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)
