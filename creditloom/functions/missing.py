"""Missing-value handling. The library uses only NULL, because Spark counts NaN as a value and sorts it above infinity."""

from __future__ import annotations

from creditloom.functions.sql import Scalar, literal

INFINITY = "double('Infinity')"


def nan_to_null(value: str) -> str:
    """Replace NaN with NULL in a floating-point expression."""
    return f"nanvl({value}, NULL)"


def sentinel_to_null(value: str, sentinel: Scalar) -> str:
    """Replace a sentinel value, such as 365243 for a missing date, with NULL."""
    return f"if({value} = {literal(sentinel)}, NULL, {value})"


def is_finite(value: str) -> str:
    """Return a predicate that is true only for finite numbers, excluding NULL, NaN and infinities."""
    return f"abs(double({value})) < {INFINITY}"
