"""Binary indicator expressions. A missing input always gives 0, so a flag's mean is a fraction of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from creditloom.functions.missing import nan_to_null
from creditloom.functions.sql import literal, literal_list


def flag(condition: str) -> str:
    """Return 1 if the condition is true, and 0 if it is false or NULL."""
    return f"if({condition}, 1, 0)"


def threshold_flag(
    value: str,
    *,
    above: float | None = None,
    at_least: float | None = None,
    below: float | None = None,
) -> str:
    """Return 1 if a numeric value satisfies all the given bounds, otherwise 0."""
    bounds = {">": above, ">=": at_least, "<": below}
    conditions = [
        f"{nan_to_null(value)} {op} {literal(bound)}"
        for op, bound in bounds.items()
        if bound is not None
    ]
    if not conditions:
        raise ValueError("a threshold flag needs at least one bound")
    return flag(" AND ".join(conditions))


def code_flag(value: str, codes: Sequence[str]) -> str:
    """Return 1 if a string equals one of the codes, otherwise 0. Matching is case- and whitespace-sensitive."""
    return flag(f"{value} IN ({literal_list(codes)})")
