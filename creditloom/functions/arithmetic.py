"""Arithmetic expressions for features. All use double precision, never return NaN, and are safe under ANSI mode."""

from __future__ import annotations

from collections.abc import Sequence

from creditloom.functions.missing import INFINITY, nan_to_null


def difference(left: str, right: str) -> str:
    """Return ``left - right``."""
    return nan_to_null(f"double({left}) - double({right})")


def ratio(numerator: str, denominator: str, *, keep_infinity: bool = True) -> str:
    """Return ``numerator / denominator``, where 0/0 is NULL and any other x/0 is infinity with the sign of x.

    Infinity is kept by default because a zero denominator can be a risk signal, such as debt on a zero-amount loan or
    a balance on a frozen card. Set ``keep_infinity`` to false to return NULL instead.
    """
    dividend = f"double({numerator})"
    divisor = f"double({denominator})"
    quotient = f"try_divide({dividend}, {divisor})"
    return nan_to_null(
        f"if({divisor} = 0, {dividend} * {INFINITY}, {quotient})"
        if keep_infinity
        else quotient
    )


def smoothed_ratio(numerator: str, denominator: str) -> str:
    """Return the ratio with add-one smoothing, so that paying 0 of 0 counts as paying in full."""
    return ratio(f"double({numerator}) + 1", f"double({denominator}) + 1")


def implied_interest_rate(annuity: str, n_payments: str, credit: str) -> str:
    """Return the simple interest rate per payment: ``(annuity * n_payments / credit - 1) / n_payments``."""
    repayment_ratio = ratio(f"double({annuity}) * double({n_payments})", credit)
    return ratio(f"{repayment_ratio} - 1", n_payments)


def row_mean(values: Sequence[str]) -> str:
    """Return the row-wise mean of the non-missing values, or NULL if all are missing."""
    return nan_to_null(
        f"try_divide({_sum_non_null(values, values)}, {_count_non_null(values)})"
    )


def row_std(values: Sequence[str]) -> str:
    """Return the row-wise sample standard deviation of the non-missing values, or NULL if there are fewer than two."""
    mean = row_mean(values)
    count = _count_non_null(values)
    sum_of_squares = _sum_non_null(
        values, [f"pow(double({value}) - {mean}, 2)" for value in values]
    )
    return nan_to_null(
        f"if({count} > 1, sqrt(try_divide({sum_of_squares}, {count} - 1)), NULL)"
    )


def _sum_non_null(values: Sequence[str], terms: Sequence[str]) -> str:
    addends = (
        f"if({nan_to_null(value)} IS NULL, 0D, double({term}))"
        for value, term in zip(values, terms, strict=True)
    )
    return "(" + " + ".join(addends) + ")"


def _count_non_null(values: Sequence[str]) -> str:
    return _sum_non_null(values, ["1"] * len(values))
