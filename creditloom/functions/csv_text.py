"""CSV field parsing and type inference. Spark's casts trim spaces and accept ``12d``, so numbers are regex-validated."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from creditloom.functions.missing import is_finite
from creditloom.functions.sql import literal, literal_list

# Tokens that represent a missing value in input files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INFINITY_PATTERN = r"\A[+-]?+(?i:infinity|inf)\z"
_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: str) -> str:
    """Split a line into unquoted fields, or return NULL if its quoting is malformed. Backslashes are not escapes."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(f'({_FIELD_PATTERN}),')})"
    )
    unquote = """raw -> if(startswith(raw, '"'), replace(substring(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {literal(_LINE_PATTERN)} THEN transform({raw_fields}, {unquote})
    END"""


def is_well_formed_record(line: str) -> str:
    """Check that every quote in a line is correctly placed and closed."""
    return f"""(NOT contains({line}, '"') OR {line} RLIKE {literal(_LINE_PATTERN)})"""


def is_missing(text: str, tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Check whether a field is NULL or a missing-value token."""
    return f"coalesce({text} IN ({literal_list(tokens)}), true)"


def parse_exactly(text: str, data_type: str) -> str:
    """Parse a field as ``data_type``, or return NULL. Numbers must be plain integers or decimals without whitespace."""
    cast_expr = f"try_cast({text} AS {data_type})"
    if data_type not in INTEGER_TYPES + FLOAT_TYPES:
        return cast_expr
    return f"if({text} RLIKE {literal(_INTEGER_PATTERN if data_type in INTEGER_TYPES else _DECIMAL_PATTERN)}, {cast_expr}, NULL)"


def parse_loosely(text: str, data_type: str) -> str:
    """Parse like ``parse_exactly``, but allow surrounding spaces and infinity literals. Overflow to infinity gives NULL."""
    return checked_cast(text, f"try_cast({text} AS {data_type})", data_type)


def checked_cast(text: str, cast_expr: str, data_type: str) -> str:
    """Apply the ``parse_loosely`` validation to ``cast_expr``, the field's precomputed ``try_cast`` result."""
    if data_type not in FLOAT_TYPES:
        return cast_expr
    # Besides decimals, the cast accepts only hexadecimals, type suffixes and infinity or NaN literals. Keep this check
    # short: the JVM does not JIT-compile the generated per-row method once it exceeds 8,000 bytes.
    return f"if(if({is_finite(cast_expr)}, {text} NOT RLIKE '[xXdDfF]', {text} RLIKE '[iI]'), {cast_expr}, NULL)"


def parse_losslessly(text: str, data_type: str) -> str:
    """Parse like ``parse_loosely``, but reject surrounding spaces, which would be lost in a numeric column."""
    pattern = (
        _INTEGER_PATTERN
        if data_type in INTEGER_TYPES
        else f"{_DECIMAL_PATTERN}|{_INFINITY_PATTERN}"
    )
    return (
        f"if({text} RLIKE {literal(pattern)}, {parse_loosely(text, data_type)}, NULL)"
    )


def classify_field(
    text: str, parse: Callable[[str, str], str], tokens: Sequence[str] = MISSING_TOKENS
) -> str:
    """Classify a field as 'missing', 'integer', 'decimal' or 'text' using the given parser. The first match applies."""
    return f"""CASE
        WHEN {is_missing(text, tokens)} THEN 'missing'
        WHEN {parse(text, "bigint")} IS NOT NULL THEN 'integer'
        WHEN {parse(text, "double")} IS NOT NULL THEN 'decimal'
        ELSE 'text'
    END"""


def infer_narrowest_type(n_integer: str, n_decimal: str, n_text: str) -> str:
    """Infer a column's narrowest type from its field counts per class. An empty column defaults to double."""
    return f"""CASE
        WHEN {n_text} > 0 THEN 'string'
        WHEN {n_integer} > 0 AND {n_decimal} = 0 THEN 'bigint'
        ELSE 'double'
    END"""
