"""Dictionary encoding for string columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from creditloom.functions.flags import flag
from creditloom.functions.sql import literal, quoted
from creditloom.operators.columns import (
    melt,
    to_aliased_columns,
    text_columns,
    with_expressions,
)
from creditloom.operators.joins import skew_aware_join
from creditloom.operators.ordering import add_row_numbers

# Code for NULLs and for categories that are not in the dictionary.
MISSING_CODE = -1


def build_dictionary(df: DataFrame, key: str, last: str = "false") -> DataFrame:
    """Assign zero-based codes to the distinct values of each string column, in order of first appearance.

    Rows are ordered by ``key``, except that those matching the SQL condition ``last`` sort after all others.
    Strings are compared exactly and NULL gets no entry. The result has the columns ``column_name``, ``category``,
    ``code``, ``first_id`` (the key of the first appearance) and ``n_rows``.
    """
    flagged = with_expressions(df, {"_is_last": f"({last}) IS TRUE"})
    categories = (
        _melt_text_columns(flagged, text_columns(df, exclude=[key]), [key, "_is_last"])
        .groupBy("column_name", "category")
        .agg(
            *to_aliased_columns(
                only_last="bool_and(_is_last)",
                first_id=f"coalesce(min({quoted(key)}) FILTER (WHERE NOT _is_last), min({quoted(key)}))",
                n_rows="count(*)",
            )
        )
    )
    ranked = add_row_numbers(categories, ["column_name"], ["only_last", "first_id"])
    return ranked.selectExpr(
        "column_name", "category", "int(row_no - 1) AS code", "first_id", "n_rows"
    )


def encode_text(
    df: DataFrame,
    dictionary: DataFrame,
    key: str,
    unseen_count: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Encode ``columns`` (by default, all string columns) using a stored dictionary. ``key`` must be unique.

    All columns are looked up together in long format (key, column, category), so the wide table is joined only once,
    on its key, regardless of the number of string columns. ``unseen_count`` names an extra column that counts each
    row's values that are not in the dictionary.
    """
    columns = text_columns(df, exclude=[key]) if columns is None else columns
    code_cols = {name: f"_code_{index}" for index, name in enumerate(columns)}
    output_exprs = {
        name: f"coalesce({code_col}, {MISSING_CODE})"
        for name, code_col in code_cols.items()
    }
    if unseen_count:
        unseen_flags = [
            flag(f"{quoted(name)} IS NOT NULL AND {code_col} IS NULL")
            for name, code_col in code_cols.items()
        ]
        output_exprs[unseen_count] = " + ".join(["0", *unseen_flags])
    if not code_cols:
        return with_expressions(df, output_exprs)

    lookup = dictionary.select("column_name", "category", "code")
    long_df = skew_aware_join(
        _melt_text_columns(df, columns, [key]), lookup, ["column_name", "category"]
    )
    pivot_aggs = {
        code_col: f"max(code) FILTER (WHERE column_name = {literal(name)})"
        for name, code_col in code_cols.items()
    }
    codes = long_df.groupBy(key).agg(*to_aliased_columns(pivot_aggs))
    encoded = with_expressions(df.join(codes, key, "left"), output_exprs)
    return encoded.selectExpr(*map(quoted, dict.fromkeys([*df.columns, *output_exprs])))


def _melt_text_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    return melt(df, columns, id_columns, value="category", data_type="string").where(
        "category IS NOT NULL"
    )
