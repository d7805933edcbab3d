"""Column-level profiling statistics and value counts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import asc_nulls_last, desc, expr
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from creditloom.functions.missing import INFINITY, is_finite, nan_to_null
from creditloom.functions.sql import literal, quoted
from creditloom.operators.columns import melt, to_aliased_columns, create_small_df
from creditloom.operators.ordering import running_totals

# Maps a column's SQL expression and data type to its aggregate expressions, keyed by output name.
Statistics = Callable[[str, DataType], Mapping[str, str]]

# Runs a single Spark action, such as a write, that consumes every row of the given DataFrame.
Action = Callable[[DataFrame], object]


def shape(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_columns``."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def compute_column_stats(
    df: DataFrame, build_aggregates: Statistics, during: Action | None = None
) -> DataFrame:
    """Return each column's ``column_name``, ``column_no``, ``data_type`` and statistics, computed in a single pass.

    NaN is treated as NULL. If ``during`` is given, that action runs eagerly and the statistics are collected from its
    input through an ``Observation``.
    """
    struct_exprs = []
    for position, field in enumerate(df.schema):
        column_expr = quoted(field.name)
        if isinstance(field.dataType, (FloatType, DoubleType)):
            column_expr = nan_to_null(column_expr)
        struct_fields = {
            "column_name": literal(field.name),
            "column_no": str(position),
            "data_type": literal(field.dataType.simpleString()),
            **build_aggregates(column_expr, field.dataType),
        }
        struct_exprs.append(
            f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in struct_fields.items())})"
        )
    stats_col = expr(f"array({', '.join(struct_exprs)}) AS columns")
    stats_df = df.select(stats_col)
    if during:
        observation = Observation()
        during(df.observe(observation, stats_col))
        stats_df = create_small_df(
            df.sparkSession,
            [([row.asDict() for row in observation.get["columns"]],)],
            stats_df.schema,
        )
    return stats_df.selectExpr("inline(columns)")


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's data type and its non-null and null counts."""

    def build_aggregates(column_expr: str, _: DataType) -> dict[str, str]:
        return {
            "n_filled": f"count({column_expr})",
            "n_missing": f"count(*) - count({column_expr})",
        }

    return compute_column_stats(df, build_aggregates)


def summarize_columns(df: DataFrame, during: Action | None = None) -> DataFrame:
    """Return each column's row and non-null counts, plus min and max for numbers or total length for strings.

    See ``compute_column_stats`` for ``during``.
    """

    def build_aggregates(column_expr: str, data_type: DataType) -> dict[str, str]:
        is_numeric = isinstance(data_type, NumericType)
        is_string = isinstance(data_type, StringType)
        return {
            "n_rows": "count(*)",
            "n_filled": f"count({column_expr})",
            "min_value": (
                f"double(min({column_expr}))" if is_numeric else "double(NULL)"
            ),
            "max_value": (
                f"double(max({column_expr}))" if is_numeric else "double(NULL)"
            ),
            "n_chars": (
                f"coalesce(sum(length({column_expr})), 0)"
                if is_string
                else "bigint(NULL)"
            ),
        }

    return compute_column_stats(df, build_aggregates, during).drop("column_no")


def summarize_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null, infinite and finite counts, and the min, max and mean of its finite values."""
    finite_filter = f"FILTER (WHERE {is_finite('value')})"
    count_exprs = {
        "n_null": f"count_if({nan_to_null('value')} IS NULL)",
        "n_pos_inf": f"count_if(value = {INFINITY})",
        "n_neg_inf": f"count_if(value = -{INFINITY})",
        "n_finite": f"count(*) {finite_filter}",
    }
    range_exprs = {
        "min_value": f"min(value) {finite_filter}",
        "max_value": f"max(value) {finite_filter}",
    }
    stats_df = (
        melt(df, columns)
        .groupBy("column_name")
        .agg(
            *to_aliased_columns(
                count_exprs | range_exprs, mean_value=f"avg(value) {finite_filter}"
            )
        )
    )
    return add_missing_column_rows(stats_df, columns, zero=list(count_exprs))


def add_missing_column_rows(
    stats_df: DataFrame, columns: Sequence[str], zero: Sequence[str]
) -> DataFrame:
    """Add a row for each column that had no values to aggregate, filling the counts listed in ``zero`` with 0."""
    names_df = create_small_df(
        stats_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left").fillna(0, list(zero))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return ``rank_no``, ``n_rows`` and ``share`` per value, including NULL, ranked by descending count, then value."""
    counts_df = df.groupBy(quoted(column)).agg(*to_aliased_columns(n_rows="count(*)"))
    order_by = [desc("n_rows"), asc_nulls_last(quoted(column))]
    ranked_df = running_totals(
        counts_df, [], order_by, {"values": "1", "rows": "n_rows"}
    )
    return ranked_df.selectExpr(
        "int(values_so_far) AS rank_no",
        quoted(column),
        "n_rows",
        "n_rows / rows_total AS share",
    )
