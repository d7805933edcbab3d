"""Missing-value normalisation and imputation for DataFrames."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, expr

from creditloom.functions.missing import nan_to_null
from creditloom.functions.sql import quoted
from creditloom.operators.columns import (
    float_columns,
    numeric_columns,
    with_expressions,
)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace every NaN with NULL, preserving column types."""
    return with_expressions(
        df, {name: nan_to_null(quoted(name)) for name in float_columns(df)}
    )


def fill_constant(
    df: DataFrame, value: float, exclude: Collection[str] = ()
) -> DataFrame:
    """Replace NULL and NaN with ``value`` in numeric columns. String columns are skipped, so encode them first."""
    return df.fillna(value, [quoted(name) for name in numeric_columns(df, exclude)])


def impute_mean(df: DataFrame, column: str) -> DataFrame:
    """Fill NULL and NaN in a column with its global mean, computed by a scalar subquery on that column."""
    cleaned_col = expr(nan_to_null(quoted(column)))
    return df.withColumn(
        column, coalesce(cleaned_col, df.agg(avg(cleaned_col)).scalar())
    )
