"""Helpers for selecting, deriving and reshaping the columns of wide DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Collection, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from creditloom.functions.sql import literal_list, quoted


def columns_of_type(
    df: DataFrame, *types: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns with any of the given types, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns."""
    return columns_of_type(df, StringType, exclude=exclude)


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return columns_of_type(df, NumericType, exclude=exclude)


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can hold NaN."""
    return columns_of_type(df, FloatType, DoubleType)


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like ``withColumns`` for SQL expressions: replace existing columns in place and append new ones."""
    if not expressions:
        return df
    select_exprs = {name: quoted(name) for name in df.columns}
    select_exprs.update(
        {
            name: f"{expression} AS {quoted(name)}"
            for name, expression in expressions.items()
        }
    )
    return df.selectExpr(*select_exprs.values())


def to_aliased_columns(
    expressions: Mapping[str, str] | None = None, /, **named_exprs: str
) -> list[Column]:
    """Convert named SQL expressions to aliased Columns for ``agg`` and ``select``."""
    return [
        expr(f"{sql} AS {quoted(name)}")
        for name, sql in {**(expressions or {}), **named_exprs}.items()
    ]


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_tables(
        df.select(lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    *,
    value: str = "value",
    data_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``id_columns``, ``column_name`` and the value. NULLs are preserved.

    A statistic over hundreds of columns then becomes one narrow grouped aggregation, with partial aggregation before
    the shuffle.
    """
    casts_sql = ", ".join(f"CAST({quoted(name)} AS {data_type})" for name in columns)
    names_expr = f"CAST(array({literal_list(columns)}) AS array<string>)"
    id_exprs = [quoted(name) for name in id_columns]
    # Build the array in a separate projection: Spark skips codegen for an explode with over 100 input columns.
    narrow_df = df.selectExpr(
        *id_exprs, f"CAST(array({casts_sql}) AS array<{data_type}>) AS _cells"
    )
    # Spark infers a filter on the whole array from an inner explode, and pushing it down through many derived columns
    # takes the optimiser exponential time. An outer explode returns the same rows as long as ``columns`` is not empty.
    explode_func = "posexplode_outer" if columns else "posexplode"
    exploded_df = narrow_df.selectExpr(
        *id_exprs, f"{explode_func}(_cells) AS (_position, _cell)"
    )
    return exploded_df.selectExpr(
        *id_exprs,
        f"{names_expr}[_position] AS column_name",
        f"_cell AS {quoted(value)}",
    )


def pack_columns(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Pack each group of numeric columns into a ``map<string,double>`` column at the position of its first member."""
    group_by_column = {
        member: name for name, members in column_groups.items() for member in members
    }
    select_exprs = []
    for name in dict.fromkeys(
        [
            *(group_by_column.get(column, column) for column in df.columns),
            *column_groups,
        ]
    ):
        if name in column_groups:
            values_sql = ", ".join(
                f"double({quoted(member)})" for member in column_groups[name]
            )
            map_expr = f"map_from_arrays(array({literal_list(column_groups[name])}), array({values_sql}))"
            select_exprs.append(
                f"CAST({map_expr} AS map<string,double>) AS {quoted(name)}"
            )
        else:
            select_exprs.append(quoted(name))
    return df.selectExpr(*select_exprs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of known size from a few driver-side rows. Uses Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
