"""Helpers for passing input columns through an operator and for deterministic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, struct, xxhash64

_INPUT_ROW_COLUMN = "input_row"


def stash_columns(table: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest all input columns in one struct to avoid name collisions, and select ``working_columns`` alongside it."""
    return table.select(
        struct("*").alias(_INPUT_ROW_COLUMN),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def get_stashed_column(name: str) -> Column:
    """Return an input column from the struct created by ``stash_columns``."""
    return col(_INPUT_ROW_COLUMN)[name]


def restore_columns(table: DataFrame, /, **outputs: Column) -> DataFrame:
    """Select the stashed columns plus ``outputs``. An output replaces a column of the same name, ignoring case."""
    columns = {
        name.lower(): get_stashed_column(name).alias(name)
        for name in table.schema[_INPUT_ROW_COLUMN].dataType.names
    }
    columns.update(
        {name.lower(): column.alias(name) for name, column in outputs.items()}
    )
    return table.select(*columns.values())


def deterministic_uniform(salt: str, *keys: str | Column) -> Column:
    """Return a pseudorandom value in [0, 1) hashed from the salt and keys, so task retries produce the same value."""
    return shiftrightunsigned(xxhash64(lit(salt), *keys), 11) / float(1 << 53)


def bounded_sample(table: DataFrame, key: str, n_rows: int, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of the table's ``n_rows`` rows by hashing the unique ``key`` column.

    Rows are prefiltered within each partition, so only about twice ``max_rows`` reach the final sort and limit.
    """
    random_value = deterministic_uniform("sample", key)
    return (
        table.where(random_value < (2 * max_rows + 50) / max(n_rows, 1))
        .orderBy(random_value)
        .limit(max_rows)
    )


def get_column_type(table: DataFrame, column: str) -> str:
    """Return a column's data type as a DDL string."""
    return table.select(column).dtypes[0][1]
