"""Lazy DataFrame access to the lender's source tables in a folder."""

from __future__ import annotations

import copy
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import map_concurrently
from creditloom.functions.missing import nan_to_null
from creditloom.functions.sql import quoted
from creditloom.operators.columns import (
    float_columns,
    numeric_columns,
    union_tables,
    text_columns,
    with_expressions,
)
from creditloom.sources import files
from creditloom.sources.csv_files import read_csv, read_fields, cast_columns
from creditloom.sources.schemas import APPLICATION_TABLES, DECLARED_TYPES, TARGET

# Limit the files per micro-batch, so that a failure reprocesses one batch rather than the whole backlog.
FILES_PER_BATCH = 2000


class LoanTables:
    """Source table catalog: ``tables["bureau"]`` reads ``bureau.parquet`` or else ``bureau.csv`` (file or folder).

    File and column names are case-insensitive. Declared columns are cast to their declared types; others pass through.
    ``applications`` is the union of the train and test applications, with a NULL target for test rows. The folder may
    contain either the combined table or the two splits, and each form is derived from the other when missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        declared: Mapping[str, Mapping[str, str]] = DECLARED_TYPES,
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._declared = declared
        self._paths = {
            name.lower(): files.join_path(folder, name)
            for name in files.list_names(spark, folder)
        }
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def replacing(self, overrides: Mapping[str, DataFrame]) -> LoanTables:
        """Return a copy of this catalog with the given tables overridden."""
        catalog = copy.copy(self)
        catalog._opened = {**self._opened, **overrides}
        return catalog

    def stream(
        self, name: str, max_files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read a Parquet table as a stream of its existing and newly arriving files."""
        if (
            name == "application_test"
            and not self._is_stored(name)
            and self._is_stored("applications")
        ):
            return (
                self.stream("applications", max_files_per_batch)
                .where(f"{TARGET} IS NULL")
                .drop(TARGET)
            )
        path = self._paths.get(f"{name}.parquet")
        column_types = self._types(name)
        if path is None:
            raise FileNotFoundError(f"{self.folder} has no {name}.parquet to stream")
        reader = self.spark.readStream.schema(
            self._read_parquet(path, column_types).schema
        )
        # By default, Spark skips files more than a week older than the newest file it has seen.
        reader = reader.options(
            maxFileAge="36500d", maxFilesPerTrigger=max_files_per_batch
        )
        if not files.is_folder(self.spark, path):
            # The file source only accepts folders and globs, so use a glob that matches just this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return _conform_to_schema(reader.parquet(path), column_types)

    def _types(self, name: str) -> dict[str, str]:
        return dict(self._declared.get(name, {}))

    def _is_stored(self, name: str) -> bool:
        return f"{name}.parquet" in self._paths or f"{name}.csv" in self._paths

    def _open(self, name: str) -> DataFrame:
        if not self._is_stored(name):
            if name == "applications":
                return self._stack_applications()
            if name == "application_train" and self._is_stored("applications"):
                return self["applications"].where(f"{TARGET} IS NOT NULL")
            if name == "application_test" and self._is_stored("applications"):
                return self["applications"].where(f"{TARGET} IS NULL").drop(TARGET)
        return self._read(name, self._types(name))

    def _stack_applications(self) -> DataFrame:
        """Union the train and test splits. An undeclared column that is a string in either is a string in both."""
        paths = [
            self._paths.get(f"{name}.csv")
            for name in APPLICATION_TABLES
            if f"{name}.parquet" not in self._paths
        ]
        if len(paths) == len(APPLICATION_TABLES) and all(paths):
            train, test = map_concurrently(
                self.spark, lambda path: read_fields(self.spark, path), paths
            )
            return cast_columns(
                union_tables([train, test.drop(TARGET)]), self._types("applications")
            )
        splits = {name: self[name] for name in APPLICATION_TABLES}
        string_types = {
            column: "string" for df in splits.values() for column in text_columns(df)
        }
        train, test = (
            (
                self._read(name, self._types(name) | string_types)
                if string_types.keys() & numeric_columns(df)
                else df
            )
            for name, df in splits.items()
        )
        return union_tables([train, test.drop(TARGET)])

    def _read(self, name: str, column_types: Mapping[str, str]) -> DataFrame:
        if path := self._paths.get(f"{name}.parquet"):
            return _conform_to_schema(
                self._read_parquet(path, column_types), column_types
            )
        if path := self._paths.get(f"{name}.csv"):
            return read_csv(self.spark, path, column_types)
        raise FileNotFoundError(
            f"{self.folder} has neither {name}.parquet nor {name}.csv"
        )

    def _read_parquet(self, path: str, column_types: Mapping[str, str]) -> DataFrame:
        """Read Parquet data, treating a folder with no files yet as an empty table with the declared schema."""
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA" or not column_types:
                raise
        schema = ", ".join(
            f"{quoted(column)} {data_type}"
            for column, data_type in column_types.items()
        )
        return self.spark.read.schema(schema).parquet(path)


def _conform_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Lowercase the column names and cast any column whose stored type differs from its declared type."""
    if any(column != column.lower() for column in df.columns):
        df = df.toDF(*(column.lower() for column in df.columns))
    float_cols = float_columns(df)
    casts = {
        column: f"CAST({nan_to_null(quoted(column)) if column in float_cols else quoted(column)} AS {column_types[column]})"
        for column, stored_type in df.dtypes
        if column_types.get(column, stored_type) != stored_type
    }
    return with_expressions(df, casts)
