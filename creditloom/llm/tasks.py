"""Helpers for running NumPy and Arrow code in Spark tasks, on batches and groups of bounded size."""

from __future__ import annotations

import ctypes
import functools
import io
import itertools
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom.sources import files
from creditloom.sources.workspace import new_scratch_path

# A batch of output rows: equal-length lists or arrays, keyed by column name.
ColumnBatch = Mapping[str, Any]


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the session's Python workers, even where it is not installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # Loaded from an archive, which spark-submit already distributes.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = new_scratch_path(spark, package_dir.name) + ".zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def map_partitions(
    table: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each partition's iterator of record batches and return the rows it yields."""
    ship_library(table.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
        release_memory()

    return table.mapInArrow(process_partition, schema)


def map_batches(
    table: DataFrame,
    work: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each record batch and return the rows it yields."""
    return map_partitions(
        table, lambda batches: itertools.chain.from_iterable(map(work, batches)), schema
    )


def map_groups(
    table: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Group by the integer columns ``keys``, apply ``work`` to each group and return the rows it yields.

    The caller must bound the group size. Unlike ``applyInArrow``, this sends many small groups to Python in one batch.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        keyed_slices = (
            keyed_slice
            for batch in batches
            for keyed_slice in _split_batch_by_key(batch, keys)
        )
        for _, group in itertools.groupby(
            keyed_slices, key=lambda keyed_slice: keyed_slice[0]
        ):
            yield from work(pa.concat_batches([rows for _, rows in group]))

    return map_partitions(
        table.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    key_values = np.column_stack([batch[key].to_numpy() for key in keys])
    boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
    for start, end in itertools.pairwise([0, *boundaries, len(key_values)]):
        yield key_values[start].tolist(), batch.slice(start, end - start)
