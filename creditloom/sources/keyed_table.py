"""Merge-on-read upserts on plain Parquet, with a cost that scales with the changes rather than the table size."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64
from pyspark.sql.types import StructType

from creditloom.operators.columns import create_small_df, with_expressions
from creditloom.operators.ordering import latest_per_key
from creditloom.sources import files
from creditloom.sources.journal import Journal

ROWS_PER_PARTITION = 2_000_000
PARTITION = "key_partition"

# Cap the file size: a whole partition would fit in one Parquet row group, which only one task can read.
ROWS_PER_FILE = 250_000

_LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class _Layout:
    """Table metadata after a commit. ``partitions`` lists each partition's (folder, row count) pairs, oldest first."""

    schema: dict[str, Any]
    position: Any
    partitions: list[list[tuple[str, int]]]

    @property
    def n_snapshot_rows(self) -> int:
        return sum(
            n_rows
            for segments in self.partitions
            for folder, n_rows in segments
            if _is_snapshot(folder)
        )

    @property
    def n_stored_rows(self) -> int:
        return sum(n_rows for segments in self.partitions for _, n_rows in segments)


class KeyedTable:
    """A table with one current row per key, hash-partitioned on the first key column and sorted within partitions.

    An upsert writes only the changed rows, as a delta. Reads merge the deltas with each partition's latest snapshot
    and can prune partitions by key. A partition is compacted on its own once it has ``compact_after`` deltas; the
    whole table is rewritten only when it outgrows its partition count. Each write is atomic and can record a
    ``position``: the offset processed so far in an upstream table or feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str | Sequence[str],
        compact_after: int = 16,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.keys = [key] if isinstance(key, str) else list(key)
        self.key = self.keys[0]
        self._journal = Journal(spark, folder)
        self._compact_after = compact_after
        self._known_layout: _Layout | None = None

    def version(self) -> int:
        """Return the table version, which increases with every write and is 0 before the first."""
        return self._journal.version()

    def position(self) -> Any:
        """Return the upstream offset recorded by the latest write."""
        return self._layout.position

    @property
    def n_partitions(self) -> int:
        """The number of hash partitions."""
        return len(self._layout.partitions)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If ``near`` is given, read only the partitions that its ``key`` values hash to."""
        if near is None or self.n_partitions == 1:
            return self._read(range(self.n_partitions))
        partition_rows = near.select(self._partition(self._layout)).distinct().collect()
        return self._read(partition_id for (partition_id,) in partition_rows)

    def changes_since(self, version: int) -> DataFrame | None:
        """Return all delta rows written after ``version``, including superseded ones, or None if there is no delta."""
        deltas = [
            entry
            for entry in self._journal.entries()
            if entry.number > version and entry.label == "changes"
        ]
        return (
            self._scan_changes([entry.path for entry in deltas]).drop(
                "_version", "_present"
            )
            if deltas
            else None
        )

    def create(self, rows: DataFrame, position: Any = 0) -> None:
        """Create the table, partitioning it up front if it is large. ``rows`` should be cheap to count."""
        if self.version():
            raise FileExistsError(f"a table has already been stored in {self.folder}")
        n_rows = rows.count()
        n_partitions = (
            math.ceil(n_rows / ROWS_PER_PARTITION)
            if n_rows > 2 * ROWS_PER_PARTITION
            else 1
        )
        self._write(
            "snapshot",
            rows,
            _Layout(rows.schema.jsonValue(), position, [[]] * n_partitions),
        )

    def upsert(
        self, rows: DataFrame, *, replacing: DataFrame | None = None, position: Any = 0
    ) -> None:
        """Insert or update rows, which must have unique keys. The first call creates the table.

        ``replacing`` must hold distinct keys and include every key in ``rows``. Its keys with no new row are deleted.
        """
        if not self.version():
            self._write(
                "snapshot", rows, _Layout(rows.schema.jsonValue(), position, [[]])
            )
        else:
            changes = with_expressions(rows, {"_present": "true"})
            changes = (
                changes
                if replacing is None
                else replacing.join(changes, self.keys, "left")
            )
            changes = with_expressions(changes, {"_version": f"{self.version()}L"})
            self._write("changes", changes, replace(self._layout, position=position))

        layout = self._layout
        to_compact = {
            i
            for i, segments in enumerate(layout.partitions)
            if _count_deltas(segments) >= self._compact_after
        }
        row_capacity = self.n_partitions * ROWS_PER_PARTITION
        if (
            layout.n_snapshot_rows > 2 * row_capacity
            or layout.n_stored_rows > 4 * row_capacity
        ):
            self._rewrite()
        elif to_compact:
            retained = [
                [] if i in to_compact else segments
                for i, segments in enumerate(layout.partitions)
            ]
            self._write(
                "snapshot", self._read(to_compact), replace(layout, partitions=retained)
            )

    def compact(self) -> str:
        """Compact the table into a single snapshot folder that any Parquet reader can use, and return its path."""
        folders = {
            folder.partition("/")[0]
            for segments in self._layout.partitions
            for folder, _ in segments
        }
        if len(folders) == 1 and _is_snapshot(*folders):
            return files.join_path(self.folder, *folders)
        return self._rewrite()

    @property
    def _layout(self) -> _Layout:
        if self._known_layout is None:
            if not self.version():
                raise FileNotFoundError(f"no table has been stored in {self.folder}")
            latest_entry = self._journal.entries()[-1]
            self._known_layout = _Layout(
                **files.read_json(
                    self.spark, files.join_path(latest_entry.path, _LAYOUT_FILE)
                )
            )
        return self._known_layout

    def _partition(self, layout: _Layout) -> Column:
        key = col(self.key).cast(StructType.fromJson(layout.schema)[self.key].dataType)
        return pmod(xxhash64(key), len(layout.partitions))

    def _read(self, partitions: Iterable[int]) -> DataFrame:
        """Merge snapshots with deltas. Spark broadcasts the keys of small deltas, which avoids a snapshot shuffle."""
        folders = [
            folder
            for partition_id in partitions
            for folder, _ in self._layout.partitions[partition_id]
        ]
        snapshot_paths, delta_paths = (
            [
                files.join_path(self.folder, folder)
                for folder in folders
                if _is_snapshot(folder) == is_snapshot
            ]
            for is_snapshot in (True, False)
        )
        snapshot = self._scan(snapshot_paths, StructType.fromJson(self._layout.schema))
        if not delta_paths:
            return snapshot
        changes = self._scan_changes(delta_paths)
        latest_changes = (
            latest_per_key(changes, self.keys, ["_version"])
            if len(delta_paths) > 1
            else changes
        )
        unchanged_df = snapshot.join(changes.select(*self.keys), self.keys, "left_anti")
        return (
            latest_changes.where("_present")
            .select(*snapshot.columns)
            .unionByName(unchanged_df)
        )

    def _scan_changes(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._layout.schema)
        return self._scan(
            paths, schema.add("_present", "boolean").add("_version", "long")
        )

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _rewrite(self) -> str:
        rows = self.read()
        n_partitions = max(math.ceil(rows.count() / ROWS_PER_PARTITION), 1)
        return self._write(
            "snapshot", rows, replace(self._layout, partitions=[[]] * n_partitions)
        )

    def _write(self, kind: str, rows: DataFrame, layout: _Layout) -> str:
        """Write rows partitioned according to ``layout``, and commit them with the layout updated to include them."""
        partitions = [list(segments) for segments in layout.partitions]
        with self._journal.writing(kind) as path:
            entry_name = path.rpartition("/")[2]
            reader = self.spark.read.schema(rows.schema)
            if len(partitions) == 1:
                _sorted_writer(rows, self.keys).parquet(path)
                partitions[0].append((entry_name, reader.parquet(path).count()))
            else:
                partitioned_df = rows.withColumn(
                    PARTITION, self._partition(layout)
                ).hint("rebalance", PARTITION)
                _sorted_writer(partitioned_df, [PARTITION, *self.keys]).partitionBy(
                    PARTITION
                ).parquet(path)
                for partition_id, n_rows in (
                    reader.schema(partitioned_df.schema)
                    .parquet(path)
                    .groupBy(PARTITION)
                    .count()
                    .collect()
                ):
                    partitions[partition_id].append(
                        (f"{entry_name}/{PARTITION}={partition_id}", n_rows)
                    )
            new_layout = replace(layout, partitions=partitions)
            files.write_json(
                self.spark, files.join_path(path, _LAYOUT_FILE), asdict(new_layout)
            )
        self._known_layout = new_layout
        return path


def _sorted_writer(rows: DataFrame, sort_columns: Sequence[str]) -> DataFrameWriter:
    return rows.sortWithinPartitions(*sort_columns).write.option(
        "maxRecordsPerFile", ROWS_PER_FILE
    )


def _is_snapshot(folder: str) -> bool:
    return "snapshot" in folder


def _count_deltas(segments: Iterable[tuple[str, int]]) -> int:
    return sum(not _is_snapshot(folder) for folder, _ in segments)
