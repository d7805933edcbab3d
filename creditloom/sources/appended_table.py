"""An append-only table in which each numbered batch is written exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.journal import JournalEntry, Journal


class AppendOnlyTable:
    """A table of batches appended in ID order and compacted into larger files every ``compact_after`` batches."""

    def __init__(
        self, spark: SparkSession, folder: str, compact_after: int = 64
    ) -> None:
        self._spark = spark
        self._journal = Journal(spark, folder)
        self._compact_after = compact_after

    def append(self, batch_id: int, build_batch: Callable[[], DataFrame]) -> None:
        """Append a batch idempotently, skipping it if this or a later batch ID is already committed."""
        if not self._journal.version() or batch_id > self._last_batch():
            with self._journal.writing(f"batch-{batch_id}") as path:
                build_batch().write.parquet(path)
        if len(self._current()[1]) >= self._compact_after:
            self.compact()

    def compact(self) -> None:
        """Compact the batches appended since the last compaction. Previously compacted rows are not rewritten."""
        uncompacted_paths = [entry.path for entry in self._current()[1]]
        if len(uncompacted_paths) > 1:
            with self._journal.writing(f"merged-{self._last_batch()}") as path:
                self._spark.read.parquet(*uncompacted_paths).hint(
                    "rebalance"
                ).write.parquet(path)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        compacted, uncompacted = self._current()
        return self._spark.read.parquet(
            *(entry.path for entry in compacted + uncompacted)
        )

    def _current(self) -> tuple[list[JournalEntry], list[JournalEntry]]:
        entries = self._journal.entries()
        compacted = [entry for entry in entries if entry.label.startswith("merged")]
        return compacted, [
            entry
            for entry in entries
            if not compacted or entry.number > compacted[-1].number
        ]

    def _last_batch(self) -> int:
        return int(self._journal.entries()[-1].label.partition("-")[2])
