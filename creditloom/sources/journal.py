"""Atomic writes for jobs that may be interrupted and restarted at any point."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import compress
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from creditloom.concurrency import map_concurrently
from creditloom.operators.columns import create_small_df
from creditloom.sources import files

_ENTRY_NAME_PATTERN = re.compile(
    r"(?P<folder>(?P<number>\d+)-(?P<label>[^.]+))(?P<marker>\.done)?"
)


class JournalEntry(NamedTuple):
    """A committed write."""

    number: int
    label: str
    path: str


class Journal:
    """An append-only commit log of numbered subfolders, each committed by a sibling ``.done`` marker file.

    Nothing is overwritten or deleted. Partial writes from an interrupted run are ignored, and the next run retries
    under a higher version. Only one writer at a time is supported. The folder listing is cached on first use, so an
    instance sees only the entries that existed at that point and its own writes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def entries(self) -> list[JournalEntry]:
        """Return the committed entries, oldest first."""
        return sorted(
            JournalEntry(
                int(match["number"]),
                match["label"],
                files.join_path(self.folder, match["folder"]),
            )
            for match in self._names
            if match["marker"]
        )

    def version(self) -> int:
        """Return the latest committed version, or 0 if nothing has been committed."""
        return max((entry.number for entry in self.entries()), default=0)

    def find(self, label: str) -> JournalEntry | None:
        """Return the latest committed entry with the given label, or None."""
        return next(
            (entry for entry in reversed(self.entries()) if entry.label == label), None
        )

    @contextmanager
    def writing(self, label: str) -> Iterator[str]:
        """Yield a new path to write to, and commit it if the block exits without an exception."""
        next_version = 1 + max(
            (int(match["number"]) for match in self._names), default=0
        )
        entry_name = f"{next_version:08d}-{label}"
        self._names.append(_ENTRY_NAME_PATTERN.fullmatch(entry_name))
        yield files.join_path(self.folder, entry_name)
        files.touch(self.spark, files.join_path(self.folder, f"{entry_name}.done"))
        self._names.append(_ENTRY_NAME_PATTERN.fullmatch(f"{entry_name}.done"))

    def once(self, label: str, write_fn: Callable[[str], None]) -> str:
        """Return the path of the committed entry for ``label``, calling ``write_fn`` to create it if missing."""
        if entry := self.find(label):
            return entry.path
        with self.writing(label) as path:
            write_fn(path)
        return path

    def read(self, subfolder: str, schema: str, since: int = 0) -> DataFrame:
        """Read the Parquet data in ``subfolder`` of each entry after version ``since``, skipping entries without it."""
        paths = [
            files.join_path(entry.path, subfolder)
            for entry in self.entries()
            if entry.number > since
        ]
        paths = list(
            compress(
                paths,
                map_concurrently(
                    self.spark, lambda path: files.exists(self.spark, path), paths
                ),
            )
        )
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], schema)
        )

    @cached_property
    def _names(self) -> list[re.Match]:
        return [
            match
            for name in files.list_names(self.spark, self.folder)
            if (match := _ENTRY_NAME_PATTERN.fullmatch(name))
        ]
