"""Staged publishing of job outputs, so that an interrupted run never blocks the next one."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from creditloom.sources import files
from creditloom.sources.journal import Journal
from creditloom.sources.workspace import require_outputs_absent


def publish(
    spark: SparkSession,
    folder: str,
    output_names: Sequence[str],
    write_fn: Callable[[str], object],
) -> None:
    """Call ``write_fn`` to stage the named outputs, then move them into ``folder`` once all are complete.

    If a run is interrupted during ``write_fn``, the next run calls it again. If it is interrupted during the moves,
    the next run only completes them, so all outputs come from the same run. Fully published outputs are never
    overwritten: publishing again raises ``FileExistsError``.
    """
    journal = Journal(spark, files.join_path(folder, "_staging"))
    staged_entry = journal.find("outputs")
    if staged_entry and files.list_names(spark, staged_entry.path):
        staging_path = staged_entry.path
    else:
        require_outputs_absent(spark, folder, *output_names)
        with journal.writing("outputs") as staging_path:
            write_fn(staging_path)
    for name in files.list_names(spark, staging_path):
        files.move(
            spark, files.join_path(staging_path, name), files.join_path(folder, name)
        )
