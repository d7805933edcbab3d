"""Where jobs keep intermediate tables and default outputs: the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import functools
import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

log = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. If it is unset, only local sessions fall back to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="creditloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, or else a unique output path for the job in the shared folder."""
    folder = output_dir or files.join_path(
        get_shared_folder(spark), "outputs", _unique_name(job_name)
    )
    log.info("%s writes to %s", job_name, folder)
    return str(folder)


def require_outputs_absent(
    spark: SparkSession, folder: str, *output_names: str
) -> None:
    """Raise if any of the named outputs already exists, so that a long job can fail fast."""
    if existing_outputs := sorted(
        set(output_names) & set(files.list_names(spark, folder))
    ):
        raise FileExistsError(
            f"{folder} already holds {', '.join(existing_outputs)}; results are never overwritten"
        )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder, which is deleted when the application exits."""
    return files.join_path(
        _scratch_root(spark, get_shared_folder(spark)), _unique_name(label)
    )


def materialize_parquet(table: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, failing if the path already exists."""
    table.write.parquet(path, mode="errorifexists")
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize(
    table: DataFrame, label: str, *, free_shuffles: bool = False
) -> DataFrame:
    """Materialize a DataFrame as temporary Parquet so that it can be reused without recomputation.

    The result survives executor loss, supports column pruning, and gives Spark size statistics for join planning.
    ``free_shuffles`` makes Spark delete the shuffle files as soon as the write completes instead of at a later garbage
    collection. Use it for steps that shuffle more data than they read.
    """
    spark = table.sparkSession
    if not free_shuffles:
        return materialize_parquet(table, new_scratch_path(spark, label))
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_parquet(table, new_scratch_path(spark, label))
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame as raw rows. Several times faster than ``materialize`` for a wide table read in full."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


@functools.cache
def _scratch_root(spark: SparkSession, folder: str) -> str:
    return files.make_temp_folder(spark, folder, _unique_name("scratch"))


def _unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:12]}"
