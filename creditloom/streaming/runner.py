"""Streaming query runner and table sinks. Both sinks are idempotent, as Spark may replay the last batch on restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from creditloom.operators.columns import create_small_df
from creditloom.sources import files
from creditloom.sources.appended_table import AppendOnlyTable
from creditloom.sources.keyed_table import KeyedTable


def process_available_batches(
    stream: DataFrame, folder: str, on_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``on_batch`` for each micro-batch of available data, storing the checkpoint in ``folder``.

    If no batch has been committed yet, call it with an empty DataFrame and batch ID -1, so that its output tables
    exist before the first file arrives.
    """
    checkpoint_path = files.join_path(folder, "checkpoint")
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .foreachBatch(on_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.list_names(
        stream.sparkSession, files.join_path(checkpoint_path, "commits")
    ):
        on_batch(create_small_df(stream.sparkSession, [], stream.schema), -1)


def upsert_running_aggregate(
    aggregate_df: DataFrame, key: str, folder: str
) -> DataFrame:
    """Upsert each batch's updated rows of a streaming aggregate into the ``current`` table, and return the table."""
    table = KeyedTable(
        aggregate_df.sparkSession, files.join_path(folder, "current"), key
    )
    process_available_batches(
        aggregate_df, folder, lambda batch, _: table.upsert(batch)
    )
    return table.read()


def append_idempotently(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    folder: str,
    table_name: str,
) -> DataFrame:
    """Transform and append each batch to ``table_name``, skipping batches already written, and return the table."""
    table = AppendOnlyTable(stream.sparkSession, files.join_path(folder, table_name))
    process_available_batches(
        stream,
        folder,
        lambda batch, batch_id: table.append(batch_id, lambda: transform(batch)),
    )
    return table.read()
