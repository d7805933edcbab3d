"""Deduplication of streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit the first occurrence of each distinct row in a stream, dropping duplicates however late they arrive.

    Spark's streaming ``dropDuplicates`` shuffles every duplicate to the single task that holds the row's state. Each
    Arrow batch is therefore deduplicated first, so that a heavily duplicated row does not overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()
