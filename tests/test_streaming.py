"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from creditloom.sources import files
from creditloom.streaming.applications import (
    stream_application_features,
    stream_score_applications,
)
from tests.awkward_data import generate_edge_case_rows, get_arrow_schema
from tests.support import collect_by_key

# Job name -> (streamed source tables, path fragment of the output table whose write is made to crash)
STREAMS = {
    "stream_instalment_profile": (["installments_payments"], "/current/"),
    "stream_previous_status_shares": (["previous_application"], "/current/"),
    "stream_balance_arrears": (
        ["pos_cash_balance", "credit_card_balance"],
        "/current/",
    ),
    "stream_bureau_monthly_status": (["bureau_balance"], "/current/"),
    "stream_bureau_exposure": (["bureau_updates"], "/current/"),
    "stream_bureau_feed_daily": (["bureau_updates"], "/current/"),
    "stream_application_features": (["application_test"], "/features/"),
}
N_BATCHES = 3


class BatchFeed:
    """Write source tables in random row order, delivering streamed tables in batches with decreasing file mtimes."""

    def __init__(self, folder: Path, streamed_tables: list[str]) -> None:
        self.folder = folder
        self.rows = generate_edge_case_rows()
        self._streamed = streamed_tables
        for name, rows in self.rows.items():
            random.Random(0).shuffle(rows)
            (folder / f"{name}.parquet").mkdir(parents=True)
            if name not in streamed_tables:
                self._write(name, rows, 0)

    def deliver(self, *batch_ids: int) -> None:
        for name in self._streamed:
            for batch_id in batch_ids:
                self._write(name, self.rows[name][batch_id::N_BATCHES], batch_id)

    def _write(self, name: str, rows: list[dict], batch_id: int) -> None:
        path = self.folder / f"{name}.parquet" / f"lot-{batch_id}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, get_arrow_schema(name)), path)
        mtime = path.stat().st_mtime - batch_id * 30 * 86400
        os.utime(path, (mtime, mtime))


def run_with_two_crashes(
    run_stream, feed: BatchFeed, crash_at: str, crash_before_commit, monkeypatch
):
    """Run the stream with no data and then one batch, inject two crashes, and return the result of a final run.

    The first crash occurs before the table write commits. The second occurs after that commit but before Spark
    commits the micro-batch.
    """
    run_stream()
    feed.deliver(0)
    run_stream()
    feed.deliver(1, 2)
    crash_before_commit(crash_at)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_stream()

    original_touch = files.touch

    def touch_then_crash(spark, path):
        original_touch(spark, path)
        if crash_at in path:
            raise RuntimeError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(files, "touch", touch_then_crash)
        run_stream()
    return run_stream()


def test_applications_are_scored_exactly_once_with_single_saved_model(
    spark, tmp_path, crash_before_commit, monkeypatch
):
    feed = BatchFeed(tmp_path / "data", ["application_test"])

    def run_stream():
        output_dir = str(tmp_path / "out")
        return stream_score_applications(
            spark, str(feed.folder), output_dir, rounds=2, max_files_per_batch=1
        )

    scores = collect_by_key(
        run_with_two_crashes(
            run_stream, feed, "/scores/", crash_before_commit, monkeypatch
        ),
        "sk_id_curr",
    )
    assert scores.keys() == {row["sk_id_curr"] for row in feed.rows["application_test"]}
    assert all(0 < row["score"] == row["batch_score"] < 1 for row in scores.values())
    assert len({row["score"] for row in scores.values()}) > 1
    assert len(list((tmp_path / "out" / "model").glob("*.done"))) == 1
