from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.columns import create_small_df
from creditloom.session import create_local_session
from creditloom.sources import files
from tests.awkward_data import generate_edge_case_rows, write_tables
from tests.support import LARGE_TABLE_SETTINGS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    checkpoint_dir = tmp_path_factory.mktemp("shared")
    return create_local_session(
        settings={
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture
def table(spark: SparkSession) -> Callable[[str, Sequence[Sequence]], DataFrame]:
    return lambda schema, rows: create_small_df(spark, rows, schema)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def crash_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Return a function that injects a one-time failure for a path substring.

    The next journal write to a matching path fails after its data is on disk, but before the commit.
    """
    original_touch = files.touch
    crash_patterns = set()

    def touch_or_crash(spark: SparkSession, path: str) -> None:
        for pattern in [pattern for pattern in crash_patterns if pattern in path]:
            crash_patterns.remove(pattern)
            raise RuntimeError("simulated crash")
        original_touch(spark, path)

    monkeypatch.setattr(files, "touch", touch_or_crash)
    return crash_patterns.add


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


def _sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
