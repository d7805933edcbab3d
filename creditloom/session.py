"""Spark session setup for the CLI and tests. Library functions work with any session they are given."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def create_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode Spark session with the web UI disabled."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        # Wide tables and iterative jobs overflow Spark's default codegen cache of 100 entries.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # A single user needs no artifact isolation, and disabling it lets streaming queries share compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("creditloom")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()
