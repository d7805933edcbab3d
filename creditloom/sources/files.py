"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system, failing if the target exists."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, such as a feature list, failing if it exists."""
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by ``write_json``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def make_temp_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a folder that is deleted when the application exits, failing if it already exists."""
    path = join_path(parent, name)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
