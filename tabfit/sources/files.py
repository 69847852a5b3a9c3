"""Path utilities and storage of small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from tabfit.frames import create_dataframe


def get_file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, so that it resolves identically on every node."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, path = get_file_system(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    return bool(glob_paths(spark, path))


def write_document(spark: SparkSession, folder: str, document: Any) -> None:
    """Write a small JSON document. Spark's commit protocol prevents partial writes from being visible."""
    create_dataframe(
        spark, {"value": [json.dumps(document)]}, "value string"
    ).write.mode("overwrite").text(folder)


def has_document(spark: SparkSession, folder: str) -> bool:
    """Return whether `write_document` has committed a document to `folder`."""
    return exists(spark, f"{folder}/part-*")


def read_document(spark: SparkSession, folder: str) -> Any:
    """Read the JSON document stored in `folder`."""
    return json.loads(spark.read.text(folder).first()["value"])
