"""Utilities for small files on any file system that Spark can access."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when no data is found at a job's input location."""


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories matching a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(path) or []
    )


def uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, including its scheme, for non-Spark readers."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of the files under ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_json(spark: SparkSession, location: str) -> Any:
    """Read and parse a small JSON file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def publish_json(spark: SparkSession, location: str, content: Any) -> None:
    """Write a small JSON file to a temporary path and rename it, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, temp_path = _resolve_hadoop_path(
        spark, f"{location}.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    qualify = file_system.makeQualified
    file_context.rename(qualify(temp_path), qualify(hadoop.Path(location)), options)


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a directory recursively."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
