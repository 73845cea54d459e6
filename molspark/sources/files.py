"""Utilities for small files, such as manifests and models, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a new JSON file, so that readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_bytes(spark, temp_path, json.dumps(content).encode())
    file_system, target = _resolve_path(spark, path)
    if file_system.exists(target) or not file_system.rename(
        _resolve_path(spark, temp_path)[1], target
    ):
        raise FileExistsError(f"{path} was written by another job")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ValueError if the input and output paths are equal or one contains the other."""
    source_uri, target_uri = (
        _resolve_path(spark, path)[1].toString().rstrip("/")
        for path in (source, target)
    )
    if f"{source_uri}/".startswith(f"{target_uri}/") or f"{target_uri}/".startswith(
        f"{source_uri}/"
    ):
        raise ValueError(f"the output {target} overlaps the input {source}")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ValueError unless the path is missing, an empty directory or Spark job output."""
    file_system, hadoop_path = _resolve_path(spark, path)
    is_non_empty = (
        file_system.exists(hadoop_path) and len(file_system.listStatus(hadoop_path)) > 0
    )
    if is_non_empty and not any(
        exists(spark, f"{path}/{marker}") for marker in ("_SUCCESS", "_temporary")
    ):
        raise ValueError(
            f"{path} is not the output of an earlier run and will not be replaced"
        )
