"""Directory operations on any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_COMPLETE = "_COMPLETE"


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def entries(spark: SparkSession, folder: str) -> list[DirectoryEntry]:
    """List ``folder`` non-recursively, sorted by name. A missing directory has no entries."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        DirectoryEntry(status.getPath().getName(), status.isDirectory())
        for status in file_system.listStatus(hadoop_path)
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist, creating parent directories."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def write_once(
    frame: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> Callable[[], None] | None:
    """Write ``frame`` as a table under ``folder``, unless one is already committed there.

    Each attempt writes to its own subdirectory and adds a commit marker on success, so neither a
    crashed attempt's partial output nor its zombie tasks can corrupt a later attempt. If this call
    wrote the table, it returns a function that deletes it.
    """
    spark = frame.sparkSession
    if find_committed_table(spark, folder):
        return None
    folder_is_new = not exists(spark, folder)
    attempt_path = f"{folder}/attempt-{uuid.uuid4().hex}"
    frame.write.partitionBy(*partition_by).parquet(attempt_path)
    file_system, marker = resolve_hadoop_path(spark, f"{attempt_path}/{_COMPLETE}")
    file_system.create(marker).close()

    def delete_table() -> None:
        file_system.delete(marker.getParent(), True)
        if folder_is_new and not entries(spark, folder):
            file_system.delete(marker.getParent().getParent(), False)

    return delete_table


def find_committed_table(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the table that :func:`write_once` committed under ``folder``, if any."""
    attempts = (
        f"{folder}/{entry.name}" for entry in entries(spark, folder) if entry.is_folder
    )
    return next(
        (path for path in attempts if exists(spark, f"{path}/{_COMPLETE}")), None
    )


def list_folder_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the sorted numbers N for which ``folder`` has a subdirectory ``<prefix>N``."""
    suffixes = (
        entry.name.removeprefix(prefix)
        for entry in entries(spark, folder)
        if entry.is_folder and entry.name.startswith(prefix)
    )
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())
