"""Restore text files from tables that store one row per line.

Lines are written unchanged. Each file becomes a folder of part files, written in parallel, which
the text readers accept in place of a single file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    when,
)

from edgeloom.plans import files
from edgeloom.plans.storage import scratch_path

_BYTE_ORDER_MARK = "\ufeff"


def write_lines_to_file(lines: DataFrame) -> str:
    """Write the ``line`` column as text in the shared folder and return the output path."""
    path = f"{scratch_path(lines.sparkSession, 'text')}/lines"
    # Readers strip a part file's leading BOM, so add a second one if its first line starts with one.
    is_first_in_partition = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    extra_bom = when(
        is_first_in_partition & col("line").startswith(_BYTE_ORDER_MARK),
        _BYTE_ORDER_MARK,
    )
    lines.select(concat_ws("", extra_bom, "line")).write.text(path)
    return path


def write_lines_to_folder(lines: DataFrame) -> str:
    """Write ``(file_name, line)`` to a folder with one subfolder per file name; return its path."""
    spark = lines.sparkSession
    folder = f"{scratch_path(spark, 'text')}/files"
    lines.select("file_name", "line").write.partitionBy("file_name").text(folder)
    for entry in files.entries(spark, folder):
        file_name = entry.name.removeprefix("file_name=")
        # Skip names Spark treats as hidden: they could collide with marker files such as _SUCCESS.
        if entry.is_folder and not file_name.startswith(("_", ".")):
            files.rename(spark, f"{folder}/{entry.name}", f"{folder}/{file_name}")
    return folder
