"""Rank distributions as text: one rank per line, no id or header, partitioned by damping factor.

For each damping factor D, formatted to two decimals, a distributions folder contains either a file
``dist_D.txt`` or a subfolder named ``dist_D.txt`` or ``damping=D`` that holds ``.txt`` part files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, regexp_extract

from edgeloom.functions.ranks import DAMPING_TYPE, damping_literal
from edgeloom.functions.rows import create_summary_df
from edgeloom.functions.text import parse_rank
from edgeloom.plans import files
from edgeloom.plans.unions import union_all

SUBFOLDER = "distributions"

_FILE_NAME = re.compile(r"dist_([0-9]\.[0-9]{2})\.txt")
_PARTITION_NAME = re.compile(r"damping=([0-9]\.[0-9]{2})")


def write_rank_distributions(ranks: DataFrame, output_path: str) -> str:
    """Write ``(damping, pagerank)`` to ``<output>/distributions`` and return that folder.

    Tasks write their own parts, without a shuffle. Every rank reads back as the same double.
    The distributions of an earlier run are replaced; nothing else in ``output`` is touched.
    """
    folder = f"{output_path}/{SUBFOLDER}"
    lines = ranks.select(
        col("damping").cast(DAMPING_TYPE).cast("string"), col("pagerank").cast("string")
    )
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("damping").text(folder)
    return folder


def read_rank_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of distributions as ``(damping, pagerank)``.

    Files with unrecognised names, and lines that are not one positive, finite number, are skipped.
    A filter on ``damping`` prunes the files of other damping factors. ``folder`` may also be the
    ``output_path`` passed to :func:`write_rank_distributions`.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"no folder of rank distributions at {folder}")
    distributions = [
        spark.read.text(f"{folder}/{entry.name}", pathGlobFilter="*.txt").select(
            damping_literal(damping), col("value").alias("line")
        )
        for entry in files.entries(spark, folder)
        if (damping := _parse_damping(entry)) is not None
    ]
    if not distributions:
        if files.exists(spark, f"{folder}/{SUBFOLDER}"):
            return read_rank_distributions(spark, f"{folder}/{SUBFOLDER}")
        return create_summary_df(spark, [], f"damping {DAMPING_TYPE}, pagerank double")
    return _parse_ranks(union_all(distributions))


def parse_rank_lines(lines: DataFrame) -> DataFrame:
    """Parse ``(damping, pagerank)`` from rank files stored as ``(file_name, line)`` rows."""
    damping_str = regexp_extract("file_name", rf"\A{_FILE_NAME.pattern}\z", 1)
    lines_with_damping = lines.select(
        damping_str.try_cast(DAMPING_TYPE).alias("damping"), "line"
    )
    return _parse_ranks(lines_with_damping.filter("damping IS NOT NULL"))


def _parse_ranks(lines: DataFrame) -> DataFrame:
    # Use explode to parse each line only once; a plain column would be inlined into the filter.
    rank = explode(array(parse_rank(col("line")))).alias("pagerank")
    return lines.select("damping", rank).filter("pagerank IS NOT NULL")


def _parse_damping(entry: files.DirectoryEntry) -> float | None:
    match = _FILE_NAME.fullmatch(entry.name)
    if not match and entry.is_folder:
        match = _PARTITION_NAME.fullmatch(entry.name)
    return float(match[1]) if match else None
