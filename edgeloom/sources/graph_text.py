"""Read graphs from headerless UTF-8 text: an ``id name`` vertex file and a ``src dst`` edge file.

A path may be a single file, a folder of files or a glob. A missing path raises an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, explode, lit, raise_error, when

from edgeloom.functions.text import fields

BLANK = "blank"
MALFORMED = "malformed"
LOADED = "loaded"


def parse_vertex_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``id``, ``name`` and ``outcome`` columns. Names keep inner spaces."""
    return _parse(lines, "id", "name", field_limit=2)


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``src``, ``dst`` and ``outcome`` columns. Expects exactly two fields."""
    return _parse(lines, "src", "dst", field_limit=3)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text at ``path`` into a single ``line`` column."""
    return spark.read.text(path).select(col("value").alias("line"))


def read_vertices(
    spark: SparkSession, path: str, on_malformed: str = "fail"
) -> DataFrame:
    """Read ``(id, name)``, one row per non-blank line.

    A line without a name fails the read, or is dropped if ``on_malformed`` is ``"drop"``.
    """
    return loaded(parse_vertex_lines(read_lines(spark, path)), on_malformed).select(
        "id", "name"
    )


def read_edges(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Read ``(src, dst)``, one row per non-blank line.

    A line without exactly two fields fails the read, or is dropped if ``on_malformed`` is
    ``"drop"``.
    """
    return loaded(parse_edge_lines(read_lines(spark, path)), on_malformed).select(
        "src", "dst"
    )


def loaded(parsed_lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Return the well-formed rows, dropping or failing on malformed ones per ``on_malformed``."""
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"on_malformed is 'fail' or 'drop', got {on_malformed!r}")
    is_valid = col("outcome") == LOADED
    if on_malformed == "fail":
        error = raise_error(concat(lit("malformed line: "), col("line")))
        is_valid = when(col("outcome") == MALFORMED, error).otherwise(is_valid)
    return parsed_lines.filter(is_valid)


def _parse(
    lines: DataFrame, first_col: str, second_col: str, field_limit: int
) -> DataFrame:
    # Use explode to split each line only once; a plain column would be inlined into later filters.
    split_lines = lines.select(
        "*", explode(array(fields(col("line"), field_limit))).alias("parts")
    )
    return split_lines.selectExpr(
        *(f"`{name}`" for name in lines.columns),
        f"IF(size(parts) = 2, parts[0], NULL) AS {first_col}",
        f"IF(size(parts) = 2, parts[1], NULL) AS {second_col}",
        f"""CASE WHEN size(parts) = 2 THEN '{LOADED}'
                 WHEN parts[0] = '' THEN '{BLANK}'
                 ELSE '{MALFORMED}' END AS outcome""",
    )
