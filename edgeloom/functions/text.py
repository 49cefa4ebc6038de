"""Column expressions for parsing lines of graph and rank files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, split, trim, when

# Field delimiters in graph text files. A non-breaking space is not a delimiter.
WHITESPACE = " \t\n\x0b\f\r"
# Rank format in distribution files: an unsigned decimal with an optional exponent.
RANK_PATTERN = r"\A[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def strip_whitespace(line: Column) -> Column:
    """Strip leading and trailing whitespace from ``line``."""
    return trim(line, lit(WHITESPACE))


def fields(line: Column, limit: int) -> Column:
    """Split the stripped line on whitespace into up to ``limit`` fields; the last has the rest."""
    return split(strip_whitespace(line), f"[{WHITESPACE}]+", limit)


def parse_rank(line: Column) -> Column:
    """Parse ``line`` as a positive, finite double, returning null for any other input."""
    text = trim(line, lit(" \t"))
    value = text.try_cast("double")
    return when(text.rlike(RANK_PATTERN) & (value > 0) & (value < float("inf")), value)
