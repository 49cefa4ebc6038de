"""A union that is safe to use before a join or aggregation."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more ``frames`` that have the same columns in the same order.

    Spark 4.1 assumes that a union of identically partitioned inputs keeps that partitioning, and
    skips the shuffle before a downstream join or aggregation. With adaptive query execution, this
    can leave equal keys in different partitions and produce incorrect results. Appending an empty,
    unpartitioned input prevents that optimization regardless of the session config.
    """
    first, *others = frames
    if not others:
        return first
    empty_df = first.sparkSession.range(0).selectExpr(*["NULL"] * len(first.columns))
    return reduce(DataFrame.union, [first, *others, empty_df])
