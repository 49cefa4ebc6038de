"""Row numbers and running totals within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
)

from edgeloom.plans.storage import materialize

ROWS_PER_WINDOW = 100_000


def top_k_per_group(
    frame: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep the first ``k`` rows of each group and number them from 1 as ``position``.

    Spark applies the limit on the map side as well, for ``k`` up to its
    ``windowGroupLimitThreshold``, so a skewed group shuffles at most ``k`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return frame.withColumn("position", position).filter(col("position") <= k)


def with_running_total(
    frame: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add the column ``name``: the inclusive cumulative sum of ``amount`` within each group.

    The rows are range-partitioned regardless of group boundaries, and each partition is summed
    independently. Only a partition's first group can have started in an earlier one, so the
    table of carry-over offsets has fewer rows than there are partitions, and is broadcast.
    Group columns must not be null.
    """
    if not group:
        single_group = frame.withColumn("_group", lit(0))
        return with_running_total(
            single_group, ["_group"], order_by, amount, name
        ).drop("_group")
    partitioned = materialize(
        frame.repartitionByRange(*group, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    ).frame
    offset_window = (
        Window.partitionBy(*group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_range", *group)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            "_range", *group, F.sum("_amount").over(offset_window).alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    local_window = (
        Window.partitionBy("_range", *group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.withColumn(name, F.sum(amount).over(local_window))
        .join(broadcast(offsets), ["_range", *group], "left")
        .select(*frame.columns, (col(name) + coalesce("_carried", lit(0))).alias(name))
    )


def with_row_numbers(
    frame: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "position",
    largest_group: int | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, without shuffling a large group to a single task.

    If the size of the ``largest_group`` is given and is small, a plain window is used instead.
    """
    if largest_group is None or largest_group > ROWS_PER_WINDOW:
        return with_running_total(frame, group, order_by, lit(1), name)
    position = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return frame.withColumn(name, position.cast("bigint"))
