"""Rank distribution statistics. Each function takes a DataFrame of ``damping`` and ``pagerank``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    stddev_pop,
    try_divide,
)

from edgeloom.functions.ranks import log2_bucket
from edgeloom.plans.ordering import with_running_total
from edgeloom.plans.storage import materialize, tidy


def rank_distribution_stats(ranks: DataFrame) -> DataFrame:
    """Return ``(damping, n, mean, stddev_norm)`` for each damping factor.

    ``stddev_norm`` is the population standard deviation of rank / n.
    """
    return ranks.groupBy("damping").agg(
        count("pagerank").alias("n"),
        avg("pagerank").alias("mean"),
        try_divide(stddev_pop("pagerank"), count("pagerank")).alias("stddev_norm"),
    )


def rank_histogram(ranks: DataFrame) -> DataFrame:
    """Return ``(damping, bucket, n, rank_share)`` for the ranks in [2^bucket, 2^(bucket+1))."""
    buckets = ranks.groupBy(
        "damping", log2_bucket(col("pagerank")).alias("bucket")
    ).agg(count("*").alias("n"), F.sum("pagerank").alias("total"))
    # Doubles span about 2,100 powers of two, which bounds the size of each window partition.
    rank_share = col("total") / F.sum("total").over(Window.partitionBy("damping"))
    return buckets.select("damping", "bucket", "n", rank_share.alias("rank_share"))


@tidy
def rank_concentration(ranks: DataFrame) -> DataFrame:
    """Return exact ``(damping, n, median, gini, top_share)``; ``top_share`` is the top 1%'s share.

    Equal ranks are pre-aggregated, so a value shared by most vertices is sorted as a single row.
    """
    value_counts = materialize(
        ranks.groupBy("damping", "pagerank").agg(count("*").alias("copies"))
    ).frame
    # Damping factors have two decimal places, so this table is small enough to broadcast.
    group_sizes = broadcast(
        value_counts.groupBy("damping").agg(F.sum("copies").alias("n"))
    )
    # In ascending order, each value occupies positions ``through - copies + 1`` to ``through``.
    cumulative_counts = with_running_total(
        value_counts, ["damping"], ["pagerank"], col("copies"), "through"
    )
    top_count_sql = "greatest(0, least(copies, through - n + (n + 99) div 100))"
    total_rank_sql = "sum(copies * pagerank)"
    return (
        cumulative_counts.join(group_sizes, "damping")
        .groupBy("damping", "n")
        .agg(
            expr("min(IF(2 * through >= n, pagerank, NULL)) AS median"),
            expr(
                f"sum(pagerank * copies * (2 * through - copies - n)) / n / {total_rank_sql} AS gini"
            ),
            expr(f"sum({top_count_sql} * pagerank) / {total_rank_sql} AS top_share"),
        )
    )


def approx_rank_quantiles(
    ranks: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``(damping, pct, n, estimate)`` with the approximate rank at each percentile.

    Each estimate is within n / ``accuracy`` positions of the exact percentile.
    """
    estimates = percentile_approx(
        "pagerank", [percentile / 100 for percentile in percentiles], accuracy
    )
    labelled_estimates = arrays_zip(lit(list(percentiles)).alias("pct"), "estimate")
    return (
        ranks.groupBy("damping")
        .agg(count("pagerank").alias("n"), estimates.alias("estimate"))
        .select("damping", "n", inline(labelled_estimates))
        .select("damping", "pct", "n", "estimate")
    )
