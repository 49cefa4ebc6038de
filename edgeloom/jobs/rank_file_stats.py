"""Statistics of stored rank distributions: ``python -m edgeloom.jobs.rank_file_stats FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from edgeloom.operators.rank_statistics import rank_distribution_stats
from edgeloom.session import build_session
from edgeloom.sources.rank_files import read_rank_distributions

BAR_WIDTH = 40


def rank_file_stats(spark: SparkSession, *, folder: str) -> DataFrame:
    """Compute the count, mean and normalized standard deviation of ranks per damping factor."""
    return rank_distribution_stats(read_rank_distributions(spark, folder))


def format_bar_chart(stats: Sequence[Row], metric: str) -> str:
    """Format ``metric`` as a text bar chart with one bar per damping factor."""
    max_value = max((row[metric] for row in stats), default=0) or 1
    bars = (
        f"{row['damping']} {'#' * round(BAR_WIDTH * row[metric] / max_value):<{BAR_WIDTH}} "
        f"{row[metric]:.6g} (n={row['n']})"
        for row in sorted(stats, key=lambda row: row["damping"])
    )
    return "\n".join([f"{metric} by damping factor", *bars])


def main(argv: Sequence[str] | None = None) -> None:
    """Chart the mean and normalized standard deviation of the rank distributions in a directory."""
    parser = argparse.ArgumentParser(description=rank_file_stats.__doc__)
    parser.add_argument(
        "folder", help="folder of dist_D.txt files or damping=D subfolders"
    )
    folder = parser.parse_args(argv).folder
    stats = rank_file_stats(
        build_session("edgeloom rank-file-stats"), folder=folder
    ).collect()
    print(
        format_bar_chart(stats, "mean"),
        format_bar_chart(stats, "stddev_norm"),
        sep="\n\n",
    )


if __name__ == "__main__":
    main()
