"""Queries that read, write and summarise stored rank distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from edgeloom.jobs.rank_file_stats import rank_file_stats
from edgeloom.operators import rank_statistics
from edgeloom.plans.storage import scratch_path
from edgeloom.queries.shared_sql import RANK_STATS, STORED_RANKS_CTE
from edgeloom.sources import rank_files
from edgeloom.sources.line_tables import write_lines_to_folder
from edgeloom.sources.tables import read_table


def read_rank_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all ranks from the rank files, with the damping factor parsed from each file name."""
    folder = write_lines_to_folder(read_table(spark, sf_dir, "rank_lines"))
    return rank_files.read_rank_distributions(spark, folder)


STORED_RANKS_SQL = f"WITH {STORED_RANKS_CTE} SELECT damping, pagerank FROM ranks"


def write_rank_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ranks as text, read them back and count the occurrences of each value."""
    output_path = scratch_path(spark, "ranks")
    folder = rank_files.write_rank_distributions(
        _read_ranks(spark, sf_dir), output_path
    )
    written_ranks = rank_files.read_rank_distributions(spark, folder)
    return written_ranks.groupBy("damping", "pagerank").agg(count("*").alias("copies"))


RANK_COPIES_SQL = f"""
WITH {STORED_RANKS_CTE} SELECT damping, pagerank, count(*) AS copies FROM ranks GROUP BY ALL"""


def rank_file_stats_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the statistics job on the folder of rank files."""
    return rank_file_stats(
        spark, folder=write_lines_to_folder(read_table(spark, sf_dir, "rank_lines"))
    )


STORED_RANK_STATS_SQL = f"WITH {STORED_RANKS_CTE} {RANK_STATS}"


def rank_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a histogram of each distribution with log2 buckets."""
    return rank_statistics.rank_histogram(_read_ranks(spark, sf_dir))


RANK_HISTOGRAM_SQL = f"""
WITH {STORED_RANKS_CTE},
nearby AS (SELECT *, floor(log2(pagerank))::INT + unnest([-1, 0, 1]) AS bucket FROM ranks)
SELECT damping, bucket, count(*) AS n,
       sum(pagerank) / sum(sum(pagerank)) OVER (PARTITION BY damping) AS rank_share
FROM nearby WHERE pow(2, bucket) <= pagerank AND pagerank < pow(2, bucket + 1)
GROUP BY damping, bucket"""


def rank_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each distribution's median, Gini coefficient and top 1% share."""
    return rank_statistics.rank_concentration(_read_ranks(spark, sf_dir))


RANK_CONCENTRATION_SQL = f"""
WITH {STORED_RANKS_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY damping ORDER BY pagerank) AS place,
           count(*) OVER (PARTITION BY damping) AS n
    FROM ranks)
SELECT damping, n,
       max(pagerank) FILTER (place = (n + 1) // 2) AS median,
       sum((2 * place - n - 1) * pagerank) / n / sum(pagerank) AS gini,
       sum(pagerank) FILTER (place > n - (n + 99) // 100) / sum(pagerank) AS top_share
FROM placed GROUP BY damping, n"""


def approx_rank_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each distribution's quartiles and its 90th and 99th percentiles."""
    return rank_statistics.approx_rank_quantiles(_read_ranks(spark, sf_dir))


def _read_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rank_files.parse_rank_lines(read_table(spark, sf_dir, "rank_lines"))
