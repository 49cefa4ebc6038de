"""Queries on the sensitivity of the link graph's ranking to iteration count and damping factor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.operators import pagerank, rank_statistics, rank_tuning
from edgeloom.queries.shared_sql import (
    ORDER_BY_RANK_DESC,
    LINK_GRAPH_CTE,
    RANK_STATS,
    SWEEP_DAMPING_FACTORS,
    TOP_UNTIL_STABLE,
    pagerank_cte,
    top_ranked_cte,
)
from edgeloom.sources.tables import read_link_graph

_SWEEP_RANKS_CTE = (
    f"{LINK_GRAPH_CTE}, {pagerank_cte('ranks', dampings=SWEEP_DAMPING_FACTORS)}"
)
_SWEEP_POSITIONS_CTE = f"""{_SWEEP_RANKS_CTE},
placed AS MATERIALIZED (
    SELECT damping, id, row_number() OVER (PARTITION BY damping {ORDER_BY_RANK_DESC}) AS place
    FROM ranks)"""


def ranking_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten per iteration, up to the first iteration that leaves it unchanged."""
    return rank_tuning.ranking_stability(read_link_graph(spark, sf_dir))


TOP_BY_ITERATION_SQL = f"WITH RECURSIVE {LINK_GRAPH_CTE}, {TOP_UNTIL_STABLE}"


def ranking_stability_by_damping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the iterations where the top ten first repeats and last changes, by damping factor."""
    return rank_tuning.stability_by_damping(read_link_graph(spark, sf_dir))


STABILITY_BY_DAMPING_SQL = f"""
WITH RECURSIVE {LINK_GRAPH_CTE}, {top_ranked_cte(SWEEP_DAMPING_FACTORS)}
SELECT damping, min(iteration) FILTER (repeats) AS stable_iteration,
       max(iteration) FILTER (NOT repeats) AS last_change
FROM lists GROUP BY damping"""


def rank_convergence_trace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total rank and the mean and maximum absolute rank change per iteration."""
    return rank_tuning.convergence_trace(read_link_graph(spark, sf_dir))


CONVERGENCE_TRACE_SQL = f"""
WITH RECURSIVE {LINK_GRAPH_CTE}, {pagerank_cte(iterations=19)},
moves AS (
    SELECT iteration, rank, abs(rank - lag(rank) OVER (PARTITION BY id ORDER BY iteration)) AS moved
    FROM ranked_raw)
SELECT iteration, sum(rank) AS total_rank, avg(IF(moved < 1e-9, 0, moved)) AS mean_change,
       max(IF(moved < 1e-9, 0, moved)) AS max_change
FROM moves WHERE iteration > 0 GROUP BY iteration"""


def damping_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each article's PageRank for the six damping factors from 0.70 to 0.95."""
    return pagerank.damping_sweep(read_link_graph(spark, sf_dir))


DAMPING_SWEEP_SQL = (
    f"WITH RECURSIVE {_SWEEP_RANKS_CTE} SELECT damping, id, pagerank FROM ranks"
)


def rank_distribution_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and normalised standard deviation of the ranks per damping factor."""
    return rank_statistics.rank_distribution_stats(damping_sweep(spark, sf_dir))


SWEEP_STATS_SQL = f"WITH RECURSIVE {_SWEEP_RANKS_CTE} {RANK_STATS}"


def damping_position_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each article's baseline, best and worst ranking position across damping factors."""
    return rank_tuning.position_shift(read_link_graph(spark, sf_dir))


POSITION_SHIFT_SQL = f"""
WITH RECURSIVE {_SWEEP_POSITIONS_CTE}
SELECT id, max(place) FILTER (damping = 0.85) AS position,
       min(place) AS best_position, max(place) AS worst_position
FROM placed GROUP BY id"""


def damping_rank_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rank correlation and top-ten overlap for each pair of damping factors."""
    return rank_tuning.rank_agreement(read_link_graph(spark, sf_dir))


RANK_AGREEMENT_SQL = f"""
WITH RECURSIVE {_SWEEP_POSITIONS_CTE},
swept AS (SELECT unnest([{SWEEP_DAMPING_FACTORS}]) AS damping)
SELECT low.damping AS damping_a, high.damping AS damping_b,
       IF(count(*) > 1, corr(a.place, b.place), NULL) AS correlation,
       (count(*) FILTER (a.place <= 10 AND b.place <= 10))::INT AS top_overlap
FROM swept low JOIN swept high ON low.damping < high.damping
LEFT JOIN placed a ON a.damping = low.damping
LEFT JOIN placed b ON b.damping = high.damping AND b.id = a.id
GROUP BY ALL"""
