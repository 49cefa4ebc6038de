"""PageRank and related link analysis queries, run on the link graph unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.launcher import run_job
from edgeloom.operators import link_analysis
from edgeloom.operators import pagerank as ranks
from edgeloom.plans.storage import scratch_path
from edgeloom.queries.shared_sql import (
    ORDER_BY_RANK_DESC,
    LINK_GRAPH_CTE,
    WEIGHTED_GRAPH_CTE,
    pagerank_cte,
)
from edgeloom.sources.tables import (
    read_link_graph,
    read_table,
    read_weighted_graph,
    table_path,
)

_PAGERANK_CTE = f"{LINK_GRAPH_CTE}, {pagerank_cte()}"


def pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each article's PageRank after 11 iterations."""
    return ranks.pagerank(read_link_graph(spark, sf_dir))


PAGERANK_SQL = f"WITH RECURSIVE {_PAGERANK_CTE} SELECT id, name, pagerank FROM ranked JOIN v USING (id)"


def top_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten articles by PageRank."""
    return ranks.top_vertices(read_link_graph(spark, sf_dir))


TOP_RANKED_SQL = f"""
WITH RECURSIVE {_PAGERANK_CTE}
SELECT (row_number() OVER ({ORDER_BY_RANK_DESC}))::INT AS position, id, name, pagerank
FROM ranked JOIN v USING (id) QUALIFY position <= 10"""


def pagerank_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the ``pagerank`` job after five iterations, resume it and return the final ranks."""
    options = {
        "vertices": table_path(sf_dir, "articles"),
        "edges": table_path(sf_dir, "links"),
        "output": scratch_path(spark, "pagerank"),
    }
    run_job(spark, "pagerank", **options, stop_after=5)
    return run_job(spark, "pagerank", **options)


RANKS_BY_ID_SQL = f"WITH RECURSIVE {_PAGERANK_CTE} SELECT id, pagerank FROM ranked"


def pagerank_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each article's converged PageRank, to within 0.1%."""
    return ranks.converged_pagerank(read_link_graph(spark, sf_dir)).select(
        "id", "pagerank"
    )


def rank_contributors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three contributors to each article's PageRank."""
    return link_analysis.rank_contributors(read_link_graph(spark, sf_dir))


RANK_CONTRIBUTORS_SQL = f"""
WITH RECURSIVE {_PAGERANK_CTE},
passed AS (
    SELECT dst, src, sum(pagerank * share) AS contribution
    FROM ranked JOIN ranked_shares ON src = id WHERE share > 0 GROUP BY dst, src)
SELECT dst AS id,
       (row_number() OVER (PARTITION BY dst ORDER BY round(contribution, 9) DESC, src))::INT
           AS position,
       src, contribution
FROM passed QUALIFY position <= 3"""


def hubs_and_authorities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each article's HITS hub and authority scores."""
    return link_analysis.hubs_and_authorities(read_link_graph(spark, sf_dir))


HUBS_AND_AUTHORITIES_SQL = f"""
WITH RECURSIVE {LINK_GRAPH_CTE},
moves AS MATERIALIZED (SELECT 0 AS parity, src, dst FROM e UNION ALL SELECT 1, dst, src FROM e),
scores(half_step, id, score) AS (
    SELECT 0, id, 1::DOUBLE FROM v
    UNION ALL
    SELECT half_step + 1, dst, sum(score)
    FROM scores JOIN moves ON src = id AND parity = half_step & 1
    WHERE half_step < 22 GROUP BY half_step, dst),
shares AS (SELECT *, score / sum(score) OVER (PARTITION BY half_step) AS share FROM scores)
SELECT id, coalesce(max(share) FILTER (half_step = 22), 0) AS hub,
       coalesce(max(share) FILTER (half_step = 21), 0) AS authority
FROM shares GROUP BY id"""


def weighted_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute PageRank on the weighted graph, distributing rank in proportion to edge weight."""
    graph = read_weighted_graph(spark, sf_dir)
    return ranks.pagerank(graph, weight="weight").select("id", "pagerank")


WEIGHTED_PAGERANK_SQL = f"""
WITH RECURSIVE {WEIGHTED_GRAPH_CTE},
{pagerank_cte(edges="(FROM arcs WHERE weight > 0)", weight="weight")}
SELECT id, pagerank FROM ranked"""


def personalized_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute personalized PageRank on the weighted graph for each landmark."""
    graph = read_weighted_graph(spark, sf_dir)
    return ranks.personalized_pagerank(graph, read_table(spark, sf_dir, "landmarks"))


PERSONALIZED_PAGERANK_SQL = f"""
WITH RECURSIVE {WEIGHTED_GRAPH_CTE},
shares AS MATERIALIZED (
    SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM arcs
    UNION ALL SELECT id, id, 0 FROM origins),
steps(landmark, iteration, id, rank) AS (
    SELECT id, 0, id, 1::DOUBLE FROM origins
    UNION ALL
    SELECT landmark, iteration + 1, dst, 0.85 * sum(rank * share) + IF(dst = landmark, 0.15, 0)
    FROM steps JOIN shares ON src = id WHERE iteration < 11 GROUP BY landmark, iteration, dst)
SELECT landmark, id, rank / sum(rank) OVER (PARTITION BY landmark) AS pagerank
FROM steps WHERE iteration = 11"""


def title_search_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``title-search`` job and return the ten best articles for each title word."""
    return run_job(
        spark,
        "title-search",
        vertices=table_path(sf_dir, "articles"),
        edges=table_path(sf_dir, "links"),
        output=scratch_path(spark, "title-search"),
    )
