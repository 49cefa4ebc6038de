"""Structural queries over the link graph: degrees, distances, components and similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.jobs.launcher import run_job
from edgeloom.operators import (
    components,
    degrees,
    link_analysis,
    similarity,
    triangles,
    walks,
)
from edgeloom.plans.storage import scratch_path
from edgeloom.queries.shared_sql import (
    CENTRE_CTE,
    LINK_GRAPH_CTE,
    SIMPLE_LINK_GRAPH_CTE,
    min_label_cte,
    pagerank_cte,
)
from edgeloom.sources.tables import read_link_graph, read_table, table_path

NUM_SHARDS = 8

_DEGREES_CTE = f"""{LINK_GRAPH_CTE},
counted AS (
    SELECT id, (SELECT count(*) FROM e WHERE dst = id) AS in_degree,
           (SELECT count(*) FROM e WHERE src = id) AS out_degree
    FROM v)"""
_REVERSED_EDGES = "(SELECT dst AS src, src AS dst FROM e)"
_UNDIRECTED_EDGES = "(SELECT src, dst FROM e UNION SELECT dst, src FROM e)"


def article_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute in- and out-degrees, flagging orphan, dead-end and isolated articles."""
    return degrees.classify_by_degree(read_link_graph(spark, sf_dir))


ARTICLE_DEGREES_SQL = f"""
WITH {_DEGREES_CTE}
SELECT *, IF(in_degree = 0, IF(out_degree = 0, 'isolated', 'orphan'),
             IF(out_degree = 0, 'dead_end', 'linked')) AS kind
FROM counted"""


def degree_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the articles with each in-degree and each out-degree."""
    return degrees.degree_distribution(read_link_graph(spark, sf_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {_DEGREES_CTE},
sides AS (
    SELECT 'in' AS direction, in_degree AS degree FROM counted
    UNION ALL SELECT 'out', out_degree FROM counted)
SELECT direction, degree, count(*) AS vertices,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM v)
           AS share_at_least
FROM sides GROUP BY direction, degree"""


def missing_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return link targets with no matching article, with their link and distinct source counts."""
    articles = read_table(spark, sf_dir, "articles")
    return degrees.find_missing_targets(articles, read_table(spark, sf_dir, "links"))


MISSING_ARTICLES_SQL = f"""
WITH {LINK_GRAPH_CTE}
SELECT dst AS id, count(*) AS link_count, count(DISTINCT v.id) AS linkers
FROM links LEFT JOIN v ON v.id = src
WHERE dst IS NOT NULL AND dst NOT IN (SELECT id FROM v) GROUP BY dst"""


def click_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each article's BFS depth from the most linked article."""
    return link_analysis.click_depth(read_link_graph(spark, sf_dir))


CLICK_DEPTH_SQL = f"""
WITH RECURSIVE {LINK_GRAPH_CTE}, {CENTRE_CTE},
visits(id, depth, via) USING KEY (id) AS (
    SELECT id, 0, NULL::VARCHAR FROM centre
    UNION ALL (
        SELECT dst, min(depth) + 1, min(src) FROM visits JOIN e ON src = id
        WHERE dst NOT IN (SELECT id FROM recurring.visits) GROUP BY dst))
SELECT id, depth, via FROM v LEFT JOIN visits USING (id)"""


def connected_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return components.connected_components(read_link_graph(spark, sf_dir))


CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {LINK_GRAPH_CTE}, {min_label_cte("joined", "SELECT id, id FROM v", _UNDIRECTED_EDGES)}
SELECT id, label AS component, count(*) OVER (PARTITION BY label) AS members FROM joined"""


def strong_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the strongly connected components, flagging those with no outgoing links."""
    return components.strong_components(read_link_graph(spark, sf_dir))


_CENTRE_REACHABILITY_CTE = f"""{CENTRE_CTE},
{min_label_cte("reached", "SELECT id, 0 FROM centre", "e")},
{min_label_cte("reaching", "SELECT id, 0 FROM centre", _REVERSED_EDGES)}"""

# Remove the most linked article's component first to keep the remaining transitive closure small.
STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE {LINK_GRAPH_CTE}, {_CENTRE_REACHABILITY_CTE},
core AS MATERIALIZED (SELECT id FROM reached JOIN reaching USING (id)),
rest AS MATERIALIZED (FROM e WHERE src NOT IN (FROM core) AND dst NOT IN (FROM core)),
closure(id, target) AS (
    SELECT id, id FROM v WHERE id NOT IN (FROM core)
    UNION SELECT id, dst FROM closure JOIN rest ON src = target),
named AS MATERIALIZED (
    SELECT id, min(id) OVER () AS component FROM core
    UNION ALL
    SELECT a.id, min(b.id) FROM closure a JOIN closure b ON a.target = b.id AND b.target = a.id
    GROUP BY a.id),
leaking AS (
    SELECT a.component FROM e JOIN named a ON a.id = src JOIN named b ON b.id = dst
    WHERE a.component <> b.component)
SELECT id, component, count(*) OVER (PARTITION BY component) AS members,
       component NOT IN (FROM leaking) AS closed
FROM named"""


def bow_tie_rank_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the article count and PageRank share of each bow-tie region."""
    return link_analysis.bow_tie_rank_shares(read_link_graph(spark, sf_dir))


BOW_TIE_SHARES_SQL = f"""
WITH RECURSIVE {LINK_GRAPH_CTE}, {pagerank_cte()}, {_CENTRE_REACHABILITY_CTE},
{min_label_cte("joined", "SELECT id, 0 FROM centre", _UNDIRECTED_EDGES)},
regions AS (
    SELECT pagerank,
           CASE WHEN id IN (SELECT id FROM reached JOIN reaching USING (id)) THEN 'core'
                WHEN id IN (SELECT id FROM reaching) THEN 'in'
                WHEN id IN (SELECT id FROM reached) THEN 'out'
                WHEN id IN (SELECT id FROM joined) THEN 'fringe'
                ELSE 'island' END AS region
    FROM ranked)
SELECT region, count(*) AS vertices, sum(pagerank) / sum(sum(pagerank)) OVER () AS rank_share
FROM regions GROUP BY region"""


def link_relatedness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each link by the Jaccard similarity of its endpoints' in-neighbours."""
    return triangles.link_relatedness(read_link_graph(spark, sf_dir))


LINK_RELATEDNESS_SQL = f"""
WITH {SIMPLE_LINK_GRAPH_CTE},
linked AS (SELECT dst AS id, count(*) AS linkers FROM simple GROUP BY dst),
common AS (
    SELECT link.src, link.dst, count(*) AS n
    FROM simple link
    JOIN simple a ON a.dst = link.src
    JOIN simple b ON b.dst = link.dst AND b.src = a.src
    GROUP BY link.src, link.dst)
SELECT src, dst, coalesce(n, 0) AS shared_linkers,
       shared_linkers / (coalesce(a.linkers, 0) + b.linkers - shared_linkers) AS jaccard
FROM simple LEFT JOIN common USING (src, dst)
LEFT JOIN linked a ON a.id = src JOIN linked b ON b.id = dst"""


def approx_similar_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find article pairs with at least five link targets each and Jaccard similarity >= 0.7."""
    return similarity.similar_vertices(read_link_graph(spark, sf_dir))


# A matching pair shares at least five targets, so candidate generation can safely skip the most
# linked article.
SIMILAR_ARTICLES_SQL = f"""
WITH {SIMPLE_LINK_GRAPH_CTE}, {CENTRE_CTE},
lists AS MATERIALIZED (
    SELECT src, list(dst) AS targets FROM simple GROUP BY src HAVING count(*) >= 5),
others AS (FROM simple WHERE src IN (SELECT src FROM lists) AND dst NOT IN (FROM centre)),
overlapping AS (
    SELECT a.src AS id_a, b.src AS id_b
    FROM others a JOIN others b ON a.dst = b.dst AND a.src < b.src
    GROUP BY ALL HAVING count(*) >= 4)
SELECT id_a, id_b,
       len(list_intersect(a.targets, b.targets)) / list_unique(a.targets || b.targets) AS jaccard
FROM overlapping JOIN lists a ON a.src = id_a JOIN lists b ON b.src = id_b
WHERE jaccard >= 0.7"""


def random_walks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate two random walks of up to ten hops from each article."""
    return walks.random_walks(read_link_graph(spark, sf_dir))


def graph_partition_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``partition-graph`` job and return each article's shard and its cut links."""
    return run_job(
        spark,
        "partition-graph",
        vertices=table_path(sf_dir, "articles"),
        edges=table_path(sf_dir, "links"),
        output=scratch_path(spark, "partition-graph"),
        shards=NUM_SHARDS,
    )
