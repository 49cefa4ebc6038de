"""Queries over the link graph snapshot and the change feed of subsequent edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from edgeloom.graph import Graph, build_graph
from edgeloom.jobs.launcher import run_job
from edgeloom.operators import changes, link_farms, link_schemes
from edgeloom.plans.storage import scratch_path
from edgeloom.queries.shared_sql import (
    CHANGED_GRAPH_CTE,
    CHANGED_PAIRS_CTE,
    pagerank_cte,
)
from edgeloom.sources.tables import read_table, table_path


def merge_link_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``merge-link-changes`` job and return what became of each pair."""
    return run_job(
        spark,
        "merge-link-changes",
        links=table_path(sf_dir, "links"),
        changes=table_path(sf_dir, "link_changes"),
        output=scratch_path(spark, "merge-link-changes"),
    )


MERGE_OUTCOMES_SQL = f"""
WITH {CHANGED_PAIRS_CTE}
SELECT src, dst,
       CASE WHEN stored AND live THEN 'kept' WHEN stored THEN 'deleted'
            WHEN live THEN 'inserted' ELSE 'absent' END AS outcome,
       last_change_id
FROM pairs"""


def rank_after_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each article's PageRank before and after applying the change feed."""
    return changes.rank_after_changes(*_read_graph_and_change_tables(spark, sf_dir))


RANK_BEFORE_AND_AFTER_SQL = f"""
WITH RECURSIVE {CHANGED_GRAPH_CTE},
{pagerank_cte("before_changes", edges="(FROM e WHERE stored)")},
{pagerank_cte("after_changes", edges="(FROM e WHERE live)")}
SELECT id, before_changes.pagerank AS pagerank_before, after_changes.pagerank AS pagerank_after
FROM before_changes JOIN after_changes USING (id)"""


def link_farm_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find articles and new pages whose live links form a star or ring link farm."""
    return link_schemes.find_link_schemes(_build_live_page_graph(spark, sf_dir))


LINK_SCHEMES_SQL = """
WITH RECURSIVE known AS MATERIALIZED (SELECT id FROM articles UNION SELECT src FROM new_links),
events AS (
    SELECT src, dst, changed_at, change_id, op = 'add' AS live FROM link_changes
    WHERE op IN ('add', 'remove')
    UNION ALL SELECT src, dst, NULL, NULL, true FROM links
    UNION ALL SELECT src, dst, NULL, NULL, true FROM new_links),
live AS (
    SELECT src, dst FROM events WHERE src <> dst AND src IN (FROM known) AND dst IN (FROM known)
    QUALIFY live AND 1 = row_number() OVER (
        PARTITION BY src, dst ORDER BY changed_at DESC NULLS LAST, change_id DESC)),
e AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY src) AS targets FROM live),
stars AS (
    SELECT dst, list(src) FILTER (targets <= 3) AS boosters FROM e GROUP BY dst
    HAVING len(boosters) >= 10 AND 3 * len(boosters) >= 2 * count(*)),
lists AS MATERIALIZED (SELECT src, list(dst) AS targets FROM e GROUP BY src),
mutual AS MATERIALIZED (SELECT src, dst FROM e INTERSECT SELECT dst, src FROM e),
ties AS MATERIALIZED (
    SELECT mutual.* FROM mutual JOIN lists a ON a.src = mutual.src JOIN lists b ON b.src = dst
    WHERE 3 * len(list_intersect(a.targets, b.targets))
          >= greatest(len(a.targets), len(b.targets))),
joined(id, other) AS (
    SELECT src, src FROM ties UNION SELECT id, dst FROM joined JOIN ties ON src = other)
SELECT 'star' AS kind, dst AS farm, unnest(list_append(boosters, dst)) AS id,
       len(boosters) + 1 AS members
FROM stars
UNION ALL
SELECT 'ring', min(other), id, count(*) FROM joined GROUP BY id HAVING count(*) >= 10"""


def link_farm_gains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return members of groups that inflate their rank via internal links, with the evidence.

    Links from new pages do not count as a burst, because those pages have no earlier links.
    """
    return link_farms.detect_link_farms(
        _build_live_page_graph(spark, sf_dir, "dst"), is_new=~col("stored")
    )


def link_history_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``link-history`` job and return the periods in which each pair was live."""
    return run_job(
        spark,
        "link-history",
        links=table_path(sf_dir, "links"),
        changes=table_path(sf_dir, "link_changes"),
        output=scratch_path(spark, "link-history"),
    )


LINK_PERIODS_SQL = f"""
WITH {CHANGED_PAIRS_CTE},
events AS (
    SELECT src, dst, changed_at, change_id, op = 'add' AS live FROM valid
    UNION ALL SELECT src, dst, NULL, NULL, true FROM earlier),
flips AS (
    SELECT * FROM events
    QUALIFY live <> lag(live, 1, false) OVER (
        PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id))
SELECT src, dst, (count_if(live) OVER in_order)::INT AS period,
       changed_at::TIMESTAMPTZ AS valid_from,
       (lead(changed_at) OVER in_order)::TIMESTAMPTZ AS valid_to
FROM flips
WINDOW in_order AS (PARTITION BY src, dst ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY live"""


def _read_graph_and_change_tables(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, sf_dir, name)
        for name in ("articles", "links", "link_changes")
    ]


def _build_live_page_graph(
    spark: SparkSession, sf_dir: str, *extra_endpoint_cols: str
) -> Graph:
    """Build the graph of links that are live after applying the change feed.

    Vertices are the articles plus the IDs in ``src`` and ``extra_endpoint_cols`` of ``new_links``.
    """
    articles, links, change_feed = _read_graph_and_change_tables(spark, sf_dir)
    new_links = read_table(spark, sf_dir, "new_links").select("src", "dst")
    pages = articles.select("id").union(
        new_links.select(explode(array("src", *extra_endpoint_cols)))
    )
    merged_links = changes.apply_changes(
        links.select("src", "dst").union(new_links), change_feed
    )
    return build_graph(pages, merged_links.filter("live"))
