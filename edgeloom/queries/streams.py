"""Streaming queries. Each replays one table in batches, restarting its consumer after each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.plans.storage import scratch_path
from edgeloom.queries.shared_sql import (
    ORDER_BY_RANK_DESC,
    CHANGED_GRAPH_CTE,
    CHANGED_PAIRS_CTE,
    FRIEND_GRAPH_CTE,
    SPLIT_LINES_CTE,
    WEIGHTED_GRAPH_CTE,
    shortest_paths_cte,
    min_label_cte,
    pagerank_cte,
)
from edgeloom.sources.tables import read_table, min_vertex_id, table_path
from edgeloom.streaming.activity import LinkActivity, TrendingTargets
from edgeloom.streaming.consumer import replay
from edgeloom.streaming.growing_graph import FriendComponents, ShortestCosts
from edgeloom.streaming.ingest import EdgeIngest
from edgeloom.streaming.link_state import InDegrees, LinkState, TopRanked


def stream_edge_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each edge line exactly once and return the resulting edge table."""
    return replay(EdgeIngest(spark, _folder(spark)), table_path(sf_dir, "edge_lines"))


INGESTED_EDGES_SQL = f"""
WITH {SPLIT_LINES_CTE} SELECT line_id, src, dst FROM edge_fields WHERE fields = 2"""


def stream_link_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live links after all changes are applied."""
    consumer = LinkState(_folder(spark), read_table(spark, sf_dir, "links"))
    return replay(consumer, table_path(sf_dir, "link_changes"))


LIVE_LINKS_SQL = (
    f"WITH {CHANGED_PAIRS_CTE} SELECT src, dst, last_change_id FROM pairs WHERE live"
)


def stream_in_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each target's in-degree over the live links after all changes are applied."""
    consumer = InDegrees(_folder(spark), read_table(spark, sf_dir, "links"))
    return replay(consumer, table_path(sf_dir, "link_changes"))


LIVE_IN_DEGREES_SQL = f"""
WITH {CHANGED_PAIRS_CTE} SELECT dst, count(*) AS in_degree FROM pairs WHERE live GROUP BY dst"""


def stream_top_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten articles by PageRank, as published after the last batch of changes."""
    articles, links = (
        read_table(spark, sf_dir, name) for name in ("articles", "links")
    )
    return replay(
        TopRanked(_folder(spark), articles, links), table_path(sf_dir, "link_changes")
    )


LIVE_TOP_RANKED_SQL = f"""
WITH RECURSIVE {CHANGED_GRAPH_CTE}, {pagerank_cte(edges="(FROM e WHERE live)")}
SELECT (row_number() OVER ({ORDER_BY_RANK_DESC}))::INT AS position, id, pagerank
FROM ranked QUALIFY position <= 10"""


def stream_link_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count adds, removes and distinct edited articles per hourly event-time window."""
    return replay(
        LinkActivity(spark, _folder(spark)), table_path(sf_dir, "link_changes")
    )


HOURLY_ACTIVITY_SQL = f"""
WITH {CHANGED_PAIRS_CTE}
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (op = 'add') AS adds, count(*) FILTER (op = 'remove') AS removes,
       count(DISTINCT src) AS edited_articles
FROM valid GROUP BY hour_start"""


def stream_trending_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top ten targets by number of distinct articles adding a link to them."""
    return replay(
        TrendingTargets(spark, _folder(spark)), table_path(sf_dir, "link_changes")
    )


TRENDING_TARGETS_SQL = f"""
WITH {CHANGED_PAIRS_CTE},
gains AS (
    SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, dst,
           count(DISTINCT src) AS linkers
    FROM valid WHERE op = 'add' GROUP BY ALL)
SELECT change_date,
       (row_number() OVER (PARTITION BY change_date ORDER BY linkers DESC, dst))::INT AS position,
       dst, linkers
FROM gains QUALIFY position <= 10"""


def stream_shortest_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return shortest-path costs from the lowest-id node after all edges are processed."""
    nodes = read_table(spark, sf_dir, "nodes")
    consumer = ShortestCosts(_folder(spark), nodes, min_vertex_id(nodes))
    return replay(consumer, table_path(sf_dir, "arcs"))


FINAL_COSTS_SQL = f"""
WITH RECURSIVE {WEIGHTED_GRAPH_CTE}, {shortest_paths_cte()}
SELECT id, cost FROM v LEFT JOIN costs USING (id)"""


def stream_friend_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the friendship graph's connected components after all relationships are processed."""
    consumer = FriendComponents(_folder(spark), read_table(spark, sf_dir, "people"))
    return replay(consumer, table_path(sf_dir, "relationships"))


FRIEND_COMPONENTS_SQL = f"""
WITH RECURSIVE {FRIEND_GRAPH_CTE}, {min_label_cte("joined", "SELECT id, id FROM v", "friends")}
SELECT id, label AS component FROM joined"""


def _folder(spark: SparkSession) -> str:
    return scratch_path(spark, "consumer")
