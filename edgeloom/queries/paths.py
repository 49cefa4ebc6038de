"""Shortest-path queries over valid weighted edges, from the lowest node ID or from landmarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgeloom.graph import Graph
from edgeloom.jobs.launcher import run_job
from edgeloom.operators import dominators, landmarks, paths, reports, spanning
from edgeloom.plans.storage import scratch_path
from edgeloom.queries.shared_sql import WEIGHTED_GRAPH_CTE, shortest_paths_cte
from edgeloom.sources.tables import (
    read_table,
    min_vertex_id,
    table_path,
    build_weighted_graph,
)

_SOURCE_COSTS_CTE = f"{WEIGHTED_GRAPH_CTE}, {shortest_paths_cte()}"
_LANDMARK_COSTS_CTE = f"{WEIGHTED_GRAPH_CTE}, {shortest_paths_cte(origins='origins')}"
_LABELLED_COSTS_CTE = f"""{_SOURCE_COSTS_CTE},
shown AS MATERIALIZED (
    SELECT id, coalesce(label, id::VARCHAR) AS label FROM v LEFT JOIN node_labels USING (id)),
labelled AS (
    SELECT id, (SELECT label FROM shown JOIN source USING (id)) AS source_label,
           label AS target_label, cost
    FROM shown LEFT JOIN costs USING (id))"""


def shortest_path_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the shortest-path cost from the source to each vertex."""
    return paths.shortest_path_costs(*_read_graph_and_source(spark, sf_dir))


LEAST_COSTS_SQL = f"WITH RECURSIVE {_SOURCE_COSTS_CTE} SELECT id, cost FROM v LEFT JOIN costs USING (id)"


def shortest_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shortest path from the source to each vertex as comma-separated IDs."""
    return _with_path_as_text(
        paths.shortest_paths(*_read_graph_and_source(spark, sf_dir))
    )


def shortest_paths_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``shortest-paths`` job, stop it early, then resume it and return the paths."""
    options = {name: table_path(sf_dir, name) for name in ("nodes", "arcs")}
    options["output"] = scratch_path(spark, "shortest-paths")
    first_run_result = run_job(spark, "shortest-paths", **options, stop_after=2)
    return _with_path_as_text(
        first_run_result or run_job(spark, "shortest-paths", **options)
    )


CHEAPEST_ROUTES_SQL = f"""
WITH RECURSIVE {_SOURCE_COSTS_CTE}
SELECT id, cost, hops, array_to_string(path, ',') AS path FROM v LEFT JOIN costs USING (id)"""


def cost_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format the shortest-path costs as report lines with vertex labels, ordered by ID."""
    graph, source = _read_graph_and_source(spark, sf_dir)
    costs = paths.shortest_path_costs(graph, source)
    labels = read_table(spark, sf_dir, "node_labels")
    return reports.cost_report(costs, labels, source).orderBy("id")


def cost_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``cost-report`` job and return the report that it wrote."""
    return _run_report(spark, sf_dir, "cost-report")


COST_REPORT_SQL = f"""
WITH RECURSIVE {_LABELLED_COSTS_CTE}
SELECT *, 'Minimum cost to get from ' || source_label || ' to ' || target_label
              || ' is ' || cost AS line
FROM labelled"""


def path_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format the shortest paths as report lines with vertex labels, ordered by ID."""
    graph, source = _read_graph_and_source(spark, sf_dir)
    routes = paths.shortest_paths(graph, source)
    labels = read_table(spark, sf_dir, "node_labels")
    return reports.path_report(routes, labels, source).orderBy("id")


def path_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``path-report`` job and return the report that it wrote."""
    return _run_report(spark, sf_dir, "path-report")


PATH_REPORT_SQL = f"""
WITH RECURSIVE {_LABELLED_COSTS_CTE},
stops AS (SELECT id, unnest(path) AS stop, generate_subscripts(path, 1) AS place FROM costs),
texts AS (
    SELECT stops.id, '[' || string_agg(label, ',' ORDER BY place) || ']' AS path_text
    FROM stops JOIN shown ON shown.id = stop GROUP BY stops.id)
SELECT id, source_label, target_label, path_text, cost,
       'Minimum path to get from ' || source_label || ' to ' || target_label || ' is ' || path_text
           || ' with cost ' || cost AS line
FROM labelled LEFT JOIN texts USING (id)"""


def round_trip_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the minimum round-trip cost between the source and each vertex."""
    return paths.round_trip_costs(*_read_graph_and_source(spark, sf_dir))


ROUND_TRIP_COSTS_SQL = f"""
WITH RECURSIVE {_SOURCE_COSTS_CTE},
{shortest_paths_cte("back", edges="(SELECT dst AS src, src AS dst, weight FROM e)")}
SELECT id, costs.cost AS cost_out, back.cost AS cost_back, costs.cost + back.cost AS round_trip
FROM v LEFT JOIN costs USING (id) LEFT JOIN back USING (id)"""


def hop_limited_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the minimum cost to each vertex within k hops, for k from 1 to 5."""
    return paths.hop_limited_costs(*_read_graph_and_source(spark, sf_dir))


HOP_LIMITED_COSTS_SQL = f"""
WITH RECURSIVE {WEIGHTED_GRAPH_CTE},
moves AS (SELECT * FROM e UNION ALL SELECT id, id, 0 FROM v),
limited(max_hops, id, cost) AS (
    SELECT 0, id, 0::BIGINT FROM source
    UNION ALL
    SELECT max_hops + 1, dst, min(cost + weight) FROM limited JOIN moves ON src = id
    WHERE max_hops < 5 GROUP BY max_hops, dst)
SELECT * FROM limited WHERE max_hops > 0"""


def route_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the shortest paths from the source that traverse each edge."""
    return paths.route_load(*_read_graph_and_source(spark, sf_dir))


ROUTE_LOAD_SQL = f"""
WITH RECURSIVE {_SOURCE_COSTS_CTE},
legs AS (SELECT unnest(path[:-2]) AS src, unnest(path[2:]) AS dst FROM costs)
SELECT src, dst, weight, count(*) AS routes FROM legs JOIN e USING (src, dst) GROUP BY ALL"""


def reroute_after_outage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find vertices whose path cost increases or that become unreachable when the landmarks fail."""
    failed_vertices = read_table(spark, sf_dir, "landmarks")
    return paths.reroute_after_outage(
        *_read_graph_and_source(spark, sf_dir), failed_vertices
    )


OUTAGE_COSTS_SQL = f"""
WITH RECURSIVE {_SOURCE_COSTS_CTE},
failed AS (SELECT id FROM landmarks EXCEPT SELECT id FROM source),
intact AS (SELECT * FROM e WHERE src NOT IN (FROM failed) AND dst NOT IN (FROM failed)),
{shortest_paths_cte("rerouted", edges="intact")}
SELECT id, costs.cost AS cost_before, rerouted.cost AS cost_after
FROM costs LEFT JOIN rerouted USING (id) WHERE cost_after IS DISTINCT FROM cost_before"""


def landmark_costs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the shortest-path cost from each landmark to every reachable vertex."""
    return landmarks.landmark_costs(*_read_graph_and_landmarks(spark, sf_dir))


LANDMARK_COSTS_SQL = f"""
WITH RECURSIVE {_LANDMARK_COSTS_CTE} SELECT origin AS landmark, id, cost, hops FROM costs"""


def nearest_landmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the landmark with the lowest path cost to each vertex."""
    return landmarks.nearest_landmark(*_read_graph_and_landmarks(spark, sf_dir))


NEAREST_LANDMARK_SQL = f"""
WITH RECURSIVE {_LANDMARK_COSTS_CTE}
SELECT id, origin AS landmark, cost FROM v LEFT JOIN costs USING (id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY cost, origin) = 1"""


def landmark_betweenness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each vertex's betweenness centrality over shortest paths from the landmarks."""
    return landmarks.landmark_betweenness(*_read_graph_and_landmarks(spark, sf_dir))


LANDMARK_BETWEENNESS_SQL = f"""
WITH RECURSIVE {_LANDMARK_COSTS_CTE},
tight AS MATERIALIZED (
    SELECT a.origin, src, dst
    FROM e JOIN costs a ON a.id = src JOIN costs b ON b.id = dst AND b.origin = a.origin
    WHERE a.cost + weight = b.cost AND a.hops + 1 = b.hops),
best(origin, id, path) AS (
    SELECT id, id, [id] FROM origins
    UNION ALL
    SELECT best.origin, dst, list_append(path, dst)
    FROM best JOIN tight ON tight.origin = best.origin AND src = id),
shares AS (SELECT path, 1 / count(*) OVER (PARTITION BY origin, id) AS share FROM best),
passes AS (SELECT unnest(path[2:-2]) AS id, share FROM shares)
SELECT id, coalesce(sum(share), 0) AS betweenness FROM v LEFT JOIN passes USING (id) GROUP BY id"""


def _build_valid_weight_graph(nodes: DataFrame, sf_dir: str) -> Graph:
    arcs = read_table(nodes.sparkSession, sf_dir, "arcs")
    return paths.drop_unusable_edges(build_weighted_graph(nodes, arcs))


def single_points_of_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vertex's immediate dominator and how many vertices its failure disconnects."""
    return dominators.single_points_of_failure(*_read_graph_and_source(spark, sf_dir))


def minimum_spanning_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the minimum spanning forest of the weighted graph."""
    return spanning.minimum_spanning_forest(read_table(spark, sf_dir, "arcs"))


def route_backbone_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the ``route-backbone`` job and return for each pair whether a detour beats it."""
    output = scratch_path(spark, "route-backbone")
    return run_job(
        spark, "route-backbone", arcs=table_path(sf_dir, "arcs"), output=output
    )


def _read_graph_and_source(
    spark: SparkSession, sf_dir: str
) -> tuple[Graph, int | None]:
    nodes = read_table(spark, sf_dir, "nodes")
    return _build_valid_weight_graph(nodes, sf_dir), min_vertex_id(nodes)


def _read_graph_and_landmarks(
    spark: SparkSession, sf_dir: str
) -> tuple[Graph, DataFrame]:
    graph = _build_valid_weight_graph(read_table(spark, sf_dir, "nodes"), sf_dir)
    return graph, read_table(spark, sf_dir, "landmarks")


def _with_path_as_text(routes: DataFrame) -> DataFrame:
    return routes.selectExpr(
        "id", "cost", "hops", "array_join(path::array<string>, ',') AS path"
    )


def _run_report(spark: SparkSession, sf_dir: str, job_name: str) -> DataFrame:
    return run_job(
        spark,
        job_name,
        nodes=table_path(sf_dir, "nodes"),
        arcs=table_path(sf_dir, "arcs"),
        labels=table_path(sf_dir, "node_labels"),
        output=scratch_path(spark, job_name),
    )
