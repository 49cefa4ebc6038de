"""Graph results that are updated incrementally as new edges arrive."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, when

from edgeloom.graph import Graph, to_undirected_pairs
from edgeloom.operators.components import connected_components
from edgeloom.operators.paths import is_valid_weight
from edgeloom.operators.propagation import age_column_name, propagate_until_converged
from edgeloom.operators.social import FRIEND
from edgeloom.plans.adjacency import Adjacency
from edgeloom.plans.joins import join_vertex_attributes, lookup_join
from edgeloom.plans.storage import Materialized, materialize
from edgeloom.plans.unions import union_all
from edgeloom.streaming.consumer import BatchConsumer
from edgeloom.streaming.tables import BatchTable

# Once a batch or its frontier reaches this fraction of the stored edges, partitioning all edges
# once is cheaper than looking them up in every iteration.
BULK_UPDATE_FRACTION = 1 / 16


class ShortestCosts(BatchConsumer):
    """Maintains shortest-path ``(id, cost)`` from ``source`` over a ``(src, dst, weight)`` stream.

    Weights are integers. Endpoints of new edges are added to ``vertices``; edges with a null or
    negative weight add no path. New edges can only lower costs, so they are relaxed first, followed
    by only the out-edges of vertices whose cost decreased. Lookups in the stored tables use bucket
    pruning, and only new or improved vertices are written.
    """

    def __init__(self, folder: str, vertices: DataFrame, source: Any):
        super().__init__(vertices.sparkSession, folder)
        ids = vertices.select("id").dropna().distinct()
        initial_cost = when(col("id") == lit(source), expr("0L"))
        self.costs = BatchTable(
            f"{folder}/costs", ["id"], ids.withColumn("cost", initial_cost), "id"
        )
        empty_edges = ids.selectExpr("id AS src", "id AS dst", "0L AS weight").limit(0)
        self.edges = BatchTable(
            f"{folder}/edges", ["src", "dst", "weight"], empty_edges, "src"
        )

    def _apply(self, batch: DataFrame, version: int) -> None:
        batch = batch.filter("src IS NOT NULL AND dst IS NOT NULL")
        weighted_edges = batch.selectExpr("src", "dst", "bigint(weight) AS weight")
        new_edges = materialize(
            weighted_edges.filter(is_valid_weight("weight")).distinct()
        )
        self.edges.upsert(new_edges.frame, version)
        bulk_threshold = BULK_UPDATE_FRACTION * self.edges.stored_rows(version)

        endpoints = materialize(
            batch.selectExpr("explode(array(src, dst)) AS id").distinct()
        ).frame
        stored_costs = materialize(self.costs.read(version - 1, keys=endpoints)).frame
        new_vertices = endpoints.join(stored_costs, "id", "left_anti").selectExpr(
            "id", "bigint(NULL) AS cost"
        )
        changes = self._relax(new_vertices, stored_costs, new_edges.frame, version)
        while (
            0 < changes.metrics["fresh"]
            and max(changes.metrics["fresh"], new_edges.rows) < bulk_threshold
        ):
            frontier = changes.frame.filter("fresh")
            edges = self.edges.read(version, keys=frontier.selectExpr("id AS src"))
            previous = changes
            changes = self._relax(changes.frame, frontier, edges, version)
            previous.release()
        updates = (
            self._search(changes.frame, version)
            if changes.metrics["fresh"]
            else changes.frame
        )
        self.costs.upsert(updates, version)

    def _relax(
        self, changes: DataFrame, frontier: DataFrame, edges: DataFrame, version: int
    ) -> Materialized:
        """Relax ``edges`` once and return the updated ``changes``; ``fresh`` flags the costs just lowered."""
        candidate_costs = materialize(
            join_vertex_attributes(edges, frontier.filter("cost IS NOT NULL"), "src")
            .groupBy(col("dst").alias("id"))
            .agg(expr("min(src_cost + weight) AS offer"))
        )
        stored_costs = self.costs.read(
            version - 1, keys=candidate_costs.frame.select("id")
        )
        cost_dfs = [
            changes.selectExpr(
                "id", "cost", "bigint(NULL) AS stored", "bigint(NULL) AS offer"
            ),
            stored_costs.selectExpr("id", "NULL", "cost", "NULL"),
            candidate_costs.frame.selectExpr("id", "NULL", "NULL", "offer"),
        ]
        relaxed = (
            union_all(cost_dfs)
            .groupBy("id")
            .agg(*(F.min(name).alias(name) for name in ("cost", "stored", "offer")))
            .withColumn("best", least("cost", "stored", "offer"))
            .filter("stored IS NULL OR best < stored")
            .selectExpr(
                "id",
                "best AS cost",
                "best IS DISTINCT FROM least(cost, stored) AS fresh",
            )
        )
        result = materialize(relaxed, fresh=count_if("fresh"))
        candidate_costs.release()
        return result

    def _search(self, changes: DataFrame, version: int) -> DataFrame:
        """Propagate the ``fresh`` costs to convergence and return all changes, partitioning edges once."""
        # Age identifies the changed rows afterwards: only unchanged vertices reach iterations + 2.
        stored_costs = self.costs.read(version - 1).selectExpr("id", "cost", "2 AS age")
        initial_state = (
            union_all(
                [stored_costs, changes.selectExpr("id", "cost", "IF(fresh, 0, 1)")]
            )
            .groupBy("id")
            .agg(
                F.min("cost").alias("cost"), F.min("age").alias(age_column_name("cost"))
            )
        )
        with Adjacency(self.edges.read(version)) as adjacency:
            iterations, state = propagate_until_converged(
                adjacency, initial_state, {"cost": expr("cost + weight")}
            )
        return state.frame.filter(col(age_column_name("cost")) < iterations + 2)

    def result(self) -> DataFrame:
        return self.costs.read()


class FriendComponents(BatchConsumer):
    """Maintains ``(id, component)`` for ``people`` over a stream of ``(src, dst, relationship)``.

    Friendship edges are not stored. Each batch is contracted to edges between existing components,
    connected components runs on that small graph, and only relabelled members are rewritten.
    """

    def __init__(self, folder: str, people: DataFrame):
        super().__init__(people.sparkSession, folder)
        singletons = (
            people.select("id").dropna().distinct().withColumn("component", col("id"))
        )
        self.members = BatchTable(f"{folder}/components", ["id"], singletons)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("relationship") == FRIEND).select("src", "dst")

    def _apply(self, batch: DataFrame, version: int) -> None:
        members = self.members.read(version - 1)
        component_pairs = join_vertex_attributes(batch, members, "src", "dst").select(
            "src_component", "dst_component"
        )
        component_edges = materialize(
            to_undirected_pairs(component_pairs.toDF("src", "dst"))
        ).frame
        affected_components = component_edges.selectExpr(
            "explode(array(src, dst)) AS id"
        ).distinct()
        merge_mapping = (
            connected_components(Graph(affected_components, component_edges))
            .filter("id <> component")
            .selectExpr("id AS component", "component AS merged")
        )
        updates = lookup_join(members, merge_mapping, "component").selectExpr(
            "id", "merged AS component"
        )
        self.members.upsert(updates, version)

    def result(self) -> DataFrame:
        return self.members.read()
