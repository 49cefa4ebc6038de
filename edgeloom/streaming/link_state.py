"""Link change feed consumers that maintain the edge table and the results derived from it.

Changes may be late, out of order or duplicated. Spark's state store keeps the latest change for
every pair ever changed, including removals, so a late-arriving older change cannot overwrite it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from edgeloom.graph import build_graph
from edgeloom.operators.changes import get_latest_changes, get_distinct_pairs
from edgeloom.operators.pagerank import pagerank, top_ranked
from edgeloom.plans.unions import union_all
from edgeloom.streaming.consumer import BatchConsumer
from edgeloom.streaming.tables import BatchTable

_EDGE_KEY_COLUMNS = ["src", "dst"]


class LinkState(BatchConsumer):
    """Maintains the live links, starting from ``links``. Batches are upserted without a table read."""

    def __init__(self, folder: str, links: DataFrame):
        super().__init__(links.sparkSession, folder)
        initial_df = get_distinct_pairs(links).selectExpr(
            "*", "bigint(NULL) AS change_id", "true AS live"
        )
        self.pairs = BatchTable(f"{folder}/pairs", _EDGE_KEY_COLUMNS, initial_df)

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_changes(stream)

    def _apply(self, batch: DataFrame, version: int) -> None:
        self.pairs.upsert(batch, version)

    def live_links(self, version: int | None = None) -> DataFrame:
        """Return ``(src, dst, last_change_id)`` for the live pairs."""
        live_pairs = self.pairs.read(version).filter("live")
        return live_pairs.selectExpr(*_EDGE_KEY_COLUMNS, "change_id AS last_change_id")

    def result(self) -> DataFrame:
        return self.live_links()


class InDegrees(LinkState):
    """Maintains each target's in-degree, applying deltas only for pairs whose live status changes."""

    def __init__(self, folder: str, links: DataFrame):
        super().__init__(folder, links)
        initial_df = self.live_links().groupBy("dst").agg(count("*").alias("in_degree"))
        self.counts = BatchTable(f"{folder}/in_degrees", ["dst"], initial_df)

    def _apply(self, batch: DataFrame, version: int) -> None:
        super()._apply(batch, version)
        previous_pairs = self.pairs.read(
            version - 1, keys=batch.select(_EDGE_KEY_COLUMNS)
        )
        increments = batch.selectExpr("dst", "int(live) AS move")
        deltas = (
            union_all([increments, previous_pairs.selectExpr("dst", "-int(live)")])
            .groupBy("dst")
            .agg(F.sum("move").alias("move"))
            .filter("move <> 0")
        )
        stored_counts = self.counts.read(version - 1, keys=deltas.select("dst"))
        in_degree = expr("coalesce(in_degree, 0) + move AS in_degree")
        self.counts.upsert(
            deltas.join(stored_counts, "dst", "left").select("dst", in_degree), version
        )

    def result(self) -> DataFrame:
        """Return ``(dst, in_degree)`` for the targets with at least one live link."""
        return self.counts.read().filter("in_degree > 0")


class TopRanked(LinkState):
    """Publishes the top ``k`` of ``vertices`` by PageRank on the live links after each batch."""

    def __init__(self, folder: str, vertices: DataFrame, links: DataFrame, k: int = 10):
        super().__init__(folder, links)
        self._ids, self._k = vertices.select("id"), k
        empty_df = self._ids.selectExpr("0 AS position", "id", "0D AS pagerank").limit(
            0
        )
        self.top = BatchTable(f"{folder}/top", ["position"], empty_df)

    def _apply(self, batch: DataFrame, version: int) -> None:
        super()._apply(batch, version)
        self.top.replace(self._rank(version), version)

    def result(self) -> DataFrame:
        """Return ``(position, id, pagerank)``; before the first batch, rank the initial links."""
        published = self.top.read()
        return self._rank(None) if published.isEmpty() else published

    def _rank(self, version: int | None) -> DataFrame:
        return top_ranked(
            pagerank(build_graph(self._ids, self.live_links(version))), self._k
        )
