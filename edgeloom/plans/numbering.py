"""Integer encoding of string vertex ids, which a long loop would hash and sort every superstep."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StringType

from edgeloom.graph import Graph
from edgeloom.plans.sizing import is_small
from edgeloom.plans.storage import materialize

_number_of = xxhash64


def encode_vertex_ids(graph: Graph) -> tuple[Graph, Callable[..., DataFrame]]:
    """Return the graph to iterate over and a function that restores a result's original ids.

    The function takes the result and the name of the column to decode, ``id`` by default.
    The encoded ids are hashes, so the edges can be encoded without a join. They are used only if
    the graph is large enough to justify checking for hash collisions, and none are found.
    """
    if not isinstance(graph.vertices.schema["id"].dataType, StringType) or is_small(
        graph.edges
    ):
        return graph, unchanged
    id_mapping = materialize(
        graph.ids.select(_number_of("id").alias("_number"), "id")
    ).frame
    if not id_mapping.groupBy("_number").count().filter("count > 1").isEmpty():
        return graph, unchanged

    def decode_ids(result: DataFrame, column: str = "id") -> DataFrame:
        renamed = result.withColumnRenamed(column, "_number")
        return renamed.join(id_mapping.toDF("_number", column), "_number").select(
            result.columns
        )

    edges = graph.edges.withColumns(
        {endpoint: _number_of(endpoint) for endpoint in ("src", "dst")}
    )
    return Graph(id_mapping.selectExpr("_number AS id"), edges), decode_ids


def unchanged(result: DataFrame, _column: str = "id") -> DataFrame:
    """Return ``result`` as is; the no-op decoder for ids that were not encoded."""
    return result
