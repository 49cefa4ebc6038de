"""Directed property graph backed by a vertex DataFrame and an edge DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, min_by, struct, when

from edgeloom.plans.joins import join_vertex_attributes


@dataclass(frozen=True)
class Graph:
    """A graph whose vertices have a unique, non-null ``id``, referenced by ``src`` and ``dst``.

    Both tables may have additional attribute columns. Parallel edges and self-loops are allowed.
    The constructor validates only the schema; use :func:`build_graph` or
    :func:`fill_missing_vertices` to build a valid graph from unvalidated rows. The former also
    stores the raw input edges, including those with an unknown endpoint, in ``listed_edges``.
    """

    vertices: DataFrame
    edges: DataFrame
    listed_edges: DataFrame | None = None

    def __post_init__(self) -> None:
        _validate_columns(self.vertices, self.edges)

    @property
    def ids(self) -> DataFrame:
        """The vertex ids, without attributes."""
        return self.vertices.select("id")

    @property
    def pairs(self) -> DataFrame:
        """The ``(src, dst)`` columns of the edges, without attributes."""
        return self.edges.select("src", "dst")

    @property
    def listed_pairs(self) -> DataFrame:
        """Like :attr:`pairs`, but may include dangling edges; for steps that join on both ends."""
        return (
            self.pairs
            if self.listed_edges is None
            else self.listed_edges.select("src", "dst")
        )

    def distinct_pairs(self) -> DataFrame:
        """Return the distinct ``(src, dst)`` pairs, excluding self-loops."""
        return self.pairs.filter("src <> dst").distinct()

    def undirected_pairs(self) -> DataFrame:
        """Return the distinct undirected edges as ``src < dst``, excluding self-loops."""
        return to_undirected_pairs(self.edges)

    def where_edges(self, condition: Column | str) -> Graph:
        """Return the subgraph with all vertices and only the edges that match ``condition``."""
        return Graph(self.vertices, self.edges.filter(condition))


def build_graph(
    vertices: DataFrame, edges: DataFrame, prefer: Sequence[Column | str] = ()
) -> Graph:
    """Build a graph with one vertex per non-null id, dropping edges with an unknown endpoint.

    Vertices are deduplicated by id, keeping the first row when ordered by ``prefer`` and then by
    the attribute columns, all ascending with nulls last.
    """
    _validate_columns(vertices, edges)
    valid_vertices = vertices.filter("id IS NOT NULL")
    ids = valid_vertices.select("id").distinct()
    valid_edges = join_vertex_attributes(edges, ids, "src", "dst", how="left_semi")
    attribute_cols = _attributes(vertices)
    if not attribute_cols:
        return Graph(ids, valid_edges, edges)
    sort_keys = [
        expr for key in (*prefer, *attribute_cols) for expr in (isnull(key), key)
    ]
    first_row = min_by(struct(*attribute_cols), struct(*sort_keys)).alias("first")
    return Graph(
        valid_vertices.groupBy("id").agg(first_row).select("id", "first.*"),
        valid_edges,
        edges,
    )


def fill_missing_vertices(
    vertices: DataFrame,
    edges: DataFrame,
    defaults: Mapping[str, Any] | None = None,
    merge: Callable[[str], Column] = F.max,
) -> Graph:
    """Build a graph, adding a vertex for every edge endpoint that is missing from ``vertices``.

    Added vertices take their attributes from ``defaults`` (null if unspecified) and are flagged in
    a new ``added`` column. For duplicate ids, each attribute is aggregated with ``merge``. Vertices
    with a null id and edges with a null endpoint are dropped.
    """
    _validate_columns(vertices, edges)
    defaults = defaults or {}
    attribute_cols = _attributes(vertices)
    if unknown_cols := set(defaults) - set(attribute_cols):
        raise ValueError(f"defaults name no vertex attribute: {sorted(unknown_cols)}")

    edges = edges.filter("src IS NOT NULL AND dst IS NOT NULL")
    endpoints = edges.selectExpr("explode(array(src, dst)) AS id", "true AS added")
    valid_vertices = vertices.filter("id IS NOT NULL").withColumn("added", lit(False))
    is_added = F.min("added")
    attribute_aggs = [
        when(is_added, lit(defaults.get(name)).cast(vertices.schema[name].dataType))
        .otherwise(merge(name))
        .alias(name)
        for name in attribute_cols
        if name != "added"
    ]
    all_vertices = valid_vertices.unionByName(endpoints, allowMissingColumns=True)
    return Graph(
        all_vertices.groupBy("id").agg(*attribute_aggs, is_added.alias("added")), edges
    )


def triplets(graph: Graph) -> DataFrame:
    """Join each edge to its vertices, returning struct columns ``src``, ``edge`` and ``dst``."""
    vertices = graph.vertices.selectExpr("id", "struct(*) AS vertex")
    edges = graph.edges.selectExpr("src", "dst", "struct(*) AS edge")
    return join_vertex_attributes(edges, vertices, "src", "dst").selectExpr(
        "src_vertex AS src", "edge", "dst_vertex AS dst"
    )


def to_undirected_pairs(edges: DataFrame) -> DataFrame:
    """Normalize ``edges`` to distinct undirected pairs with ``src < dst``, dropping self-loops."""
    ordered_endpoints = ("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return edges.filter("src <> dst").selectExpr(*ordered_endpoints).distinct()


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse every edge by swapping ``src`` and ``dst``."""
    renames = {"src": "dst", "dst": "src"}
    return edges.toDF(*(renames.get(name, name) for name in edges.columns))


def symmetrize_edges(edges: DataFrame, flag: str | None = None) -> DataFrame:
    """Emit each edge and its reverse in one scan. An optional ``flag`` column marks originals."""
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    flag_col = flag or "_forward"
    directions = F.expr(
        f"stack(2, src, dst, true, dst, src, false) AS (src, dst, {flag_col})"
    )
    symmetric_edges = edges.select(directions, *attribute_cols)
    return symmetric_edges if flag else symmetric_edges.drop(flag_col)


def _attributes(vertices: DataFrame) -> list[str]:
    return [name for name in vertices.columns if name != "id"]


def _validate_columns(vertices: DataFrame, edges: DataFrame) -> None:
    key_types = {
        "id": dict(vertices.dtypes).get("id"),
        "src": dict(edges.dtypes).get("src"),
        "dst": dict(edges.dtypes).get("dst"),
    }
    if missing_cols := [name for name, dtype in key_types.items() if dtype is None]:
        raise ValueError(
            f"a graph needs vertex id and edge src and dst; missing: {missing_cols}"
        )
    if len(set(key_types.values())) > 1:
        raise ValueError(f"id, src and dst must share one type, got {key_types}")
