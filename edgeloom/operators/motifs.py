"""Motif finding: matching an edge pattern against a property graph with a series of joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from edgeloom.graph import Graph
from edgeloom.plans.joins import lookup_join, tiled_join
from edgeloom.plans.storage import materialize, tidy


@dataclass(frozen=True, eq=False)
class Edge:
    """An edge between two named vertices of a pattern, with a predicate on its attributes."""

    src: str
    dst: str
    where: Column | str = "true"


@dataclass(frozen=True, eq=False)
class Pattern:
    """A motif of distinct vertices with all ``required`` edges and no ``forbidden`` edges.

    Required edges are joined in the order given, and each must share a vertex with those before it.
    A nested sequence is matched separately first. Specify a cycle as two nested paths, so that
    joining them produces only complete matches.

    ``vertices`` maps a name to a predicate on that vertex's attributes. Each pair in ``ascending``
    must have increasing ids, which deduplicates the equivalent matches of a symmetric pattern.
    """

    required: Sequence[Edge | Sequence]
    forbidden: Sequence[Edge] = ()
    vertices: Mapping[str, Column | str] = field(default_factory=dict)
    ascending: Sequence[tuple[str, str]] = ()


@tidy
def find_motifs(graph: Graph, pattern: Pattern) -> DataFrame:
    """Return one row per match, with an id column for each vertex name.

    Duplicate edges count once. Each predicate is applied as soon as its vertices are bound, and
    matches through a high-degree vertex are split across tasks to limit skew.
    """
    graph = Graph(graph.vertices, materialize(graph.edges).frame)
    matches = _match_subpattern(graph, pattern, pattern.required)
    constrained_pairs = [
        *pattern.ascending,
        *((edge.src, edge.dst) for edge in pattern.forbidden),
    ]
    if unknown := set(pattern.vertices).union(*constrained_pairs) - set(
        matches.columns
    ):
        raise ValueError(f"no required edge has the vertices {sorted(unknown)}")
    return matches


def _match_subpattern(
    graph: Graph, pattern: Pattern, subpattern: Edge | Sequence
) -> DataFrame:
    if isinstance(subpattern, Edge):
        pairs = _matching_edge_pairs(graph, subpattern)
        for name in pattern.vertices.keys() & pairs.columns:
            allowed_ids = graph.vertices.filter(pattern.vertices[name]).select(
                col("id").alias(name)
            )
            pairs = lookup_join(pairs, allowed_ids, name, "left_semi")
        return _apply_vertex_filters(graph, pattern, pairs)
    if not subpattern:
        raise ValueError("a pattern needs at least one edge")
    matches = _match_subpattern(graph, pattern, subpattern[0])
    for index, child in enumerate(subpattern[1:], start=1):
        left = materialize(matches).frame
        if _subpattern_signature(pattern, subpattern[:index]) == _subpattern_signature(
            pattern, child
        ):
            right = left.select(_vertex_names(subpattern[:index])).toDF(
                *_vertex_names(child)
            )
        else:
            right = materialize(_match_subpattern(graph, pattern, child)).frame
        join_cols = [name for name in left.columns if name in right.columns]
        if not join_cols:
            raise ValueError(
                f"{right.columns} share no vertex with the edges before them"
            )
        join_key = struct(*join_cols).alias("_shared")
        sides = (side.select("*", join_key).drop(*join_cols) for side in (left, right))
        joined = tiled_join(*sides, "_shared").select("*", "_shared.*")
        candidates = joined.select(_vertex_names(subpattern[: index + 1]))
        matches = _apply_vertex_filters(
            graph, pattern, candidates, left.columns, right.columns
        )
    return matches


def _edges(subpattern: Edge | Sequence) -> list[Edge]:
    if not subpattern:
        raise ValueError("a pattern needs at least one edge")
    return (
        [subpattern]
        if isinstance(subpattern, Edge)
        else [edge for child in subpattern for edge in _edges(child)]
    )


def _vertex_names(subpattern: Edge | Sequence) -> list[str]:
    """Return the vertex names in ``subpattern``, in order of first appearance."""
    return list(
        dict.fromkeys(
            name for edge in _edges(subpattern) for name in (edge.src, edge.dst)
        )
    )


def _subpattern_signature(pattern: Pattern, subpattern: Edge | Sequence) -> set[tuple]:
    """Return the constraints on ``subpattern``, with vertex names replaced by their positions.

    Subpatterns with equal signatures have the same matches.
    """
    names = _vertex_names(subpattern)
    constraints = [
        *(("required", edge.where, edge.src, edge.dst) for edge in _edges(subpattern)),
        *(("forbidden", edge.where, edge.src, edge.dst) for edge in pattern.forbidden),
        *(("vertex", predicate, name) for name, predicate in pattern.vertices.items()),
        *(("ascending", "", *pair) for pair in pattern.ascending),
    ]
    return {
        (
            kind,
            predicate if isinstance(predicate, str) else id(predicate),
            *map(names.index, endpoints),
        )
        for kind, predicate, *endpoints in constraints
        if set(endpoints) <= set(names)
    }


def _matching_edge_pairs(graph: Graph, edge: Edge) -> DataFrame:
    """Return the distinct endpoints of matching edges, aliased to the pattern's vertex names."""
    matching_edges = graph.edges.filter(edge.where)
    if edge.src == edge.dst:
        return (
            matching_edges.filter("src = dst")
            .select(col("src").alias(edge.src))
            .distinct()
        )
    return matching_edges.select("src", "dst").distinct().toDF(edge.src, edge.dst)


def _apply_vertex_filters(
    graph: Graph, pattern: Pattern, matches: DataFrame, *checked: Sequence[str]
) -> DataFrame:
    """Apply the distinctness, ordering and forbidden-edge constraints to ``matches``.

    Skips constraints with unbound vertices, and those covered by one ``checked`` set of columns.
    """

    def needs_check(*names: str) -> bool:
        return set(names) <= set(matches.columns) and not any(
            set(names) <= set(c) for c in checked
        )

    for first, second in combinations(matches.columns, 2):
        if needs_check(first, second):
            matches = matches.filter(col(first) != col(second))
    for lower, higher in pattern.ascending:
        if needs_check(lower, higher):
            matches = matches.filter(col(lower) < col(higher))
    for edge in pattern.forbidden:
        if needs_check(edge.src, edge.dst):
            forbidden_pairs = _matching_edge_pairs(graph, edge)
            matches = lookup_join(
                matches, forbidden_pairs, forbidden_pairs.columns, "left_anti"
            )
    return matches
