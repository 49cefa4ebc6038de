"""Single-machine reference implementations of graph algorithms, used to verify the Spark results."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict

import numpy as np


def successors(edges) -> dict:
    """Map each source vertex to its set of targets."""
    adjacency = defaultdict(set)
    for src, dst, *_ in edges:
        adjacency[src].add(dst)
    return adjacency


def neighbours(edges) -> dict:
    """Map each vertex to its set of neighbours, ignoring edge direction and self-loops."""
    return successors(
        pair
        for src, dst, *_ in edges
        if src != dst
        for pair in ((src, dst), (dst, src))
    )


def reachable(start, adjacency: dict) -> set:
    """Return the vertices reachable from ``start``, including itself."""
    visited, stack = {start}, [start]
    while stack:
        unvisited = adjacency[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def dijkstra_routes(edges, source) -> dict:
    """Return ``{id: (cost, hops, path)}`` using Dijkstra's algorithm; ties break on hops, then path."""
    best_routes = {}
    heap = [(0, 0, [source])]
    out_edges = defaultdict(list)
    for src, dst, weight in edges:
        out_edges[src].append((dst, weight))
    while heap:
        cost, hops, path = route = heapq.heappop(heap)
        if path[-1] not in best_routes:
            best_routes[path[-1]] = route
            for dst, weight in out_edges[path[-1]]:
                heapq.heappush(heap, (cost + weight, hops + 1, [*path, dst]))
    return best_routes


def page_ranks(ids, edges, iterations: int = 11, damping: float = 0.85) -> dict:
    """Compute PageRank by power iteration, normalizing once at the end to a mean of 1."""
    index = {vertex: i for i, vertex in enumerate(ids)}
    src = np.array([index[edge[0]] for edge in edges], dtype=int)
    dst = np.array([index[edge[1]] for edge in edges], dtype=int)
    out_degree = np.bincount(src, minlength=len(index))
    ranks = np.ones(len(index))
    for _ in range(iterations):
        contributions = np.bincount(
            dst, ranks[src] / out_degree[src], minlength=len(index)
        )
        ranks = 1 - damping + damping * contributions
    return dict(zip(index, ranks / ranks.mean()))


def core_numbers(ids, edges) -> dict:
    """Compute the k-core decomposition by peeling vertices of degree at most k, for k = 0, 1, ..."""
    adjacency, remaining, cores, k = neighbours(edges), set(ids), {}, 0
    while remaining:
        low_degree = {
            vertex for vertex in remaining if len(adjacency[vertex] & remaining) <= k
        }
        cores.update(dict.fromkeys(low_degree, k))
        remaining -= low_degree
        k += not low_degree
    return cores


def ball_sizes(ids, edges) -> list[dict]:
    """For each radius from 0, count the vertices that can reach each vertex within that many hops."""
    balls = {vertex: 1 << i for i, vertex in enumerate(ids)}
    sizes = []
    while True:
        sizes.append({vertex: ball.bit_count() for vertex, ball in balls.items()})
        next_balls = dict(balls)
        for src, dst in edges:
            next_balls[dst] |= balls[src]
        if next_balls == balls:
            return sizes
        balls = next_balls


def modularity(edges, community: dict) -> float:
    """Compute the modularity of ``community`` on the undirected simple graph of ``edges``."""
    arcs = [(a, b) for a, adjacent in neighbours(edges).items() for b in adjacent]
    internal_count = sum(community[a] == community[b] for a, b in arcs)
    degree_sums = Counter(community[a] for a, _ in arcs)
    return internal_count / len(arcs) - sum(
        (total / len(arcs)) ** 2 for total in degree_sums.values()
    )


def spanning_forest(edges) -> list[tuple]:
    """Run Kruskal's algorithm and return sorted ``(a, b, weight, smallest id in the tree)`` tuples."""
    parent, forest_edges = {}, []

    def find_root(vertex):
        while parent.setdefault(vertex, vertex) != vertex:
            vertex = parent[vertex]
        return vertex

    for weight, a, b in sorted(
        (weight, min(a, b), max(a, b)) for a, b, weight in edges
    ):
        min_root, max_root = sorted((find_root(a), find_root(b)))
        if min_root != max_root:
            parent[max_root] = min_root
            forest_edges.append((a, b, weight))
    return sorted((a, b, weight, find_root(a)) for a, b, weight in forest_edges)


def dominators(edges, source) -> dict:
    """Compute ``{id: (immediate dominator, dominated count)}`` by removing each vertex in turn."""
    adjacency = successors(edges)
    reached = reachable(source, adjacency)
    dominated = {}
    for vertex in reached:
        saved_targets, adjacency[vertex] = adjacency[vertex], set()
        dominated[vertex] = reached - reachable(source, adjacency)
        adjacency[vertex] = saved_targets
    immediate_dominator = {source: None}
    for vertex in sorted(reached, key=lambda vertex: -len(dominated[vertex])):
        immediate_dominator |= dict.fromkeys(dominated[vertex], vertex)
    return {
        vertex: (immediate_dominator[vertex], len(dominated[vertex]))
        for vertex in reached
    }


def first_unused_colour(colours: dict, vertices) -> int:
    """Return the lowest colour not assigned to any of ``vertices``."""
    used_colours = {colours[vertex] for vertex in vertices}
    return min(set(range(len(used_colours) + 1)) - used_colours)


def greedy_seeds(ids, follows, max_seeds: int = 10) -> list[tuple]:
    """Select seeds by greedy maximum two-hop coverage, as ``(position, id, gained, reached)``."""
    followers = successors((dst, src) for src, dst in follows)
    coverage = {
        v: {v}.union(followers[v], *(followers[u] for u in list(followers[v])))
        for v in sorted(ids)
    }
    seeds, covered = [], set()
    while len(seeds) < max_seeds and len(covered) < len(coverage):
        best = max(coverage, key=lambda vertex: len(coverage[vertex] - covered))
        marginal_gain = len(coverage[best] - covered)
        covered |= coverage[best]
        seeds.append((len(seeds) + 1, best, marginal_gain, len(covered)))
    return seeds


def backbone(edges) -> list[tuple]:
    """Compute ``(src, dst, weight, cost, kept)`` by running Dijkstra's algorithm from every source."""
    min_weights = {
        (src, dst): weight
        for src, dst, weight in sorted(edges, reverse=True)
        if src != dst
    }
    routes = {
        src: dijkstra_routes(edges, src) for src in {src for src, _ in min_weights}
    }
    costs = {(src, dst): routes[src][dst][0] for src, dst in min_weights}
    return sorted(
        (*pair, min_weights[pair], cost, cost == min_weights[pair])
        for pair, cost in costs.items()
    )
