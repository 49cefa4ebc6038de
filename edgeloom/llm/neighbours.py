"""Approximate nearest neighbour search by inner product, over learned partitions.

Each row is assigned to the partition that the router scores highest. A query probes several of its
top-scoring partitions and is compared exactly with their rows. The probe count is calibrated by
searching a sample of queries by brute force and choosing the fewest probes that reach the target
recall.

If a table needs more partitions than one sample can train, the index gets a second level: each
partition is split into cells by its own router, which is fitted, stored and applied on executors.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    xxhash64,
)

from edgeloom.llm.learned_partitions import Router, fit_router
from edgeloom.llm.tasks import (
    as_binary,
    as_bytes,
    sizes_to_bounds,
    add_to_worker_pythonpath,
    concat_ranges,
)
from edgeloom.plans.ordering import top_k_per_group
from edgeloom.plans.sizing import MAX_STEP_PARTITIONS, parallelism
from edgeloom.plans.storage import materialize, tidy

SAMPLE_ROWS = 8192
FEWEST_PARTITIONS = 64
ROWS_PER_PARTITION = 1024
TEST_QUERIES = 256
SMALLEST_TILE, LARGEST_TILE = 256, 8192
SCORES_PER_BATCH = 2**21
SCORES_PER_TASK = 2**27

_ASSIGNED_ROWS_SCHEMA = "id long, vector array<double>, cell int"
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double, cell int"


@dataclass(frozen=True)
class SecondLevelIndex:
    """Materialized ``routers(cell, router)``; the cells of partition p start at ``bounds[p]``."""

    routers: DataFrame
    bounds: np.ndarray

    def apply(
        self,
        rows: DataFrame,
        route: Callable[[pa.Table, np.ndarray, int], dict],
        schema: str,
    ) -> DataFrame:
        """Call ``route(tile, routing scores, first cell)`` on each tile of materialized ``rows``."""
        bounds = self.bounds
        num_tiles = _tile_count(_count_rows_per_cell(rows, len(self.bounds) - 1))

        def route_tile(tile: pa.Table, router_table: pa.Table) -> pa.Table:
            if not len(tile):
                return pa.table({})
            vectors = _to_matrix(tile["vector"])
            router = Router.from_bytes(
                router_table["router"][0].as_py(), vectors.shape[1]
            )
            return pa.table(
                route(tile, router.appeals(vectors), bounds[tile["cell"][0].as_py()])
            )

        salted_rows = rows.withColumn("tile", pmod(xxhash64("id"), num_tiles))
        replicated_routers = self.routers.withColumn(
            "tile", explode(sequence(lit(0), num_tiles - 1))
        )
        cogrouped = salted_rows.groupBy("cell", "tile").cogroup(
            replicated_routers.groupBy("cell", "tile")
        )
        return cogrouped.applyInArrow(route_tile, schema)

    def appeals(
        self, query_vectors: np.ndarray, partition_scores: np.ndarray
    ) -> np.ndarray:
        """Return every cell's routing score for a few vectors, given their partition scores."""

        def score_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                scores = Router.from_bytes(
                    row["router"], query_vectors.shape[1]
                ).appeals(query_vectors)
                yield pa.record_batch(
                    {"cell": [row["cell"]], "appeals": [scores.T.tobytes()]}
                )

        score_table = self.routers.mapInArrow(
            score_cells, "cell long, appeals binary"
        ).toArrow()
        cell_scores = np.frombuffer(
            as_bytes(score_table.sort_by("cell")["appeals"])[0], np.float32
        )
        return cell_scores.reshape(-1, len(query_vectors)).T + partition_scores.repeat(
            np.diff(self.bounds), axis=1
        )


@dataclass(frozen=True)
class PartitionIndex:
    """A ``router``, the materialized ``rows(id, vector, cell)`` and the row count of each cell.

    Without a ``second`` level, the cells are the router's partitions.
    """

    router: Router
    rows: DataFrame
    sizes: np.ndarray
    second: SecondLevelIndex | None = None

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return len(self.router.weights)


@tidy
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    partitions: int | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the top ``k`` rows found for each query as ``(query_id, rank, vec_id, score)``.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. The score is the inner
    product in double precision, ties go to the smaller id, and a query never matches its own id.
    Enough partitions are probed to reach ``recall`` on a sample and to cover at least ``k`` rows.

    Rows are dropped if their id is null, or their vector is null, zero, or has a null or non-finite
    component. Vectors that do not have the most common dimension are dropped with a warning that
    reports their count. Duplicate ids are resolved by keeping the greatest vector. If either table
    is empty, the result is empty. The index is fitted on samples of at most ``sample_rows`` rows
    but contains all rows; see :func:`build_index` for ``partitions``.
    """
    if k < 1 or (partitions is not None and partitions < 1) or not 0 < recall <= 1:
        raise ValueError("need k >= 1, partitions >= 1 and 0 < recall <= 1")
    index = build_index(vectors, partitions, sample_rows)
    if index is None:
        return _ranked(
            vectors.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA), k
        ).drop("cell")
    _warn_on_dimension_mismatch(queries, index.dimensions, "queries")
    num_probes = int(np.searchsorted(measure_recall(index, queries, k), recall)) + 1
    return search(index, queries, k, num_probes)


def build_index(
    vectors: DataFrame, partitions: int | None = None, sample_rows: int = SAMPLE_ROWS
) -> PartitionIndex | None:
    """Learn the partitions and assign each valid row to one; return ``None`` if no row is valid.

    By default ``partitions`` scales with the row count, so a query scans a smaller fraction of a
    larger table. A sample can train one partition per 16 rows. If more are needed, each partition
    is split into cells using its own sample, subject to the same limit.
    """
    add_to_worker_pythonpath(vectors.sparkSession)
    dimension_counts = (
        _filter_valid_vectors(vectors).groupBy(size("vector").alias("length")).count()
    )
    most_common = dimension_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return None
    _warn_on_dimension_mismatch(vectors, most_common["length"], "vectors")
    valid = materialize(_deduplicate_by_id(vectors, most_common["length"]))
    sample = _to_matrix(
        _sample_by_id_hash(valid.frame, valid.rows, sample_rows)["vector"]
    )
    partitions = partitions or max(FEWEST_PARTITIONS, valid.rows // ROWS_PER_PARTITION)
    router = fit_router(np.unique(sample, axis=0), partitions)

    def assign_partition(column: pa.Array) -> pa.Array:
        return pa.array(router.home(_to_matrix(column)), pa.int32())

    assigned = materialize(
        valid.frame.withColumn("cell", arrow_udf(assign_partition, "int")("vector"))
    )
    valid.release()
    index = PartitionIndex(
        router, assigned.frame, _count_rows_per_cell(assigned.frame, router.partitions)
    )
    if router.partitions == partitions or valid.rows <= sample_rows:
        return index
    two_level_index = _add_second_level(index, valid.rows / partitions, sample_rows)
    assigned.release()
    return two_level_index


def _add_second_level(
    index: PartitionIndex, rows_per_cell: float, sample_rows: int
) -> PartitionIndex:
    """Return ``index`` with each partition split into cells of about ``rows_per_cell`` rows."""
    sizes = index.sizes

    def fit_partition_router(rows: pa.Table) -> pa.Table:
        sample = np.unique(
            _to_matrix(rows.sort_by("draw")["vector"][:sample_rows]), axis=0
        )
        router = fit_router(
            sample, round(sizes[rows["cell"][0].as_py()] / rows_per_cell)
        )
        router_columns = {"cells": [router.partitions], "router": [router.to_bytes()]}
        return pa.table({"cell": rows["cell"][:1], **router_columns})

    def assign_cells(rows: pa.Table, appeals: np.ndarray, first_cell: int) -> dict:
        cells = (first_cell + appeals.argmax(axis=1)).astype(np.int32)
        return {"id": rows["id"], "vector": rows["vector"], "cell": cells}

    sampled_df = index.rows.filter(_is_sampled(_lookup_by_cell(sizes), sample_rows))
    training_df = sampled_df.withColumn("draw", xxhash64("id")).repartition(
        len(sizes), "cell"
    )
    fitted_df = training_df.groupBy("cell").applyInArrow(
        fit_partition_router, "cell int, cells long, router binary"
    )
    routers = materialize(fitted_df).frame
    cell_counts = dict(routers.select("cell", "cells").collect())
    second_level = SecondLevelIndex(
        routers,
        sizes_to_bounds([cell_counts.get(part, 0) for part in range(len(sizes))]),
    )
    rows = materialize(
        second_level.apply(index.rows, assign_cells, _ASSIGNED_ROWS_SCHEMA)
    ).frame
    return PartitionIndex(
        index.router,
        rows,
        _count_rows_per_cell(rows, second_level.bounds[-1]),
        second_level,
    )


def measure_recall(
    index: PartitionIndex,
    queries: DataFrame,
    k: int,
    max_test_queries: int = TEST_QUERIES,
) -> np.ndarray:
    """Return the recall achieved by probing each query's top 1, 2, ... partitions.

    Ground truth comes from a brute-force search for up to ``max_test_queries`` queries. Duplicate
    queries must neither mask other queries' misses nor have their own undercounted, so recall is
    computed both with and without duplicates, and the lower value is returned.
    """
    valid_queries = materialize(_deduplicate_by_id(queries, index.dimensions))
    query_sample = _sample_by_id_hash(
        valid_queries.frame, valid_queries.rows, max_test_queries
    ).sort_by("id")
    valid_queries.release()

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _best(pa.table(batch), query_sample, k).to_batches()

    ground_truth = _ranked(
        index.rows.mapInArrow(search_brute_force, _NEIGHBOURS_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return np.ones(len(index.sizes))
    query_vectors = _to_matrix(query_sample["vector"])
    routing_scores = index.router.appeals(query_vectors)
    if index.second:
        routing_scores = index.second.appeals(query_vectors, routing_scores)
    query_idx = np.searchsorted(
        query_sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    probe_ranks = np.zeros(len(ground_truth), np.int64)
    for i, query_scores in enumerate(routing_scores):
        cell_ranks = np.argsort(np.argsort(-query_scores, kind="stable"))
        probe_ranks[query_idx == i] = cell_ranks[
            ground_truth["cell"].to_numpy()[query_idx == i]
        ]
    _, unique_idx, duplicate_counts = np.unique(
        query_vectors, axis=0, return_inverse=True, return_counts=True
    )
    cumulative_hits = [
        np.cumsum(np.bincount(probe_ranks, weights, len(index.sizes)))
        for weights in (None, 1 / duplicate_counts[unique_idx.ravel()[query_idx]])
    ]
    return np.minimum(*(hits / hits[-1] for hits in cumulative_hits))


def search(
    index: PartitionIndex, queries: DataFrame, k: int, num_probes: int
) -> DataFrame:
    """Return the top ``k`` rows from each query's ``num_probes`` highest-scoring partitions.

    More partitions are probed if needed to find ``k`` rows. Each cell's rows and queries are split
    into tiles of bounded size, and each pair of tiles forms its own group, so neither a skewed cell
    nor the query table has to fit in memory.
    """

    def rerank(rows: pa.Table, query_tile: pa.Table) -> pa.Table:
        return _best(rows, query_tile, k)

    sizes = index.sizes
    routed_queries = route_queries(index, queries, k, num_probes)
    query_counts = _count_rows_per_cell(routed_queries, len(sizes))
    num_row_tiles = _tile_count(sizes)
    num_query_tiles = _tile_count(query_counts)
    num_tasks = int(sizes.astype(float) @ query_counts / SCORES_PER_TASK)
    shuffle_partitions = min(
        max(parallelism(queries.sparkSession), num_tasks), MAX_STEP_PARTITIONS
    )

    def group_by_tile(
        df: DataFrame, salt_by: tuple[str, Column], replicate_by: tuple[str, Column]
    ):
        keys = ("cell", "row_tile", "visitor_tile")
        salted_df = df.withColumn(salt_by[0], pmod(xxhash64("id"), salt_by[1]))
        replicated_df = salted_df.withColumn(
            replicate_by[0], explode(sequence(lit(0), replicate_by[1] - 1))
        )
        return replicated_df.repartition(shuffle_partitions, *keys).groupBy(*keys)

    by_row = ("row_tile", num_row_tiles)
    by_query = ("visitor_tile", num_query_tiles)
    cogrouped = group_by_tile(index.rows, by_row, by_query).cogroup(
        group_by_tile(routed_queries, by_query, by_row)
    )
    return _ranked(cogrouped.applyInArrow(rerank, _NEIGHBOURS_SCHEMA), k).drop("cell")


def route_queries(
    index: PartitionIndex, queries: DataFrame, k: int, num_probes: int
) -> DataFrame:
    """Return one ``(id, vector, cell)`` row per query and cell that :func:`search` probes.

    A partition's best cell has the same routing score as the partition, so a query's top n cells
    all lie within its top n partitions.
    """
    router = index.router
    sizes = index.sizes
    second_level = index.second
    partition_sizes = (
        np.diff(sizes_to_bounds(sizes)[second_level.bounds]) if second_level else sizes
    )

    def route_to_partitions(column: pa.Array) -> pa.Array:
        query_idx, partition_idx = _select_cells_to_probe(
            router.appeals(_to_matrix(column)), partition_sizes, k, num_probes
        )
        return pa.ListArray.from_arrays(
            sizes_to_bounds(np.bincount(query_idx)), partition_idx.astype(np.int32)
        )

    def route_to_cells(tile: pa.Table, appeals: np.ndarray, first_cell: int) -> dict:
        query_idx, cell_idx = _select_cells_to_probe(
            appeals, sizes[first_cell : first_cell + appeals.shape[1]], k, num_probes
        )
        partition_scores = router.appeals(_to_matrix(tile["vector"]))[
            query_idx, tile["cell"][0].as_py()
        ]
        cell_scores = (partition_scores + appeals[query_idx, cell_idx]).astype(
            np.float32
        )
        cells = (first_cell + cell_idx).astype(np.int32)
        return {
            "id": tile["id"].take(query_idx),
            "cell": cells,
            "appeal": cell_scores,
            "held": sizes[cells],
        }

    cells = arrow_udf(route_to_partitions, "array<int>")("vector")
    routed_queries = materialize(
        _deduplicate_by_id(queries, index.dimensions).withColumn("cells", cells)
    ).frame
    partition_probes = routed_queries.select(
        "id", "vector", explode("cells").alias("cell")
    )
    if not second_level:
        return partition_probes
    probe_window = Window.partitionBy("id").orderBy(desc("appeal"), "cell")
    preceding_rows = F.sum("held").over(probe_window) - col("held")
    cell_probes = (
        second_level.apply(
            partition_probes,
            route_to_cells,
            "id long, cell int, appeal float, held long",
        )
        .withColumn(
            "chosen",
            (row_number().over(probe_window) <= num_probes) | (preceding_rows <= k),
        )
        .filter("chosen")
    )
    return materialize(
        routed_queries.join(cell_probes, "id").select("id", "vector", "cell")
    ).frame


def _select_cells_to_probe(
    appeals: np.ndarray, sizes: np.ndarray, k: int, num_probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and cell indices to probe, skipping empty cells.

    Each query gets its top ``num_probes`` cells, plus any more that it needs to find ``k`` rows.
    """
    ranked_cells = np.argsort(-appeals, axis=1, kind="stable")
    ranked_sizes = sizes[ranked_cells]
    needs_more_rows = np.cumsum(ranked_sizes, axis=1) - ranked_sizes <= k
    probe_mask = ((np.arange(len(sizes)) < num_probes) | needs_more_rows) & (
        ranked_sizes > 0
    )
    return np.nonzero(probe_mask)[0], ranked_cells[probe_mask]


def _warn_on_dimension_mismatch(rows: DataFrame, dimensions: int, kind: str) -> None:
    if (
        num_mismatched := _filter_valid_vectors(rows)
        .filter(size("vector") != dimensions)
        .count()
    ):
        warnings.warn(
            f"{num_mismatched} {kind} do not have {dimensions} components and take no part"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    # Spark orders NaN above infinity, and array_min and array_max ignore null elements.
    is_finite = (
        "array_max(vector) < double('inf') AND array_min(vector) > double('-inf')"
    )
    is_non_zero = "array_max(vector) > 0 OR array_min(vector) < 0"
    has_no_nulls = "array_contains(vector, double('inf')) IS NOT NULL"
    return rows.filter(
        f"id IS NOT NULL AND {has_no_nulls} AND {is_finite} AND ({is_non_zero})"
    )


def _deduplicate_by_id(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors).filter(size("vector") == dimensions)
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def _sample_by_id_hash(rows: DataFrame, total_rows: int, sample_size: int) -> pa.Table:
    """Sample at most ``sample_size`` of the ``total_rows`` rows deterministically by id hash."""
    sampled_df = rows.filter(_is_sampled(lit(total_rows), sample_size))
    return sampled_df.orderBy(xxhash64("id")).limit(sample_size).toArrow()


def _is_sampled(total_rows: Column, sample_size: int) -> Column:
    """Return a predicate that keeps about ``2 * sample_size`` of ``total_rows`` rows."""
    return pmod(xxhash64(lit(1), "id"), total_rows + 1) < 2 * sample_size + 64


def _count_rows_per_cell(rows: DataFrame, cells: int) -> np.ndarray:
    counts = dict(rows.groupBy("cell").count().collect())
    return np.array([counts.get(cell, 0) for cell in range(cells)], np.int64)


def _tile_count(counts: np.ndarray) -> Column:
    """Return the tile count for the row's ``cell``, so no tile is far above the mean cell size."""
    tile_size = int(np.clip(2 * counts.mean(), SMALLEST_TILE, LARGEST_TILE))
    return _lookup_by_cell(np.maximum(1, -(-counts // tile_size)))


def _lookup_by_cell(values: np.ndarray) -> Column:
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")[
        col("cell")
    ]


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _ranked(candidates: DataFrame, k: int) -> DataFrame:
    top_k = top_k_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.selectExpr("query_id", "position AS rank", "vec_id", "score", "cell")


def _best(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` ``rows`` for each query.

    Candidates are selected with a matrix product. Its rounding error depends on a row's position in
    the matrix, so candidates are rescored in component order to give equal vectors equal scores.
    """
    results = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0, np.int32),
        )
    ]
    if len(rows) and len(queries):
        rows = _limit_duplicate_vectors(rows.sort_by("id"), k + 1)
        ids = rows["id"].to_numpy()
        cells = rows["cell"].to_numpy()
        vectors = _to_matrix(rows["vector"])
        components = np.ascontiguousarray(vectors.T)
        max_abs = np.abs(vectors).max()
        for batch in queries.to_batches(max(1, SCORES_PER_BATCH // len(rows))):
            query_ids = batch["id"].to_numpy()
            query_vectors = _to_matrix(batch["vector"])
            approx_scores = query_vectors @ components
            cutoff_idx = max(0, len(rows) - k - 1)
            tolerance = (
                1e-15
                * query_vectors.shape[1]
                * max_abs
                * np.abs(query_vectors).sum(axis=1)
            )
            threshold = (
                np.partition(approx_scores, cutoff_idx, axis=1)[:, cutoff_idx]
                - tolerance
            )
            query_idx, row_idx = np.nonzero(~(approx_scores < threshold[:, None]))
            not_self_match = query_ids[query_idx] != ids[row_idx]
            query_idx = query_idx[not_self_match]
            row_idx = row_idx[not_self_match]
            scores = np.zeros(len(row_idx))
            for query_component, row_component in zip(query_vectors.T, components):
                scores += query_component[query_idx] * row_component[row_idx]
            order = np.lexsort((row_idx, -scores, query_idx))
            counts = np.bincount(query_idx)
            top_k = order[
                concat_ranges(sizes_to_bounds(counts)[:-1], np.minimum(counts, k))
            ]
            results.append(
                (
                    query_ids[query_idx[top_k]],
                    ids[row_idx[top_k]],
                    scores[top_k],
                    cells[row_idx[top_k]],
                )
            )
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.table(columns, ["query_id", "vec_id", "score", "cell"])


def _limit_duplicate_vectors(rows: pa.Table, max_copies: int) -> pa.Table:
    """Keep the first ``max_copies`` rows per vector, in order; later copies would lose every tie."""
    vectors = _to_matrix(rows["vector"])
    encoded = as_binary(vectors.ravel(), np.arange(len(rows) + 1) * vectors.shape[1])
    vector_codes = encoded.dictionary_encode().indices.to_numpy()
    counts = np.bincount(vector_codes)
    keep_idx = concat_ranges(
        sizes_to_bounds(counts)[:-1], np.minimum(counts, max_copies)
    )
    return rows.take(np.sort(np.argsort(vector_codes, kind="stable")[keep_idx]))
