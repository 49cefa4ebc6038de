"""Sparse-matrix block partitioning of a large graph, so loops shuffle arrays instead of rows.

Vertices are hash-partitioned into blocks along with their out-edges. During setup, every block
tells the others which of their vertices it links to. After that a superstep needs no ids: a block
sends another a single array, with one value per linked vertex in the agreed order. Spark shuffles
these messages and cogroups them with the edges, which are never reshuffled, and NumPy does the
per-block computation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from edgeloom.graph import Graph
from edgeloom.plans.sessions import (
    add_to_worker_pythonpath,
    moved,
    get_isolated_session,
)
from edgeloom.plans.sizing import is_file_scan, is_small, parallelism, width_for
from edgeloom.plans.storage import Materialized, checkpoint, materialize
from edgeloom.plans.unions import union_all

# Target number of edges and vertices per block, and the factor by which a hub may exceed it.
BLOCK_ROWS = 2**22
MAX_BLOCK_SKEW = 3
# Fewer edges do not justify Python's startup cost; more blocks would leave messages nearly empty.
FEWEST_EDGES = 2**18
MAX_BLOCKS = 4096
STEPS_PER_CHECKPOINT = 12

_MESSAGE_SCHEMA = "block int, sender int, name string, data binary"
_SETTINGS = {
    # Every shuffle must match the partitioning of the stored edges.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A single message can be several megabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "16",
}

# The receiving block's number, the message name and a serialized array.
BlockMessage = tuple[int, str, bytes]


class Inbox:
    """The messages a task received for block ``number``, out of ``blocks`` blocks in total."""

    def __init__(self, number: int, blocks: int, *tables: pa.Table):
        self.number = number
        self.blocks = blocks
        self._parcels = defaultdict(dict)
        for table in tables:
            for sender, name, data in zip(
                table["sender"], table["name"], table["data"]
            ):
                self._parcels[name.as_py()][sender.as_py()] = data.as_buffer()

    def packed(self, name: str) -> list[tuple[int, pa.Buffer]]:
        """Return the serialized ``name`` messages as ``(sender, data)``, sorted by sender."""
        return sorted(self._parcels[name].items())

    def read(self, name: str) -> np.ndarray:
        """Decode all ``name`` messages and concatenate their arrays in sender order."""
        return np.concatenate([_unpack(data) for _, data in self.packed(name)])

    def keep(self, **arrays: np.ndarray) -> list[BlockMessage]:
        """Encode ``arrays`` as messages from this block to itself."""
        return [
            encode_message(self.number, name, values) for name, values in arrays.items()
        ]

    def keep_unread(self, *names: str) -> list[BlockMessage]:
        """Carry this block's retained ``names`` messages forward without decoding them."""
        retained = ((name, data) for name in names for _, data in self.packed(name))
        return [(self.number, name, data.to_pybytes()) for name, data in retained]

    def tell_all(self, name: str, values: np.ndarray) -> list[BlockMessage]:
        """Broadcast a small array of ``values`` to every block."""
        return [encode_message(peer, name, values) for peer in range(self.blocks)]


class Block(Inbox):
    """An inbox with the block's ``size`` vertices, indexed from 0, and their out-edges.

    Edges are stored as the parallel arrays ``sources`` and ``targets``. ``targets`` is sorted and
    indexes the distinct vertices that this block links to. ``receivers`` lists the local vertices
    that each block links to. Their bounds arrays hold the start offset of each block's slice.
    """

    def __init__(self, number: int, blocks: int, *tables: pa.Table):
        super().__init__(number, blocks, *tables)
        self.out_degree, self.sources = self.read("_degrees"), self.read("_sources")
        self.size, edge_counts = len(self.out_degree), self.read("_links")
        self.targets = np.repeat(np.arange(len(edge_counts)), edge_counts)
        self.receivers = np.cumsum(self.read("_gaps"))
        self.target_bounds = self.read("_target_bounds")
        self.receiver_bounds = self.read("_receiver_bounds")

    def push_sums(
        self, name: str, values: np.ndarray, kind: type = np.float64
    ) -> list[BlockMessage]:
        """Send every target the sum of its sources' ``values``, cast to the dtype ``kind``."""
        sums = np.bincount(self.targets, values[self.sources]).astype(kind)
        return _split_into_messages(name, sums, self.target_bounds)

    def pushed(self, name: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each sender of ``name``, yield the local vertices it links to and its array."""
        for sender, data in self.packed(name):
            yield self.receivers[
                slice(*self.receiver_bounds[sender : sender + 2])
            ], _unpack(data)

    def pushed_sums(self, name: str) -> np.ndarray:
        """Return each vertex's sum over its incoming edges, after :meth:`push_sums`."""
        sums = np.zeros(self.size)
        for receivers, values in self.pushed(name):
            sums[receivers] += values
        return sums

    def offer(self, name: str, values: np.ndarray) -> list[BlockMessage]:
        """Send every block the ``values`` of the vertices that it links to."""
        return _split_into_messages(name, values[self.receivers], self.receiver_bounds)

    def offered(self, name: str) -> np.ndarray:
        """Return the value of each edge's target, after :meth:`offer`."""
        return self.read(name)[self.targets]

    def cast_votes(self, labels: np.ndarray) -> list[BlockMessage]:
        """Send each vertex's label as a vote to its in- and out-neighbours."""
        targets, voted_labels, votes = _aggregate_votes(
            self.targets, labels[self.sources]
        )
        bounds = np.searchsorted(targets, self.target_bounds)
        return [
            *_split_into_messages("_choices", np.bincount(targets), self.target_bounds),
            *_split_into_messages("_chosen", voted_labels, bounds),
            *_split_into_messages("_votes", votes, bounds),
            *self.offer("_offered", labels),
            *self.keep(labels=labels),
        ]

    def count_votes(self, own_votes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(vertices, labels, votes)``, including each vertex's own label."""
        vote_receivers = np.repeat(self.receivers, self.read("_choices"))
        local_votes = np.repeat([1, own_votes], [len(self.sources), self.size])
        return _aggregate_votes(
            np.concatenate([vote_receivers, self.sources, np.arange(self.size)]),
            np.concatenate(
                [self.read("_chosen"), self.offered("_offered"), self.read("labels")]
            ),
            np.concatenate([self.read("_votes"), local_votes]),
        )


class Blocks:
    """The checkpointed blocks from :func:`partition_into_blocks`. Use it as a context manager."""

    def __init__(
        self, vertices: DataFrame, edges: DataFrame, blocks: int, distinct: bool
    ):
        self._caller = vertices.sparkSession
        self._blocks = blocks
        self.id_type = vertices.schema["id"].dataType.simpleString()
        add_to_worker_pythonpath(self._caller)
        shuffle_conf = {"spark.sql.shuffle.partitions": str(blocks)}
        self._spark = get_isolated_session(self._caller, _SETTINGS | shuffle_conf)
        # Pick one key per partition: hashing block numbers would collide and leave tasks empty.
        candidates = self._spark.range(0, 64 * blocks, 1, 1).selectExpr(
            "int(id) AS key"
        )
        min_keys = (
            candidates.groupBy(pmod(F.hash("key"), lit(blocks))).min("key").collect()
        )
        self._keys = sorted(key for _, key in min_keys)
        keys = expr(f"array({', '.join(map(str, self._keys))})")

        vertices = moved(vertices, self._spark).selectExpr("string(id) AS id", "seed")
        vertices = vertices.select(
            keys[_block_partition_expr("id", blocks)].alias("block"), "id", "seed"
        )
        placeholders = self._spark.range(0, blocks, 1, 1).select(
            keys[col("id")], *[lit(None)] * 2
        )
        edges = (
            moved(edges, self._spark)
            .withColumn("block", keys[_block_partition_expr("src", blocks)])
            .repartition(blocks, "block")
            .withColumn("peer", _block_partition_expr("dst", blocks))
        )
        index_udf = self._posting(partial(_index_block_edges, distinct=distinct))
        messages = self._cogroup(
            union_all([vertices, placeholders]), edges, index_udf, _MESSAGE_SCHEMA
        )
        for task in (_resolve_remote_targets, _drop_unknown_targets):
            messages = messages.groupBy("block").applyInArrow(
                _as_keyed_udf(self._posting(task)), _MESSAGE_SCHEMA
            )
        staged = materialize(messages)
        partitioned = staged.frame.repartition(blocks, "block").sortWithinPartitions(
            "block"
        )
        self._stored = checkpoint(partitioned, blocks)
        staged.release()

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.release()

    def release(self) -> None:
        """Delete the blocks' files. Results materialized from them stay readable."""
        self._stored.release()

    def step(
        self, messages: DataFrame | None, task: Callable[..., Iterable[BlockMessage]]
    ) -> DataFrame:
        """Run ``task`` on each :class:`Block` with its ``messages`` and return the new messages."""
        edges = self._stored.frame.where("name <> '_ids'")
        step_udf = self._posting(lambda *args: task(Block(*args)))
        if messages is None:
            return edges.groupBy("block").applyInArrow(
                _as_keyed_udf(step_udf), _MESSAGE_SCHEMA
            )
        return self._cogroup(messages, edges, step_udf, _MESSAGE_SCHEMA)

    def loop(
        self,
        task: Callable[[int, Block], Iterable[BlockMessage]],
        finalize: Callable[[int, Block], dict[str, np.ndarray]],
        schema: str,
        *,
        limit: int | None = None,
        while_sent: str | None = None,
        **metrics: Column,
    ) -> Materialized:
        """Run ``task`` up to ``limit`` times, then materialize the :meth:`rows` from ``finalize``.

        Both receive the number of completed steps. At each checkpoint, the loop also stops if
        ``while_sent`` is set and no message has that name.
        """
        messages, current = None, None
        for completed in count():
            if completed == limit:
                break
            if completed and completed % STEPS_PER_CHECKPOINT == 0:
                sent_count = count_if(col("name") == lit(while_sent))
                previous = current
                current = materialize(messages, sent=sent_count)
                if previous:
                    previous.release()
                messages = current.frame
                if while_sent and not current.metrics["sent"]:
                    break
            messages = self.step(messages, partial(task, completed))
        result = self.rows(messages, partial(finalize, completed), schema, **metrics)
        if current:
            current.release()
        return result

    def rows(
        self,
        messages: DataFrame,
        task: Callable[[Block], dict[str, np.ndarray]],
        schema: str,
        **metrics: Column,
    ) -> Materialized:
        """Materialize the columns that ``task`` returns for each block, filling in ``id``."""
        spark_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(spark_schema)
        keys = self._keys

        def build_rows(key: tuple, received: pa.Table, edges: pa.Table) -> pa.Table:
            block = Block(keys.index(key[0].as_py()), len(keys), received, edges)
            columns = task(block) | {"id": _read_block_ids(block)}
            return pa.table({name: columns[name] for name in arrow_schema.names}).cast(
                arrow_schema
            )

        result = self._cogroup(messages, self._stored.frame, build_rows, spark_schema)
        return materialize(result, self._caller, **metrics)

    def _posting(
        self, task: Callable[..., Iterable[BlockMessage]]
    ) -> Callable[..., pa.Table]:
        keys = self._keys

        def emit_messages(key: tuple, *tables: pa.Table) -> pa.Table:
            block_index = keys.index(key[0].as_py())
            receivers, names, data = zip(*task(block_index, len(keys), *tables))
            pa.default_memory_pool().release_unused()
            return pa.table(
                {
                    "block": pa.array(
                        [keys[receiver] for receiver in receivers], pa.int32()
                    ),
                    "sender": pa.array([block_index] * len(names), pa.int32()),
                    "name": pa.array(names),
                    "data": pa.array(data, pa.binary()),
                }
            )

        return emit_messages

    @staticmethod
    def _cogroup(one: DataFrame, other: DataFrame, task: Callable, schema) -> DataFrame:
        cogrouped = one.groupBy("block").cogroup(other.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda key, left, right: task(key, left, right), schema
        )


def partition_into_blocks(
    graph: Graph, simple: bool = False, seed: Column | None = None, weight: int = 1
) -> Blocks | None:
    """Partition a large graph into blocks, or return ``None`` if adjacency lists suit it better.

    That is the case for a small graph, for ids other than strings and integers, and when a vertex's
    out-edges would overflow its block. With ``simple``, self-loops and duplicate edges are dropped.
    ``seed`` is an integer per vertex, which tasks can read as ``seeds``. For a loop that needs
    ``weight`` times the usual memory, the block size is reduced by that factor.
    """
    id_types = (StringType(), LongType(), IntegerType())
    if graph.vertices.schema["id"].dataType not in id_types or is_small(graph.edges):
        return None
    edges = (
        graph.listed_pairs.where("src <> dst")
        if simple
        else graph.listed_pairs.dropna()
    )
    temp_tables = [] if is_file_scan(edges) else [materialize(edges)]
    edges, edge_count = (
        (temp_tables[0].frame, temp_tables[0].rows)
        if temp_tables
        else (edges, edges.count())
    )
    edges = edges.selectExpr("string(src) AS src", "string(dst) AS dst")
    try:
        if edge_count < FEWEST_EDGES:
            return None
        seeds = (lit(0) if seed is None else seed).cast("bigint").alias("seed")
        temp_tables.append(vertices := materialize(graph.vertices.select("id", seeds)))
        min_blocks = math.ceil((edge_count + vertices.rows) * weight / BLOCK_ROWS)
        num_blocks = max(min_blocks, width_for(parallelism(edges.sparkSession), 0))
        max_rows = MAX_BLOCK_SKEW * BLOCK_ROWS
        oversized = (
            edges.groupBy(_block_partition_expr("src", num_blocks))
            .count()
            .where(col("count") > max_rows)
        )
        if num_blocks > MAX_BLOCKS or (edge_count > max_rows and oversized.count()):
            return None
        return Blocks(vertices.frame, edges, num_blocks, simple)
    finally:
        for table in temp_tables:
            table.release()


def encode_message(receiver: int, name: str, values: np.ndarray) -> BlockMessage:
    """Flatten ``values``, group their bytes by significance and compress them losslessly."""
    byte_planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    header = values.dtype.char.encode() + len(byte_planes).to_bytes(8)
    return receiver, name, header + pa.compress(byte_planes, "zstd", asbytes=True)


def argmax_per_vertex(vertices: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of each vertex's first maximum. ``vertices`` must be sorted and gapless."""
    max_scores = np.maximum.reduceat(
        scores, np.flatnonzero(np.diff(vertices, prepend=-1))
    )
    indices = np.flatnonzero(scores == max_scores[vertices])
    return indices[np.diff(vertices[indices], prepend=-1) > 0]


def _unpack(data: pa.Buffer) -> np.ndarray:
    header = data[:9].to_pybytes()
    dtype = np.dtype(chr(header[0]))
    size = int.from_bytes(header[1:])
    byte_planes = np.frombuffer(pa.decompress(data[9:], size, "zstd"), np.uint8)
    return np.stack(byte_planes.reshape(dtype.itemsize, -1), axis=1).ravel().view(dtype)


def _serialize_ids(ids: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    options = {"compression": "zstd", "use_dictionary": False}
    pq.write_table(
        pa.table({"id": ids}), sink, column_encoding="DELTA_BYTE_ARRAY", **options
    )
    return sink.getvalue().to_pybytes()


def _deserialize_ids(data: pa.Buffer) -> pa.Array:
    return (
        pq.ParquetFile(pa.BufferReader(data))
        .read(use_threads=False)["id"]
        .combine_chunks()
    )


def _read_block_ids(inbox: Inbox) -> pa.Array:
    return _deserialize_ids(inbox.packed("_ids")[0][1])


def _split_into_messages(
    name: str, values: np.ndarray, bounds: np.ndarray
) -> list[BlockMessage]:
    return [
        encode_message(peer, name, values[start:end])
        for peer, (start, end) in enumerate(pairwise(bounds))
    ]


def _block_partition_expr(column: str, blocks: int) -> Column:
    return expr(f"int(pmod(xxhash64(0, {column}), {blocks}))")


def _as_keyed_udf(
    task: Callable[..., pa.Table],
) -> Callable[[tuple, pa.Table], pa.Table]:
    """Wrap ``task``, since Spark passes the group key only if a parameter is declared for it."""
    return lambda key, table: task(key, table)


def _aggregate_votes(
    vertices: np.ndarray, labels: np.ndarray, votes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ``(vertex, label)`` pairs with their summed ``votes``."""
    label_range = int(labels.max(initial=0)) + 1
    pairs, inverse = np.unique(vertices * label_range + labels, return_inverse=True)
    return *np.divmod(pairs, label_range), np.bincount(inverse, votes).astype(np.int64)


def _index_block_edges(
    number: int, blocks: int, vertices: pa.Table, edges: pa.Table, distinct: bool
) -> Iterator[BlockMessage]:
    """Index a block's vertices and targets. Both are sorted, so task retries are deterministic."""
    vertices = vertices.drop_null().combine_chunks().sort_by("id")
    ids = vertices["id"].combine_chunks()
    sources = pc.index_in(edges["src"], ids)
    edges = edges.select(["peer", "dst"]).append_column("source", sources).drop_null()
    encoded_dst = edges["dst"].combine_chunks().dictionary_encode()
    codes = encoded_dst.indices.to_numpy()
    peers = np.zeros(len(encoded_dst.dictionary), np.int32)
    peers[codes] = edges["peer"].to_numpy()
    targets = pa.record_batch({"peer": peers, "id": encoded_dst.dictionary})
    order = pc.sort_indices(
        targets, [("peer", "ascending"), ("id", "ascending")]
    ).to_numpy()
    pairs = np.sort(np.argsort(order)[codes] << 32 | edges["source"].to_numpy())
    if distinct:
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    bounds = np.searchsorted(peers[order], np.arange(blocks + 1))
    for peer, (start, end) in enumerate(pairwise(bounds)):
        yield peer, "_wanted", _serialize_ids(
            encoded_dst.dictionary.take(order[start:end])
        )
    yield number, "_ids", _serialize_ids(ids)
    yield from Inbox(number, blocks).keep(
        seeds=vertices["seed"].to_numpy(),
        _sources=pairs.astype(np.int32),
        _links=np.bincount(pairs >> 32).astype(np.int32),
        _target_bounds=bounds,
    )


def _resolve_remote_targets(*given) -> Iterator[BlockMessage]:
    """Look up the ids that other blocks link to, and reply with which of them exist."""
    inbox = Inbox(*given)
    requested_ids = [_deserialize_ids(data) for _, data in inbox.packed("_wanted")]
    bounds = np.cumsum([0, *map(len, requested_ids)])
    indices = (
        pc.index_in(pa.concat_arrays(requested_ids), _read_block_ids(inbox))
        .fill_null(-1)
        .to_numpy()
    )
    yield from _split_into_messages("_known", indices >= 0, bounds)
    yield from inbox.keep_unread(
        "_ids", "seeds", "_sources", "_links", "_target_bounds"
    )
    yield from inbox.keep(
        _gaps=np.diff(indices[indices >= 0], prepend=0).astype(np.int32),
        _receiver_bounds=np.searchsorted(np.flatnonzero(indices >= 0), bounds),
    )


def _drop_unknown_targets(*given) -> Iterator[BlockMessage]:
    inbox = Inbox(*given)
    is_known = inbox.read("_known")
    edge_counts = inbox.read("_links")
    sources = inbox.read("_sources")[np.repeat(is_known, edge_counts)]
    yield from inbox.keep_unread("_ids", "seeds", "_gaps", "_receiver_bounds")
    yield from inbox.keep(
        _sources=sources,
        _links=edge_counts[is_known],
        _degrees=np.bincount(sources, minlength=len(inbox.read("seeds"))).astype(
            np.int32
        ),
        _target_bounds=np.searchsorted(
            np.flatnonzero(is_known), inbox.read("_target_bounds")
        ),
    )
