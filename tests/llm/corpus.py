"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from tests import brute_force

# Possible input column names that collide with the operators' internal or output columns.
COLLIDING_COLUMN_NAMES = [
    *["id", "line", "label", "row", "part", "score", "size", "count", "n_hit", "a.b"],
    *[
        "shard",
        "slot",
        "row_number",
        "windows",
        "toxic_windows",
        "n_words",
        "spans",
        "item_ids",
    ],
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n--\n",
    "x",
    "\N{GRINNING FACE}\xa0\xc9\x00z",
    "y" * 70_000,
]


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    letters = string.ascii_lowercase
    return [
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` of them replaced by random words."""
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        (edited[index],) = random_words(rng, 1)
    return edited


def documents(spark, rows) -> DataFrame:
    """Create a two-partition ``(doc_id, text)`` DataFrame with every colliding column set to 7."""
    ids, texts = zip(*rows) if rows else ([], [])
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra_columns = dict.fromkeys(
        COLLIDING_COLUMN_NAMES, pa.array([7] * len(ids), pa.int32())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(2)


def connected_component_labels(items, edges) -> dict:
    """Map each item to the smallest item in its connected component."""
    adjacency = defaultdict(set, brute_force.neighbours(edges))
    labels = {}
    for item in sorted(items):
        if item not in labels:
            labels |= dict.fromkeys(brute_force.reachable(item, adjacency), item)
    return labels
