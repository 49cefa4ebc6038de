"""Generate small synthetic tables with nulls, duplicates, ties, boundary values and edge-case strings."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

# Includes IDs that differ only in case, padding or Unicode normalization form, and two that sort
# in opposite order in UTF-8 and UTF-16.
TEXT_IDS = [
    *["", " ", "1", "01", "10", "9", "A", "a", "\N{LATIN SMALL LETTER E WITH ACUTE}"],
    *["e\N{COMBINING ACUTE ACCENT}", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"],
    *["o'x", "a\\", "null", "%s", "a\x00", "\N{ZERO WIDTH NO-BREAK SPACE}z"],
    *(f"k{i}" for i in range(22)),
]
NUMBER_IDS = [-(2**63), 2**63 - 1, 2**32 + 1, -1, 0, 100, *range(9, 35)]
EDGE_CASE_NAMES = [
    None,
    "",
    " x",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
    "a,b]",
    "%d",
]
INT_BOUNDARY_VALUES = [None, -(2**31), 2**31 - 1]
FIELD_SEPARATORS = [" ", "\t", "  ", "\x0b", "\f", " \t"] * 3 + [
    "\xa0",
    "\x85",
    "\N{LINE SEPARATOR}",
]
RANK_FILE_NAMES = ["dist_0.70.txt"] * 3 + [
    "dist_9.99.txt",
    "dist_0.7.txt",
    "dist_0.70.txt ",
    ".hidden",
]
RANK_STRINGS = (
    "1 1 2 0.5 8e0 007 1E+2 3.9999999999999996 0 1e-400 1e400 +1 .5 1f 0x1p3".split()
)


def write_edge_case_tables(folder: Path, like: str, seed: int = 1) -> str:
    """Write the thirteen graph tables to ``folder``, using the schemas of the tables in ``like``."""
    random = Random(seed)
    generators = (
        _generate_link_graph,
        _generate_text_files,
        _generate_weighted_graph,
        _generate_social_graph,
        _generate_new_links,
    )
    for name, rows in (
        table for generate in generators for table in generate(random).items()
    ):
        schema = pq.read_schema(f"{like}/{name}.parquet")
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def _random_text_id(random: Random) -> str | None:
    if random.random() < 0.06:
        return random.choice([None, "unknown"])
    return random.choice(TEXT_IDS[: random.choice([6, 18, len(TEXT_IDS)])])


def _generate_link_graph(random: Random) -> dict[str, list]:
    def random_timestamp() -> datetime:
        offset = timedelta(
            minutes=30 * random.randrange(9), microseconds=random.choice([0, 0, -1])
        )
        return datetime(2024, 3, 9, 22, tzinfo=UTC) + offset

    def random_edge() -> tuple:
        return _random_text_id(random), _random_text_id(random)

    ops = ["add"] * 5 + ["remove"] * 4 + [None, "ADD"]
    changes = [
        (i, random_timestamp(), random.choice(ops), *random_edge())
        for i in range(-5, 155)
    ]
    near_duplicate_links = [
        (a, b) for a in TEXT_IDS[-5:] for b in TEXT_IDS[:9] if random.random() < 0.9
    ]
    ids = TEXT_IDS + [_random_text_id(random) for _ in range(25)]
    return {
        "articles": [(vertex, random.choice(EDGE_CASE_NAMES)) for vertex in ids],
        "links": [random_edge() for _ in range(130)] + near_duplicate_links,
        "link_changes": random.sample(changes + changes[::6], len(changes) + 20),
    }


def _generate_new_links(random: Random) -> dict[str, list]:
    edges = [(_random_text_id(random), _random_text_id(random)) for _ in range(20)]
    edges += [(f"feeder {i % 12}", "pushed") for i in range(20)]
    return {"new_links": [(i, *edge) for i, edge in enumerate(edges)]}


def _generate_text_files(random: Random) -> dict[str, list]:
    def random_line() -> str:
        fields = random.choices(TEXT_IDS, k=random.choice([2] * 9 + [0, 1, 3]))
        return random.choice(FIELD_SEPARATORS).join(fields) + random.choice(
            ["", "", " \f"]
        )

    def random_rank() -> str:
        rank_text = random.choice([*RANK_STRINGS, repr(random.random())])
        return rank_text + random.choice(["", "", " \t", "\f"])

    return {
        "vertex_lines": [(i, random_line()) for i in range(80)],
        "edge_lines": [(i, random_line()) for i in range(160)],
        "rank_lines": [
            (i, random.choice(RANK_FILE_NAMES), random_rank()) for i in range(400)
        ],
    }


def _generate_weighted_graph(random: Random) -> dict[str, list]:
    weights = [0, 0, 1, 1, 1, 2, 2, 3, *INT_BOUNDARY_VALUES]
    node_ids = [NUMBER_IDS[0], *random.choices(NUMBER_IDS, k=30)]
    arcs = [
        (*random.choices(NUMBER_IDS, k=2), random.choice(weights)) for _ in range(110)
    ]
    return {
        "nodes": [
            (vertex, random.choice([1, 5, 7, *INT_BOUNDARY_VALUES]))
            for vertex in node_ids
        ],
        "arcs": arcs + [(NUMBER_IDS[0], target, 1) for target in (9, 10)],
        "node_labels": [
            (vertex, random.choice(EDGE_CASE_NAMES) or "") for vertex in NUMBER_IDS[::2]
        ],
        "landmarks": [
            (vertex,) for vertex in (NUMBER_IDS[0], NUMBER_IDS[1], 9, 9, 20, 777)
        ],
    }


def _generate_social_graph(random: Random) -> dict[str, list]:
    ages = [-1, 0, 30, 44, 120, 121, *INT_BOUNDARY_VALUES]
    relationship_types = ["friend", "follow"] * 3 + [None, "Friend"]
    ids = TEXT_IDS + [_random_text_id(random) for _ in range(30)]
    return {
        "people": [
            (person, random.choice(EDGE_CASE_NAMES), random.choice(ages))
            for person in ids
        ],
        "relationships": [
            (
                _random_text_id(random),
                _random_text_id(random),
                random.choice(relationship_types),
            )
            for _ in range(260)
        ],
    }
