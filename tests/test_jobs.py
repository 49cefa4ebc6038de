"""End-to-end tests for job launching, reporting and output files."""

import subprocess
import sys
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import isnull, lit, raise_error

from edgeloom.jobs import rank_file_stats
from edgeloom.jobs.launcher import main, run_job
from edgeloom.operators.title_search import search
from edgeloom.plans import files, ordering
from tests import brute_force
from tests.samples import (
    SOCIAL_EDGES,
    SOCIAL_IDS,
    ROAD_EDGES,
    ROAD_LABELS,
    make_graph,
    collect_as_dict,
    rows,
    table,
)

CHANGES_SCHEMA = (
    "changed_at timestamp, change_id bigint, op string, src string, dst string"
)
# Runs each argument as a job command line in a separate Spark application.
SECOND_APPLICATION_SCRIPT = """
import sys
from edgeloom.jobs.launcher import main
from edgeloom.session import build_session
build_session("second", {"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"})
for command in sys.argv[1:]:
    main(command.split())
"""


@pytest.fixture
def store(spark, tmp_path):
    def write_parquet(name, data, schema) -> str:
        table(spark, data, schema).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def dump(tmp_path) -> dict:
    """Write a text dump with some deliberately invalid lines and return its job options."""
    vertices = [f"{vertex}\tPage {vertex}" for vertex in SOCIAL_IDS] + [
        "a Page a",
        "a Z",
        "h",
        "",
    ]
    edges = [" ".join(edge) for edge in SOCIAL_EDGES] + ["a h", "a b c"]
    (tmp_path / "vertices.txt").write_text("\n".join(vertices) + "\n")
    (tmp_path / "edges.txt").write_text("\n".join(edges) + "\n")
    filenames = {
        "vertex_file": "vertices.txt",
        "edge_file": "edges.txt",
        "output": "out",
    }
    return {option: str(tmp_path / name) for option, name in filenames.items()}


@pytest.mark.parametrize("name", [None, "", "page-rank"])
def test_rejects_missing_or_unknown_job_name(spark, name):
    with pytest.raises(ValueError, match="expected a job name"):
        run_job(spark, name)
    with pytest.raises(SystemExit) as exc_info:
        main([] if name is None else [name])
    assert exc_info.value.code == 2


def test_cost_report_runs_from_cli(spark, store, tmp_path, capsys):
    nodes = store("nodes", [(1, 0), (2, 0)], "id bigint, val int")
    arcs = store(
        "arcs",
        [*ROAD_EDGES, (2, 10, 1), (2, 1, -5)],
        "src bigint, dst bigint, weight int",
    )
    labels = store("labels", ROAD_LABELS, "id bigint, label string")
    output = tmp_path / "out"
    options = (
        f"--nodes {nodes} --arcs {arcs} --labels {labels} --output {output} --source 2"
    )
    main(["cost-report", *options.split()])

    assert "1 arcs with a null or negative weight" in capsys.readouterr().out
    assert rows(spark.read.parquet(str(output / "unusable_arcs"))) == [(2, 1, -5)]
    report_text = "".join(
        part.read_text() for part in sorted(output.glob("lines/part-*"))
    )
    costs = {"B": 0, "C": 5, "D": 10, "E": 8, "F": 21, "10": 1}
    assert report_text.splitlines() == [
        f"Minimum cost to get from B to {label} is {cost}"
        for label, cost in costs.items()
    ]


def test_social_graph_job_requires_key_columns(spark, store, tmp_path):
    people = store("people", [("a", "Ann", 3)], "id string, name string, age int")
    relationships = store("relationships", [("a",)], "src string")
    with pytest.raises(ValueError, match="dst"):
        run_job(
            spark,
            "social-graph",
            people=people,
            relationships=relationships,
            output=tmp_path,
        )


def test_link_ranking_prints_report_and_writes_input_for_stats_job(spark, dump, capsys):
    run_job(spark, "link-ranking", **dump)
    stdout = capsys.readouterr().out
    assert "Skipped 1 malformed lines" in stdout and "'a b c'" in stdout
    assert "Page g" in stdout and "settles at iteration 14" in stdout

    folder = f"{dump['output']}/distributions"
    stats = rows(rank_file_stats.rank_file_stats(spark, folder=folder))
    stddevs = [0.105061, 0.119047, 0.134834, 0.152791, 0.173396, 0.197283]
    assert [str(row[0]) for row in stats] == [
        "0.70",
        "0.75",
        "0.80",
        "0.85",
        "0.90",
        "0.95",
    ]
    assert [row[1:] for row in stats] == [
        pytest.approx((7, 1, s), abs=1e-6) for s in stddevs
    ]
    rank_file_stats.main([folder])
    assert f"0.95 {'#' * 40} 0.197283 (n=7)" in capsys.readouterr().out


def test_import_accounts_for_every_line_and_is_idempotent(spark, dump):
    run_job(spark, "import-dump", **dump)
    assert rows(run_job(spark, "import-dump", **dump)) == [
        *[("edge", "loaded", 8), ("edge", "malformed", 1), ("edge", "unknown_end", 1)],
        *[("vertex", "blank", 1), ("vertex", "loaded", 7), ("vertex", "malformed", 1)],
        ("vertex", "repeated_id", 2),
    ]

    def read_output(name):
        return rows(spark.read.parquet(f"{dump['output']}/{name}"))

    assert read_output("vertices") == [
        (vertex, f"Page {vertex}") for vertex in SOCIAL_IDS
    ]
    assert read_output("edges") == sorted(SOCIAL_EDGES)
    assert [row[2] for row in read_output("quarantine")] == [
        "a b c",
        "a h",
        "h",
        "a Page a",
        "a Z",
    ]


@pytest.mark.parametrize("job", ["link-ranking", "dump-to-rank-stats", "import-dump"])
def test_missing_input_file_fails_before_writing_output(spark, dump, tmp_path, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_job(spark, job, **{**dump, "edge_file": str(tmp_path / "absent.txt")})
    assert not (tmp_path / "out").exists()


def test_merge_link_changes_is_idempotent(spark, store, tmp_path):
    noon = datetime(2024, 3, 5, 12, tzinfo=UTC)
    events = [
        (1, "remove", *"ab"),
        (2, "add", *"cd"),
        (2, "add", *"cd"),
        (3, "touch", *"ef"),
    ]
    events += [(5, "remove", *"gh"), (4, "add", *"gh"), (6, "add", None, "a")]
    changes = store("changes", [(noon, *event) for event in events], CHANGES_SCHEMA)
    links = store("links", ["ab", "ab", "bb", ("b", None)], "src string, dst string")
    output = str(tmp_path / "out")

    outcomes = run_job(
        spark, "merge-link-changes", links=links, changes=changes, output=output
    )
    assert rows(outcomes) == [
        *[("a", "b", "deleted", 1), ("b", "b", "kept", None)],
        *[("c", "d", "inserted", 2), ("g", "h", "absent", 5)],
    ]
    run_job(
        spark,
        "merge-link-changes",
        links=f"{output}/links",
        changes=changes,
        output=output,
    )
    assert rows(spark.read.parquet(f"{output}/links")) == [("b", "b"), ("c", "d")]
    assert rows(spark.read.parquet(f"{output}/quarantine").select("change_id")) == [
        (3,),
        (6,),
    ]


def test_failed_merge_preserves_table_and_can_be_retried(
    spark, store, tmp_path, monkeypatch
):
    links = store("links", ["ab"], "src string, dst string")
    changes = store(
        "changes", [(datetime(2024, 3, 5, tzinfo=UTC), 1, "add", *"cd")], CHANGES_SCHEMA
    )
    write_once = files.write_once
    rename = files.rename

    def run_merge():
        run_job(
            spark,
            "merge-link-changes",
            links=links,
            changes=changes,
            output=str(tmp_path),
        )

    def failing_write(frame, folder):
        return write_once(
            frame.filter(isnull(raise_error(lit("a made-up crash")))), folder
        )

    def failing_rename(session, source, target):
        if target == links:
            raise OSError("a made-up crash")
        rename(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="made-up"
    ):
        patch.setattr(files, "write_once", failing_write)
        run_merge()
    assert rows(spark.read.parquet(links)) == [("a", "b")]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(files, "rename", failing_rename)
        run_merge()
    run_merge()
    assert rows(spark.read.parquet(links)) == [("a", "b"), ("c", "d")]


def test_link_history_supports_point_in_time_queries(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW", 2)
    events = [(1, 1, "remove", *"ab"), (1, 2, "add", *"ab"), (2, 3, "add", *"ab")]
    events += [(3, 4, "remove", *"ab"), (3, 5, "add", *"cd"), (4, 6, "add", *"ef")]
    timestamped_events = [
        (datetime(2024, 3, day, tzinfo=UTC), *event) for day, *event in events
    ]
    changes = store("changes", timestamped_events, CHANGES_SCHEMA)
    links = store("links", ["ab", "xx"], "src string, dst string")
    options = (
        f"--links {links} --changes {changes} --output {tmp_path} --as-of 2024-03-03"
    )
    main(["link-history", *options.split()])
    select_exprs = ["src", "period", "day(valid_from)", "day(valid_to)"]
    assert rows(
        spark.read.parquet(f"{tmp_path}/history").selectExpr(*select_exprs)
    ) == [
        *[("a", 1, None, 1), ("a", 2, 1, 3)],
        *[("c", 1, 3, None), ("e", 1, 4, None), ("x", 1, None, None)],
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/links_as_of")) == [
        ("c", "d"),
        ("x", "x"),
    ]


def test_title_search_writes_searchable_index(spark, store, tmp_path):
    names = [
        ("a", "Red Fox"),
        ("b", "fox, RED"),
        ("b", "Red 2"),
        ("c", "Fox"),
        ("d", None),
    ]
    vertices = store("vertices", names, "id string, name string")
    edges = store("edges", ["ab", "cb"], "src string, dst string")
    run_job(spark, "title-search", vertices=vertices, edges=edges, output=str(tmp_path))
    index = spark.read.parquet(f"{tmp_path}/index")
    assert index.count() == 6
    assert rows(search(index, "FOX red?").drop("pagerank")) == [(1, "b"), (2, "a")]


def test_stopped_jobs_resume_in_new_spark_application(spark, store, tmp_path):
    nodes = store("nodes", [(vertex,) for vertex in range(1, 7)], "id bigint")
    arcs = store("arcs", ROAD_EDGES, "src bigint, dst bigint, weight int")
    commands = [
        f"pagerank --vertices {nodes} --edges {arcs} --output {tmp_path} --stop-after 6",
        f"shortest-paths --nodes {nodes} --arcs {arcs} --output {tmp_path} --stop-after 3",
    ]
    for command in commands:
        main(command.split())
    assert not {"ranks", "routes"} & {path.name for path in tmp_path.iterdir()}

    argv = [sys.executable, "-c", SECOND_APPLICATION_SCRIPT, *commands]
    subprocess.run(argv, cwd=Path(__file__).parents[1], check=True, timeout=600)
    ranks = collect_as_dict(spark.read.parquet(f"{tmp_path}/ranks"))
    assert ranks == pytest.approx(brute_force.page_ranks(range(1, 7), ROAD_EDGES))
    assert collect_as_dict(
        spark.read.parquet(f"{tmp_path}/routes")
    ) == brute_force.dijkstra_routes(ROAD_EDGES, 1)


def test_partition_graph_overwrites_stale_shards_and_reports_edge_cut(
    spark, tmp_path, capsys
):
    cliques = [
        (a, b) for a in range(12) for b in range(12) if a != b and a // 6 == b // 6
    ]
    graph = make_graph(spark, [*cliques, (0, 6), (0, 6), (1, 1)], ids=range(13))
    options = {name: str(tmp_path / name) for name in ("vertices", "edges", "output")}
    graph.vertices.write.parquet(options["vertices"])
    graph.edges.write.parquet(options["edges"])
    # Simulate a stale partition left by an earlier run with more shards.
    graph.ids.write.parquet(f"{options['output']}/vertices/shard=5")

    counts = run_job(spark, "partition-graph", **options, shards=2)
    shards = collect_as_dict(spark.read.parquet(f"{options['output']}/vertices"))
    assert (
        shards == collect_as_dict(counts.select("id", "shard"))
        and 5 <= sum(shards.values()) <= 8
    )
    edges = sorted((a, b, shards[b], shards[a]) for a, b in [*cliques, (0, 6)])
    assert rows(spark.read.parquet(f"{options['output']}/edges")) == edges
    cut_ratio = sum(dst_shard != src_shard for *_, dst_shard, src_shard in edges) / len(
        edges
    )
    assert f"{cut_ratio:.1%} of the edges are cut" in capsys.readouterr().out


def test_route_backbone_pruning_is_idempotent(spark, tmp_path):
    make_graph(
        spark, [*ROAD_EDGES, (1, 4, 9), (1, 5, 6), (1, 2, 7)]
    ).edges.write.parquet(f"{tmp_path}/in")
    run_job(spark, "route-backbone", arcs=f"{tmp_path}/in", output=f"{tmp_path}/first")
    backbone_path = f"{tmp_path}/first/backbone"
    assert rows(spark.read.parquet(backbone_path)) == sorted([*ROAD_EDGES, (1, 4, 9)])
    rerun_df = run_job(
        spark, "route-backbone", arcs=backbone_path, output=f"{tmp_path}/second"
    )
    assert rerun_df.filter("NOT kept").isEmpty()
