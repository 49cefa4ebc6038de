"""Tests for reading and writing text files. The malformed lines are synthetic test data."""

from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException, PySparkException

from edgeloom.sources.graph_text import read_edges, read_vertices
from edgeloom.sources.line_tables import write_lines_to_file, write_lines_to_folder
from edgeloom.sources.rank_files import (
    parse_rank_lines,
    read_rank_distributions,
    write_rank_distributions,
)
from tests.samples import get_executed_plan, rows, table

LOW, HIGH = Decimal("0.70"), Decimal("0.85")


def write(path, *lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    return str(path)


def test_read_vertices_preserves_whitespace_inside_names(spark, tmp_path):
    lines = [
        "1\tNew  York\tCity",
        "",
        "3",
        " \f02 x\x0b",
        "4\u00a0y",
        "5 \u00a0z \u2028",
    ]
    vertices = read_vertices(
        spark, write(tmp_path / "v.txt", *lines), on_malformed="drop"
    )
    assert rows(vertices) == [
        ("02", "x"),
        ("1", "New  York\tCity"),
        ("5", "\u00a0z \u2028"),
    ]


def test_read_edges_requires_exactly_two_fields(spark, tmp_path):
    path = write(tmp_path / "e.txt", "8 9 ", "5 6 7", "3", " \t", "8\t9", "x x")
    assert rows(read_edges(spark, path, on_malformed="drop")) == [("8", "9")] * 2 + [
        ("x", "x")
    ]


@pytest.mark.parametrize("read", [read_vertices, read_edges])
def test_strict_mode_raises_on_malformed_lines_and_skips_blank_lines(
    spark, tmp_path, read
):
    assert rows(read(spark, write(tmp_path / "good.txt", "1 2", " ", ""))) == [
        ("1", "2")
    ]
    with pytest.raises(PySparkException, match="malformed line: lonely"):
        read(spark, write(tmp_path / "bad.txt", "1 2", "lonely")).count()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path / "absent.txt"))
    with pytest.raises(ValueError, match="on_malformed"):
        read(spark, str(tmp_path / "good.txt"), on_malformed="ignore")


def test_write_lines_to_file_preserves_leading_bom_character(spark):
    path = write_lines_to_file(table(spark, [("\ufeff1 a",)], "line string"))
    assert rows(read_vertices(spark, path)) == [("\ufeff1", "a")]


def test_rank_reader_supports_flat_and_partitioned_layouts_and_skips_invalid_input(
    spark, tmp_path
):
    invalid_lines = [
        "",
        "NaN",
        "Infinity",
        "1,5",
        "1.",
        ".5",
        "-1",
        "0",
        "1e999",
        "1d",
        "2\u2028",
        "1.2.3",
    ]
    write(tmp_path / "dist_0.70.txt", "0.5", " \t15E-1 ", *invalid_lines)
    write(tmp_path / "damping=0.85" / "part-0.txt", "2")
    for ignored_path in (
        "dist_0.85.txt.bak",
        "dist_0.9.txt",
        "old/dist_0.95.txt",
        "damping=0.85/a.log",
    ):
        write(tmp_path / ignored_path, "7")
    ranks = read_rank_distributions(spark, str(tmp_path))
    assert rows(ranks) == [(LOW, 0.5), (LOW, 1.5), (HIGH, 2.0)]
    assert get_executed_plan(ranks.filter("damping = 0.85")).count("FileScan") == 1
    assert read_rank_distributions(spark, str(tmp_path / "damping=0.85")).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_rank_distributions(spark, str(tmp_path / "absent"))


def test_rank_lines_parse_identically_from_dataframe_and_files(spark):
    file_names = [
        "dist_0.70.txt",
        "damping=0.85",
        "_SUCCESS",
        "dist_0x70.txt",
        "a b%[1]:*.txt",
        "",
    ]
    lines_df = table(
        spark, [(name, "3") for name in file_names], "file_name string, line string"
    )
    assert rows(parse_rank_lines(lines_df)) == [(LOW, 3.0)]
    assert rows(read_rank_distributions(spark, write_lines_to_folder(lines_df))) == [
        (LOW, 3.0)
    ]


def test_written_ranks_round_trip_exactly_and_overwrite_only_previous_ranks(
    spark, tmp_path
):
    schema = "damping decimal(3,2), pagerank double"
    notes_path = write(tmp_path / "notes.txt", "keep")
    write_rank_distributions(table(spark, [(HIGH, 9.0)], schema), str(tmp_path))
    ranks = [(LOW, value) for value in (5e-324, 1e-7, 0.1 + 0.2, 1 / 3, 1 / 3, 1.5e300)]
    output_dir = write_rank_distributions(table(spark, ranks, schema), str(tmp_path))
    assert rows(read_rank_distributions(spark, output_dir)) == ranks
    assert rows(read_rank_distributions(spark, str(tmp_path))) == ranks
    assert (tmp_path / "distributions" / "damping=0.70").is_dir()
    assert spark.read.text(notes_path).count() == 1
