"""Test that the filter cascade is exact over its universe and rules override the blocklist. Hosts are fictitious."""

import random

import pytest
from pyspark.sql.functions import col

from edgeloom.llm.queries import URL_RULES
from edgeloom.llm.url_filter import MAX_CASCADE_BYTES, build_cascade, judge_urls
from tests.samples import get_executed_plan, rows, table

# Each case is a URL followed by its expected host, path, rule and verdict.
URL_FILTER_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("bad.net/x", "", "", None, "allow"),
    ("http://BAD.net", "bad.net", "", None, "block"),
    ("http://a.b.bad.net/A/b?c/d#e", "a.b.bad.net", "/A/b", None, "block"),
    ("http://notbad.net#http://bad.net/", "notbad.net", "", None, "allow"),
    ("http://bad.net.io/", "bad.net.io", "/", None, "allow"),
    ("http://bad.org/x\ny", "bad.org", "/x\ny", "org/", "allow"),
    ("http://bad.org?x", "bad.org", "", None, "block"),
    (
        "://\xc9.Example.org/en/12",
        "\xc9.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
    ("http://com/de/", "com", "/de/", "com/de/", "block"),
    ("http://x.com/DE/", "x.com", "/DE/", None, "allow"),
    (
        "http://" + "a." * 40_000 + "bad.net",
        "a." * 40_000 + "bad.net",
        "",
        None,
        "block",
    ),
]


def test_multi_level_cascade_has_no_false_positives_or_negatives(spark):
    universe_df = spark.range(0, 3000, 1, 2).selectExpr("id", "string(id) AS key")
    blocklist_df = spark.range(0, 4000, 7, 1).selectExpr("string(id) AS key")
    cascade = build_cascade(
        blocklist_df, universe_df.union(universe_df), bits_per_key=4
    )
    assert len(cascade.levels) >= 4
    matched_df = universe_df.filter(cascade.contains(col("key"))).select("id")
    assert rows(matched_df) == [(n,) for n in range(0, 3000, 7)]


@pytest.mark.parametrize("largest_bytes", [MAX_CASCADE_BYTES, 0])
def test_rules_take_precedence_over_blocklist(spark, largest_bytes):
    page_rows = [(n, url, 7, 7) for n, (url, *_) in enumerate(URL_FILTER_CASES)]
    pages_df = table(spark, 2 * page_rows, "number int, url string, host int, key int")
    blocklist_df = table(
        spark, zip(["Bad.net", "bad.net", "bad.org", "", None]), "domain string"
    )
    verdicts_df = judge_urls(pages_df, blocklist_df, URL_RULES, largest_bytes)
    result_df = verdicts_df.select("number", "url", "host", "path", "rule", "verdict")
    assert [row[1:] for row in rows(result_df)] == [
        row for row in URL_FILTER_CASES for _ in range(2)
    ]
    assert ("Join" in get_executed_plan(result_df)) == (largest_bytes == 0)


def test_cascade_size_grows_sublinearly_with_universe(spark):
    def get_cascade_bytes(n_keys: int) -> int:
        blocklist_df, universe_df = (
            spark.range(n).selectExpr("string(id) AS key") for n in (1000, n_keys)
        )
        return 8 * sum(map(len, build_cascade(blocklist_df, universe_df).levels))

    assert get_cascade_bytes(1_000_000) < min(2 * get_cascade_bytes(100_000), 3000)


def test_random_url_verdicts_match_reference_implementation(spark):
    rng = random.Random(19)
    blocklist = ["bad.net", "bad.org", "x.example.com"]
    labels = ["x", "bad", "Example", "anexample", ""]
    suffixes = ["org", "com", "NET", "org.uk"]
    paths = [
        "",
        "/",
        "/es/",
        "/es",
        "/en/1",
        "/en/12",
        "/fr/a",
        "/de/",
        "/DE/",
        "/x/de/",
    ]
    expected = []
    for page_id in range(2000):
        host = ".".join(
            [*rng.choices(labels, k=rng.randrange(3)), rng.choice(suffixes)]
        )
        path = rng.choice(paths)
        url = f"http://{host}{path}{rng.choice(['', '?/de/', '#://bad.net/'])}"
        host_labels = host.lower().split(".")
        domains = {".".join(host_labels[start:]) for start in range(len(host_labels))}
        matches = {r.host + r.path: r.verdict for r in URL_RULES if r.host in domains}
        matches = {
            name: matches[name]
            for name in matches
            if path.startswith(name[name.index("/") :])
        }
        rule = max(matches, key=len, default=None)
        verdict = matches.get(
            rule, "allow" if domains.isdisjoint(blocklist) else "block"
        )
        expected.append((page_id, url, host.lower(), path, rule, verdict))
    pages_df = table(spark, [row[:2] for row in expected], "number int, url string")
    verdicts_df = judge_urls(
        pages_df, table(spark, zip(blocklist), "domain string"), URL_RULES
    )
    assert rows(verdicts_df) == expected


def test_handles_empty_pages_or_blocklist(spark):
    pages_df = table(spark, [("http://a.b/",)], "url string")
    blocklist_df = table(spark, [("b",)], "domain string")
    assert judge_urls(pages_df.limit(0), blocklist_df).isEmpty()
    assert judge_urls(pages_df, blocklist_df.limit(0)).first()["verdict"] == "allow"
