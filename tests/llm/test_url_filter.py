"""Tests for URL filtering. All hosts and rules are synthetic."""

import random
import re

import pytest

from tests.compare import assert_tables_equal, rows_of, run_sql
from tickerloom.llm import jobs, jobs_sql
from tickerloom.llm.url_filter import classify_urls, create_rules_df
from tickerloom.sources.scratch import materialize

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"
DEEP_HOST = "a." * 50_000 + "net"
DEEP_PATH = "/b" * 50_000
URL_VERDICT_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/", "", "", None, "allow"),
    (
        "http://A.Example.NET/en/1?x#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net?to=http://net/", "example.net", "", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://net:80/", "net:80", "/", None, "allow"),
    ("x://É.net/a\nb", "É.net", "/a\nb", "net/", "block"),
    (f"http://{DEEP_HOST}{DEEP_PATH}", DEEP_HOST, DEEP_PATH, "net/", "block"),
]


def test_classifies_edge_case_urls(spark, table):
    expected = [(None, *URL_VERDICT_CASES[4])] * 2 + [
        (i, *row) for i, row in enumerate(URL_VERDICT_CASES)
    ]
    pages = table([row[:2] for row in expected], PAGES)
    assert (
        rows_of(classify_urls(pages, create_rules_df(spark, jobs.URL_RULES)))
        == expected
    )


def test_handles_empty_rules_and_empty_pages(spark, table):
    pages = table([(1, "http://example.net/")], PAGES)
    classified_df = classify_urls(pages, create_rules_df(spark, []), default="block")
    assert rows_of(classified_df, "rule", "verdict") == [(None, "block")]
    assert (
        rows_of(classify_urls(table([], PAGES), create_rules_df(spark, jobs.URL_RULES)))
        == []
    )


def test_tie_break_prefers_longer_host_then_block(table):
    rules = [
        ("block", "b", "/xy"),
        ("allow", "A.b", "/"),
        ("allow", "c", None),
        ("block", "c", ""),
    ]
    rules += [
        ("block", None, "/"),
        (None, "d", "/"),
        ("maybe", "d", "/"),
        ("block", "d", "x"),
    ]
    pages = table(enumerate(["x://a.b/xy", "x://c", "x://d/x"]), PAGES)
    assert rows_of(
        classify_urls(pages, table(rules, RULES)), "page_id", "rule", "verdict"
    ) == [
        (0, "a.b/", "allow"),
        (1, "c", "block"),
        (2, None, "allow"),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_hash_prefix_collisions_are_resolved_by_full_digest(table, broadcast_bytes):
    rng = random.Random(8)

    def random_host_path(min_len: int, max_len: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcd", k=rng.randint(min_len, max_len)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(min_len, max_len)))

    rules = {random_host_path(1, 3): rng.choice(["allow", "block"]) for _ in range(300)}
    host_paths = [random_host_path(2, 4) for _ in range(400)] + [("a.b.c", "/xy")] * 200
    expected = []
    for page_id, (host, path) in enumerate(host_paths):
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append((page_id, best and "".join(best), rules.get(best, "allow")))
    classified_df = classify_urls(
        table(enumerate(f"http://{host}{path}" for host, path in host_paths), PAGES),
        table([(verdict, *rule) for rule, verdict in rules.items()], RULES),
        prefix_bytes=1,
        broadcast_bytes=broadcast_bytes,
    )
    assert rows_of(classified_df, "page_id", "rule", "verdict") == expected


def test_job_matches_reference_sql_without_python_udfs(spark, data_dir, plans_run):
    classified_df = materialize(jobs.judge_page_urls(spark, data_dir), "test-result")
    assert_tables_equal(classified_df, run_sql(data_dir, jobs_sql.URL_VERDICTS))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|html", "".join(plans_run)
    )
