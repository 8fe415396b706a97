"""Tests for rule-based URL filtering. All URLs are synthetic."""

import random

import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_table, run_sql
from wardlens.crosscheck import sql_for
from wardlens.llm import queries
from wardlens.llm.url_filter import RULES_SCHEMA, apply_url_rules

CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.net/en/": ("", "", None, "allow"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://internet/": ("internet", "/", None, "allow"),
    "HTTP://É.Example.NET/en/A#x": (
        "É.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "://a..example.com/de/\n?x://net/": (
        "a..example.com",
        "/de/\n",
        "example.com/de/",
        "block",
    ),
    "x://example.org/fr/://net/": ("example.org", "/fr/://net/", "org/fr/", "allow"),
}


def get_url_verdicts(spark, urls, rules, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls], "url string")
    )
    rows = apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULES_SCHEMA), **options
    ).collect()
    assert len(rows) == len(urls) and all(row["a.b"] == "mine" for row in rows)
    return {row.url: (row.host, row.path, row.rule, row.verdict) for row in rows}


def test_handles_edge_case_duplicate_and_very_long_urls(spark, either_join):
    host = "a." * 50_000 + "example.net"
    path = "/en" * 50_000
    cases = CASES | {f"http://{host}{path}": (host, path, "example.net/en/", "allow")}
    assert get_url_verdicts(spark, [*cases, *CASES], queries.URL_RULES) == cases


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_random_rules_match_brute_force_with_short_prefixes(spark, prefix_bytes):
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = ["s://" + "".join(random_host_and_path()) for _ in range(400)]
    actual = get_url_verdicts(
        spark, urls, rules, prefix_bytes=prefix_bytes, default="block"
    )
    for host, path, *outcome in actual.values():
        matching_rules = [
            (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        assert tuple(outcome) == max(matching_rules, default=(0, 0, None, "block"))[2:]


def test_handles_edge_case_rules_and_empty_inputs(spark):
    rules = [
        ("A.b", None, "block"),
        (None, "/", "block"),
        ("a.b", "/x", None),
        ("", "", "block"),
    ]
    assert get_url_verdicts(spark, ["s://a.b/x"], rules) == {
        "s://a.b/x": ("a.b", "/x", "a.b", "block")
    }
    assert get_url_verdicts(spark, ["s://a.b/x"], []) == {
        "s://a.b/x": ("a.b", "/x", None, "allow")
    }
    assert get_url_verdicts(spark, [], rules) == {}


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, sql_for("url_verdicts"))
    assert_same_table(queries.url_verdicts(spark, sample_dir).toArrow(), expected)
