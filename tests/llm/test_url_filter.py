"""Test URL filtering against brute-force rule matching. All URLs are synthetic."""

import random

import pytest

from tests.llm import corpus
from tests.samples import records
from tripforge.llm.queries import URL_RULES
from tripforge.llm.url_filter import apply_url_rules
from tripforge.sources.tables import create_small_df


def pages(spark, rows):
    return create_small_df(spark, {"page_id": "bigint", "url": "string"}, rows)


def rules(spark, rows):
    return create_small_df(
        spark, {"host": "string", "path": "string", "verdict": "string"}, rows
    )


def test_matches_hosts_and_paths_including_edge_cases(spark):
    expected = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.com/de/a://b": ("É.com", "/de/a://b", "com/de/", "block"),
        "http://com/fr/"
        + "x" * 99_999: ("com", "/fr/" + "x" * 99_999, "com/fr/", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    input_df = corpus.with_conflicting_columns(
        pages(spark, [(None, url) for url in expected] * 2), "host", "rule"
    )
    rows = records(apply_url_rules(input_df, rules(spark, URL_RULES)))
    actual = corpus.to_multiset(rows, "url", "host", "path", "rule", "verdict")
    assert actual == {(url, *outcome): 2 for url, outcome in expected.items()}
    corpus.assert_conflicting_columns_preserved(rows)


def test_nested_rules_apply_across_range_partitions_of_skewed_host(spark):
    rng = random.Random(0)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rule_rows = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    url_parts = [
        ("b.a" if i % 3 else generate_host(), generate_path()) for i in range(3000)
    ]
    pages_df = pages(
        spark,
        enumerate(f"http://{url_host}{url_path}" for url_host, url_path in url_parts),
    )
    result_df = apply_url_rules(pages_df, rules(spark, rule_rows), default="block")
    rows = records(result_df.selectExpr("*", "spark_partition_id() AS task"))
    assert len(rows) == len(url_parts)
    for row in rows:
        url_host, url_path = url_parts[row["page_id"]]
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for rule_host, rule_path, verdict in rule_rows
            if f".{url_host}".endswith(f".{rule_host}")
            and url_path.startswith(rule_path)
        ]
        assert (row["verdict"], row["rule"]) == max(
            matching_rules, default=(0, 0, "block", None)
        )[2:]
    assert max(corpus.to_multiset(rows, "task").values()) < len(rows) / 3


def test_handles_incomplete_rules_and_empty_tables(spark):
    page_df = pages(spark, [(1, "http://a.test")])
    incomplete_rules_df = rules(
        spark, [(None, "/", "block"), ("a.test", "", None), ("TEST", None, "block")]
    )
    assert apply_url_rules(page_df, incomplete_rules_df).first()[-2:] == (
        "test",
        "block",
    )
    assert apply_url_rules(page_df, rules(spark, [])).first()[-2:] == (None, "allow")
    assert records(apply_url_rules(pages(spark, []), incomplete_rules_df)) == []
    with pytest.raises(Exception, match="unknown verdict"):
        apply_url_rules(page_df, rules(spark, [("test", "/", "maybe")])).collect()
