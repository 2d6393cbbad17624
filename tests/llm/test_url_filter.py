"""Test URL filtering rules on synthetic URLs."""

from __future__ import annotations

from itertools import product

import pyarrow as pa
from pyspark.sql.functions import explode

from lendloom.llm import jobs, sql
from lendloom.llm.url_filter import (
    PATTERN_RULE_SCHEMA,
    SITE_RULE_SCHEMA,
    apply_url_rules,
    build_rule_index,
)
from lendloom.sources.scratch import create_small_df
from tests.llm.corpus import run_corpus_sql, collect_sorted_rows, write_corpus_tables
from tests.support import assert_tables_equal


def get_url_verdicts(spark, urls, site_rules=(), pattern_rules=()):
    pages_df = create_small_df(spark, list(enumerate(urls)), "page_id long, url string")
    pages_df = pages_df.selectExpr("*", "'x' AS host", "'x' AS token", "'x' AS address")
    rule_dfs = create_small_df(spark, site_rules, SITE_RULE_SCHEMA), create_small_df(
        spark, pattern_rules, PATTERN_RULE_SCHEMA
    )
    return [
        row[1:] for row in collect_sorted_rows(apply_url_rules(pages_df, *rule_dfs))
    ]


def test_longest_matching_site_rule_takes_precedence(spark):
    urls = [
        "HTTP://WWW.Example.COM/en/a?b#c",
        "http://a.example.com/en/",
        "http://notexample.com/en/",
        "http://example.com/EN/",
        "http://example.com?/en/",
        "x://y.net/fr/casino",
        "example.com/en/",
        None,
    ]
    assert get_url_verdicts(spark, urls, jobs.SITE_POLICY, [("^casino^", "allow")]) == [
        ("www.example.com", "/en/a", "www.example.com/en/", "allow", None),
        ("a.example.com", "/en/", "example.com/en/", "block", None),
        ("notexample.com", "/en/", "com/", "allow", None),
        ("example.com", "/EN/", "com/", "allow", None),
        ("example.com", "", None, "allow", None),
        ("y.net", "/fr/casino", "net/fr/", "block", None),
        ("", "", None, "allow", None),
        ("", "", None, "allow", None),
    ]


def test_pattern_rules_respect_anchors(either):
    block_patterns = ["||ads.", "^bet^", "/a*z|", "(1)+", "track", None]
    pattern_rules = [
        *((pattern, "block") for pattern in block_patterns),
        ("^bet^news", "allow"),
    ]
    pattern_rules += [("track", "allow"), ("x", None)]
    expected = {
        "http://x.ADS.org/": "||ads.",
        "http://loads.org/": None,
        "http://x.org/ads.": None,
        "http://bet": "^bet^",
        "http://x.org/alphabet": None,
        "http://x.org/bet/news": "^bet^news",
        "http://x.org/a\nbuzz": "/a*z|",
        "http://x.org/a/buzz/": None,
        "http://x.org/(1)+": "(1)+",
        "http://x.org/11": None,
        "http://x.org/" + "y/" * 100_000 + "soundtracks": "track",
    }
    site_rules = [("x.org", "/*", "block"), (None, "/", "block")]
    actual = get_url_verdicts(either, list(expected), site_rules, pattern_rules)
    assert [row[4] for row in actual] == list(expected.values())
    assert all((row[3] == "allow") == (row[4] in (None, "^bet^news")) for row in actual)


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens = ["com"] * 5 + ["shop"] * 3 + ["cart"] + [""] * 9
    postings_df = create_small_df(spark, [(token,) for token in tokens], "token string")
    rule_names = ["|shop.com/cart/", "|shop.com/car*", "shop"]
    schema = "is_site boolean, name string, verdict string, expression string, literals string"
    rules_df = create_small_df(
        spark, [(False, name, "block", "", name) for name in rule_names], schema
    )
    index_df = build_rule_index(rules_df, postings_df).table.select(
        "token", explode("rules.name")
    )
    assert collect_sorted_rows(index_df) == [
        ("", "shop"),
        ("cart", "|shop.com/cart/"),
        ("shop", "|shop.com/car*"),
    ]


def test_job_matches_reference_sql_on_edge_case_and_duplicate_rows(spark, tmp_path):
    hosts = [
        "com",
        ".COM",
        "a.example.com",
        "www.example.com:80",
        "u@net",
        "é.net",
        "x\n.net",
        "",
    ]
    paths = [
        "",
        "/",
        "/en/",
        "/en",
        "/es/x.exe",
        "/de/spam?x",
        "?/en/",
        "#/fr/",
        "/fr/\n://com/",
    ]
    urls = [f"s://{host}{path}" for host, path in product(hosts, paths)] * 2 + [
        None,
        "",
        "://",
    ]
    ids = [None, *(n // 2 for n in range(1, len(urls)))]
    data_dir = write_corpus_tables(
        tmp_path, pages=pa.table({"page_id": ids, "url": urls})
    )
    assert_tables_equal(
        jobs.url_verdicts(spark, data_dir), run_corpus_sql(data_dir, sql.URL_VERDICTS)
    )


def test_handles_empty_pages_or_rules(spark):
    assert get_url_verdicts(spark, [], jobs.SITE_POLICY) == []
    assert get_url_verdicts(spark, ["a://b/c"]) == [("b", "/c", None, "allow", None)]
