"""Test sweep-based URL prefix matching against a brute-force reference."""

from __future__ import annotations

import random
import re

from fundlake.llm.url_filter import RULE_SCHEMA, apply_url_rules, match_prefixes
from fundlake.session import create_local_df
from tests.llm.corpus import sort_records, with_clashing_columns

EDGE_CASE_URLS = [
    None,
    "",
    "a.com/x",
    "://",
    "http://A.Com",
    "http://a.com?x=/a",
    "http://a.com#/a",
    "http://a.com:80/a",
    "http://a.com./a",
    "http://.com/a",
    "http://É.a.com/é\n/x",
    "x://b.a.com/a://c.net/",
    "http://a.com/" + "a" * 50_000,
]


def judged(spark, pages, rules, **options):
    input_dfs = create_local_df(
        spark, pages, "page_id bigint, url string"
    ), create_local_df(spark, rules, RULE_SCHEMA)
    return sort_records(
        apply_url_rules(*map(with_clashing_columns, input_dfs), **options).collect()
    )


def reference_url_verdict(page_id, url, rules):
    host, path = (
        re.search("://([^/?#]*)([^?#]*)", url or "") or re.match("()()", "")
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            host_suffix + path_prefix,
            verdict,
        )
        for verdict, host_suffix, path_prefix in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_matches_reference_with_nested_rules_and_host_skew(spark):
    rng = random.Random(1)

    def generate_host():
        return ".".join(
            [
                *rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(0, 3)),
                rng.choice(["com", "net"]),
            ]
        )

    def generate_path():
        return "".join(rng.choices(["/", "/a", "/ab", "/é"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(150)
    ]
    urls = [f"https://{generate_host()}{generate_path()}?q" for _ in range(600)] + [
        f"http://b.a.com{generate_path()}" for _ in range(600)
    ]
    pages = list(enumerate(urls + EDGE_CASE_URLS))
    pages += [pages[0], (None, "http://a.net/")]
    assert judged(spark, pages, rules) == sort_records(
        reference_url_verdict(*page, rules) for page in pages
    )


def test_tie_breaking_and_edge_case_rules(spark):
    rules = [
        ("block", "com", "/aaa"),
        ("allow", "X.com", "/a"),
        ("allow", "y.com", None),
        ("block", "y.com", ""),
        ("block", None, "/"),
        (None, "z.com", "/"),
    ]
    pages = enumerate(["http://x.com/aaa", "http://y.com", "http://z.com/"])
    verdicts = [row[3:] for row in judged(spark, pages, rules, default="block")]
    assert verdicts == [("x.com/a", "allow"), ("y.com", "block"), (None, "block")]


def test_empty_pages_or_rules(spark):
    assert judged(spark, [], [("block", "com", "/")]) == []
    assert judged(spark, [(1, "http://a.com/")], []) == [
        (1, "a.com", "/", None, "allow")
    ]


def test_match_prefixes_returns_all_matches_without_udfs_or_cross_joins(spark):
    keys_df = create_local_df(
        spark,
        [(1, 0, "abc"), (2, 0, "ac"), (3, 1, "abc")],
        "row int, section int, key string",
    )
    entries = [(0, key, key) for key in ("ab", "a", "abc", "b")]
    prefixes_df = create_local_df(
        spark, entries, "section int, key string, entry string"
    )
    matched_df = match_prefixes(keys_df, prefixes_df)
    assert sort_records(matched_df.select("row", "stack").collect()) == [
        (1, ["a", "ab", "abc"]),
        (2, ["a"]),
        (3, []),
    ]
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian",
        matched_df._jdf.queryExecution().executedPlan().toString(),
    )
