"""Tests for URL filtering. All URLs in this module are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from fundarium.llm.jobs import SITE_RULES, compile_crawl_rules, url_verdicts
from fundarium.llm.url_filter import (
    join_candidate_rules,
    index_rules,
    classify_urls,
    compile_pattern_rules,
    compile_site_rules,
)
from tests.llm.support import assert_native_plan, make_random_texts, table
from tests.support import values


def make_pages_df(spark, rows):
    return table(spark, "page_id long, url string", rows)


def make_pattern_rules(spark, rows):
    return compile_pattern_rules(table(spark, "verdict string, pattern string", rows))


def test_classifies_urls_with_crawl_rules(spark):
    expected = {
        "https://WWW.Example.com/en/a?x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
            None,
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
            None,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow", None),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow", None),
        "http://casino.com/": ("casino.com", "/", "com/", "allow", "^casino^"),
        "http://a.org/Casino": ("a.org", "/Casino", None, "block", "^casino^"),
        "http://a.org/casinos": ("a.org", "/casinos", None, "allow", None),
        "http://example.com?/en/": ("example.com", "", None, "allow", None),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow", None),
        "x://É.net/fr/://b.com/\n": (
            "É.net",
            "/fr/://b.com/\n",
            "net/fr/",
            "block",
            None,
        ),
        "http://a.org/b.net/es/": ("a.org", "/b.net/es/", None, "allow", None),
        "a.net/es/": ("", "", None, "allow", None),
        "": ("", "", None, "allow", None),
        None: ("", "", None, "allow", None),
    }
    classified_df = classify_urls(
        make_pages_df(spark, enumerate(expected)), compile_crawl_rules(spark)
    )
    assert [row[1:] for row in values(classified_df)] == list(expected.values())


def test_indexed_pattern_lookup_matches_brute_force(spark):
    def matches(pattern, url):
        body = (
            re.escape(pattern.removeprefix("||"))
            .replace(r"\*", ".*")
            .replace(r"\^", r"([^a-z0-9]|\A|\Z)")
        )
        return re.search(
            (r"\A([^/?]*\.)?" if pattern.startswith("||") else "") + body,
            url,
            re.IGNORECASE,
        )

    bodies = {
        body
        for body in make_random_texts(
            ["ab", "c", "D1", ".", "/", "^", "*", "?"], 400, 7
        )
        if len(body) > 4
    }
    rules = sorted(bodies | {f"||{body}" for body in sorted(bodies)[::3]})
    urls = make_random_texts(
        ["ab", "c", "d1", "C", ".", "/", "-", "?"], 600, 10, seed=2
    )
    classified_df = classify_urls(
        make_pages_df(spark, enumerate(f"http://{url}" for url in urls)),
        make_pattern_rules(spark, [("block", rule) for rule in rules]),
    )
    longest_matches = [
        max(
            (rule for rule in rules if matches(rule, url)),
            key=lambda rule: (len(rule), rule),
            default=None,
        )
        for url in urls
    ]
    assert 100 < sum(map(bool, longest_matches)) < 590
    assert values(classified_df, "page_id", "pattern") == list(
        enumerate(longest_matches)
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    pages_df = make_pages_df(
        spark,
        enumerate(
            ["http://shop.com/ad/1", "http://shop.com/banner/", "http://a.com/banner/"]
        ),
    )
    rules_df = make_pattern_rules(
        spark,
        [("block", "/ad/banner/"), ("block", "||shop.com/rare*"), ("block", "rare")],
    )
    assert values(index_rules(rules_df, pages_df), "name", "token") == [
        ("/ad/banner/", "ad"),
        ("rare", ""),
        ("||shop.com/rare*", "shop"),
    ]


def test_index_counts_only_tokens_used_by_rules(spark):
    index_df = index_rules(
        compile_crawl_rules(spark), make_pages_df(spark, [(1, "http://a.org/")])
    )
    plan = index_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("count(1)") < plan.index("LeftSemi")


@pytest.fixture
def as_if_large(spark):
    """Simulate large inputs by disabling automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def test_skewed_host_is_spread_across_partitions_without_broadcast(spark, as_if_large):
    pages_df = spark.range(4000).selectExpr(
        "id AS page_id", "concat('http://hot.org/', id % 2, '/') AS url"
    )
    rules_df = make_pattern_rules(
        spark, [("allow", "||hot^"), ("block", "||hot.org/1/"), ("block", "^absent^")]
    )
    candidates_df = join_candidate_rules(pages_df, rules_df, urls_per_key=50)
    assert values(candidates_df.groupBy("token").count()) == [
        (None, 4000),
        ("1", 2000),
        ("hot", 4000),
    ]
    assert (
        max(
            row_count
            for _, row_count in values(
                candidates_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 2000
    )

    expected = [
        (page_id, "block" if page_id % 2 else "allow") for page_id in range(4000)
    ]
    assert (
        values(classify_urls(pages_df, rules_df, urls_per_key=50), "page_id", "verdict")
        == expected
    )


def test_preserves_large_number_of_duplicate_rows(spark):
    pages_df = spark.range(25_001).selectExpr(
        "sign(id) AS page_id", "'http://a.net/es/' AS url"
    )
    counts_df = (
        classify_urls(pages_df, compile_crawl_rules(spark))
        .groupBy("page_id", "verdict")
        .count()
    )
    assert values(counts_df) == [(0, "block", 1), (1, "block", 25_000)]


def test_handles_edge_case_rows_and_rules(spark):
    site_rules = [
        ("allow", "A.org", None),
        *[("block", "a.org", "")] * 2,
        (None, "b.org", "/"),
        ("x", None, "/"),
    ]
    rules_df = compile_site_rules(
        table(spark, "verdict string, host string, path string", site_rules)
    )
    long_url = "http://a.org/" + "x/" * 200_000
    rows = [
        (None, "http://a.org"),
        *[(1, "http://b.org/")] * 2,
        (2, long_url),
        (3, "http://a.orgy"),
    ]
    assert values(
        classify_urls(make_pages_df(spark, rows), rules_df, default="hold"),
        "page_id",
        "rule",
        "verdict",
    ) == [
        (None, "a.org", "block"),
        *[(1, None, "hold")] * 2,
        (2, "a.org", "block"),
        (3, None, "hold"),
    ]
    assert values(
        classify_urls(make_pages_df(spark, rows[:1]), make_pattern_rules(spark, [])),
        "verdict",
    ) == [("allow",)]
    assert classify_urls(make_pages_df(spark, []), rules_df).isEmpty()


def assert_site_rules_match_reference(classified_df, rows):
    expected = []
    for page_id, url in rows:
        host, path = (re.findall("://([^/?#]*)([^?#]*)", url or "") or [("", "")])[0]
        host = host.encode().lower().decode()
        matching_rules = [
            rule
            for rule in SITE_RULES
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        candidates = [
            (site + path_prefix, verdict)
            for verdict, site, path_prefix in matching_rules
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(candidates, key=lambda rule: len(rule[0]), default=(None, None)),
            )
        )
    site_rule_verdict = F.when(F.isnotnull("rule"), F.col("verdict"))
    assert values(
        classified_df.select("page_id", "host", "path", "rule", site_rule_verdict)
    ) == sorted(expected)
    return {row[3] for row in expected}


def test_site_rules_match_brute_force(spark):
    hosts = make_random_texts(
        [
            "www.",
            "example.",
            "example.com",
            "COM",
            "net",
            ".",
            "a",
            "É",
            ":8",
            "@",
            "\n",
        ],
        4000,
        4,
    )
    paths = make_random_texts(
        ["/", "/en/", "/es/", "/fr/", "/EN/", "?", "#", "://", "net", "\n"],
        4000,
        4,
        seed=2,
    )
    rows = list(
        enumerate(
            [
                *(f"http://{host}{path}" for host, path in zip(hosts, paths)),
                *paths[:200],
                None,
            ]
        )
    )
    assert (
        len(
            assert_site_rules_match_reference(
                classify_urls(make_pages_df(spark, rows), compile_crawl_rules(spark)),
                rows,
            )
        )
        == 6
    )


def test_sample_verdicts_match_brute_force_without_python_udfs(spark, sample_dir):
    classified_df = url_verdicts(spark, sample_dir)
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    assert (
        len(
            assert_site_rules_match_reference(
                classified_df, values(pages_df, "page_id", "url")
            )
        )
        > 2
    )
    assert_native_plan(classified_df)
