"""All URLs in this module are synthetic test data."""

import random
from itertools import combinations

import pytest

from linkrank.llm import queries
from linkrank.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_block_rules,
)
from tests.llm.support import connect_corpus_database, with_conflicting_columns
from tests.support import executed_plan, table

LABELLED_URLS_SCHEMA = "url STRING, blocked BOOLEAN"


def judged(spark, urls, mined_rules, site_rules, *columns):
    pages_df = table(spark, enumerate(urls), "page_id BIGINT, url STRING")
    pages_df = with_conflicting_columns(
        pages_df, "host", "verdict", "url_key", "tokens", "rule"
    )
    result_df = classify_urls(pages_df, mined_rules, site_rules).select(
        "page_id", *columns
    )
    return [row[1:] for row in sorted(result_df.collect(), key=lambda row: row[0])]


def test_mined_rule_combines_host_and_query_tokens_across_long_random_path(spark):
    rng = random.Random(0)

    def generate_url(host, query):
        path = "/".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(30))
        return f"http://{host}.test/{path}?{query}=1"

    host_query_pairs = [("shop", "aff"), ("shop", "page"), ("news", "aff")]
    rows = [
        (generate_url(*pair), pair == host_query_pairs[0])
        for pair in host_query_pairs * 10
    ]
    mined_rules = mine_block_rules(table(spark, rows, LABELLED_URLS_SCHEMA))
    assert judged(
        spark,
        [generate_url(*pair) for pair in host_query_pairs],
        mined_rules,
        [],
        "verdict",
        "mined_rule",
    ) == [
        (BLOCK, "host:shop & query:aff"),
        (ALLOW, None),
        (ALLOW, None),
    ]


def test_repeated_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    long_url = "http://x.test/" + "/".join(
        a + b for a in "abcdefgh" for b in "abcdefgh"
    )
    mined_rules = mine_block_rules(
        table(
            spark,
            [(long_url, True), ("http://x.test/", False)] * 9,
            LABELLED_URLS_SCHEMA,
        )
    )
    assert mined_rules.rules.count() == 64


def test_longest_site_rule_takes_precedence_for_edge_case_urls(spark):
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?/",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://m.example.com/en/#a",
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("http://a.com?u=http://b.net/es/", "a.com", "", None, ALLOW),
        (
            "x://net/es/\n" + "y" * 10**5,
            "net",
            "/es/\n" + "y" * 10**5,
            "net/es/",
            BLOCK,
        ),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, ALLOW),
        ("http://tie.org/", "tie.org", "/", "tie.org", BLOCK),
        *((url, "", "", None, ALLOW) for url in (None, None, "", "example.com/en/")),
    ]
    empty_mined_rules = mine_block_rules(table(spark, [], LABELLED_URLS_SCHEMA))
    site_rules = [
        *queries.SITE_RULES,
        SiteRule(ALLOW, "tie.org"),
        SiteRule(BLOCK, "tie.org"),
    ]
    urls = [case[0] for case in cases]
    assert (
        judged(
            spark,
            urls,
            empty_mined_rules,
            site_rules,
            "url",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == cases
    )
    assert judged(spark, [], empty_mined_rules, [], "verdict") == []


def test_url_verdicts_query_matches_sql_without_python_udfs(spark, medium_data):
    result_df = queries.url_verdicts(spark, medium_data)
    expected = sorted(
        connect_corpus_database(medium_data)
        .sql(queries.SITE_RULE_VERDICTS_SQL)
        .fetchall()
    )
    rows = sorted(result_df.collect())
    assert [(*row[:4], row.rule and row.verdict) for row in rows] == expected
    assert all(
        (row.verdict == BLOCK) == bool(row.mined_rule) for row in rows if not row.rule
    )
    assert "Python" not in executed_plan(result_df)
