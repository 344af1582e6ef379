"""Tests for URL filtering rules. All URLs are synthetic."""

import random
import re

from pyspark.sql import functions as F

from clicktide.llm.url_filter import (
    ALLOW,
    BLOCK,
    index_rules,
    apply_url_rules,
    create_rule_table,
)
from tests.llm.corpus import ascii_lower, with_conflicting_columns
from tests.support import create_df, rows


def judge(spark, urls, rules, **kwargs):
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", urls)
    )
    return apply_url_rules(pages_df, create_rule_table(spark, rules), **kwargs)


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host() -> str:
        return ".".join(
            rng.choices(["a", "ab", "b-a", "Com", "é", "a:80", ""], k=rng.randint(1, 3))
        )

    def generate_path() -> str:
        return "".join(
            rng.choices(
                ["/", "/en", "/EN", "g", ".", "(x)", "\n", "$"], k=rng.randrange(4)
            )
        )

    schemes, suffixes = ["http://", "://", "x:/"], ["", "?a://b", "#/en"]
    urls = [
        rng.choice(schemes) + generate_host() + generate_path() + rng.choice(suffixes)
        for _ in range(600)
    ]
    sites = {
        (ascii_lower(generate_host()), rng.choice(["", "/" + generate_path()]))
        for _ in range(60)
    }
    rules = [(*site, rng.choice([ALLOW, BLOCK]), 0) for site in sorted(sites)]

    expected = []
    for page_id, url in enumerate(urls):
        parts = re.search("://([^/?#]*)([^?#]*)", url)
        url_host, url_path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
        matching_rules = [
            (len(site + prefix), verdict, site + prefix)
            for site, prefix, verdict, _ in rules
            if f".{url_host}".endswith(f".{site}") and url_path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, ALLOW, None))
        expected.append((page_id, url_host, url_path, rule, verdict))

    result_df = judge(spark, enumerate(urls), rules)
    assert rows(result_df, "page_id", "host", "path", "rule", "verdict") == expected
    assert 100 < sum(row[3] is not None for row in expected) < 600


def test_wildcards_token_boundaries_and_priorities(spark):
    rules = [
        ("*^casino^*", "", BLOCK, 0),
        (None, "/*.exe", BLOCK, 0),
        ("track*", None, BLOCK, None),
        ("fair.test", "/", ALLOW, 1),
    ]
    expected = {
        "http://big-casino.test/": BLOCK,
        "http://casinos.test/": ALLOW,
        "http://a.test/casino": ALLOW,
        "http://casino.fair.test/": ALLOW,
        "http://a.test/get/setup.exe?now": BLOCK,
        "http://www.tracker9.test": BLOCK,
        "http://racetrack.test": ALLOW,
    }

    assert (
        dict(rows(judge(spark, enumerate(expected), rules), "url", "verdict"))
        == expected
    )


def test_indexes_rule_by_its_rarest_complete_token(spark):
    tokens_df = spark.range(1).select(
        F.explode(F.lit(["com"] * 3 + ["/en"] * 2 + ["shop"])).alias("token")
    )
    rules = [
        ("shop.com", "/en/"),
        ("com", "/en/"),
        ("com", "/en"),
        ("*shop.com", ""),
        ("*", "/"),
    ]
    index_df = index_rules(
        create_rule_table(spark, [(*rule, BLOCK, 0) for rule in rules]), tokens_df
    )

    assert dict(rows(index_df, "rule", "token")) == {
        "shop.com/en/": "shop",
        "com/en/": "/en",
        "com/en": "com",
        "*shop.com": "com",
        "*/": "",
    }


def test_assigns_verdicts_to_null_duplicate_and_very_long_urls(spark):
    long_url = "http://" + "a." * 20_000 + "test/" + "b/" * 20_000
    urls = [(None, "http://a.test/"), (1, None), (2, ""), (3, long_url), (3, long_url)]
    result_df = judge(spark, urls, [("test", "/", ALLOW, 0)], default=BLOCK)

    assert rows(result_df, "page_id", "verdict") == [
        (None, ALLOW),
        (1, BLOCK),
        (2, BLOCK),
        (3, ALLOW),
        (3, ALLOW),
    ]


def test_empty_tables(spark):
    assert rows(judge(spark, [], [("test", "/", BLOCK, 0)])) == []
    assert rows(judge(spark, [(1, "http://a.test/")], []), "rule", "verdict") == [
        (None, ALLOW)
    ]
