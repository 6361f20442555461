"""Tests for the URL filter's range joins against brute-force rule matching."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, spark_partition_id

from playstar.llm import queries, url_filter
from playstar.llm.prefix_join import with_matching_prefixes
from tests.compare import assert_rows_equal, assert_tables_equal, collect_rows, run_sql
from tests.llm import made_up
from tests.made_up import frame

RULE_SCHEMA = "host string, path string, verdict string"


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
        for rule_host, prefix, verdict in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_verdicts_match_brute_force(far_spark):
    rng = random.Random(1)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "É"], k=rng.randint(1, 4)))

    def random_path() -> str:
        return "/" + "".join(rng.choices("ab/\U0010ffff", k=rng.randrange(5)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(600)
    ]
    urls = [
        f"http://{random_host()}{random_path()}{rng.choice(['', '?q=://x', '#a'])}"
        for _ in range(1500)
    ]
    urls += [
        None,
        "",
        "a/b",
        "://",
        "x://A.B",
        "x://a?b/",
        "x://a/\nb",
        "x://a/" + "b" * 200_000,
    ] * 2
    pages, extra_columns = made_up.with_clashing_columns(
        frame(far_spark, "url string", zip(urls)), "rule"
    )
    result = url_filter.classify_urls(
        pages, frame(far_spark, RULE_SCHEMA, rules)
    ).toArrow()
    expected = [reference_verdict(url, rules) for url in urls]
    assert_rows_equal(
        result.select(["url", "host", "path", "rule", "verdict"]), expected
    )
    made_up.assert_columns_unchanged(result, extra_columns)


def test_port_userinfo_or_trailing_dot_does_not_bypass_block_rule(spark):
    rules = [("Bad.org", None, "block"), (None, "/", "block"), ("org", "/", None)]
    hosts = [
        "bad.org",
        "bad.org:80",
        "me@www.bad.org.",
        "notbad.org",
        "bad.org@good.org",
    ]
    pages = frame(spark, "url string", [(f"http://{host}/",) for host in hosts])
    result = url_filter.classify_urls(pages, frame(spark, RULE_SCHEMA, rules))
    outcomes = [("bad.org", "block"), *[(None, "block")] * 2, *[(None, "allow")] * 2]
    expected = [(host, *outcome) for host, outcome in zip(hosts, outcomes)]
    assert_rows_equal(result.select("host", "rule", "verdict"), expected)


def test_empty_rules_use_default_verdict_and_empty_input_yields_no_rows(spark):
    pages = frame(spark, "url string", [("x://a/",)])
    rules = frame(spark, RULE_SCHEMA, [])
    assert_rows_equal(
        url_filter.classify_urls(pages, rules, "block").select("verdict"), [("block",)]
    )
    assert url_filter.classify_urls(pages.limit(0), rules).count() == 0


def test_hot_prefix_does_not_cause_partition_skew(far_spark):
    df = far_spark.range(20_000).selectExpr("concat('hot/', id) AS key")
    prefixes = frame(far_spark, "prefix string", [("",), ("hot/",), ("hot/12",)])
    joined = with_matching_prefixes(df, col("key"), prefixes, "stack")
    matches_per_partition = joined.groupBy(spark_partition_id()).agg(
        F.sum(size("stack"))
    )
    counts = [count for _, count in collect_rows(matches_per_partition)]
    assert sum(counts) == 2 * 20_000 + 1_111 and max(counts) < 0.6 * sum(counts)


def test_query_matches_reference_sql(spark, data_dirs):
    result = queries.url_verdicts(spark, data_dirs["sf0.1"]).toArrow()
    expected = run_sql(data_dirs["sf0.1"], queries.FITTING_RULES_SQL)
    assert_tables_equal(result.drop_columns("verdict"), expected)
    verdicts = {(host + path, verdict) for host, path, verdict in queries.URL_RULES}
    assert set(collect_rows(result.select(["rule", "verdict"]))) == verdicts | {
        (None, "allow")
    }
