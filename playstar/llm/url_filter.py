"""Allow or block URLs using a rule list of any size.

With its labels reversed, a host is a prefix of all its subdomains. One range join therefore finds
the rule hosts that match each URL, and a second finds the matching rule paths for those hosts. Only
built-in Spark expressions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    translate,
    try_element_at,
    when,
)

from playstar.llm.corpus import unique_column_name, store
from playstar.llm.prefix_join import with_matching_prefixes
from playstar.operators.joins import lookup
from playstar.sources.scratch import release

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_USER_PORT_OR_FINAL_DOT = r"(?s)^.*@|\.?(:[0-9]*)?\z"
# This character cannot appear in a host or a path.
_SEPARATOR = "?"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify the ``url`` column, adding ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, then
    the one with the longer host, then the one that blocks. Rules without a host or verdict are
    ignored, and a null path matches every path.

    If no rule matches, ``rule`` is null. The host is then retried without user info, port and
    trailing dot, so that these cannot be used to bypass a block. If there is still no match, the
    verdict is ``default``. A URL that is null or has no ``://`` gets an empty host and path.
    Duplicate URLs are evaluated once, and all input rows are returned.
    """
    url = coalesce("url", lit(""))
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    match_col = unique_column_name(parsed, "winner")
    best_rules = _find_best_rules(
        parsed.select("host", "path").distinct(), _normalize_rules(rules)
    )
    joined = parsed.join(
        best_rules.withColumnRenamed("winner", match_col), ["host", "path"], "left"
    )
    result_columns = {
        "rule": when(col(match_col)["as_written"], col(match_col)["rule"]),
        "verdict": coalesce(col(match_col)["verdict"], lit(default)),
    }
    return joined.withColumns(result_columns).drop(match_col)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    valid = rules.dropna(subset=["host", "verdict"]).filter(
        ~concat(host, path).rlike("[?#]")
    )
    grouped = valid.groupBy(
        _reverse_host(host).alias("host_key"),
        concat_ws(_SEPARATOR, _reverse_host(host), path).alias("rule_key"),
        concat(host, path).alias("rule"),
    )
    return grouped.agg(F.max("verdict").alias("verdict"))


def _find_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``host``, ``path`` and the best rule (``winner``) for each URL that has a match."""
    host_variants = array("host", regexp_replace("host", _USER_PORT_OR_FINAL_DOT, ""))
    urls = store(urls.withColumn("spelling", explode(array_distinct(host_variants))))
    rules = store(rules)

    # Suffix each key with the rest of its URL to spread a hot host or path over many ranges.
    host_probe = concat_ws(_SEPARATOR, _reverse_host(col("spelling")), "path")
    host_matches = with_matching_prefixes(
        urls, host_probe, rules.select("host_key"), "host_keys"
    )
    host_matches = store(
        host_matches.withColumn("host_key", explode("host_keys")).drop("host_keys")
    )
    path_probe = concat_ws(_SEPARATOR, "host_key", "path", "host")
    path_matches = with_matching_prefixes(
        host_matches, path_probe, rules.select("rule_key"), "rule_keys"
    )
    longest_matches = path_matches.withColumn(
        "rule_key", try_element_at("rule_keys", lit(-1))
    )
    matched = store(longest_matches.dropna(subset="rule_key").drop("rule_keys"))

    precedence = struct(
        (col("spelling") == col("host")).alias("as_written"),
        length("rule").alias("length"),
        length("host_key").alias("host_length"),
        "rule",
        "verdict",
    )
    candidates = lookup(matched, rules.drop("host_key"), ["rule_key"])
    best_rules = store(
        candidates.groupBy("host", "path").agg(F.max(precedence).alias("winner"))
    )
    release(urls, rules, host_matches, matched)
    return best_rules


def _reverse_host(host: Column) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``.

    The trailing dot ensures that prefixes only match whole labels.
    """
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
