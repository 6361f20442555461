"""Ready-to-run queries for each corpus operator: ``query(spark, data_dir) -> DataFrame``.

The input tables are described in :mod:`playstar.llm.tables`. Where output columns can be expressed
in DuckDB SQL, the reference SQL follows the query, and the tests compare the two results.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    zeroifnull,
)

from playstar.llm import (
    bpe,
    decontamination,
    language_model,
    line_dedup,
    minhash,
    quality_rules,
    secret_scan,
    substring_dedup,
    tables,
    toxicity,
    url_filter,
)

# URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _words_sql(text_expr: str) -> str:
    return rf"regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+')"


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams and flag the one to keep per cluster."""
    docs = tables.read(spark, data_dir, "documents")
    clustered = minhash.group_near_duplicates(
        docs, minhash.MinHashConfig(shingle_words=2)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct([array_to_string(w[i : i + 1], ' ')
            FOR i IN range(1, if(len(w) = 1, 2, len(w)))]) AS shingles
        FROM (SELECT doc_id, {_words_sql(_lower_sql("text"))} AS w FROM documents)),
    entries AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))),
    reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, links.other FROM reach JOIN links ON reach.other = one)
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reach GROUP BY doc_id)
        USING (doc_id)"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document using known patterns and token randomness."""
    docs = tables.read(spark, data_dir, "documents")
    model = secret_scan.train(secret_scan.label_by_patterns(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    known_kinds = [pattern.kind for pattern in secret_scan.KNOWN_PATTERNS]
    return secret_scan.scan(docs, model).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = tables.read(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


# Covers all columns that do not depend on the neural model. Requires a held_out table of ids.
UNIGRAM_SCORES_SQL = f"""
    WITH tokens AS (
        SELECT doc_id, doc_id IN (FROM held_out) AS held_out,
            unnest({_words_sql(_lower_sql("text"))} || ['']) AS token
        FROM documents),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
        sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, with the matching rule from :data:`URL_RULES`."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.range(1).select(inline(rule_structs)).toDF("host", "path", "verdict")
    classified = url_filter.classify_urls(tables.read(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


# Covers all columns except the verdict.
FITTING_RULES_SQL = f"""
    WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
    parts AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['h', 'p']) AS u
        FROM pages),
    located AS (SELECT page_id, {_lower_sql("u.h")} AS host, u.p AS path FROM parts)
    SELECT *, (
        SELECT arg_max(rule_host || rule_path, len(rule_host || rule_path)) FROM rules
        WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS rule
    FROM located"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak benchmark items, either verbatim or with different values."""
    docs, benchmark = (
        tables.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark).select(
        "doc_id",
        "contaminated",
        size("item_ids").cast("long").alias("n_items"),
        concat_ws(",", col("item_ids").cast("array<string>")).alias("items"),
        "coverage",
        "reparameterised",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and expected severity from 0 (clean) to 2 (severe)."""
    docs, labels = (
        tables.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = toxicity.score(docs, toxicity.train_on_flags(docs, labels))
    return scored.select("doc_id", "toxic", "p_toxic", "severity", "grade")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, quality filter result and matching rejection rule."""
    docs, labels = (
        tables.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = quality_rules.apply_quality_rules(
        docs, quality_rules.train(docs, labels)
    )
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    docs = tables.read(spark, data_dir, "documents")
    ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(docs, bpe.load_tokenizer()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    cleaned = line_dedup.remove_duplicate_lines(
        tables.read(spark, data_dir, "documents")
    )
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "text")


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document and return counts and a digest."""
    cleaned = substring_dedup.remove_duplicate_substrings(
        tables.read(spark, data_dir, "documents")
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
