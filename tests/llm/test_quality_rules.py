"""Test quality metrics against a reference implementation and learned rules on held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from playstar.llm import decision_list, quality_rules, queries, tables
from playstar.llm.decision_list import DecisionList
from tests.compare import assert_rows_equal, records_of, collect_rows
from tests.llm import made_up
from tests.llm.made_up import documents
from tests.made_up import frame

COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_quality_metrics(doc_id: int, text: str | None) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text or "")
    lines = (text or "").split("\n")
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    num_repeated_words = sum(
        any(
            trigram_counts[tuple(words[start : start + 3])] > 1
            for start in range(max(i - 2, 0), i + 1)
        )
        for i in range(len(words))
    )
    num_duplicate_lines = sum(
        bool(re.search(word_pattern, line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        num_duplicate_lines,
        num_repeated_words,
        base_failed,
    )


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "A ",
        "b ",
        "é🎵 ",
        "<#> ",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "\u00a0",
        "\x85",
        "a a a ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + made_up.edge_case_rows()
    docs_df, extra_cols = made_up.with_clashing_columns(
        documents(spark, rows), "n_words", "kept", "rule"
    )
    result = quality_rules.apply_quality_rules(docs_df, DecisionList(())).toArrow()
    assert_rows_equal(
        result.select(COLUMNS), [reference_quality_metrics(*row) for row in rows]
    )
    assert all(
        failed != kept
        for failed, kept in collect_rows(result.select(["base_failed", "kept"]))
    )
    made_up.assert_columns_unchanged(result, extra_cols)


def test_learns_conjunctions_from_noisy_labels_and_spark_matches_numpy(spark):
    rng = np.random.default_rng(2)
    train_features, test_features = (
        {name: rng.random(4000) for name in "wxyz"} for _ in range(2)
    )

    def get_true_labels(features: dict) -> np.ndarray:
        return (features["x"] > 0.9) | ((features["y"] <= 0.3) & (features["z"] > 0.6))

    model = decision_list.learn_decision_list(
        train_features, get_true_labels(train_features) ^ (rng.random(4000) < 0.02)
    )
    assert 2 <= len(model.rules) <= 4
    rule_masks = [rule.fires(test_features.get) for rule in model.rules]
    assert np.mean(np.any(rule_masks, axis=0) == get_true_labels(test_features)) > 0.99
    first_matches = [
        next((str(rule) for rule, matched in zip(model.rules, row) if matched), None)
        for row in zip(*rule_masks)
    ]
    result_df = spark.createDataFrame(pa.table(test_features)).select(
        model.first_match()
    )
    assert collect_rows(result_df) == list(zip(first_matches))


def test_predicts_labels_of_held_out_documents(spark, data_dirs):
    docs_df, labels_df = (
        tables.read(spark, data_dirs["sf0.1"], name) for name in ("documents", "labels")
    )
    rules = quality_rules.train(docs_df, labels_df.filter("doc_id % 4 != 0"))
    predictions_df = quality_rules.apply_quality_rules(
        docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id"), rules
    )
    quality, passed = np.array(
        collect_rows(predictions_df.selectExpr("quality", "rule IS NULL"))
    ).T
    assert passed[quality == 1].mean() > 0.99 and passed[quality == 0].mean() < 0.05


def test_learns_no_rules_without_usable_labels(spark):
    docs_df = documents(spark, made_up.edge_case_rows())
    labels_df = frame(
        spark, "doc_id bigint, quality int", [(-5, 1), (9001, None), (None, 0)]
    )
    assert quality_rules.train(docs_df, labels_df).rules == ()
    empty_df = documents(spark, [])
    assert (
        quality_rules.apply_quality_rules(
            empty_df, quality_rules.train(empty_df, labels_df)
        ).collect()
        == []
    )


def test_query_metrics_match_reference(spark, data_dirs):
    docs = records_of(data_dirs["sf0.001"], "documents")
    result_df = queries.quality_verdicts(spark, data_dirs["sf0.001"])
    assert_rows_equal(
        result_df.select(COLUMNS),
        [reference_quality_metrics(doc.doc_id, doc.text) for doc in docs],
    )
