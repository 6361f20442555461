"""Tests for the secret scanner against a Python regex reference. All credentials are synthetic."""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from playstar.llm import queries, secret_scan
from tests.compare import assert_rows_equal, records_of, collect_rows
from tests.llm import made_up
from tests.llm.made_up import documents
from tests.made_up import frame

ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
NAME_PARTS = """
    get set user account balance read file buffer size config parse request handler
    default max item list value server client cache update create message event queue index
""".split()


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (match.start(), order, kind, match.end())
        for order, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def labelled_samples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    naming_styles = [
        "_".join,
        "-".join,
        lambda p: "".join(map(str.title, p)),
        lambda p: "_".join(p).upper(),
    ]
    encoders = [
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    ]
    names = [rng.choice(naming_styles)(rng.sample(NAME_PARTS, 5)) for _ in range(count)]
    keys = [rng.choice(encoders)(rng.randbytes(30)).decode() for _ in range(count)]
    return [(name, 0) for name in names] + [(key, 1) for key in keys]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *labelled_samples(1, 400),
        (None, 1),
        ("unlabelled", None),
        ("", 0),
        ("é🎵", 1),
    ]
    samples = frame(spark, "sample string, label int", rows)
    return secret_scan.train(samples.selectExpr("sample", "label = 1 AS is_secret"))


def extract_spans(secrets: list[dict], *excluded_kinds: str) -> list[tuple]:
    return [
        tuple(span.values()) for span in secrets if span["kind"] not in excluded_kinds
    ]


def test_known_pattern_spans_match_reference_on_edge_cases(spark, model):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "to\u212aen",
        "=",
        " : ",
        "'",
        '"',
        "AKIA",
        "ABCDEFG",
        "\n",
    ]
    fragments += ["0123abcd", "deadbeef", "🎵", "é", " ", "x/y.z", "passwd=", "secret:"]
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(400)
    ] + made_up.edge_case_rows()
    rows.append((500, "🎵 0123456789abcdef" * 20_000))
    docs, extra_columns = made_up.with_clashing_columns(
        documents(spark, rows), "secrets"
    )
    result = secret_scan.scan(docs, model).toArrow()
    assert result.num_rows == len(rows)
    for text, secrets in collect_rows(result.select(["text", "secrets"])):
        assert extract_spans(secrets, "random") == reference_spans(text)
    made_up.assert_columns_unchanged(result, extra_columns)


def test_assignment_span_includes_keyword_and_suppresses_random_span(spark, model):
    # Synthetic test credentials.
    texts = [
        '🎵 Token = "0123456789abcdef"',
        "secret: q8Zx+Lw3Vb7/Kp2Rj9Yt4Hn6Gd1Xc5Fm",
        "token=no",
    ]
    result = secret_scan.scan(documents(spark, list(enumerate(texts))), model)
    assert {
        doc_id: extract_spans(secrets) for doc_id, _, secrets in collect_rows(result)
    } == {
        0: [("assign", 2, 27), ("hex", 11, 27)],
        1: [("assign", 0, 40)],
        2: [],
    }


def test_random_token_spans_match_reference_on_edge_cases(spark, model):
    def reference_random_spans(text: str) -> list[tuple]:
        known_spans = {
            match.span(group)
            for _, pattern, group, min_length in PATTERNS
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        }
        tokens = re.finditer("[A-Za-z0-9+/_-]{16,}={0,2}", text)
        return [
            ("random", *t.span())
            for t in tokens
            if is_random(t[0]) and t.span() not in known_spans
        ]

    def is_random(token: str) -> bool:
        bigrams = pairwise(map(secret_scan.ALPHABET.index, token))
        ratios = (
            model.log_ratios[a * len(secret_scan.ALPHABET) + b] for a, b in bigrams
        )
        return sum(round(ratio, 5) for ratio in ratios) >= max(10, 0.4 * len(token))

    # Synthetic test credentials.
    fragments = [
        "q8Zx+Lw3Vb7/Kp2R",
        "j9Yt4Hn6",
        "read_file_buffer",
        "0123abcd",
        "token:",
        "=",
        "==",
    ]
    fragments += ["🎵", "é", " ", ".", "\n"]
    rng = random.Random(5)
    rows = [
        (n, "".join(rng.choices(fragments, k=12))) for n in range(400)
    ] + made_up.edge_case_rows()
    actual = collect_rows(secret_scan.scan(documents(spark, rows), model))
    assert len(actual) == len(rows)
    for _, text, secrets in actual:
        assert extract_spans(
            secrets, "assign", "access", "hex"
        ) == reference_random_spans(text or "")


def test_known_pattern_prefilter_skips_prose_and_urls(spark, model, capsys):
    docs = documents(
        spark, [(1, "Note: the token is at https://example.org/some/page?id=7")]
    )
    prefilters = [
        pattern.may_be_in(col("text")) for pattern in secret_scan.KNOWN_PATTERNS
    ]
    assert not any(docs.select(prefilters).first())
    secret_scan.scan(spark.range(1).selectExpr("string(id) AS text"), model).explain()
    assert re.search(r"CASE WHEN \(+Contains\(", capsys.readouterr().out)


def test_training_counts_bigrams_in_edge_case_and_duplicate_samples(spark):
    rows = [
        *labelled_samples(6, 20) * 2,
        (None, 1),
        ("unlabelled", None),
        ("", 0),
        ("a", 1),
    ]
    rows += [("ab🎵cd é\nx==", 1), ("one two,three-^]", 0), ("aaaa" * 50_000, 0)]
    counts = [
        Counter(
            a + b
            for sample, sample_label in rows
            for a, b in pairwise(sample or "")
            if sample_label == label and {a, b} <= set(secret_scan.ALPHABET)
        )
        for label in (0, 1)
    ]
    identifier_probs = secret_scan._transition_probabilities(
        counts[0], secret_scan._IDENTIFIER_SMOOTHING_WEIGHT
    )
    secret_probs = secret_scan._transition_probabilities(
        counts[1], secret_scan._SECRET_SMOOTHING_WEIGHT
    )
    samples = frame(spark, "sample string, label int", rows)
    trained = secret_scan.train(samples.selectExpr("sample", "label = 1 AS is_secret"))
    assert trained.log_ratios == tuple(
        math.log(p / q) for p, q in zip(secret_probs, identifier_probs)
    )


def test_detects_held_out_keys_and_ignores_identifiers(spark, model):
    samples = labelled_samples(3, 300)
    docs = documents(spark, [(label, f"é🎵 {sample} end") for sample, label in samples])
    is_correct = [
        extract_spans(secrets, "access", "hex")
        == [("random", 3, len(text) - 4)] * label
        for label, text, secrets in collect_rows(secret_scan.scan(docs, model))
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_model_trained_on_unlabelled_corpus_detects_unknown_key_formats(
    spark, data_dirs
):
    corpus = spark.read.parquet(f"{data_dirs['sf0.01']}/documents.parquet")
    model = secret_scan.train(secret_scan.label_by_patterns(corpus))
    has_random = "exists(secrets, span -> span.kind = 'random')"
    keys = documents(
        spark, [(0, sample) for sample, label in labelled_samples(4, 200) if label]
    )
    assert secret_scan.scan(keys, model).filter(has_random).count() >= 190
    assert secret_scan.scan(corpus, model).filter(has_random).count() <= 2


def test_empty_input_yields_no_rows_and_neutral_model(spark):
    model = secret_scan.train(secret_scan.label_by_patterns(documents(spark, [])))
    assert max(map(abs, model.log_ratios)) < 1e-9
    assert secret_scan.scan(documents(spark, []), model).count() == 0


def test_query_counts_and_hashes_known_spans_without_python_udf_or_shuffle(
    spark, data_dirs, capsys
):
    expected = []
    for row in records_of(data_dirs["sf0.01"], "documents"):
        spans = reference_spans(row.text)
        counts = [sum(kind == span[0] for span in spans) for kind, *_ in PATTERNS]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (row.doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    result = queries.secret_spans(spark, data_dirs["sf0.01"])
    assert_rows_equal(result.drop("spans"), expected)
    result.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
