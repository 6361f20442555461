"""Flag low-quality documents using two fixed rules and interpretable rules learned from labels."""

from __future__ import annotations

import string
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from playstar.llm import decision_list
from playstar.llm.corpus import sample_labelled_docs, with_arrow_columns
from playstar.llm.decision_list import DecisionList

MAX_EXAMPLES = 40_000

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_SPACE_OR_CONTINUATION = string.whitespace.encode() + bytes(range(0x80, 0xC0))

COUNTS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)
# Ratio features available to the rules, as (numerator, denominator) count columns.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
STATISTICS = ("n_words", *RATIOS)


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the :data:`COUNTS` columns, computed on the full text. Null or empty texts get zeros.

    Words are split on ASCII whitespace, and blank lines are ignored. ``word_chars`` counts the code
    points in words, ``n_dup_lines`` the lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by any word trigram that occurs more than once.
    """

    def compute_batch(texts: pa.Array) -> dict:
        rows = [
            _compute_text_counts(text or b"")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return {name: [row[name] for row in rows] for name in COUNTS}

    return with_arrow_columns(
        docs, "text", compute_batch, ", ".join(f"{name} long" for name in COUNTS)
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> DecisionList:
    """Learn rejection rules from labels of 0 (poor) or 1 (good) for a subset of ``doc_id`` values.

    Statistics for at most ``max_examples`` labelled documents are collected to the driver. Null
    labels are ignored, and no rules are learned unless both classes are present.
    """
    sample = with_counts(sample_labelled_docs(docs, labels, label_col, max_examples))
    sample = sample.select(
        "text_hash", "label", *(_statistic(s).alias(s) for s in STATISTICS)
    )
    table = sample.orderBy("text_hash").limit(max_examples).toArrow()
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    return decision_list.learn_decision_list(statistics, table["label"].to_numpy() == 0)


def apply_quality_rules(
    docs: DataFrame,
    rules: DecisionList,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the :func:`with_counts` columns plus ``base_failed``, ``rule`` and ``kept``.

    ``base_failed`` flags texts that are too short (including null and empty) or too repetitive.
    ``rule`` is the first matching learned rule. A document is kept if it passes the base checks and
    matches no rule. Rows are evaluated independently, in a single pass without a shuffle.
    """
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * n_words
    rejection_columns = {
        "base_failed": (n_words < min_words) | is_repetitive,
        "rule": rules.first_match(_statistic),
    }
    evaluated = with_counts(docs).withColumns(rejection_columns)
    return evaluated.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _statistic(name: str) -> Column:
    if name not in RATIOS:
        return col(name).cast("double")
    numerator, denominator = RATIOS[name]
    return col(numerator) / greatest(denominator, lit(1))


def _compute_text_counts(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _SPACE_OR_CONTINUATION)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }
    for name, characters in _CHARACTER_CLASSES.items():
        counts[name] = len(text) - len(text.translate(None, characters))
    return counts


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    starts = [
        index for index, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return len({index + offset for index in starts for offset in range(3)})
