"""Synthetic test documents. All words, insults and credentials in these tests are fictitious."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.made_up import frame

_SYLLABLES = "ba do fe gi ku la mo ni pe ra su ti vo wa ze lön qué".split()


def random_text(seed: object, num_words: int) -> str:
    """Generate deterministic lowercase text with almost no overlap between seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = random_text((seed, index), 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", rows)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank, short and very long texts, and duplicate rows and IDs."""
    duplicate_text = random_text("twice", 70)
    long_text = random_text("long", 40_000)
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\n\x0b\x0c\r"),
        (-2, "Word"),
        (-1, "🎵\u00a0é\x00 日本語"),
        (None, None),
        (None, duplicate_text),
        (9001, duplicate_text),
        (9001, duplicate_text),
        (9002, duplicate_text),
        (9003, random_text("one text", 70)),
        (9003, random_text("another text", 70)),
        (9004, long_text),
        (2**62, f"{long_text[:-300]} and a new end"),
    ]


def with_clashing_columns(
    df: DataFrame, *output_cols: str
) -> tuple[DataFrame, list[str]]:
    """Add columns named like output or internal ones; return the DataFrame and internal names."""
    internal_cols = [
        "_a",
        "_B",
        "_computed",
        "_winner",
        "node",
        "root",
        "key",
        "text_hash",
        "row",
        "a.b",
    ]
    extra_exprs = [f"'mine' AS `{name}`" for name in (*internal_cols, *output_cols)]
    return df.selectExpr("*", *extra_exprs), internal_cols


def assert_columns_unchanged(table, columns: list[str]) -> None:
    """Assert that the Arrow table preserves the columns added by :func:`with_clashing_columns`."""
    assert len(set(table.column_names)) == len(table.column_names)
    assert all(set(table[name].to_pylist()) == {"mine"} for name in columns)
