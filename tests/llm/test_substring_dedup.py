"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest

from playstar.llm import queries, substring_dedup
from playstar.llm.substring_dedup import SubstringDedupConfig
from tests.compare import assert_rows_equal, records_of, collect_rows
from tests.llm import made_up
from tests.llm.made_up import documents, replace_random_words, random_text


def brute_force_dedup_substrings(rows: list[tuple], length: int) -> list[tuple]:
    """Return the expected document ID, remaining bytes and removed spans for each row."""
    result = [
        (None, (text or "").encode(), []) for doc_id, text in rows if doc_id is None
    ]
    sorted_rows = sorted(
        (i, (text or "").encode()) for i, text in rows if i is not None
    )
    seen_windows = set()
    for doc_id, group in groupby(sorted_rows, key=lambda row: row[0]):
        group_windows = set()
        for _, data in group:
            removal_mask = bytearray(len(data))
            for start in range(len(data) - length + 1):
                group_windows.add(window := data[start : start + length])
                if window in seen_windows:
                    removal_mask[start : start + length] = b"x" * length
            kept_bytes = bytes(
                byte for byte, removed in zip(data, removal_mask) if not removed
            )
            result.append(
                (
                    doc_id,
                    kept_bytes,
                    [run.span() for run in re.finditer(b"x+", removal_mask)],
                )
            )
        seen_windows |= group_windows
    return result


def collect_dedup_results(result) -> list[tuple]:
    rows = collect_rows(result.select(["doc_id", "kept_bytes", "removed_spans"]))
    return [
        (i, kept_bytes, [tuple(span.values()) for span in spans])
        for i, kept_bytes, spans in rows
    ]


def prose_rows() -> list[tuple]:
    """Build near-duplicates, texts sharing a passage, periodic texts and 49- to 51-byte repeats."""
    base = random_text("base", 150)
    passage = random_text("passage", 12)
    sequence = "0123456789abcdefghijk" * 3
    texts = [replace_random_words(base, i, i % 9) for i in range(40)]
    texts += [
        f"{random_text(n, 5)} {passage[n % 7 :]} {random_text(-n, 5)}"
        for n in range(1, 200)
    ]
    texts += [
        unit * repeats
        for unit in ("a", "ab", "日", "\0")
        for repeats in (20, 60, 900, 1500)
    ]
    texts += [
        f"<{sequence}>",
        f"({sequence[:49]})",
        f"[{sequence[:50]}]",
        sequence[1:52],
        sequence[:25],
        sequence[25:],
    ]
    return [(i * 37 % 1009, text) for i, text in enumerate(texts)]


def two_letter_rows() -> list[tuple]:
    rng = random.Random(3)
    blocks = ["".join(rng.choices("ab", k=rng.randrange(1, 120))) for _ in range(6)]
    return [
        (doc_id, "".join(rng.choices(blocks, k=doc_id % 12))) for doc_id in range(60)
    ]


CASES = {
    "many ranges and waves": (
        prose_rows(),
        SubstringDedupConfig(range_size=700, wave_share=0.002),
    ),
    "ranges shorter than runs": (
        two_letter_rows(),
        SubstringDedupConfig(length=9, range_size=60),
    ),
    "deep recursion": (
        two_letter_rows(),
        SubstringDedupConfig(length=130, range_size=3000),
    ),
    "single bytes": (prose_rows()[::20], SubstringDedupConfig(length=1)),
    "no repeats": ([(1, random_text(1, 30)), (2, "short")], SubstringDedupConfig()),
    "no documents": ([], SubstringDedupConfig()),
}


@pytest.fixture(scope="module")
def running(spark, far_spark, data_dirs, side_by_side):
    def run_dedup(docs, config):
        return substring_dedup.remove_duplicate_substrings(docs, config).toArrow()

    def run_query():
        return queries.deduplicated_substrings(spark, data_dirs["sf0.001"]).toArrow()

    edge_case_docs, _ = made_up.with_clashing_columns(
        documents(spark, made_up.edge_case_rows()), "removed_spans"
    )
    jobs = {
        name: (run_dedup, documents(far_spark, rows), config)
        for name, (rows, config) in CASES.items()
    }
    jobs |= {
        "odd": (run_dedup, edge_case_docs, SubstringDedupConfig()),
        "query": (run_query,),
    }
    return {name: side_by_side.submit(*job) for name, job in jobs.items()}


@pytest.mark.parametrize("name", CASES)
def test_dedup_matches_brute_force(running, name):
    rows, config = CASES[name]
    actual = collect_dedup_results(running[name].result())
    assert sorted(actual) == sorted(brute_force_dedup_substrings(rows, config.length))


def test_handles_edge_case_rows_and_column_name_collisions(running):
    result = running["odd"].result()
    expected = brute_force_dedup_substrings(made_up.edge_case_rows(), 50)
    assert sorted(collect_dedup_results(result), key=repr) == sorted(expected, key=repr)
    made_up.assert_columns_unchanged(
        result, ["node", "text_hash", "_a", "_computed", "a.b"]
    )


def test_query_returns_digests_of_deduplicated_text(running, data_dirs):
    rows = [
        (row.doc_id, row.text) for row in records_of(data_dirs["sf0.001"], "documents")
    ]
    expected = []
    for doc_id, kept_bytes, spans in brute_force_dedup_substrings(rows, 50):
        num_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.append(
            (doc_id, len(kept_bytes) + num_removed, num_removed, len(spans), digest)
        )
    assert_rows_equal(running["query"].result(), expected)


def test_temporary_tables_are_dropped_from_catalog(spark, running):
    for future in running.values():
        future.result()
    assert not spark.catalog.listTables(pattern="playstar_blocks_*")
