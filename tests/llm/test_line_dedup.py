"""Test line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playstar.llm import edit_similarity, line_dedup, line_segments, queries
from playstar.llm.edit_similarity import edit_distance, is_similar
from tests.compare import assert_rows_equal, records_of, collect_rows
from tests.llm import made_up
from tests.llm.made_up import documents, replace_random_words, random_text


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def normalised(line: str) -> str:
    return " ".join(re.findall("[a-z0-9\x80-\U0010ffff]+", line.lower()))


def brute_force_dedup_lines(rows: list[tuple]) -> list[tuple]:
    lines = sorted(
        {normalised(l) for _, text in rows for l in (text or "").split("\n")} - {""}
    )
    components = {line: {line} for line in lines}
    for a, b in combinations(lines, 2):
        if b not in components[a] and is_similar(a, b, 80):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )

    seen = set()
    result = {row: row[1] for row in rows}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        retained_lines = []
        for line in text.split("\n"):
            if normalised(line) not in seen:
                retained_lines.append(line)
                seen |= components.get(normalised(line), set())
        result[doc_id, text] = "\n".join(retained_lines)
    return [(row[0], result[row]) for row in rows]


def near_duplicate_rows() -> list[tuple]:
    """Return documents with boilerplate and variants of one line, shuffled or variously edited."""
    base_line = random_text("line", 60)
    rng = random.Random(1)

    def shuffle_words() -> str:
        return " ".join(rng.sample(base_line.split(), 60))

    def build_page(seed: int) -> str:
        footer = rng.choice(["All rights reserved.", "ALL  RIGHTS - reserved!\r"])
        variant = (
            shuffle_words()
            if seed % 10 == 0
            else replace_random_words(base_line, seed, seed % 15)
        )
        return "\n".join(
            [random_text(seed, 12), "", variant, "---", footer, random_text(seed, 12)]
        )

    return [(seed * 37 % 1009, build_page(seed)) for seed in range(120)]


def near_threshold_rows() -> list[tuple]:
    """Return lines of varying length and synthetic variants near the similarity threshold."""
    rng, rows = random.Random(4), []
    for length in [
        *range(5, 31),
        40,
        49,
        50,
        60,
        99,
        100,
        120,
        199,
        200,
        240,
        399,
        400,
        480,
    ]:
        first, second, third = (
            random_text((length, i), length)[:length] for i in range(3)
        )
        start = 0 if length < 30 else length // 2
        mistyped = first[:start] + with_typos(first[start:], length // 5, rng)
        reworded = replace_random_words(third, length, len(third.split()) // 5)
        rows += [(length, f"{first}\n{second}\n{third}")]
        rows += [(1000 + length, f"{mistyped}\n{second[length // 5 :]}\n{reworded}")]
    return rows


def with_typos(line: str, num_typos: int, rng: random.Random) -> str:
    for _ in range(num_typos):
        pos = rng.randrange(len(line) + 1)
        inserted, num_deleted = rng.choice([("x", 0), ("x", 1), ("", 1)])
        line = line[:pos] + inserted + line[pos + num_deleted :]
    return line


@pytest.fixture(scope="module")
def running(spark, far_spark, data_dirs, side_by_side):
    edge_case_df, _ = made_up.with_clashing_columns(
        documents(spark, made_up.edge_case_rows()), "n_lines"
    )
    input_dfs = {
        "hard": documents(far_spark, near_duplicate_rows()),
        "odd": edge_case_df,
        "empty": documents(spark, []),
    }
    input_dfs["distant"] = documents(spark, near_threshold_rows())
    jobs = {
        name: lambda df=df: line_dedup.remove_duplicate_lines(df)
        for name, df in input_dfs.items()
    }
    jobs["query"] = lambda: queries.deduplicated_lines(spark, data_dirs["sf0.001"])
    return {
        name: side_by_side.submit(lambda job=job: job().toArrow())
        for name, job in jobs.items()
    }


def test_deduplication_matches_brute_force(running):
    result = running["hard"].result()
    assert_rows_equal(
        result.select(["doc_id", "text"]),
        brute_force_dedup_lines(near_duplicate_rows()),
    )
    removed_lines = result["removed_lines"].to_pylist()
    assert set(result["n_lines"].to_pylist()) == {6}
    assert [
        sum(i in indices for indices in removed_lines) for i in (0, 1, 3, 4, 5)
    ] == [0, 0, 0, 119, 120]
    assert sum(2 in indices for indices in removed_lines) > 20


def test_deduplication_matches_brute_force_near_threshold(running):
    result = running["distant"].result()
    assert_rows_equal(
        result.select(["doc_id", "text"]),
        brute_force_dedup_lines(near_threshold_rows()),
    )
    assert sum(map(len, result["removed_lines"].to_pylist())) > 90


@pytest.mark.parametrize("percent", [70, 80, 100])
def test_similar_lines_share_segment_key_if_short_or_one_span_is_unchanged(percent):
    rng = random.Random(5)
    for seed, length in enumerate([*range(1, 30)] * 10 + [*range(30, 500)]):
        line = random_text(seed, length)[:length]
        max_edits = length * (100 - percent) // 100
        band = next(band for band in line_segments.LENGTH_BANDS if length < band[1])
        _, span_length = line_segments.SEGMENT_PARAMS.get(band[0], (0, 0))
        start = rng.randint(0, length - span_length)
        prefix_edits = rng.randint(0, max_edits)
        variant = (
            with_typos(line[:start], prefix_edits, rng)
            + line[start : start + span_length]
        )
        variant += with_typos(
            line[start + span_length :], max_edits - prefix_edits, rng
        )
        keys = [set(), set()]
        for batch in line_segments.segment_keys([line, variant], percent, band):
            for row, key in zip(batch["row"].tolist(), batch["key"].tolist()):
                keys[row].add(key)
        assert keys[0] & keys[1] or length < 30 <= len(variant)


def test_handles_edge_case_rows_and_column_name_collisions(running):
    result = running["odd"].result()
    assert_rows_equal(
        result.select(["doc_id", "text"]),
        brute_force_dedup_lines(made_up.edge_case_rows()),
    )
    assert (2**62, "") in collect_rows(result.select(["doc_id", "text"]))
    made_up.assert_columns_unchanged(result, ["node", "text_hash", "_a", "a.b"])


def test_empty_input_returns_no_rows(running):
    assert running["empty"].result().num_rows == 0


def test_query_removes_duplicate_lines(running, data_dirs):
    def extract_lines(texts) -> list[str]:
        return [
            cleaned
            for text in texts
            for line in text.split("\n")
            if (cleaned := normalised(line))
        ]

    before = extract_lines(
        row.text for row in records_of(data_dirs["sf0.001"], "documents")
    )
    after = extract_lines(running["query"].result()["text"].to_pylist())
    assert (
        len(before)
        > len(set(before))
        > len(after)
        == len(set(after))
        > 0.85 * len(set(before))
    )


@pytest.mark.parametrize("words, recall", [(30, 0.6), (60, 0.85), (150, 0.97)])
def test_simhash_blocks_match_most_single_word_edits_and_no_unrelated_lines(
    words, recall
):
    lines = [random_text(seed, words) for seed in range(400)]
    variants = [replace_random_words(line, seed, 1) for seed, line in enumerate(lines)]
    line_blocks, variant_blocks = (
        line_dedup.compute_simhashes(pa.array(texts), 16) for texts in (lines, variants)
    )
    assert (line_blocks == variant_blocks).any(axis=1).mean() >= recall
    assert not (line_blocks[1:] == variant_blocks[:-1]).any()


def test_edit_similarity_is_exact():
    rng = random.Random(2)
    for _ in range(3000):
        a = "".join(rng.choices("ab é🎵  ", k=rng.randrange(25)))
        b = "".join(
            c if rng.random() < 0.8 else rng.choice(["", "b", c + " a"]) for c in a
        )
        distance = levenshtein(a, b)
        percent = rng.choice([50, 80, 90, 100])
        assert edit_distance(a, b) == distance
        assert is_similar(a, b, percent) == (
            100 * distance <= (100 - percent) * max(len(a), len(b))
        )


def test_batched_similarity_matches_scalar_similarity():
    rng = random.Random(6)
    pairs = [("", ""), ("a", ""), ("", "a"), ("a" * 200, "a" * 170)]
    for seed in range(600):
        line = random_text(seed, rng.randrange(1, 150))
        pairs.append((line, with_typos(line, rng.randrange(len(line) // 2), rng)))
    for percent in (0, 50, 80, 100):
        expected = [is_similar(a, b, percent) for a, b in pairs]
        assert edit_similarity.are_similar(*zip(*pairs), percent) == expected
    assert edit_similarity.are_similar([], [], 80) == []


@pytest.fixture
def table_cells(monkeypatch) -> list[int]:
    """Record the cell count of each full or partial edit-distance DP table computed."""
    cell_counts = []
    original_stride = edit_similarity._stride

    def edit_distance_spy(a: str, b: str) -> int:
        cell_counts.append(len(a) * len(b))
        return edit_distance(a, b)

    def stride_spy(
        row_chars: str, column_chars: str, *column_state: int
    ) -> tuple[int, int]:
        cell_counts.append(len(row_chars) * len(column_chars))
        return original_stride(row_chars, column_chars, *column_state)

    monkeypatch.setattr(edit_similarity, "edit_distance", edit_distance_spy)
    monkeypatch.setattr(edit_similarity, "_stride", stride_spy)
    return cell_counts


def test_long_lines_with_inserted_or_deleted_passages_skip_dp_table(table_cells):
    words = random_text("long", 40_000).split()
    revised = [
        *words[:100],
        random_text("inserted", 900),
        *words[100:20_000],
        *words[21_500:],
    ]
    assert is_similar(" ".join(words), " ".join(revised), 80)
    assert is_similar(" ".join(revised), " ".join(words), 80)
    assert table_cells == []


def test_rejects_reordered_words_with_few_dp_cells(table_cells):
    line = random_text("long", 1_000)
    assert not is_similar(line, " ".join(reversed(line.split())), 80)
    assert sum(table_cells) < len(line) ** 2 / 5


def test_edit_similarity_is_exact_for_inserted_deleted_and_moved_passages():
    rng = random.Random(3)
    for seed in range(400):
        words = random_text(seed, 80).split()
        start, end = sorted(rng.sample(range(80), 2))
        inserted = rng.choice(
            [[], words[start:end], random_text(-seed, end - start).split()]
        )
        revised = words[:start] + words[end:]
        pos = rng.randrange(len(revised))
        a = " ".join(words)
        b = " ".join(revised[:pos] + inserted + revised[pos:])
        max_length = max(len(a), len(b))
        similarity = 100 * (max_length - edit_distance(a, b)) // max_length
        assert is_similar(a, b, similarity)
        assert similarity == 100 or not is_similar(a, b, similarity + 1)


def test_batch_of_long_lines_with_typos_uses_vectorised_path(table_cells):
    rng = random.Random(7)
    lines = [random_text(seed, 2000)[:6000] for seed in range(14)]
    # The typos are synthetic.
    variants = ["7" + with_typos(line, 700, rng)[1:5800] + "7" for line in lines]
    assert edit_similarity.are_similar(lines, variants, 80) == [True] * len(lines)
    assert table_cells == []


def test_rejects_long_unrelated_lines_with_narrow_dp_band(table_cells):
    line, unrelated_line = (random_text(seed, 3000)[:10_000] for seed in range(2))
    assert not is_similar(line, unrelated_line, 80)
    assert 0 < sum(table_cells) < len(line) ** 2 / 20


def test_batched_similarity_exits_early_when_max_edits_exceeded(monkeypatch):
    step_counts = []
    original_advance = edit_similarity._advanced

    def advance_spy(matches, *args):
        step_counts.append(len(matches))
        return original_advance(matches, *args)

    monkeypatch.setattr(edit_similarity, "_advanced", advance_spy)
    affix = random_text("frame", 10)
    lines = [f"{affix} {random_text(seed, 2000)[:6000]} {affix}" for seed in range(28)]
    assert edit_similarity.are_similar(lines[:14], lines[14:], 80) == [False] * 14
    assert 0 < sum(step_counts) < 2500


def test_banded_edit_distance_is_exact_at_threshold():
    rng, pairs = random.Random(8), []
    # The strings and their edits are synthetic.
    for alphabet in ["ab", "abcd ", "abcdefghijklmnop "] * 40:
        line = variant = "".join(rng.choices(alphabet, k=rng.randrange(200, 1500)))
        num_changes = rng.choice([1, 3, 30])
        for _ in range(num_changes):
            pos = rng.choice([0, len(variant), *rng.choices(range(len(variant)), k=3)])
            num_inserted, num_deleted = rng.choices(
                range(1, len(line) // (3 * num_changes)), k=2
            )
            variant = (
                variant[:pos]
                + "".join(rng.choices(alphabet, k=num_inserted))
                + variant[pos + num_deleted :]
            )
        pairs.append(sorted([line, variant], key=len, reverse=True))
    distances = np.array([edit_distance(a, b) for a, b in pairs])
    for max_edits, expected in ((distances, True), (distances - 1, False)):
        scalar_results = [
            edit_similarity._is_within_distance(*pair, n)
            for pair, n in zip(pairs, max_edits.tolist())
        ]
        assert {
            *scalar_results,
            *edit_similarity._are_within_distance(pairs, max_edits).tolist(),
        } == {expected}


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_edit_similarity_is_exact_for_shifted_lines_near_threshold(percent):
    pairs = []
    for length in (63, 64, 65, 128, 129, 320, 641, 1300):
        line = random_text(length, length)[:length]
        max_edits = length * (100 - percent) // 100
        for num_deleted in (0, 1, max_edits // 2, max_edits):
            for shift in range(
                max(0, (max_edits - num_deleted) // 2 - 1),
                (max_edits - num_deleted) // 2 + 3,
            ):
                pairs.append((line, line[num_deleted + shift :] + "7" * shift))
                pairs.append((line, "7" * shift + line[: length - num_deleted - shift]))
    expected = [100 * edit_distance(a, b) <= (100 - percent) * len(a) for a, b in pairs]
    assert edit_similarity.are_similar(*zip(*pairs), percent) == expected
    assert 0.3 < np.mean(expected) < 0.7


def test_all_length_bands_share_one_segment_search(spark, monkeypatch):
    calls = []
    original_shared_records = line_dedup.shared_records

    def shared_records_spy(df, *args):
        calls.append(df)
        return original_shared_records(df, *args)

    monkeypatch.setattr(line_dedup, "shared_records", shared_records_spy)
    lines = [
        f"a{random_text(length, length)[:length]}a"
        for length in (20, 40, 70, 150, 300, 600)
    ]
    rows = [(1, "\n".join(lines)), (2, "\n".join(f"7{line}7" for line in lines))]
    deduplicated_df = line_dedup.remove_duplicate_lines(documents(spark, rows))
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text").toArrow(), [rows[0], (2, "")]
    )
    assert len(calls) == 2
