"""Test MinHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playstar.llm import clusters, minhash, queries
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.llm import made_up
from tests.llm.made_up import documents, replace_random_words, random_text

COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def brute_force_components(rows: list[tuple], shingle_size: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingles, labels = [get_shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(
        [index for index, row in enumerate(rows) if row[0] is not None], 2
    ):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        min_ids[label] = (
            doc_id if min_ids.get(label) is None else min(min_ids[label], doc_id)
        )
    return [
        (i, len(s), min_ids[label], i == min_ids[label])
        for (i, _), s, label in zip(rows, shingles, labels)
    ]


def near_duplicate_rows() -> list[tuple]:
    """Return near-threshold variants, sliding windows, template pages and pairs at Jaccard 0.8."""
    base_text = random_text("cloud", 120)
    template = random_text("template", 100)
    prefix_words = random_text("ladder", 60).split()
    texts = [replace_random_words(base_text, seed, seed % 11) for seed in range(150)]
    texts += [
        " ".join(random_text("chain", 400).split()[step * 8 :][:100])
        for step in range(25)
    ]
    texts += [f"{template} {random_text(page, 22)}" for page in range(60)]
    texts += [" ".join(prefix_words[:length]) for length in (51, 41, 32)] + [
        "one two",
        "ONE\ttwo ",
        "É",
        "é",
    ]
    return [(index * 37 % 1009, text) for index, text in enumerate(texts)]


@pytest.fixture(scope="module")
def running(spark, far_spark, data_dirs, side_by_side):
    def run_minhash(docs_df, **options):
        return minhash.group_near_duplicates(
            docs_df, minhash.MinHashConfig(**options)
        ).toArrow()

    edge_case_df, _ = made_up.with_clashing_columns(
        documents(spark, made_up.edge_case_rows()), "kept", "N_SHINGLES"
    )
    jobs = {
        "hard": lambda: run_minhash(
            documents(far_spark, near_duplicate_rows()), shingle_words=2
        ),
        "odd": lambda: run_minhash(edge_case_df),
        "empty": lambda: run_minhash(documents(spark, [])),
        "query": lambda: queries.near_duplicate_groups(
            spark, data_dirs["sf0.01"]
        ).toArrow(),
    }
    return {name: side_by_side.submit(job) for name, job in jobs.items()}


def test_groups_match_brute_force(running):
    assert_rows_equal(
        running["hard"].result().select(COLUMNS),
        brute_force_components(near_duplicate_rows(), 2),
    )


def test_handles_edge_case_rows_and_column_name_collisions(running):
    result = running["odd"].result()
    assert_rows_equal(
        result.select(COLUMNS), brute_force_components(made_up.edge_case_rows(), 5)
    )
    made_up.assert_columns_unchanged(result, ["node", "text_hash", "_a", "a.b"])


def test_empty_input_returns_no_rows(running):
    assert running["empty"].result().num_rows == 0


def test_query_matches_reference_sql(running, data_dirs):
    expected = run_sql(data_dirs["sf0.01"], queries.NEAR_DUPLICATE_GROUPS_SQL)
    assert_tables_equal(running["query"].result(), expected)


def test_half_key_collision_rate_matches_theoretical_probability():
    config = minhash.MinHashConfig()
    word_lists = [random_text(seed, 104).split() for seed in range(400)]
    keys = [
        minhash.compute_half_keys(minhash.shingle_sets(pa.array(texts), 5), config)
        for texts in (
            [" ".join(words[:length]) for words in word_lists] for length in (104, 84)
        )
    ]
    left, right = np.split(keys[0] == keys[1], 2, axis=1)
    assert np.mean(keys[0] == keys[1]) == pytest.approx(0.8**4, abs=0.02)
    assert (
        np.all(left.any(axis=1) & right.any(axis=1))
        and config.miss_probability(0.8) < 1e-5
    )


def copies_and_template_pages() -> list[str]:
    base_text = random_text("crowd", 200)
    template = random_text("template", 100)
    texts = [replace_random_words(base_text, seed, 1) for seed in range(500)] + [
        base_text
    ] * 500
    return texts + [f"{template} {random_text(page, 25)}" for page in range(500)]


def copies_of_two_versions() -> list[str]:
    versions = [
        f"{random_text('common', 170)} {random_text(suffix_seed, 30)}"
        for suffix_seed in "ab"
    ]
    return [
        replace_random_words(version, seed, 1)
        for version in versions
        for seed in range(800)
    ]


@pytest.mark.parametrize(
    "crowd, groups, checks",
    [(copies_and_template_pages, 501, 1_100), (copies_of_two_versions, 2, 2_500)],
)
def test_large_clusters_need_about_one_comparison_per_document(
    spark, running, monkeypatch, crowd, groups, checks
):
    for future in running.values():
        future.result()
    pair_counts = []
    original_with_both_ends = clusters.with_both_ends

    def with_both_ends_spy(pairs_df, nodes_df):
        pair_counts.append(pairs_df.count())
        return original_with_both_ends(pairs_df, nodes_df)

    monkeypatch.setattr(clusters, "with_both_ends", with_both_ends_spy)
    grouped_df = minhash.group_near_duplicates(documents(spark, enumerate(crowd())))
    assert grouped_df.filter("kept").count() == groups
    assert sum(pair_counts) <= checks
