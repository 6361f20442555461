"""Test the language model's gradients, probability normalisation and held-out performance."""

from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pytest

from playstar.llm import language_model, queries
from playstar.llm.language_model import LanguageModelConfig
from playstar.llm.log_bilinear import LogBilinear
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    records_of,
    collect_rows,
    run_sql,
)
from tests.llm import made_up
from tests.llm.made_up import documents, random_text

SMALL_SETTINGS = LanguageModelConfig(
    word_classes=12, ending_classes=6, shards=2, shipped_words=20
)
NUMBER_WORDS = "one two three four five six seven eight".split()


def counting_rows(doc_ids: range) -> list[tuple]:
    return [
        (n, " ".join([*(NUMBER_WORDS * 6)[n % 8 :], random_text(n % 40, 3)]))
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(far_spark):
    return language_model.train(
        documents(far_spark, counting_rows(range(200))), SMALL_SETTINGS
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_params = LogBilinear.initial(np.full(5, 0.2), context=2, dimensions=3)
    network = LogBilinear(*(rng.normal(size=param.shape) for param in initial_params))
    ngrams = rng.integers(0, 5, (7, 3))
    weights = rng.random(7)
    noise_samples = np.array([0, 3, 3])
    log_odds = rng.normal(size=5)

    def compute_loss() -> float:
        predicted = (
            network.context_vectors[ngrams[:, :2]].reshape(7, 6)
            @ network.position_matrices
        )
        logits = predicted @ network.target_vectors.T + network.biases - log_odds
        target_logits = logits[np.arange(7), ngrams[:, 2]]
        noise_logits = logits[:, noise_samples]
        return weights @ (
            np.logaddexp(0, -target_logits) + np.logaddexp(0, noise_logits).sum(axis=1)
        )

    for param, gradient in zip(
        network, network.gradients(ngrams, weights, noise_samples, log_odds)
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )
            param[index] -= 1e-7


def test_class_probabilities_sum_to_one_in_every_context(model):
    num_classes = len(model.classes)
    probs = np.exp(
        model.network.log_probabilities(np.arange(num_classes**3))
    ).reshape(-1, num_classes)
    assert probs.sum(axis=1) == pytest.approx(1, abs=1e-5)


def test_suffix_classes_are_normalised_over_their_words_plus_unknown_token(model):
    expected_masses = np.ones(model.classes.endings)
    for token, suffix_class, count in collect_rows(model.vocabulary):
        expected_masses[suffix_class] += (count + 1) * (token not in model.classes.own)
    assert (
        model.class_masses[: len(expected_masses)].tolist() == expected_masses.tolist()
    )


def test_word_order_affects_model_score_but_not_baseline(far_spark, model):
    words = NUMBER_WORDS * 10
    texts = [" ".join(words), " ".join(random.Random(2).sample(words, len(words)))]
    scored_df = language_model.score(documents(far_spark, enumerate(texts)), model)
    (_, baseline, ordered_score), (_, shuffled_baseline, shuffled_score) = sorted(
        collect_rows(scored_df["doc_id", "base_score", "score"])
    )
    assert (
        baseline == pytest.approx(shuffled_baseline)
        and shuffled_score < baseline < ordered_score / 0.5
    )


def test_scores_are_independent_of_partitioning_and_broadcast_vocabulary_size(
    far_spark, model
):
    docs_df = documents(far_spark, counting_rows(range(200)))
    other_model = language_model.train(
        docs_df.repartition(7), LanguageModelConfig(12, 6, shards=2)
    )
    assert_tables_equal(
        language_model.score(docs_df, other_model), language_model.score(docs_df, model)
    )


def test_trains_on_and_scores_edge_case_rows(spark):
    docs_df, _ = made_up.with_clashing_columns(
        documents(spark, made_up.edge_case_rows()), "score", "rare"
    )
    result = language_model.score(
        docs_df, language_model.train(docs_df, SMALL_SETTINGS)
    ).toArrow()
    token_counts = [
        (i, len((text or "").encode().split()) + 1)
        for i, text in made_up.edge_case_rows()
    ]
    assert_rows_equal(
        result.select(["doc_id", "n_tokens", "n_known"]),
        [(i, n, n) for i, n in token_counts],
    )
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())


def test_empty_corpus_produces_empty_vocabulary(spark):
    empty_df = documents(spark, [])
    model = language_model.train(empty_df, SMALL_SETTINGS)
    scored_df = language_model.score(documents(spark, [(1, "new words")]), model)
    assert_rows_equal(
        scored_df.select("n_tokens", "n_known", "base_score"), [(3, 0, 0.0)]
    )
    assert language_model.score(empty_df, model).collect() == []


def test_query_matches_reference_sql_and_beats_baseline_on_held_out_documents(
    spark, data_dirs
):
    doc_ids = [doc.doc_id for doc in records_of(data_dirs["sf0.01"], "documents")]
    held_out_ids = [
        doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    sql = f"WITH held_out AS (SELECT unnest({held_out_ids})) FROM ({queries.UNIGRAM_SCORES_SQL})"
    result = queries.language_model_scores(spark, data_dirs["sf0.01"]).toArrow()
    assert_tables_equal(
        result.drop_columns(["score", "perplexity"]), run_sql(data_dirs["sf0.01"], sql)
    )
    held_out = result.filter(result["held_out"])
    assert (
        np.mean(held_out["score"].to_numpy() > held_out["base_score"].to_numpy()) > 0.9
    )
