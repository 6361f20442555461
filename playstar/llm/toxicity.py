"""Score document toxicity with ordinal regression on word and stem features.

Feature selection runs in Spark and finds the terms associated with toxic labels. The regression is
fitted on a bounded sample using only those terms, then scores all documents in a single pass
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, ln, when

from playstar.llm import ordinal
from playstar.llm.arrays import to_list_array, mix64, lookup_indices
from playstar.llm.corpus import sample_labelled_docs, store, with_arrow_columns
from playstar.llm.ordinal import OrdinalModel, CooMatrix
from playstar.llm.text import (
    LETTER_OR_DIGIT,
    BATCH_BYTES,
    hash_spans,
    chunk_batches,
    split_words,
)
from playstar.sources.scratch import release

MAX_EXAMPLES = 40_000
MAX_TERMS = 2_000

_STEM_BYTES = 5
# Critical value of the G statistic at p = 0.001.
_G_TEST_THRESHOLD = 10.8


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the selected terms and the ordinal regression fitted on them."""

    terms: np.ndarray
    regression: OrdinalModel


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "grade",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model on ``labels``, which maps some ``doc_id`` values to grades: 0 (clean), 1, 2, ...

    Uses at most ``max_examples`` labelled documents and ``max_terms`` features. Null labels are
    ignored. If no grade is above 0, the model classifies every document as clean.
    """
    terms, features, grades = _build_training_set(
        docs, labels, label_col, max_examples, max_terms
    )
    return ToxicityModel(terms, ordinal.fit(features, grades))


def train_on_flags(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a model like :func:`train`, but from binary (0 or 1) moderation flags.

    An initial fit estimates term weights. Flagged documents whose length-normalized abuse score is
    above their median are graded 2 (severe) and the rest 1 (mild). The model is then refitted on
    all three grades.
    """
    terms, features, flags = _build_training_set(
        docs, labels, label_col, max_examples, max_terms
    )
    flags = np.minimum(flags, 1)
    abuse_scores = features.times(ordinal.fit(features, flags).weights)
    median_score = np.median(abuse_scores[flags == 1]) if flags.any() else 0.0
    return ToxicityModel(
        terms, ordinal.fit(features, flags * (1 + (abuse_scores > median_score)))
    )


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``severity`` (expected grade), ``grade`` (median grade), ``p_toxic`` and ``toxic``.

    A document is toxic if the probability of a grade above 0 exceeds ``threshold``. Each row is
    scored independently on its full text. Null texts and texts without words get all-zero scores.
    """

    def score_batch(texts: pa.Array) -> dict:
        features, n_words = _extract_features(texts, model.terms)
        exceedance_probs = (
            model.regression.exceedance(features) * (n_words > 0)[:, None]
        )
        p_toxic = exceedance_probs.max(axis=1, initial=0.0)
        return {
            "severity": exceedance_probs.sum(axis=1),
            "grade": (exceedance_probs > 0.5).sum(axis=1, dtype=np.int32),
            "p_toxic": p_toxic,
            "toxic": p_toxic > threshold,
        }

    schema = "severity double, grade int, p_toxic double, toxic boolean"
    return with_arrow_columns(docs, "text", score_batch, schema)


def _build_training_set(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_terms: int,
) -> tuple[np.ndarray, CooMatrix, np.ndarray]:
    """Sample labelled documents and return the selected terms, feature matrix and grades."""
    sample = store(
        sample_labelled_docs(
            docs, labels.filter(col(label_col) >= 0), label_col, max_examples
        )
    )
    terms = _select_terms(sample, max_terms)

    def vectorize(texts: pa.Array) -> dict:
        matrix, _ = _extract_features(texts, terms)
        offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
        return {
            "columns": to_list_array(matrix.columns.astype(np.int32), offsets),
            "values": to_list_array(matrix.values.astype(np.float32), offsets),
        }

    vectors = with_arrow_columns(
        sample, "text", vectorize, "columns array<int>, values array<float>"
    )
    table = vectors.drop("text").orderBy("text_hash").limit(max_examples).toArrow()
    release(sample)
    features = CooMatrix(
        pc.list_parent_indices(table["columns"]).to_numpy(),
        pc.list_flatten(table["columns"]).to_numpy().astype(np.intp),
        pc.list_flatten(table["values"]).to_numpy().astype(float),
        (len(table), len(terms)),
    )
    return terms, features, table["label"].to_numpy()


def _select_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Select terms significantly more common in toxic documents than clean ones, using a G-test."""
    class_counts = dict(sample.groupBy(col("label") > 0).count().collect())
    if len(class_counts) < 2:
        return np.zeros(0, np.int64)
    toxic_prior = class_counts[True] / (class_counts[True] + class_counts[False])

    def g_component(observed: Column, prior: float) -> Column:
        expected = (col("toxic") + col("clean")) * prior
        return when(observed > 0, 2 * observed * ln(observed / expected)).otherwise(0.0)

    counts = sample.mapInArrow(
        _count_document_frequencies, "term long, toxic long, clean long"
    )
    counts = counts.groupBy("term").sum("toxic", "clean").toDF(*counts.columns)
    g_stat = g_component(col("toxic"), toxic_prior) + g_component(
        col("clean"), 1 - toxic_prior
    )
    is_overrepresented = (
        col("toxic") * class_counts[False] > col("clean") * class_counts[True]
    )
    significant_terms = counts.filter(
        is_overrepresented & (g_stat >= _G_TEST_THRESHOLD)
    )
    return (
        significant_terms.orderBy(g_stat.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, size=4 * BATCH_BYTES):
        rows, terms, _ = _extract_terms(batch["text"])
        _, first_indices = np.unique(
            terms ^ mix64(rows).view(np.int64), return_index=True
        )
        unique_terms, term_indices, n_docs = np.unique(
            terms[first_indices], return_inverse=True, return_counts=True
        )
        is_toxic = batch["label"].to_numpy()[rows[first_indices]] > 0
        n_toxic = np.bincount(term_indices[is_toxic], minlength=len(unique_terms))
        yield pa.record_batch(
            {"term": unique_terms, "toxic": n_toxic, "clean": n_docs - n_toxic}
        )


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[CooMatrix, np.ndarray]:
    """Return the square root of each vocabulary term's count per 100 words, and the word counts."""
    rows, terms, n_words = _extract_terms(texts)
    columns = lookup_indices(vocabulary, terms)
    n_columns = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(
        (rows * n_columns + columns)[columns >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, n_columns)
    values = np.sqrt(100 * counts / n_words[rows])
    return CooMatrix(rows, columns, values, (len(texts), len(vocabulary))), n_words


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of each word and long-word stem, and each text's word count."""
    words = split_words(pc.utf8_lower(texts), LETTER_OR_DIGIT)
    is_long = words.lengths > _STEM_BYTES
    stems = hash_spans(
        words.data, words.starts[is_long], np.full(is_long.sum(), _STEM_BYTES)
    )
    rows = words.rows
    terms = np.concatenate([words.hashes(), stems]).view(np.int64)
    return np.concatenate([rows, rows[is_long]]), terms, words.counts
