"""Score document likelihood with a neural language model trained on the corpus.

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended per document.
The most frequent tokens each get a dedicated class; all others are assigned a class by suffix:

    P(token | context) = P(class | classes of the context) * P(token | class)

The first factor is a :mod:`log-bilinear model <playstar.llm.log_bilinear>`. The second uses add-one
smoothed counts of the full vocabulary, which stays in a table. The model is therefore normalised
over every word in the corpus, plus one unknown word per class, without any task loading them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from playstar.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    indices_within_groups,
    lookup_indices,
)
from playstar.llm.corpus import store, with_arrow_columns
from playstar.llm.log_bilinear import LogBilinear
from playstar.llm.text import BATCH_BYTES, hash_spans, chunk_batches, split_words
from playstar.operators.joins import lookup
from playstar.sources.scratch import release

_END_TOKEN = 0
_SUFFIX_BYTES = 2
_COUNT_BATCH_BYTES = 4 * BATCH_BYTES
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model and training hyperparameters, all independent of corpus size.

    Attributes:
        word_classes: Number of most frequent tokens that get a dedicated class.
        ending_classes: Number of suffix classes for the remaining tokens.
        context: Number of preceding tokens used for each prediction.
        dimensions: Size of the class embeddings.
        epochs: Number of passes over the training n-grams.
        shards: Number of parallel training tasks. Their parameters are averaged after each epoch.
        shipped_words: Number of token counts sent to every task. Rarer tokens are looked up with
            a join, which gives the same result.
    """

    word_classes: int = 256
    ending_classes: int = 256
    context: int = 2
    dimensions: int = 24
    epochs: int = 3
    shards: int = 16
    shipped_words: int = 200_000


@dataclass(frozen=True)
class TokenClasses:
    """Maps tokens to class IDs: suffix classes first, then one class per token in ``own``."""

    endings: int
    own: np.ndarray

    def __len__(self) -> int:
        return self.endings + len(self.own)

    def ngrams(
        self, texts: pa.Array, context: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tokens, the encoded class n-gram ending at each, and token counts per text.

        The context is left-padded with end tokens at the start of each text.
        """
        tokens, suffix_classes, token_counts = _tokens(texts, self.endings)
        rank = lookup_indices(self.own, tokens)
        classes = np.where(rank >= 0, self.endings + rank, suffix_classes).astype(
            np.int64
        )
        codes = classes.copy()
        positions = indices_within_groups(token_counts)
        for lag in range(1, context + 1):
            lagged_classes = np.where(
                positions >= lag, np.roll(classes, lag), self.endings
            )
            codes += lagged_classes * len(self) ** lag
        return tokens, codes, token_counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` has ``token``, ``ending`` and ``count`` for every token."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    commonest: pa.Table
    classes: TokenClasses
    class_masses: np.ndarray
    network: LogBilinear


def train(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Build the vocabulary and train a model on all rows, including duplicates.

    The result is independent of input partitioning. An empty DataFrame produces a model with a
    uniform distribution over classes.
    """
    texts = docs.select(col("text").alias("text"))
    vocabulary = store(_count_tokens(texts, config.ending_classes))
    by_count = vocabulary.orderBy(col("token") != _END_TOKEN, desc("count"), "token")
    most_common = by_count.limit(
        max(config.shipped_words, config.word_classes)
    ).toArrow()
    top_words = most_common[: config.word_classes]
    classes = TokenClasses(
        config.ending_classes, np.append(_END_TOKEN, top_words["token"].to_numpy()[1:])
    )

    totals = vocabulary.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    masses = np.ones(len(classes))
    for suffix_class, token_count, distinct_count in totals:
        masses[suffix_class] += token_count + distinct_count
    np.subtract.at(
        masses, top_words["ending"].to_numpy(), top_words["count"].to_numpy() + 1
    )
    masses[classes.endings : classes.endings + len(top_words)] += top_words[
        "count"
    ].to_numpy()

    network = _fit_network(texts, classes, masses / masses.sum(), config)
    n_tokens, n_distinct = (sum(row[column] for row in totals) for column in (1, 2))
    return LanguageModel(
        vocabulary, n_tokens, n_distinct, most_common, classes, masses, network
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log probability and perplexity of each document.

    Returns only ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and
    ``perplexity``. ``score`` is the log10 probability of the whole text under the model,
    ``base_score`` is the same under an add-one smoothed unigram model, and ``n_known`` counts the
    tokens seen in training. Null or empty text is scored as a single end token. Rows are scored
    independently, even if they share an ID.
    """
    partial_scores = store(
        _score_common_tokens(docs.select("doc_id", "text"), model)
        .drop("text")
        .withColumn("row", monotonically_increasing_id())
    )
    rare_tokens = partial_scores.select("row", explode("rare").alias("token"))
    rare_counts = lookup(
        rare_tokens, model.vocabulary.select("token", "count"), ["token"]
    )
    rare_totals = rare_counts.groupBy("row").agg(
        count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("rare_mass")
    )
    rare_mass = zeroifnull("rare_mass")
    n_tokens = col("n_tokens")
    log_unigram_total = math.log10(model.n_tokens + model.n_distinct + 1)
    scored = partial_scores.drop("rare").join(rare_totals, "row", "left")
    return scored.select(
        "doc_id",
        n_tokens,
        (col("n_common") + zeroifnull("n_rare")).alias("n_known"),
        (col("common_mass") + rare_mass - n_tokens * log_unigram_total).alias(
            "base_score"
        ),
        (col("partial_score") + rare_mass).alias("score"),
    ).withColumn("perplexity", F.pow(10, -col("score") / n_tokens))


def _score_common_tokens(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute partial scores. A later join adds log10(count + 1) for the tokens in ``rare``."""
    classes = model.classes
    network = model.network
    log_masses = np.log10(model.class_masses)
    common_tokens = model.commonest["token"].to_numpy()
    log_counts = np.append(np.log10(model.commonest["count"].to_numpy() + 1), 0.0)

    def score_batch(texts: pa.Array) -> dict:
        tokens, codes, token_counts = classes.ngrams(texts, network.context)
        starts = sizes_to_offsets(token_counts)[:-1]
        rank = lookup_indices(common_tokens, tokens)
        class_ids = codes % len(classes)
        token_log_probs = (log_counts[rank] - log_masses[class_ids]) * (
            class_ids < classes.endings
        )
        class_log_probs = network.log_probabilities(codes) / math.log(10)
        n_common = np.add.reduceat(rank >= 0, starts, dtype=np.int64)
        return {
            "n_tokens": token_counts,
            "n_common": n_common,
            "common_mass": np.add.reduceat(log_counts[rank], starts),
            "partial_score": np.add.reduceat(class_log_probs + token_log_probs, starts),
            "rare": to_list_array(
                tokens[rank < 0], sizes_to_offsets(token_counts - n_common)
            ),
        }

    totals_schema = (
        "n_tokens long, n_common long, common_mass double, partial_score double"
    )
    return with_arrow_columns(
        docs, "text", score_batch, f"{totals_schema}, rare array<long>"
    )


def _count_tokens(texts: DataFrame, n_suffix_classes: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, size=_COUNT_BATCH_BYTES):
            tokens, suffix_classes, _ = _tokens(batch["text"], n_suffix_classes)
            distinct, first_idx, counts = np.unique(
                tokens, return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {
                    "token": distinct,
                    "ending": suffix_classes[first_idx],
                    "count": counts,
                }
            )

    partial_counts = texts.mapInArrow(
        count_partition, "token long, ending int, count long"
    )
    return (
        partial_counts.groupBy("token")
        .agg(F.min("ending"), F.sum("count"))
        .toDF(*partial_counts.columns)
    )


def _fit_network(
    texts: DataFrame,
    classes: TokenClasses,
    unigram: np.ndarray,
    config: LanguageModelConfig,
) -> LogBilinear:
    """Train on class n-gram counts. The number of classes bounds the number of distinct n-grams."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, size=_COUNT_BATCH_BYTES):
            _, codes, _ = classes.ngrams(batch["text"], config.context)
            yield pa.record_batch(
                list(np.unique(codes, return_counts=True)), ["code", "count"]
            )

    counts = texts.mapInArrow(count_ngrams, "code long, count long").groupBy("code")
    ngrams = store(counts.agg(F.sum("count").alias("count")))
    network = LogBilinear.initial(unigram, config.context, config.dimensions)
    for epoch in range(config.epochs):
        network = _train_epoch(ngrams, network, unigram, config.shards, epoch)
    release(ngrams)
    return network


def _train_epoch(
    ngrams: DataFrame,
    network: LogBilinear,
    noise: np.ndarray,
    n_shards: int,
    epoch: int,
) -> LogBilinear:
    def train_shard(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        rows = rows.sort_by("code")
        codes = rows["code"].to_numpy()
        counts = rows["count"].to_numpy()
        trained = network.trained(
            codes, counts, noise, _LEARNING_RATE / 2**epoch, epoch * n_shards + shard
        )
        return pa.table({"shard": [shard], "parameters": [trained.flat().tobytes()]})

    sharded = ngrams.withColumn("shard", pmod(xxhash64("code"), n_shards).cast("int"))
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    rows = sorted(
        by_shard.applyInArrow(train_shard, "shard long, parameters binary").collect()
    )
    shard_params = [np.frombuffer(row.parameters, np.float32) for row in rows]
    return network.with_flat(np.mean(shard_params, axis=0)) if shard_params else network


def _tokens(
    texts: pa.Array, n_suffix_classes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash and suffix class, and the number of tokens per text."""
    words = split_words(pc.ascii_lower(texts))
    suffix_lens = np.minimum(words.lengths, _SUFFIX_BYTES)
    classes = (
        hash_spans(words.data, words.starts + words.lengths - suffix_lens, suffix_lens)
        % n_suffix_classes
    )
    return (
        np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN),
        np.insert(classes.astype(np.int32), words.offsets[1:], 0),
        words.counts + 1,
    )
