"""An item-to-item recommender based on songs played consecutively within sessions.

The model is a table of each song's weighted neighbours, and a candidate's score is the sum of its
weights over a listener's history. A popular song neighbours nearly every song, so joining all its
neighbours would amount to a cross join of listeners and songs. Its weak (low-weight) neighbours are
therefore joined only where an upper bound shows that they could change the recommendations.

Even the strong neighbours produce about a hundred rows per played song, so listeners are scored in
blocks: a task receives each song's neighbours once, sums the weights, and emits only the candidates
that could still be recommended.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from playstar.functions.rows import named_struct
from playstar.operators.frames import union_all
from playstar.operators.joins import lookup
from playstar.operators.ranking import top_n_per_group
from playstar.plans import sessions
from playstar.sources.scratch import materialize

STRONG_NEIGHBOURS = 128
PAIRS_PER_BLOCK = 200_000
# Listeners with more songs than this would overload one task, so they are scored with a shuffle.
MOST_SONGS_IN_A_BLOCK = 10_000

_DIGITS = 9


def count_adjacent_plays(songplays: DataFrame) -> DataFrame:
    """Count the ``times`` each ``song_id`` was played directly before or after a ``neighbour``."""
    song = col("song_id")
    next_song = col("next_song_id")
    both_directions = array(
        named_struct(song_id=song, neighbour=next_song),
        named_struct(song_id=next_song, neighbour=song),
    )
    pairs = sessions.transitions(songplays).select(
        inline(both_directions), "transitions"
    )
    return pairs.groupBy("song_id", "neighbour").agg(
        F.sum("transitions").alias("times")
    )


def train(songplays: DataFrame, history: DataFrame) -> DataFrame:
    """Train the model on plays and ``history``, their distinct (user_id, song_id) pairs.

    A neighbour's ``weight`` is its share of the song's adjacent plays, times the square root of its
    listener count. Without this popularity prior, chance co-occurrences of two rare songs would
    outrank everything else.
    """
    pairs = materialize(count_adjacent_plays(songplays))
    totals = pairs.groupBy("song_id").agg(F.sum("times").alias("total"))
    user_counts = history.groupBy(col("song_id").alias("neighbour")).count()
    joined = lookup(
        lookup(pairs, user_counts, ["neighbour"]), totals, ["song_id"], profile=pairs
    )
    weight = col("times") * sqrt("count") / col("total")
    return joined.select("song_id", "neighbour", weight.alias("weight"))


def recommend(
    model: DataFrame,
    history: DataFrame,
    fallback: DataFrame,
    count: int,
    strong_neighbours: int = STRONG_NEIGHBOURS,
) -> DataFrame:
    """Return each listener's top ``count`` unplayed songs.

    The result has ``user_id``, ``position``, ``song_id`` and ``score`` columns. A song's score is
    the sum of its weights from the songs in the listener's history. The ranked ``fallback`` songs
    get negative scores, so they only fill positions that the model leaves empty.
    ``strong_neighbours`` is the number of neighbours per song that are always joined. It affects
    only performance, never the recommendations or scores.
    """
    strong, weak, weak_bounds = _split_by_strength(model, strong_neighbours)
    partial_scores = materialize(
        _compute_partial_scores(history, strong, weak_bounds, count)
    )
    history_bounds = materialize(lookup(history, weak_bounds, ["song_id"]))
    thresholds = materialize(
        _compute_score_thresholds(partial_scores, history_bounds, history, count)
    )

    # With a positive threshold, only strong neighbours can qualify. Otherwise any song can.
    with_threshold = lookup(partial_scores, thresholds, ["user_id"])
    threshold = col("bar")
    eligible = materialize(
        with_threshold.filter((threshold <= 0) | (col("weight") >= threshold))
    )
    weak_probes = lookup(
        eligible.filter(threshold > 0).select("user_id", "neighbour"),
        history_bounds,
        ["user_id"],
    )
    unpruned_history = lookup(
        history_bounds, thresholds.filter(threshold <= 0), ["user_id"], "left_semi"
    )
    contributions = union_all(
        frame.select("user_id", col("neighbour").alias("song_id"), "weight")
        for frame in (
            eligible,
            weak_probes.join(weak, ["song_id", "neighbour"]),
            lookup(unpruned_history, weak, ["song_id"], profile=history_bounds),
        )
    )

    fallback_songs = fallback.select("user_id", "song_id", "position")
    candidates = contributions.unionByName(fallback_songs, allowMissingColumns=True)
    scored = candidates.groupBy("user_id", "song_id").agg(
        coalesce(F.round(F.sum("weight"), _DIGITS), -F.min("position")).alias("score")
    )
    unplayed = scored.filter(col("score") > float("-inf"))
    top_songs = top_n_per_group(
        unplayed, ["user_id"], [desc("score"), asc("song_id")], count
    )
    return top_songs.select("user_id", "position", "song_id", "score")


def evaluate(name: str, recommendations: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return one row counting users served, users with a holdout hit, and songs recommended."""
    actuals = holdout.select("user_id", "song_id", col("user_id").alias("hit"))
    return recommendations.join(actuals, ["user_id", "song_id"], "left").agg(
        lit(name).alias("recommender"),
        count_if(col("position") == 1).alias("users"),
        count_distinct("hit").alias("hits"),
        count_distinct("song_id").alias("songs"),
    )


def _split_by_strength(
    model: DataFrame, num_strong: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return strong neighbours, weak neighbours and each song's max weak weight (``ceiling``)."""
    top_neighbours = top_n_per_group(
        model, ["song_id"], [desc("weight")], num_strong + 1
    )
    first_weak = top_neighbours.filter(col("position") > num_strong)
    weak_bounds = materialize(
        first_weak.select("song_id", col("weight").alias("ceiling"))
    )
    joined = lookup(model, weak_bounds, ["song_id"], "left")
    is_weak = coalesce(col("weight") <= col("ceiling"), lit(False))
    return (
        joined.filter(~is_weak).drop("ceiling"),
        joined.filter(is_weak).drop("ceiling"),
        weak_bounds,
    )


def _compute_partial_scores(
    history: DataFrame, strong: DataFrame, weak_bounds: DataFrame, count: int
) -> DataFrame:
    """Sum the strong ``weight`` per ``user_id`` and ``neighbour``, where it can affect the result.

    Already played songs get a weight of negative infinity, which avoids an anti join.
    """
    song_counts = history.groupBy("user_id").count()
    heavy_users = materialize(
        song_counts.filter(col("count") > MOST_SONGS_IN_A_BLOCK).select("user_id")
    )
    if heavy_users.isEmpty():
        return _score_in_blocks(history, strong, weak_bounds, count)
    heavy_history, other_history = (
        lookup(history, heavy_users, ["user_id"], how)
        for how in ("left_semi", "left_anti")
    )
    weights = lookup(heavy_history, strong, ["song_id"]).select(
        "user_id", "neighbour", "weight"
    )
    exclusions = heavy_history.select("user_id", "song_id", lit(float("-inf")))
    heavy_scores = (
        weights.union(exclusions)
        .groupBy("user_id", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )
    return heavy_scores.union(
        _score_in_blocks(other_history, strong, weak_bounds, count)
    )


def _score_in_blocks(
    history: DataFrame, strong: DataFrame, weak_bounds: DataFrame, count: int
) -> DataFrame:
    """Compute partial scores for blocks of users.

    Where a user's threshold (see :func:`_compute_score_thresholds`) is positive, scores that fall
    below it by more than the rounding tolerance are pruned.
    """
    tolerance = 2 * 10.0**-_DIGITS

    def score_block(songs: pa.Table) -> pa.Table:
        user_lists, neighbour_lists = (
            songs[name].combine_chunks() for name in ("users", "neighbours")
        )
        users, neighbours = (
            nested.flatten().dictionary_encode("encode")
            for nested in (user_lists, neighbour_lists)
        )
        neighbour_codes = neighbours.indices.to_numpy()
        max_weak_weights = songs["ceiling"].to_numpy()
        weights = songs["weights"].combine_chunks().flatten().to_numpy()
        lengths = neighbour_lists.value_lengths().to_numpy()
        user_codes = users.indices.to_numpy()
        end_offsets = np.cumsum(lengths)
        rows_by_user = user_lists.value_parent_indices().to_numpy()[
            np.argsort(user_codes, kind="stable")
        ]

        results = []
        for user, rows in enumerate(
            np.split(rows_by_user, np.cumsum(np.bincount(user_codes))[:-1])
        ):
            flat_indices = np.repeat(
                end_offsets[rows] - np.cumsum(lengths[rows]), lengths[rows]
            )
            flat_indices += np.arange(len(flat_indices))
            candidates, inverse = np.unique(
                neighbour_codes[flat_indices], return_inverse=True
            )
            scores = np.bincount(inverse, weights[flat_indices])
            nth_score = (
                np.partition(scores, -count)[-count] if len(scores) >= count else 0
            )
            threshold = nth_score - max_weak_weights[rows].sum() - tolerance
            is_eligible = (scores >= threshold) | (threshold <= 0)
            results.append(
                (
                    np.full(is_eligible.sum(), user),
                    candidates[is_eligible],
                    scores[is_eligible],
                )
            )
        result_users, candidates, scores = map(np.concatenate, zip(*results))
        columns = [
            users.dictionary.take(result_users),
            neighbours.dictionary.take(candidates),
            scores,
        ]
        return pa.table(columns, ["user_id", "neighbour", "weight"])

    parallelism = history.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, math.ceil(history.count() / PAIRS_PER_BLOCK))
    block_id = pmod(xxhash64("user_id"), lit(num_blocks)).cast("int").alias("block")
    song_users = history.groupBy(block_id, "song_id").agg(
        collect_list(struct("user_id")).alias("by")
    )
    entries = collect_list(struct("neighbour", "weight"))
    song_neighbours = strong.groupBy("song_id").agg(
        *(entries[c].alias(c) for c in ("neighbour", "weight"))
    )
    joined = song_users.join(song_neighbours.hint("merge"), "song_id", "left").join(
        weak_bounds, "song_id", "left"
    )
    songs = joined.select(
        "block",
        col("by.user_id").alias("users"),
        array_append(coalesce("neighbour", array()), col("song_id")).alias(
            "neighbours"
        ),
        array_append(coalesce("weight", array()), float("-inf")).alias("weights"),
        zeroifnull("ceiling").alias("ceiling"),
    )
    schema = "user_id {user_id}, neighbour {song_id}, weight double".format(
        **dict(history.dtypes)
    )
    return (
        songs.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(score_block, schema)
    )


def _compute_score_thresholds(
    partial_scores: DataFrame, history_bounds: DataFrame, history: DataFrame, count: int
) -> DataFrame:
    """Return the minimum partial score (``bar``) a song needs to reach each user's top ``count``.

    This is the partial score at rank ``count``, minus the most that weak neighbours could add.
    """
    top_scores = top_n_per_group(
        partial_scores.filter("weight > 0"), ["user_id"], [desc("weight")], count
    )
    nth_scores = top_scores.filter(col("position") == count).select("user_id", "weight")
    tolerances = history.select("user_id", lit(-(10.0**-_DIGITS)))
    terms = nth_scores.union(history_bounds.select("user_id", -col("ceiling"))).union(
        tolerances
    )
    return terms.groupBy("user_id").agg(F.sum("weight").alias("bar"))
