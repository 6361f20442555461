"""Test that models return well-formed output on edge cases and are accurate on holdout data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from playstar.functions.events import event_date
from playstar.jobs import recommend
from playstar.models import churn, recommender, segments
from playstar.plans import feedback
from playstar.queries import discovery
from playstar.queries.discovery import CHURN_CUT, TRAIN_BEFORE
from playstar.sources.tables import read_log, read_star_table
from tests import made_up
from tests.compare import (
    assert_rows_equal,
    to_utc_date,
    read_listener_plays,
    records_of,
    collect_rows,
    get_session_plays,
    get_song_transitions,
)

# Evaluate accuracy only on this dataset. The "awkward" dataset is random, with no signal to learn.
LEARNABLE_DATASET = "sf0.1"
on_both_data_sets = pytest.mark.parametrize("data", [LEARNABLE_DATASET, "awkward"])


def pairwise_auc(positives: list[float], negatives: list[float]) -> float:
    """Return the probability that a positive outscores a negative, counting ties as half."""
    ordered = np.sort(negatives)
    doubled_wins = np.searchsorted(ordered, positives, "left") + np.searchsorted(
        ordered, positives, "right"
    )
    return doubled_wins.mean() / 2 / len(ordered)


@on_both_data_sets
def test_recommendations_are_new_personalized_and_played_in_holdout(
    spark, data_dirs, warehouse, data
):
    history = defaultdict(set)
    holdout = defaultdict(set)
    for play in records_of(data_dirs[data], "dwh_songplays"):
        if play.user_id and None not in (play.start_time, play.song_id):
            (history if play.start_time < TRAIN_BEFORE else holdout)[play.user_id].add(
                play.song_id
            )
    listener_counts = Counter(song for songs in history.values() for song in songs)
    ranked_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline = {
        user: [song for song in ranked_songs if song not in history[user]][:10]
        for user in history
    }

    songplays = read_star_table(spark, data_dirs[data], "songplays")
    recs = defaultdict(list)
    scores = defaultdict(list)
    actual = recommend.train_and_recommend(songplays, TRAIN_BEFORE, warehouse)
    for user, position, song, score in sorted(collect_rows(actual)):
        recs[user].append(song)
        scores[user].append(score)
        assert position == len(recs[user]) and math.isfinite(score)
    assert recs.keys() <= history.keys()
    for user in history:
        assert len(recs[user]) == len(set(recs[user])) == len(baseline[user])
        assert all(
            song in listener_counts and song not in history[user] for song in recs[user]
        )
        assert scores[user] == sorted(scores[user], reverse=True)

    def compute_metrics(recs_by_user: dict[str, list]) -> tuple[int, int]:
        hits = sum(
            not holdout[user].isdisjoint(songs) for user, songs in recs_by_user.items()
        )
        return hits, len(set().union(*recs_by_user.values()))

    (hits, coverage), (baseline_hits, baseline_coverage) = map(
        compute_metrics, (recs, baseline)
    )
    assert_rows_equal(
        warehouse.read(recommend.EVALUATION_TABLE).select(
            "recommender", "hits", "songs"
        ),
        [("model", hits, coverage), ("baseline", baseline_hits, baseline_coverage)],
    )
    assert warehouse.snapshot().has(recommend.MODEL_TABLE)
    if data == LEARNABLE_DATASET:
        assert hits >= 0.9 * baseline_hits and coverage >= 3 * baseline_coverage


@pytest.mark.parametrize("strong_neighbours", [1, 12])
def test_pruning_weak_neighbours_preserves_rankings_and_scores(
    spark, strong_neighbours
):
    rng = random.Random(3)
    weights = {
        (song, neighbour): rng.choice([1, 2, 3]) / 2**exponent
        for song in range(60)
        for exponent, neighbour in zip(
            [0, 1, 2, *[3] * 5, *[7] * 60], rng.sample(range(60), 60 - song)
        )
    }
    history = {user: rng.sample(range(60), 1 + user) for user in range(50)}
    expected = []
    for user, played in history.items():
        scores = {
            item: sum(weights.get((song, item), 0) for song in played)
            for item in range(60)
        }
        ranked = sorted(
            (-score, item)
            for item, score in scores.items()
            if score and item not in played
        )
        expected += [
            (user, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(ranked[:5], 1)
        ]

    model = [(*pair, weight) for pair, weight in weights.items()]
    actual = recommender.recommend(
        made_up.frame(spark, "song_id int, neighbour int, weight double", model),
        made_up.frame(
            spark,
            "user_id int, song_id int",
            [(u, s) for u in history for s in history[u]],
        ),
        made_up.frame(spark, "user_id int, song_id int, position int", []),
        5,
        strong_neighbours,
    )
    assert_rows_equal(actual, expected)


def test_low_scoring_candidates_are_materialized_only_for_heavy_users(
    spark, monkeypatch
):
    row_counts = []
    original_materialize = recommender.materialize

    def spy_materialize(df):
        row_counts.append((materialized := original_materialize(df)).count())
        return materialized

    monkeypatch.setattr(recommender, "materialize", spy_materialize)
    monkeypatch.setattr(recommender, "MOST_SONGS_IN_A_BLOCK", 2)
    model = [(song, 100 + i, float(1 + i)) for song in range(3) for i in range(100)]
    history = {user: range(3 if user == 0 else 2) for user in range(50)}
    actual = recommender.recommend(
        made_up.frame(spark, "song_id int, neighbour int, weight double", model),
        made_up.frame(
            spark,
            "user_id int, song_id int",
            [(u, s) for u in history for s in history[u]],
        ),
        made_up.frame(spark, "user_id int, song_id int, position int", []),
        2,
    )
    top_songs = [(1, 199, 100.0), (2, 198, 99.0)]
    assert_rows_equal(
        actual,
        [
            (u, rank, song, w * len(history[u]))
            for u in history
            for rank, song, w in top_songs
        ],
    )
    assert max(row_counts) == 49 * 2 + 103


@pytest.mark.parametrize("count", [10, 70])
def test_popular_unheard_songs_searches_full_popularity_ranking(spark, count):
    songs = range(300)
    history = {
        "all": set(songs),
        "nearly all": set(songs) - {63, 299},
        "the first half": set(range(150)),
        "every other": set(songs[::2]),
        "one": {0},
    }
    listener_counts = Counter(song for played in history.values() for song in played)
    ranked_songs = sorted(songs, key=lambda song: (-listener_counts[song], song))
    expected = [
        (user, position, song, listener_counts[song])
        for user, played in history.items()
        for position, song in enumerate(
            [song for song in ranked_songs if song not in played][:count], 1
        )
    ]
    pairs = [(user, song) for user, played in history.items() for song in played]
    history_df = made_up.frame(spark, "user_id string, song_id int", pairs)
    assert_rows_equal(feedback.popular_unheard_songs(history_df, count), expected)


@on_both_data_sets
def test_consecutive_holdout_songs_have_similar_embeddings(spark, data_dirs, data):
    plays = get_session_plays(records_of(data_dirs[data], "dwh_songplays"))
    counts = Counter(play.song_id for play in plays if play.start_time < TRAIN_BEFORE)
    actual = sorted(collect_rows(discovery.song_embeddings(spark, data_dirs[data])))
    assert [row[:2] for row in actual] == sorted(
        item for item in counts.items() if item[1] >= 5
    )
    vectors = {song: np.array(embedding) for song, _, embedding in actual}
    for vector in vectors.values():
        assert vector.shape == (32,) and np.linalg.norm(vector) == pytest.approx(1)

    if data == LEARNABLE_DATASET:
        holdout = get_song_transitions(
            play for play in plays if play.start_time >= TRAIN_BEFORE
        )
        similarities = [
            vectors[a] @ vectors[b] for a, b in holdout if a in vectors and b in vectors
        ]
        rng, songs = random.Random(8), list(vectors)
        random_pairs = (rng.sample(songs, 2) for _ in range(20_000))
        assert (
            pairwise_auc(
                similarities, [vectors[a] @ vectors[b] for a, b in random_pairs]
            )
            >= 0.6
        )


@on_both_data_sets
def test_churned_listeners_have_higher_churn_probability(spark, data_dirs, data):
    recent_plays, retained_users = Counter(), set()
    for play in read_listener_plays(data_dirs[data]):
        days_after_cutoff = (to_utc_date(play.ts) - CHURN_CUT).days
        if -28 <= days_after_cutoff < 0:
            recent_plays[play.user_id] += 1
        elif 0 <= days_after_cutoff < 28:
            retained_users.add(play.user_id)

    actual = sorted(collect_rows(discovery.churn_prediction(spark, data_dirs[data])))
    assert [row[:3] for row in actual] == sorted(
        (u, n, u not in retained_users) for u, n in recent_plays.items()
    )
    assert all(0 <= probability <= 1 for *_, probability in actual)
    if data == LEARNABLE_DATASET:
        churned_scores, retained_scores = (
            [p for *_, churned, p in actual if churned == c] for c in (True, False)
        )
        assert pairwise_auc(churned_scores, retained_scores) >= 0.65


def test_churn_model_does_not_leak_future_data(spark, data_dirs):
    log = read_log(spark, data_dirs["sf0.01"])

    def predict_probabilities(events):
        return dict(
            collect_rows(churn.predict_churn(events, CHURN_CUT).drop("recent_plays"))
        )

    past_events = log.filter(event_date() < CHURN_CUT)
    assert predict_probabilities(past_events) == pytest.approx(
        predict_probabilities(log), rel=1e-9
    )


def test_churn_probability_defaults_to_half_without_training_data(spark):
    log = made_up.frame(
        spark, "log_data", [made_up.play(str(CHURN_CUT - timedelta(1)))]
    )
    assert_rows_equal(churn.predict_churn(log, CHURN_CUT), [("1", 1, 0.5)])


@on_both_data_sets
def test_segments_form_compact_clusters(spark, data_dirs, data):
    plays_by_user = defaultdict(list)
    for play in read_listener_plays(data_dirs[data]):
        plays_by_user[play.user_id].append(play)
    actual = discovery.listener_segments(spark, data_dirs[data]).toArrow()
    assert_rows_equal(
        actual.drop_columns("segment"),
        [
            (
                user,
                math.log(len(plays)),
                sum(play.level == "paid" for play in plays) / len(plays),
                len({play.artist for play in plays} - {None}) / len(plays),
                sum(to_utc_date(play.ts).weekday() >= 5 for play in plays) / len(plays),
            )
            for user, plays in plays_by_user.items()
        ],
    )
    labels = actual["segment"].to_numpy()
    assert set(labels) <= set(range(6))

    if data == LEARNABLE_DATASET:
        assert len(set(labels)) == 6
        points = np.column_stack(
            [actual[feature].to_numpy() for feature in segments.FEATURES]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(6)]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_identical_listeners_form_one_segment(spark):
    log = made_up.frame(
        spark, "log_data", [made_up.play(user_id=user) for user in "123"]
    )
    assert_rows_equal(
        segments.segment_listeners(log).select("segment").distinct(), [(0,)]
    )
