"""Tests that sketch estimates match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from playstar.plans import sketches
from playstar.queries import audience
from tests.compare import to_utc_date, read_listener_plays, records_of, collect_rows


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def assert_audience_estimates(
    actual: list[tuple], users_by_group: dict[tuple, list]
) -> None:
    assert sorted(row[:2] for row in actual) == sorted(users_by_group)
    for *group, play_count, estimated_listeners in actual:
        users = users_by_group[tuple(group)]
        assert play_count == len(users)
        assert estimated_listeners == pytest.approx(len(set(users)), rel=0.05, abs=2)


def assert_heavy_hitters(actual: list[tuple], play_counts: Counter) -> None:
    total = play_counts.total()
    heavy_hitters = {
        track for track, count in play_counts.items() if count >= total / 1000
    }
    assert heavy_hitters <= {row[:2] for row in actual}
    for song, artist, estimate, total_plays in actual:
        assert total_plays == total and play_counts[song, artist] >= total / 2000
        assert estimate == pytest.approx(play_counts[song, artist], abs=total / 2000)


def test_artist_listeners(spark, data_dir):
    users = defaultdict(list)
    for play in read_listener_plays(data_dir):
        if play.artist is not None:
            users[to_utc_date(play.ts).replace(day=1), play.artist].append(play.user_id)
    assert_audience_estimates(
        collect_rows(audience.approx_artist_listeners(spark, data_dir)), users
    )


def test_audience_rollup_counts_distinct_listeners(spark, data_dir):
    plays = [
        p for p in records_of(data_dir, "dwh_songplays") if p.user_id and p.start_time
    ]
    first_day = min(play.start_time for play in plays).date()
    users = defaultdict(list)
    for play in plays:
        day = play.start_time.date()
        week_start = day - timedelta(day.weekday())
        period_starts = {
            "day": day,
            "week": week_start,
            "month": day.replace(day=1),
            "all": first_day,
        }
        for period in period_starts.items():
            users[period].append(play.user_id)
    assert_audience_estimates(
        collect_rows(audience.approx_audience_rollup(spark, data_dir)), users
    )


def test_heavy_hitter_tracks(spark, data_dir):
    tracks = (
        (e.song, e.artist)
        for e in records_of(data_dir, "log_data")
        if e.page == "NextSong"
    )
    play_counts = Counter(track for track in tracks if None not in track)
    assert_heavy_hitters(
        collect_rows(audience.approx_heavy_tracks(spark, data_dir)), play_counts
    )


def test_heavy_hitter_tracks_when_cardinality_exceeds_sketch_capacity(spark):
    log_df = spark.range(300_000, numPartitions=2).selectExpr(
        "'NextSong' AS page",
        "'Band' AS artist",
        "CASE WHEN id % 1000 = 1 THEN 'just heavy' WHEN id % 2500 = 2 THEN 'too light' "
        "WHEN id % 3 = 0 THEN 'hit' ELSE string(id) END AS song",
    )
    play_counts = Counter(collect_rows(log_df.select("song", "artist")))
    assert_heavy_hitters(
        collect_rows(sketches.find_frequent_tracks(log_df)), play_counts
    )


def test_session_quantiles(spark, data_dir):
    timestamps_by_session = defaultdict(list)
    durations_by_week = defaultdict(list)
    for event in records_of(data_dir, "log_data"):
        if event.user_id and None not in (event.ts, event.session_id):
            timestamps_by_session[event.user_id, event.session_id].append(event.ts)
    for timestamps in timestamps_by_session.values():
        day = to_utc_date(min(timestamps))
        durations_by_week[day - timedelta(day.weekday())].append(
            max(timestamps) - min(timestamps)
        )

    actual = collect_rows(audience.approx_session_quantiles(spark, data_dir))
    expected_keys = [
        (week, percentile) for week in durations_by_week for percentile in (50, 90, 99)
    ]
    assert sorted(row[:2] for row in actual) == sorted(expected_keys)
    for week, percentile, session_count, duration in actual:
        sorted_durations = sorted(durations_by_week[week])
        assert session_count == len(sorted_durations) and duration in sorted_durations
        assert (
            bisect_left(sorted_durations, duration)
            <= (percentile / 100 + 0.005) * session_count
        )
        assert (
            bisect_right(sorted_durations, duration)
            >= (percentile / 100 - 0.005) * session_count
        )
