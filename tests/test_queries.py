"""Compare each named query with its reference SQL on generated and handcrafted datasets."""

from __future__ import annotations

import pytest

from playstar.queries import all_queries
from tests.compare import assert_tables_equal, collect_rows, run_sql, get_query_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]

# Sort columns for the queries that guarantee an output order.
SORT_KEYS = {
    "analytics_reports": ["report", "period", "title", "artist_name"],
    "plays_by_artist": ["artist"],
    "plays_by_level": ["level"],
    "plays_by_user": ["user_name"],
    "plays_by_user_id": ["user_id"],
    "plays_by_weekday": ["weekday"],
    "plays_per_day": ["play_day"],
    "recsys_extract": ["user_id", "start_time"],
    "top_track_by_day": ["play_day"],
    "top_track_by_iso_week": ["year", "week"],
    "top_track_by_month": ["year", "month"],
    "top_track_by_week": ["year", "week"],
    "top_tracks": ["track"],
    "total_plays": ["title", "artist_name"],
}

# Queries whose plans change when a hot key is detected.
SKEW_AWARE = [
    "analytics_reports",
    "chart_data_from_star",
    "dq_artist_mismatches",
    "fact_songplays_numbered",
    "level_conversions",
    "popular_unheard_songs",
    "recsys_extract",
    "report_coverage",
    "song_transitions",
    "stream_late_catalog_match",
    "top_artists_by_location",
    "track_skip_rates",
    "unmatched_plays",
    "user_level_history",
    "user_song_matrix",
]


@pytest.fixture(scope="module")
def running(request, spark, far_spark, data_dirs, side_by_side):
    """Submit the queries for all selected tests and return their futures."""

    def run_query(name: str, data: str):
        session = far_spark if data in ("awkward", "skewed") else spark
        return QUERIES[name](session, data_dirs[data]).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = dict.fromkeys(
        (i.callspec.params["name"], i.callspec.params["data"]) for i in selected
    )
    return {case: side_by_side.submit(run_query, *case) for case in cases}


@pytest.fixture
def result(running, name, data):
    return running[name, data].result()


@pytest.mark.parametrize("data", ["sf0.001", "awkward", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(result, data_dirs, name, data):
    expected = run_sql(data_dirs[data], get_query_sql(QUERIES[name]))
    assert_tables_equal(result, expected)
    if name in SORT_KEYS:
        assert collect_rows(result.select(SORT_KEYS[name])) == collect_rows(
            expected.select(SORT_KEYS[name])
        )
    if data == "awkward":
        assert result.num_rows > 0


@pytest.mark.parametrize("data", ["skewed"])
@pytest.mark.parametrize("name", SKEW_AWARE)
def test_skew_handling_preserves_results(result, data_dirs, name, data):
    assert_tables_equal(result, run_sql(data_dirs[data], get_query_sql(QUERIES[name])))


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_empty_input_returns_no_rows(result, name, data):
    assert result.num_rows == 0
