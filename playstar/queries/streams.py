"""Queries that run each streaming job over all available input and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.plans import extracts
from playstar.queries._sql import (
    LATEST_PROFILES,
    LISTENER_PLAYS,
    LOG_RECORDS,
    PLAYS,
    SONG_RECORDS,
    TRACK_PLAYS,
)
from playstar.schemas import LOG_FEED, SONG_FEED, STAR
from playstar.sources import json_lines
from playstar.sources.streams import file_stream
from playstar.sources.tables import (
    read_catalog,
    stream_catalog,
    stream_log,
    unpack_feed,
)
from playstar.sources.warehouse import Warehouse
from playstar.streaming import aggregates, late_catalog, live_star, loading, sessions
from playstar.streaming.runner import StreamJob


def stream_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both JSON feeds to the star schema; return plays with title, artist and user level."""
    log_lines, song_lines = (
        json_lines.read_lines(file_stream(spark), unpack_feed(spark, data_dir, feed))
        for feed in (LOG_FEED, SONG_FEED)
    )
    snapshot = _run_to_completion(
        live_star.live_star(log_lines, song_lines, keep_repeats=True)
    ).snapshot()
    star = {
        name: snapshot.read_or_empty(name, table.stored_schema)
        for name, table in STAR.items()
    }
    return extracts.enrich_plays(star)


STREAM_STAR_SQL = f"""
    WITH records AS {SONG_RECORDS}, plays AS (FROM {LOG_RECORDS} WHERE page = 'NextSong'),
    titles AS (SELECT song_id, min(title) AS title FROM records GROUP BY ALL),
    credits AS (
        SELECT DISTINCT ON (artist_id) artist_id, artist_name AS name
        FROM records ORDER BY song_id, artist_name),
    levels AS (
        SELECT DISTINCT ON (user_id) user_id, level AS level_user
        FROM plays ORDER BY ts DESC NULLS LAST, first_name, last_name, gender, level),
    facts AS (
        SELECT epoch_ms(ts) AS start_time, user_id, session_id, level, song_id, artist_id
        FROM plays JOIN records ON song = title AND artist = artist_name)
    SELECT facts.*, title, name, level_user
    FROM facts LEFT JOIN titles USING (song_id) LEFT JOIN credits USING (artist_id)
        LEFT JOIN levels USING (user_id)"""


def stream_json_to_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table incrementally from JSON log files, processing each file exactly once."""
    lines = json_lines.read_lines(
        file_stream(spark), unpack_feed(spark, data_dir, LOG_FEED)
    )
    job = loading.json_to_songplays(lines, read_catalog(spark, data_dir))
    return loading.stored_songplays(_run_to_completion(job))


STREAM_JSON_TO_SONGPLAYS_SQL = f"""
    SELECT epoch_ms(ts) AS start_time, user_id, level, session_id, location, user_agent, song_id,
        artist_id
    FROM {LOG_RECORDS} JOIN song_data ON song = title AND artist = artist_name
    WHERE page = 'NextSong'"""


def stream_late_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per batch date that matched the catalog immediately, within 30 days, or not."""
    events = stream_log(spark, data_dir)
    catalog = stream_catalog(spark, data_dir)
    return late_catalog.outcomes(
        _run_to_completion(late_catalog.late_catalog_match(events, catalog))
    )


STREAM_LATE_CATALOG_MATCH_SQL = f"""
    SELECT batch_date, CASE WHEN listed_on <= batch_date THEN 'ready'
        WHEN listed_on <= batch_date + 30 THEN 'recovered' ELSE 'unmatched' END AS outcome,
        count(*) AS play_count
    FROM {PLAYS} LEFT JOIN (
        SELECT title, artist_name, min(batch_date) AS listed_on FROM song_data GROUP BY ALL
    ) ON song = title AND artist = artist_name
    GROUP BY ALL"""


def stream_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest profile per user. Late events never overwrite a newer profile."""
    job = aggregates.latest_users(stream_log(spark, data_dir))
    return job.result(_run_to_completion(job))


STREAM_USERS_LATEST_SQL = f"""
    FROM {LATEST_PROFILES} JOIN (
        SELECT user_id, max(start_time) AS last_play, count(*) AS play_count
        FROM {PLAYS} GROUP BY user_id
    ) USING (user_id)"""


def stream_top_track_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top track per day. Late plays count toward their event date."""
    job = aggregates.top_track_by_day(stream_log(spark, data_dir))
    return job.result(_run_to_completion(job))


STREAM_TOP_TRACK_BY_DAY_SQL = f"""
    SELECT DISTINCT ON (play_day) play_day, song, artist, count(*) AS play_count
    FROM {TRACK_PLAYS} GROUP BY ALL ORDER BY play_count DESC, song, artist"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate activity events, including those the collector redelivers days later."""
    return loading.stored_events(
        _run_to_completion(loading.unique_events(stream_log(spark, data_dir)))
    )


STREAM_DEDUP_EVENTS_SQL = "SELECT DISTINCT * EXCLUDE (batch_date) FROM log_data"


def stream_listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's plays, starting a new session after a gap of more than 30 minutes."""
    job = sessions.listening_sessions(stream_log(spark, data_dir))
    return sessions.stored_sessions(_run_to_completion(job))


STREAM_LISTENING_SESSIONS_SQL = f"""
    SELECT user_id, min(start_time) AS started_at, max(start_time) AS last_play_at,
        count(*) AS play_count
    FROM (
        SELECT *,
            count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY ts) AS number
        FROM (
            SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
            FROM {LISTENER_PLAYS}))
    GROUP BY user_id, number"""


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, plays, errors and incomplete plays in 1-hour windows with a 15-minute slide."""
    job = aggregates.sliding_activity(stream_log(spark, data_dir))
    return job.result(_run_to_completion(job))


STREAM_SLIDING_ACTIVITY_SQL = """
    SELECT epoch_ms((ts // 900000 - back) * 900000) AS window_start, count(*) AS event_count,
        count(*) FILTER (page = 'NextSong') AS play_count,
        count(*) FILTER (status >= 400) AS error_count,
        count(*) FILTER (page = 'NextSong'
            AND (user_id IS NULL OR session_id IS NULL OR song IS NULL OR artist IS NULL)
        ) AS incomplete_plays
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM log_data WHERE ts IS NOT NULL) GROUP BY ALL"""


def _run_to_completion(job: StreamJob) -> Warehouse:
    warehouse = Warehouse.temporary(job.stream.sparkSession)
    job.catch_up(warehouse)
    return warehouse
