"""Listener and session metrics, computed exactly or approximated with sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.jobs import marts
from playstar.plans import audience, sessions, sketches
from playstar.queries._sql import LISTENER_PLAYS, SESSION_EVENTS, STORED_PLAYS
from playstar.sources.tables import read_log, read_star_table
from playstar.sources.warehouse import Warehouse


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration and counts of events, plays, artists and missing events."""
    return sessions.summarize_sessions(read_log(spark, data_dir))


SESSION_SUMMARY_SQL = f"""
    SELECT user_id, session_id, epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at,
        max(ts) - min(ts) AS duration_ms, count(*) AS event_count,
        count(*) FILTER (page = 'NextSong') AS play_count,
        count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
        greatest(max(item_in_session), 0)
            - count(DISTINCT item_in_session) FILTER (item_in_session > 0) AS missing_items
    FROM {SESSION_EVENTS} GROUP BY ALL"""


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's 30-second skip rate, as negative feedback for recommenders."""
    return sessions.skip_rates(read_log(spark, data_dir))


TRACK_SKIP_RATES_SQL = f"""
    SELECT p.song, p.artist, count(*) AS judged_plays,
        count(*) FILTER (e.ts - p.ts < 30000) AS skips, skips / judged_plays AS skip_rate
    FROM {SESSION_EVENTS} p ASOF JOIN {SESSION_EVENTS} e
        ON p.user_id = e.user_id AND p.session_id = e.session_id AND p.ts < e.ts
    WHERE p.page = 'NextSong' AND p.song IS NOT NULL AND p.artist IS NOT NULL
    GROUP BY p.song, p.artist"""


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile per user: play counts, distinct tracks, longest daily streak, top artist."""
    return audience.build_user_profiles(read_log(spark, data_dir))


USER_PROFILES_SQL = f"""
    WITH plays AS (
        SELECT *, play_day - dense_rank() OVER (PARTITION BY user_id ORDER BY play_day)::INT AS run
        FROM {LISTENER_PLAYS}),
    runs AS (SELECT user_id, count(DISTINCT play_day) AS span FROM plays GROUP BY user_id, run)
    SELECT user_id, count(*) AS play_count, count(*) FILTER (level = 'paid') AS paid_plays,
        count(DISTINCT (song, artist)) FILTER (song NOTNULL AND artist NOTNULL) AS tracks,
        min(start_time) AS first_play, max(start_time) AS last_play,
        count(DISTINCT play_day) AS active_days,
        (SELECT max(span) FROM runs WHERE user_id = p.user_id) AS longest_streak,
        (SELECT artist FROM plays WHERE user_id = p.user_id AND artist IS NOT NULL
            GROUP BY artist ORDER BY count(*) DESC, artist LIMIT 1) AS top_artist
    FROM plays p GROUP BY user_id"""


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active listener counts over rolling 1-, 7- and 30-day windows."""
    return audience.active_users(read_log(spark, data_dir))


ACTIVE_USERS_ROLLING_SQL = f"""
    WITH visits AS (SELECT DISTINCT user_id, play_day AS visit FROM {LISTENER_PLAYS})
    SELECT play_day, count(DISTINCT user_id) FILTER (visit = play_day) AS daily_users,
        count(DISTINCT user_id) FILTER (visit > play_day - 7) AS weekly_users,
        count(DISTINCT user_id) AS monthly_users
    FROM (SELECT DISTINCT visit AS play_day FROM visits)
    JOIN visits ON visit BETWEEN play_day - 29 AND play_day GROUP BY play_day"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly listener retention, with cohorts defined by month of first play."""
    return audience.cohort_retention(read_star_table(spark, data_dir, "songplays"))


COHORT_RETENTION_SQL = f"""
    WITH members AS (
        SELECT user_id, play_day,
            date_trunc('month', min(play_day) OVER (PARTITION BY user_id))::DATE AS cohort_month
        FROM {STORED_PLAYS} WHERE user_id <> '' AND start_time IS NOT NULL),
    cohorts AS (
        SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM members GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, play_day)::INT AS months_since,
        count(DISTINCT user_id) AS active_users, cohort_users,
        active_users / cohort_users AS retention
    FROM members JOIN cohorts USING (cohort_month)
    GROUP BY cohort_month, months_since, cohort_users"""


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level."""
    return audience.build_level_history(read_log(spark, data_dir))


USER_LEVEL_HISTORY_SQL = f"""
    SELECT user_id, row_number() OVER life::INT AS version, level, start_time AS valid_from,
        lead(start_time) OVER life AS valid_to
    FROM (
        FROM (
            SELECT user_id, start_time, min(level) AS level FROM {LISTENER_PLAYS}
            WHERE level IS NOT NULL GROUP BY ALL)
        QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY start_time))
    WINDOW life AS (PARTITION BY user_id ORDER BY start_time)"""


def level_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly free-to-paid upgrades and paid-to-free downgrades, inferred from plays."""
    return audience.level_conversions(read_star_table(spark, data_dir, "songplays"))


LEVEL_CONVERSIONS_SQL = f"""
    SELECT date_trunc('month', play_day)::DATE AS month_start, count(DISTINCT user_id) AS listeners,
        count(*) FILTER (step = 'free>paid') AS upgrades,
        count(*) FILTER (step = 'paid>free') AS downgrades,
        count(DISTINCT user_id) FILTER (step = 'free>paid') AS upgraded_users
    FROM (
        SELECT user_id, play_day,
            lag(level) OVER (PARTITION BY user_id ORDER BY start_time, songplay_id)
                || '>' || level AS step
        FROM {STORED_PLAYS}
        WHERE user_id <> '' AND start_time IS NOT NULL AND level IN ('free', 'paid'))
    GROUP BY ALL"""


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listeners per artist and month, using bounded memory per artist."""
    return sketches.artist_listeners(read_log(spark, data_dir))


def approx_audience_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily audience sketches and merge them to estimate weekly, monthly and total reach."""
    songplays = read_star_table(spark, data_dir, "songplays")
    daily_sketches = marts.write_daily_audiences(songplays, Warehouse.temporary(spark))
    return sketches.audience_rollup(daily_sketches)


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tracks (at least 0.1% of all plays) using a fixed amount of memory."""
    return sketches.find_frequent_tracks(read_log(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of session duration per week."""
    return sketches.session_quantiles(read_log(spark, data_dir))
