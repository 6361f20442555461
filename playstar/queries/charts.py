"""Queries for activity chart data and event log trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playstar.jobs import reporting
from playstar.operators.frames import union_all
from playstar.plans import charts, trends
from playstar.queries._sql import LOG_RECORDS, NAMED_PLAYS, PLAYS, TRACK_PLAYS
from playstar.schemas import LOG_FEED
from playstar.sources.tables import read_log, unpack_feed, create_scratch_warehouse
from playstar.sources.warehouse import Warehouse

_SECONDS = (
    r"CASE WHEN regexp_full_match(length, '[0-9]{1,5}(\.[0-9]+)?') THEN length END"
)


def _ranking_sql(group_expr: str, alias: str) -> str:
    return f"""
        SELECT {group_expr} AS {alias}, count(*) AS play_count FROM {PLAYS}
        WHERE {alias} IS NOT NULL GROUP BY ALL ORDER BY 2 DESC, 1"""


def _chart_data_sql(plays_sql: str) -> str:
    return f"""
        WITH labels AS (
            SELECT unnest(['top_tracks', 'user_activity', 'artist_popularity', 'daily_plays',
                    'plays_by_level', 'plays_by_weekday']) AS chart,
                unnest([song || ' — ' || artist, first_name || ' ' || last_name, artist,
                    play_day::VARCHAR, level, dayname(play_day)]) AS label,
                isodow(play_day) AS weekday
            FROM ({plays_sql}))
        SELECT chart, label, count(*) AS play_count,
            row_number() OVER (PARTITION BY chart ORDER BY CASE
                WHEN chart = 'plays_by_weekday' THEN min(weekday)
                WHEN chart NOT IN ('daily_plays', 'plays_by_level') THEN -count(*) END, label
            ) AS position
        FROM labels WHERE label IS NOT NULL GROUP BY chart, label
        QUALIFY chart <> 'top_tracks' OR position <= 10"""


def plays_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chart-ready plays directly from the log, for use before the star schema is built."""
    return charts.plays_from_log(read_log(spark, data_dir))


PLAYS_FROM_LOG_SQL = f"""
    SELECT user_id, first_name, last_name, level, session_id, song, artist, start_time, play_day,
        dayname(play_day) AS weekday, song || ' — ' || artist AS track
    FROM {PLAYS}"""


def top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played tracks in the log."""
    return charts.top_tracks(plays_from_log(spark, data_dir))


TOP_TRACKS_SQL = _ranking_sql("song || ' — ' || artist", "track") + " LIMIT 10"


def plays_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per UTC day."""
    return charts.plays_per_day(plays_from_log(spark, data_dir))


PLAYS_PER_DAY_SQL = f"FROM ({_ranking_sql('play_day', 'play_day')}) ORDER BY play_day"


def plays_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by the user's full name."""
    return charts.plays_by_user(plays_from_log(spark, data_dir))


PLAYS_BY_USER_SQL = _ranking_sql("first_name || ' ' || last_name", "user_name")


def plays_by_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per user ID, labeled with the user's latest name.

    Users who share a name are counted separately. Guests are excluded.
    """
    return charts.plays_by_user_id(plays_from_log(spark, data_dir))


PLAYS_BY_USER_ID_SQL = f"""
    SELECT user_id, first(name ORDER BY name IS NULL, ts DESC NULLS LAST, name) AS user_name,
        count(*) AS play_count
    FROM (SELECT *, first_name || ' ' || last_name AS name FROM {PLAYS} WHERE user_id <> '')
    GROUP BY user_id ORDER BY play_count DESC, user_id"""


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per subscription level, with each level's position on a sorted chart axis."""
    return charts.plays_by_level(plays_from_log(spark, data_dir))


PLAYS_BY_LEVEL_SQL = f"""
    SELECT *, rank() OVER (ORDER BY level)::INT AS axis_position
    FROM ({_ranking_sql("level", "level")}) ORDER BY play_count DESC, level"""


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per UTC weekday, ordered Monday to Sunday."""
    return charts.plays_by_weekday(plays_from_log(spark, data_dir))


PLAYS_BY_WEEKDAY_SQL = f"""
    SELECT dayname(play_day) AS weekday, isodow(play_day)::INT AS weekday_order,
        count(*) AS play_count
    FROM {PLAYS} WHERE ts IS NOT NULL GROUP BY ALL ORDER BY 2"""


def plays_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per artist name."""
    return charts.plays_by_artist(plays_from_log(spark, data_dir))


PLAYS_BY_ARTIST_SQL = _ranking_sql("artist", "artist")


def chart_data_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chart job on the star schema and return all six charts' data with plot order."""
    return _run_chart_job(create_scratch_warehouse(spark, data_dir), log_folder=None)


CHART_DATA_FROM_STAR_SQL = _chart_data_sql(
    f"""
    SELECT title AS song, artist_name AS artist, first_name, last_name, p.level, play_day
    FROM {NAMED_PLAYS} p JOIN dwh_users USING (user_id) JOIN dwh_time USING (start_time)"""
)


def chart_data_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chart job on an empty warehouse so that it falls back to the JSON log."""
    return _run_chart_job(
        Warehouse.temporary(spark), unpack_feed(spark, data_dir, LOG_FEED)
    )


CHART_DATA_FROM_JSON_SQL = _chart_data_sql(
    f"SELECT *, epoch_ms(ts)::DATE AS play_day FROM {LOG_RECORDS} WHERE page = 'NextSong'"
)


def artist_listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly listening seconds and share from client-reported lengths."""
    return trends.artist_listening_time(read_log(spark, data_dir))


ARTIST_LISTENING_TIME_SQL = f"""
    SELECT *, seconds / nullif(sum(seconds) OVER (PARTITION BY month_start), 0) AS share
    FROM (
        SELECT date_trunc('month', play_day)::DATE AS month_start, artist, count(*) AS play_count,
            count({_SECONDS}) AS timed_plays, coalesce(sum({_SECONDS}::DOUBLE), 0) AS seconds
        FROM {PLAYS} WHERE ts IS NOT NULL AND artist IS NOT NULL GROUP BY ALL)"""


def trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten tracks by rolling week-over-week increase in plays."""
    return trends.trending_tracks(read_log(spark, data_dir))


TRENDING_TRACKS_SQL = f"""
    WITH spans AS (
        SELECT d.play_day, song, artist,
            count(*) FILTER (p.play_day > d.play_day - 7) AS recent_plays,
            count(*) FILTER (p.play_day <= d.play_day - 7) AS earlier_plays
        FROM (SELECT DISTINCT play_day FROM {TRACK_PLAYS}) d
        JOIN {TRACK_PLAYS} p ON p.play_day BETWEEN d.play_day - 13 AND d.play_day
        GROUP BY ALL)
    SELECT play_day, row_number() OVER (
        PARTITION BY play_day ORDER BY earlier_plays - recent_plays, song, artist)::INT AS position,
        song, artist, recent_plays, earlier_plays
    FROM spans WHERE recent_plays > earlier_plays QUALIFY position <= 10"""


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per day, for capacity planning."""
    return trends.peak_concurrent_plays(read_log(spark, data_dir))


PEAK_CONCURRENT_PLAYS_SQL = f"""
    WITH runs AS (
        SELECT play_day, ts, ts + 1000 * split_part({_SECONDS}, '.', 1)::BIGINT AS ends
        FROM {PLAYS} WHERE ends > ts)
    SELECT DISTINCT ON (s.play_day) s.play_day, count(*) AS peak_plays, epoch_ms(s.ts) AS peak_at
    FROM (SELECT DISTINCT play_day, ts FROM runs) s JOIN runs r ON r.ts <= s.ts AND s.ts < r.ends
    GROUP BY s.play_day, s.ts ORDER BY peak_plays DESC, peak_at"""


def _run_chart_job(warehouse: Warehouse, log_folder: str | None) -> DataFrame:
    spark = warehouse.spark
    output = Warehouse.temporary(warehouse.spark)
    tables = reporting.write_chart_data(
        spark, "auto", warehouse.root, output.root, log_folder
    )
    chart_dfs = output.read_together(tables)
    return union_all(
        df.select(lit(name).alias("chart"), "*") for name, df in chart_dfs.items()
    )
