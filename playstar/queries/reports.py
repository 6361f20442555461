"""Reports and extracts built from the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.jobs import reporting
from playstar.plans import extracts, reports
from playstar.queries._sql import NAMED_PLAYS, STORED_PLAYS
from playstar.sources.tables import read_star, create_scratch_warehouse

_TRACK_TABLES = ("songplays", "songs", "artists")
_TIMED_PLAYS = f"{NAMED_PLAYS} JOIN dwh_time USING (start_time)"


def _top_track_sql(plays_sql: str, period_cols: str, count_alias: str) -> str:
    return f"""
        SELECT DISTINCT ON ({period_cols}) {period_cols}, title, artist_name, count(*) AS {count_alias}
        FROM {plays_sql} GROUP BY ALL ORDER BY {count_alias} DESC, title, artist_name"""


def daily_track_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per UTC day, title and artist name."""
    return reports.daily_track_plays(read_star(spark, data_dir, *_TRACK_TABLES))


DAILY_TRACK_PLAYS_SQL = f"""
    SELECT play_day, title, artist_name, count(*) AS play_count FROM {NAMED_PLAYS} GROUP BY ALL"""


def total_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks ordered by all-time play count."""
    return reports.total_plays(read_star(spark, data_dir, *_TRACK_TABLES))


TOTAL_PLAYS_SQL = f"""
    SELECT title, artist_name, count(*) AS total_plays FROM {NAMED_PLAYS}
    GROUP BY ALL ORDER BY 3 DESC, 1, 2"""


def top_track_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played track per day."""
    return reports.top_track_by_day(read_star(spark, data_dir, *_TRACK_TABLES))


TOP_TRACK_BY_DAY_SQL = f"""
    FROM ({_top_track_sql(NAMED_PLAYS, "play_day", "play_count")}) ORDER BY play_day"""


def top_track_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played track per week number and calendar year in the time dimension."""
    return reports.top_track_by_week(
        read_star(spark, data_dir, *_TRACK_TABLES, "time_table")
    )


TOP_TRACK_BY_WEEK_SQL = f"""
    FROM ({_top_track_sql(_TIMED_PLAYS, "week, year", "weekly_plays")}) ORDER BY year, week"""


def top_track_by_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played track per ISO week and ISO year, so no week is split at year end."""
    return reports.top_track_by_iso_week(read_star(spark, data_dir, *_TRACK_TABLES))


_ISO_PLAYS = f"""(
    SELECT *, week(play_day)::INT AS week, isoyear(play_day)::INT AS year FROM {NAMED_PLAYS})"""
TOP_TRACK_BY_ISO_WEEK_SQL = f"""
    FROM ({_top_track_sql(_ISO_PLAYS, "week, year", "weekly_plays")}) ORDER BY year, week"""


def top_track_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played track per month and year in the time dimension."""
    return reports.top_track_by_month(
        read_star(spark, data_dir, *_TRACK_TABLES, "time_table")
    )


TOP_TRACK_BY_MONTH_SQL = f"""
    FROM ({_top_track_sql(_TIMED_PLAYS, "month, year", "monthly_plays")}) ORDER BY year, month"""


def analytics_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job, combining daily, weekly and monthly top tracks with all-time plays."""
    return reporting.build_standard_reports(
        spark, create_scratch_warehouse(spark, data_dir).root
    )


_PLAYS_PER_REPORT = f"""(
    SELECT 'day' AS report, play_day::VARCHAR AS period, title, artist_name FROM {NAMED_PLAYS}
    UNION ALL SELECT 'week', printf('%d-W%02d', year, week), title, artist_name FROM {_TIMED_PLAYS}
    UNION ALL SELECT 'month', printf('%d-%02d', year, month), title, artist_name FROM {_TIMED_PLAYS}
)"""
ANALYTICS_REPORTS_SQL = f"""
    FROM ({_top_track_sql(_PLAYS_PER_REPORT, "report, period", "play_count")})
    UNION ALL SELECT 'total', 'all', * FROM ({TOTAL_PLAYS_SQL})
    ORDER BY 1, 2, 5 DESC, 3, 4"""


def weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Monday-to-Sunday week's top ten, with prior-week position and weeks on chart."""
    return reports.weekly_chart(read_star(spark, data_dir, *_TRACK_TABLES))


WEEKLY_CHART_SQL = f"""
    WITH chart AS (
        SELECT week_start, row_number() OVER (
            PARTITION BY week_start ORDER BY play_count DESC, title, artist_name)::INT AS position,
            title, artist_name, play_count
        FROM (
            SELECT date_trunc('week', play_day)::DATE AS week_start, title, artist_name,
                count(*) AS play_count
            FROM {NAMED_PLAYS} WHERE play_day IS NOT NULL GROUP BY ALL)
        QUALIFY position <= 10)
    SELECT entry.*,
        max(past.position) FILTER (past.week_start = entry.week_start - 7) AS previous_position,
        count(*)::INT AS weeks_on_chart
    FROM chart entry JOIN chart past ON past.week_start <= entry.week_start
        AND past.title IS NOT DISTINCT FROM entry.title
        AND past.artist_name IS NOT DISTINCT FROM entry.artist_name
    GROUP BY ALL"""


def plays_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by subscription level, weekday and hour, with all subtotals."""
    return reports.plays_cube(read_star(spark, data_dir, "songplays", "time_table"))


PLAYS_CUBE_SQL = """
    SELECT grouping(level, weekday, hour)::INT AS rolled_up, level, weekday, hour,
        count(*) AS play_count, count(DISTINCT nullif(user_id, '')) AS listeners
    FROM dwh_songplays JOIN dwh_time USING (start_time)
    GROUP BY CUBE (level, weekday, hour) HAVING count(*) > 0"""


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played artists per listener location, with their share of its plays."""
    return reports.top_artists_by_location(
        read_star(spark, data_dir, "songplays", "artists")
    )


TOP_ARTISTS_BY_LOCATION_SQL = """
    SELECT p.location,
        row_number() OVER (PARTITION BY p.location ORDER BY count(*) DESC, name)::INT AS position,
        name AS artist_name, count(*) AS play_count,
        count(*) / sum(count(*)) OVER (PARTITION BY p.location) AS share
    FROM dwh_songplays p JOIN dwh_artists USING (artist_id)
    WHERE p.location IS NOT NULL AND name IS NOT NULL
    GROUP BY p.location, name QUALIFY position <= 3"""


def catalog_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket songs by play count, including unplayed songs, to show how concentrated plays are."""
    return reports.catalog_long_tail(read_star(spark, data_dir, "songplays", "songs"))


CATALOG_LONG_TAIL_SQL = """
    WITH per_song AS (
        SELECT count(songplay_id) AS plays
        FROM (SELECT DISTINCT song_id FROM dwh_songs WHERE song_id IS NOT NULL)
        LEFT JOIN dwh_songplays USING (song_id) GROUP BY song_id)
    SELECT *, sum(play_count) OVER (ORDER BY band DESC) / nullif(sum(play_count) OVER (), 0)
        AS cumulative_share
    FROM (
        SELECT CASE WHEN plays > 0 THEN 10 ** floor(log10(plays)) ELSE 0 END::BIGINT AS band,
            count(*) AS songs, sum(plays)::BIGINT AS play_count
        FROM per_song GROUP BY ALL)"""


def plays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into a wide table of plays for charts and ad hoc analysis."""
    return extracts.plays_wide(read_star(spark, data_dir))


PLAYS_WIDE_SQL = f"""
    SELECT p.* EXCLUDE (play_day) REPLACE (make_timestamp(epoch_us(p.start_time)) AS start_time),
        title, s.artist_id AS artist_id_song, s.year, duration,
        name, a.location AS location_artist, latitude, longitude,
        first_name, last_name, gender, u.level AS level_user,
        hour, day, week, month, t.year AS year_time, weekday,
        play_day, title || ' — ' || name AS track
    FROM {STORED_PLAYS} p, dwh_songs s, dwh_artists a, dwh_users u, dwh_time t
    WHERE s.song_id = p.song_id AND a.artist_id = p.artist_id
        AND u.user_id = p.user_id AND t.start_time = p.start_time"""


def recsys_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plays with user, song and artist names for recommenders, ordered by user and time."""
    return extracts.listening_histories(
        read_star(spark, data_dir, *_TRACK_TABLES, "users")
    )


RECSYS_EXTRACT_SQL = f"""
    SELECT user_id, first_name, last_name, title AS song, artist_name AS artist,
        make_timestamp(epoch_us(start_time)) AS start_time
    FROM {NAMED_PLAYS} JOIN dwh_users USING (user_id) ORDER BY 1, 6"""
