"""Queries that build each star schema table from the typed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.plans import star
from playstar.queries._sql import LATEST_PROFILES, MATCHED_PLAYS, PLAYS
from playstar.schemas import SONGS
from playstar.sources.tables import read_catalog, read_log


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist, taken from their record with the lowest song ID."""
    return star.artists(read_catalog(spark, data_dir))


DIM_ARTISTS_SQL = """
    SELECT DISTINCT ON (artist_id) artist_id, artist_name AS name, artist_location AS location,
        artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_data WHERE artist_id IS NOT NULL
    ORDER BY song_id, name, location, latitude, longitude"""


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's first record in sort order. Years that overflow 32 bits become null."""
    return star.cast_to_declared_types(star.songs(read_catalog(spark, data_dir)), SONGS)


DIM_SONGS_SQL = """
    SELECT * REPLACE (TRY_CAST(year AS INTEGER) AS year) FROM (
        SELECT DISTINCT ON (song_id) song_id, title, artist_id, year, duration
        FROM song_data WHERE song_id IS NOT NULL ORDER BY title, artist_id, year, duration)"""


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, with the profile and level from their latest play."""
    return star.users(read_log(spark, data_dir))


DIM_USERS_SQL = f"SELECT * FROM {LATEST_PROFILES}"


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct play start time with its UTC calendar fields."""
    return star.time_table(read_log(spark, data_dir))


DIM_TIME_SQL = f"""
    SELECT t AS start_time, hour(t)::INT AS hour, day(t)::INT AS day, week(t)::INT AS week,
        month(t)::INT AS month, year(t)::INT AS year, dayofweek(t)::INT + 1 AS weekday
    FROM (SELECT DISTINCT start_time AS t FROM {PLAYS} WHERE ts IS NOT NULL)"""


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join plays to the catalog on title and artist name, assigning unique but arbitrary IDs."""
    return star.songplays(read_log(spark, data_dir), read_catalog(spark, data_dir))


def fact_songplays_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songplays fact table with deterministic, consecutive IDs in time order."""
    return star.numbered_songplays(
        read_log(spark, data_dir), read_catalog(spark, data_dir)
    )


FACT_SONGPLAYS_NUMBERED_SQL = f"""
    SELECT row_number() OVER (
        ORDER BY start_time, user_id, level, session_id, location, user_agent, song_id, artist_id
    ) AS songplay_id, * FROM {MATCHED_PLAYS}"""
