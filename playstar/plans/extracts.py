"""Denormalize the star schema to one row per play, for tools that do not support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playstar.functions import utc
from playstar.functions.rows import ascending
from playstar.functions.text import track_label
from playstar.operators.joins import StarJoins, lookup_dimensions
from playstar.schemas import TIME_TABLE, Star


def plays_wide(star: Star) -> DataFrame:
    """Join plays to the song, artist, user and time dimensions, adding the UTC day and track label.

    Conflicting column names get the dimension name as a suffix.
    """
    denormalized = _join_dimensions(
        star["songplays"],
        song_id=star["songs"].withColumnRenamed("artist_id", "artist_id_song"),
        artist_id=star["artists"].withColumnRenamed("location", "location_artist"),
        user_id=star["users"].withColumnRenamed("level", "level_user"),
        start_time=star["time_table"].withColumnRenamed("year", "year_time"),
    )
    return denormalized.withColumns(
        {
            "play_day": utc.to_utc_date("start_time"),
            "track": track_label("title", "name"),
        }
    )


def listening_histories(star: Star) -> DataFrame:
    """Return plays with user, song and artist names, ordered by user and time."""
    with_names = _join_dimensions(
        star["songplays"].select(
            "songplay_id", "user_id", "song_id", "artist_id", "start_time"
        ),
        song_id=star["songs"].select("song_id", col("title").alias("song")),
        artist_id=star["artists"].select("artist_id", col("name").alias("artist")),
        user_id=star["users"].select("user_id", "first_name", "last_name"),
    )
    # songplay_id breaks ties and lets the sort split a skewed (user, time) key across partitions.
    ordered = with_names.orderBy(ascending("user_id", "start_time", "songplay_id"))
    return ordered.select(
        "user_id", "first_name", "last_name", "song", "artist", "start_time"
    )


def enrich_plays(star: Star) -> DataFrame:
    """Left join the song ``title``, artist ``name`` and user's current level onto every play."""
    columns = ["start_time", "user_id", "session_id", "level", "song_id", "artist_id"]
    dimensions = {
        "song_id": star["songs"].select("song_id", "title"),
        "artist_id": star["artists"].select("artist_id", "name"),
        "user_id": star["users"].select("user_id", col("level").alias("level_user")),
    }
    enriched = lookup_dimensions(star["songplays"].select(columns), dimensions, "left")
    return enriched.select(*columns, "title", "name", "level_user")


def _join_dimensions(plays: DataFrame, **dimension_by_key: DataFrame) -> DataFrame:
    # The time dimension is as large as the fact table, so that join always shuffles. Run it first,
    # before the other dimensions widen the rows.
    joined = plays
    joins = StarJoins(plays, dimension_by_key)
    for key in sorted(dimension_by_key, key=lambda key: key != TIME_TABLE.key):
        joined = joins.join(joined, key)
    dimension_columns = [
        column
        for key, dimension in dimension_by_key.items()
        for column in dimension.columns
        if column != key
    ]
    return joined.select(*plays.columns, *dimension_columns)
