"""Aggregations for the activity charts: plays per track, day, user, level, weekday and artist.

A play with a null in a chart's label columns is excluded from that chart only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    row_number,
)

from playstar.functions import utc
from playstar.functions.events import event_date, event_time, is_signed_in, is_play
from playstar.functions.rows import ascending, all_not_null
from playstar.functions.text import full_name, track_label
from playstar.operators.frames import fits_broadcast
from playstar.operators.joins import StarJoins
from playstar.operators.numbering import number_rows
from playstar.operators.ranking import first_per_group
from playstar.schemas import Star
from playstar.sources.scratch import materialize

TOP_TRACKS = 10


def plays_from_log(events: DataFrame) -> DataFrame:
    """Extract plays from the event log with their timestamp, UTC day, weekday and track label."""
    day = event_date()
    passthrough_columns = [
        "user_id",
        "first_name",
        "last_name",
        "level",
        "session_id",
        "song",
        "artist",
    ]
    return events.filter(is_play()).select(
        *passthrough_columns,
        event_time().alias("start_time"),
        day.alias("play_day"),
        utc.weekday_name(utc.weekday_order(day)).alias("weekday"),
        track_label("song", "artist").alias("track"),
    )


def top_tracks(plays: DataFrame, top_n: int = TOP_TRACKS) -> DataFrame:
    """Return the ``top_n`` most played track labels."""
    return _rank_by_play_count(plays, "track").limit(top_n)


def plays_per_day(plays: DataFrame) -> DataFrame:
    """Count plays per day, in date order."""
    return _count_by(plays, "play_day").orderBy("play_day")


def plays_by_user(plays: DataFrame) -> DataFrame:
    """Count plays per full name, most active first. Users with the same name are combined."""
    return _rank_by_play_count(plays.withColumn("user_name", _user_name()), "user_name")


def plays_by_user_id(plays: DataFrame) -> DataFrame:
    """Count plays per user id with the user's latest name, most active first. Excludes guests.

    Users with the same name are counted separately, and a renamed user keeps a single total.
    """
    name_counts = plays.filter(is_signed_in()).groupBy(
        "user_id", _user_name().alias("user_name")
    )
    name_counts = name_counts.agg(
        count("*").alias("plays"), F.max("start_time").alias("last_play")
    )
    totals = name_counts.withColumn(
        "play_count", F.sum("plays").over(Window.partitionBy("user_id"))
    )
    latest_first = [
        isnull("user_name"),
        desc_nulls_last("last_play"),
        *ascending("user_name"),
    ]
    users = first_per_group(totals, ["user_id"], latest_first)
    return users.select("user_id", "user_name", "play_count").orderBy(
        _play_count_order("user_id")
    )


def plays_by_artist(plays: DataFrame) -> DataFrame:
    """Count plays per artist name, most played first."""
    return _rank_by_play_count(plays, "artist")


def plays_by_level(plays: DataFrame) -> DataFrame:
    """Count plays per subscription level, largest first, with an alphabetical ``axis_position``."""
    # There are only a few subscription levels, so a single-partition window is safe.
    axis_position = row_number().over(Window.orderBy("level"))
    level_counts = _count_by(plays, "level").withColumn("axis_position", axis_position)
    return level_counts.orderBy(_play_count_order("level"))


def plays_by_weekday(plays: DataFrame) -> DataFrame:
    """Count plays per day of the week, from Monday to Sunday."""
    with_weekday = plays.withColumn("weekday_order", utc.weekday_order("play_day"))
    counts = _count_by(with_weekday, "weekday_order").orderBy("weekday_order")
    return counts.select(utc.weekday_name(col("weekday_order")).alias("weekday"), "*")


def chart_data_from_log(
    events: DataFrame, top_n: int = TOP_TRACKS
) -> dict[str, DataFrame]:
    """Build the six chart datasets from the event log, keyed by chart name.

    Each has the columns ``label``, ``play_count`` and ``position``.
    """
    plays = plays_from_log(events).withColumns(
        {"user_name": _user_name(), "play_count": lit(1)}
    )
    return _build_chart_data(plays, top_n)


def chart_data_from_star(star: Star, top_n: int = TOP_TRACKS) -> dict[str, DataFrame]:
    """Build the six chart datasets from plays with matching song, artist, user and time rows."""
    fact = star["songplays"]
    dimensions = {
        "start_time": star["time_table"].select("start_time"),
        "song_id": star["songs"].select("song_id", "title"),
        "artist_id": star["artists"].select("artist_id", col("name").alias("artist")),
        "user_id": star["users"].select("user_id", _user_name().alias("user_name")),
    }
    joins = StarJoins(fact, dimensions)
    join_keys = ["song_id", "artist_id", "user_id"]
    # songplay_id lets a salted join distribute otherwise identical rows. Other joins don't read it.
    plays = fact.select("songplay_id", *dimensions, "level", lit(1).alias("play_count"))
    plays = joins.weighted_join(plays, "start_time")
    plays = plays.withColumn("play_day", utc.to_utc_date("start_time"))
    if not all(map(joins.is_broadcast, join_keys)):
        plays = plays.groupBy("play_day", "level", *join_keys).agg(_sum_of_plays())
    for key in join_keys:
        plays = joins.weighted_join(plays, key).drop(key)
    return _build_chart_data(
        plays.withColumn("track", track_label("title", "artist")), top_n
    )


def _build_chart_data(plays: DataFrame, top_n: int) -> dict[str, DataFrame]:
    """Aggregate play counts for all charts in one pass, then rank each chart separately."""
    axes = ["track", "user_name", "artist", "play_day", "level"]
    counts = materialize(
        plays.groupingSets([[axis] for axis in axes], *axes).agg(_sum_of_plays())
    )

    def get_counts(axis: str) -> DataFrame:
        return counts.filter(all_not_null(axis)).select(
            col(axis).alias("label"), "play_count"
        )

    def add_position(small_df: DataFrame, *order: Column | str) -> DataFrame:
        return small_df.withColumn(
            "position", row_number().over(Window.orderBy(*order)).cast("long")
        )

    def rank_by_plays(df: DataFrame) -> DataFrame:
        if fits_broadcast(counts):
            return add_position(df, *count_order)
        return number_rows(df, "position", count_order).select(*df.columns, "position")

    label = col("label")
    count_order = _play_count_order("label")
    daily_counts = get_counts("play_day")
    weekday_counts = daily_counts.groupBy(utc.weekday_order(label).alias("label")).agg(
        _sum_of_plays()
    )
    return {
        "top_tracks": add_position(
            get_counts("track").orderBy(count_order).limit(top_n), *count_order
        ),
        "user_activity": rank_by_plays(get_counts("user_name")),
        "artist_popularity": rank_by_plays(get_counts("artist")),
        "daily_plays": add_position(daily_counts, label).withColumn(
            "label", label.cast("string")
        ),
        "plays_by_level": add_position(get_counts("level"), label),
        "plays_by_weekday": add_position(weekday_counts, label).withColumn(
            "label", utc.weekday_name(label)
        ),
    }


def _count_by(plays: DataFrame, column: str) -> DataFrame:
    return (
        plays.filter(all_not_null(column))
        .groupBy(column)
        .agg(count("*").alias("play_count"))
    )


def _rank_by_play_count(plays: DataFrame, column: str) -> DataFrame:
    return _count_by(plays, column).orderBy(_play_count_order(column))


def _play_count_order(label: str) -> list[Column]:
    return [desc("play_count"), asc(label)]


def _sum_of_plays() -> Column:
    return F.sum("play_count").alias("play_count")


def _user_name() -> Column:
    return full_name("first_name", "last_name")
