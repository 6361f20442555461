"""Detect fact table issues that declared constraints miss, and measure the impact on reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from playstar.functions import utc
from playstar.functions.rows import all_not_null
from playstar.operators.joins import lookup
from playstar.schemas import PLAY_IDENTITY, Star


def duplicate_plays(star: Star) -> DataFrame:
    """Find UTC days with plays stored under multiple ids, for example after a load ran twice.

    ``row_count`` counts all rows for the day, ``repeated_plays`` the plays with more than one row,
    and ``surplus_rows`` the rows beyond each play's first. Null timestamps form a single group.
    """
    play_counts = star["songplays"].groupBy(PLAY_IDENTITY).agg(count("*").alias("rows"))
    row_count = col("rows")
    daily_counts = play_counts.groupBy(
        utc.to_utc_date("start_time").alias("play_day")
    ).agg(
        F.sum(row_count).alias("row_count"),
        count_if(row_count > 1).alias("repeated_plays"),
        F.sum(row_count - 1).alias("surplus_rows"),
    )
    return daily_counts.filter(col("repeated_plays") > 0)


def artist_mismatches(star: Star) -> DataFrame:
    """Find plays whose artist matches none of their song's rows in the songs dimension.

    Such mismatches split a song across report rows. Returns one row per ``song_id`` and played
    ``artist_id``, with the song's minimum artist id as ``song_artist_id``. Unknown songs and songs
    without an artist are skipped.
    """
    keys = ["song_id", "artist_id"]
    fact = star["songplays"].filter(all_not_null(*keys))
    play_counts = fact.groupBy(keys).agg(count("*").alias("play_count"))
    song_artists = star["songs"].filter(all_not_null(*keys)).select(keys).distinct()
    joined = play_counts.join(
        song_artists.withColumn("is_credited", lit(True)), keys, "left"
    )
    min_artist_ids = song_artists.groupBy("song_id").agg(
        F.min("artist_id").alias("song_artist_id")
    )
    mismatches = lookup(
        joined.filter(isnull("is_credited")), min_artist_ids, ["song_id"], profile=fact
    )
    return mismatches.select(*keys, "song_artist_id", "play_count")


def report_coverage(star: Star) -> DataFrame:
    """Reconcile ``stored_plays`` with the weekly and monthly report totals, per UTC month.

    The report joins exclude ``dropped_plays``, which have no matching time, song or artist, and fan
    out ``multiplied_plays``. ``reported_plays`` is the resulting total.
    """
    fact = star["songplays"]
    dimensions = {
        "start_time": "time_table",
        "song_id": "songs",
        "artist_id": "artists",
    }
    plays = fact.select("songplay_id", *dimensions, lit(1).alias("counted"))
    fanout = col("counted")
    for key, dimension in dimensions.items():
        joined = lookup(
            plays, star[dimension].groupBy(key).count(), [key], "left", profile=fact
        )
        plays = joined.withColumn("counted", fanout * coalesce("count", lit(0))).drop(
            "count"
        )
    return plays.groupBy(
        utc.month_start(utc.to_utc_date("start_time")).alias("month_start")
    ).agg(
        count("*").alias("stored_plays"),
        count_if(fanout == 0).alias("dropped_plays"),
        count_if(fanout > 1).alias("multiplied_plays"),
        F.sum(fanout).alias("reported_plays"),
    )
