"""Listening trends over time, computed directly from the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    broadcast,
    col,
    count,
    date_add,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    timestamp_millis,
    try_divide,
    when,
)

from playstar.functions import utc
from playstar.functions.events import (
    event_date,
    is_play,
    track_seconds,
    truncated_track_seconds,
)
from playstar.functions.rows import ascending, all_not_null, named_struct, sum_or_zero
from playstar.operators.frames import get_shuffle_partitions
from playstar.operators.ranking import first_per_group, top_n_per_group
from playstar.plans.star import TRACK


def track_plays(log: DataFrame) -> DataFrame:
    """Return the plays that have a timestamp, a song and an artist."""
    return log.filter(is_play() & all_not_null("ts", *TRACK))


def daily_track_counts(log: DataFrame) -> DataFrame:
    """Count :func:`track_plays` per UTC day, song and artist."""
    grouped = track_plays(log).groupBy(event_date().alias("play_day"), *TRACK)
    return grouped.agg(count("*").alias("play_count"))


def trending_tracks(log: DataFrame, top_n: int = 10, window_days: int = 7) -> DataFrame:
    """Return the tracks with the largest increase in plays, for each day that has plays.

    The trailing ``window_days`` are compared with the preceding window. A track can trend without
    being played that day, so each daily count is exploded to every day whose windows include it.
    """
    daily = daily_track_counts(log)
    # A track has at most one row per day. Repartition by track first to avoid shuffling the
    # exploded rows.
    by_track = daily.repartition(get_shuffle_partitions(daily), *TRACK)
    exploded = by_track.withColumn(
        "age", explode(sequence(lit(0), lit(2 * window_days - 1)))
    )
    is_recent = col("age") < window_days
    plays = col("play_count")
    window_counts = exploded.groupBy(
        date_add("play_day", "age").alias("play_day"), *TRACK
    ).agg(
        sum_or_zero(when(is_recent, plays)).alias("recent_plays"),
        sum_or_zero(when(~is_recent, plays)).alias("earlier_plays"),
    )
    increase = col("recent_plays") - col("earlier_plays")
    order = [increase.desc(), *ascending(*TRACK)]
    top = top_n_per_group(
        window_counts.filter(increase > 0), ["play_day"], order, top_n
    )
    on_play_days = top.join(daily.select("play_day").distinct(), "play_day")
    return on_play_days.select(
        "play_day", "position", *TRACK, "recent_plays", "earlier_plays"
    )


def artist_listening_time(log: DataFrame) -> DataFrame:
    """Sum listening seconds per month and artist, with the artist's share of the monthly total."""
    plays = log.filter(is_play() & all_not_null("ts", "artist")).withColumns(
        {"month_start": utc.month_start(event_date()), "seconds": track_seconds()}
    )
    artists = plays.groupBy("month_start", "artist").agg(
        count("*").alias("play_count"),
        count("seconds").alias("timed_plays"),
        sum_or_zero("seconds").alias("seconds"),
    )
    # Safe to broadcast: there is only one row per calendar month.
    totals = broadcast(
        plays.groupBy("month_start").agg(F.sum("seconds").alias("total"))
    )
    share = try_divide("seconds", "total")
    return artists.join(totals, "month_start").withColumn("share", share).drop("total")


def peak_concurrent_plays(log: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent plays, and when it was first reached.

    Concurrency is a running sum of starts and ends. The window is partitioned by hour with at most
    one row per millisecond, so partition size is bounded regardless of the number of plays.
    """
    hourly_window = (
        Window.partitionBy(utc.epoch_hour("instant"))
        .orderBy("instant")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    concurrency = _concurrency_deltas(log).withColumn(
        "load", F.sum("change").over(hourly_window)
    )
    at_starts = concurrency.filter("is_start").select(
        utc.to_utc_date("instant").alias("play_day"),
        col("load").alias("peak_plays"),
        col("instant").alias("peak_at"),
    )
    return first_per_group(
        at_starts, ["play_day"], [desc("peak_plays"), asc("peak_at")]
    )


def _concurrency_deltas(log: DataFrame) -> DataFrame:
    """Return the net ``change`` in concurrent plays per ``instant``, and whether any starts then.

    A play that crosses an hour boundary is added again there, so each hour can be summed from zero.
    """
    plays = log.filter(is_play() & all_not_null("ts")).select(
        "ts", (col("ts") + 1000 * truncated_track_seconds()).alias("end")
    )
    start, end = col("ts"), col("end")
    hours = sequence(floor(start / utc.HOUR_MS), floor(end / utc.HOUR_MS))
    hourly = plays.withColumn("hour", explode(when(end > start, hours)))
    hour_start = col("hour") * utc.HOUR_MS
    deltas = array(
        named_struct(
            at=greatest(start, hour_start), change=1, is_start=start >= hour_start
        ),
        named_struct(at=end, change=-1, is_start=False),
    )
    return (
        hourly.select("hour", inline(deltas))
        .filter(col("at") < hour_start + utc.HOUR_MS)
        .groupBy(timestamp_millis("at").alias("instant"))
        .agg(F.sum("change").alias("change"), bool_or("is_start").alias("is_start"))
    )
