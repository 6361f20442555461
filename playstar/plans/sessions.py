"""Session analytics, keyed by (user id, session id) since users may share a session id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_millis,
    when,
)

from playstar.functions.events import event_time, is_signed_in, is_play
from playstar.functions.rows import all_not_null, sum_or_zero
from playstar.operators.sequences import (
    NextGreater,
    Lag,
    slice_adaptively,
    slice_by_hour,
    apply_sliced_window,
)
from playstar.plans.star import TRACK

SESSION = ["user_id", "session_id"]
PLAY_ORDER = ["start_time", "songplay_id"]


def session_events(log: DataFrame) -> DataFrame:
    """Return signed-in users' events, from any page, that have a timestamp and a session id."""
    return log.filter(is_signed_in() & all_not_null("ts", "session_id"))


def summarize_sessions(log: DataFrame) -> DataFrame:
    """Return each session's time span and counts of events, plays, artists and missing items."""
    item_number = when(col("item_in_session") > 0, col("item_in_session"))
    return (
        session_events(log)
        .groupBy(SESSION)
        .agg(
            timestamp_millis(F.min("ts")).alias("started_at"),
            timestamp_millis(F.max("ts")).alias("ended_at"),
            (F.max("ts") - F.min("ts")).alias("duration_ms"),
            count("*").alias("event_count"),
            count_if(is_play()).alias("play_count"),
            count_distinct(when(is_play(), col("artist"))).alias("artists"),
            (coalesce(F.max(item_number), lit(0)) - count_distinct(item_number)).alias(
                "missing_items"
            ),
        )
    )


def skip_rates(log: DataFrame, threshold_ms: int = 30_000) -> DataFrame:
    """Compute each track's share of plays followed by a session event within ``threshold_ms``.

    A play that is the last event in its session has no known end time and is excluded.
    """
    track_columns = [when(is_play(), col(column)).alias(column) for column in TRACK]
    events = session_events(log).select(*SESSION, "ts", *track_columns)
    sliced = slice_by_hour(events, SESSION, event_time())
    with_end = apply_sliced_window(sliced, SESSION, ["ts"], end=NextGreater("ts"))
    plays = with_end.filter(all_not_null(*TRACK, "end")).withColumn(
        "heard_ms", col("end") - col("ts")
    )
    tracks = plays.groupBy(TRACK).agg(
        F.sum("count").alias("judged_plays"),
        sum_or_zero(when(col("heard_ms") < threshold_ms, col("count"))).alias("skips"),
    )
    return tracks.withColumn("skip_rate", col("skips") / col("judged_plays"))


def session_plays(songplays: DataFrame) -> DataFrame:
    """Return signed-in users' fact rows that have a start time, a session id and a song id."""
    plays = songplays.filter(
        is_signed_in() & all_not_null("start_time", "session_id", "song_id")
    )
    return plays.select(*SESSION, *PLAY_ORDER, "song_id")


def transitions(songplays: DataFrame) -> DataFrame:
    """Count direct in-session ``transitions`` from ``song_id`` to a different ``next_song_id``."""
    sliced = slice_adaptively(session_plays(songplays), SESSION, PLAY_ORDER)
    with_previous = apply_sliced_window(
        sliced, SESSION, PLAY_ORDER, earlier=Lag("song_id")
    )
    song_changes = with_previous.filter(col("earlier") != col("song_id"))
    counts = song_changes.groupBy("earlier", "song_id").count()
    return counts.toDF("song_id", "next_song_id", "transitions")
