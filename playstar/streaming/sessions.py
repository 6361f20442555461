"""Sessionize each user's plays by inactivity gap, regardless of arrival order.

Spark's ``session_window`` requires a watermark, which drops late plays, and it processes all of a
user's plays in one task. Instead, each batch appends its own sessions, and stored sessions within
the gap are merged on read or compaction. A late play can thus extend a session or merge two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, timestamp_millis, when

from playstar.plans.audience import listener_plays
from playstar.sources.merging import MergingTable
from playstar.sources.warehouse import Load, Warehouse
from playstar.streaming.runner import StreamJob

SESSION_GAP_MS = 30 * 60 * 1000

LISTENING_SESSIONS = "listening_sessions"
_SCHEMA = "user_id string, first_ts bigint, last_ts bigint, play_count bigint"


def listening_sessions(events: DataFrame) -> StreamJob:
    """Maintain a sessions table to which each batch appends only its own sessions."""
    table = MergingTable(LISTENING_SESSIONS, _merge_sessions)

    def append_sessions(plays: DataFrame, load: Load) -> None:
        table.add(load, _merge_sessions(_build_partial_sessions(plays)))

    return StreamJob(
        table.name,
        listener_plays(events).select("user_id", "ts"),
        append_sessions,
        table.merge,
    )


def stored_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all sessions, including those that are still open."""
    sessions = _merge_sessions(
        warehouse.snapshot().read_or_empty(LISTENING_SESSIONS, _SCHEMA)
    )
    return sessions.select(
        "user_id",
        timestamp_millis("first_ts").alias("started_at"),
        timestamp_millis("last_ts").alias("last_play_at"),
        "play_count",
    )


def _build_partial_sessions(plays: DataFrame) -> DataFrame:
    """Pre-aggregate each user's plays into time buckets as wide as the session gap.

    Plays in the same bucket always belong to the same session.
    """
    buckets = plays.groupBy(
        "user_id", floor(col("ts") / SESSION_GAP_MS).alias("stretch")
    )
    return buckets.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("play_count"),
    ).drop("stretch")


def _merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge spans at most ``SESSION_GAP_MS`` apart. A user has at most two spans per half hour."""
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    max_previous_end = F.max("last_ts").over(
        user_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = col("first_ts") - max_previous_end <= SESSION_GAP_MS
    with_boundaries = spans.withColumn(
        "opened", when(is_within_gap, None).otherwise(col("first_ts"))
    )
    sessionized = with_boundaries.withColumn(
        "first_ts", F.max("opened").over(user_window)
    )
    return sessionized.groupBy("user_id", "first_ts").agg(
        F.max("last_ts").alias("last_ts"), F.sum("play_count").alias("play_count")
    )
