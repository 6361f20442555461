"""Streaming jobs that maintain running aggregates of the activity stream.

These jobs use no watermark, because late events must still update their user, day or window. State
size is therefore proportional to the number of groups rather than the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct, window

from playstar.functions.events import event_time, is_play
from playstar.functions.rows import ascending, all_not_null
from playstar.operators.ranking import first_per_group
from playstar.plans.star import TRACK
from playstar.plans.trends import daily_track_counts
from playstar.schemas import USERS
from playstar.sources.merging import MergingTable
from playstar.sources.warehouse import Load
from playstar.streaming.runner import StreamJob

LATEST_USERS = "latest_users"
TOP_TRACK_BY_DAY = "top_track_by_day"
SLIDING_ACTIVITY = "sliding_activity"

FIRST_ERROR_STATUS = 400


def latest_users(events: DataFrame) -> StreamJob:
    """Maintain each user's profile as of their latest play, its timestamp and their play count."""
    # Structs compare field by field with nulls first; the isNull flags make nulls sort last.
    sort_keys = [-col("ts"), *map(col, USERS.attributes)]
    latest = F.min(struct(*(expr for key in sort_keys for expr in (key.isNull(), key))))
    users = events.filter(is_play() & all_not_null("user_id")).groupBy("user_id")
    users = users.agg(
        *(latest[column].alias(column) for column in USERS.attributes),
        F.max(event_time()).alias("last_play"),
        count("*").alias("play_count"),
    )
    return _build_changelog_job(LATEST_USERS, users, "user_id", "play_count")


def top_track_by_day(events: DataFrame) -> StreamJob:
    """Maintain the most played track for each UTC day."""

    def update_top_tracks(updates: DataFrame, load: Load) -> None:
        # Counts only increase, so a day's top track is either the previous one or an updated track.
        candidates = load.read_or_empty(TOP_TRACK_BY_DAY, updates.schema).unionByName(
            updates
        )
        sort_keys = [desc("play_count"), *ascending(*TRACK)]
        load.replace(
            TOP_TRACK_BY_DAY, first_per_group(candidates, ["play_day"], sort_keys)
        )

    return StreamJob(TOP_TRACK_BY_DAY, daily_track_counts(events), update_top_tracks)


def sliding_activity(
    events: DataFrame, length: str = "60 minutes", slide: str = "15 minutes"
) -> StreamJob:
    """Count events, plays, errors and incomplete plays per sliding event-time window."""
    is_incomplete = is_play() & ~all_not_null("user_id", "session_id", *TRACK)
    timestamped = events.filter(all_not_null("ts")).withColumn(
        "event_time", event_time()
    )
    windows = timestamped.groupBy(
        window("event_time", length, slide)["start"].alias("window_start")
    )
    counts = windows.agg(
        count("*").alias("event_count"),
        count_if(is_play()).alias("play_count"),
        count_if(col("status") >= FIRST_ERROR_STATUS).alias("error_count"),
        count_if(is_incomplete).alias("incomplete_plays"),
    )
    return _build_changelog_job(SLIDING_ACTIVITY, counts, "window_start", "event_count")


def _build_changelog_job(
    name: str, agg_df: DataFrame, key_col: str, count_col: str
) -> StreamJob:
    """Build a job that appends only updated rows. A key's current row has the highest count."""
    table = MergingTable(
        name, lambda df: first_per_group(df, [key_col], [desc(count_col)])
    )
    return StreamJob(
        name, agg_df, lambda updates, load: table.add(load, updates), table.merge
    )
