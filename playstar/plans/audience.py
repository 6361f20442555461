"""Audience metrics: profiles, active users, retention and subscription changes. Excludes guests.

The standard windows here run over a user's days or months rather than individual plays, so their
size is bounded by the date range, however active an account is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from playstar.functions import utc
from playstar.functions.events import event_date, event_time, is_signed_in, is_play
from playstar.functions.rows import all_not_null
from playstar.operators.sequences import (
    SLICE,
    Lead,
    Lag,
    RunningSum,
    slice_adaptively,
    slice_by_hour,
    apply_sliced_window,
)
from playstar.plans.sessions import PLAY_ORDER
from playstar.sources.scratch import materialize

FREE, PAID = "free", "paid"
ACTIVE_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def listener_plays(events: DataFrame) -> DataFrame:
    """Return the plays that have a timestamp and a signed-in user."""
    return events.filter(is_play() & is_signed_in() & all_not_null("ts"))


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Compute each user's play counts, distinct tracks, longest daily streak and top artist."""
    plays = listener_plays(events)
    user_days = plays.groupBy("user_id", event_date().alias("day")).agg(
        count("*").alias("plays"),
        count_if(col("level") == PAID).alias("paid"),
        F.min(event_time()).alias("first"),
        F.max(event_time()).alias("last"),
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    is_consecutive = lag("day").over(user_window).eqNullSafe(date_sub("day", 1))
    user_days = user_days.withColumn("streak_start", when(~is_consecutive, col("day")))
    user_days = user_days.withColumn(
        "streak", datediff("day", F.max("streak_start").over(user_window)) + 1
    )
    activity_stats = user_days.groupBy("user_id").agg(
        F.sum("plays").alias("play_count"),
        F.sum("paid").alias("paid_plays"),
        F.min("first").alias("first_play"),
        F.max("last").alias("last_play"),
        count("*").alias("active_days"),
        F.max("streak").cast("bigint").alias("longest_streak"),
    )

    user_artists = plays.filter(all_not_null("artist")).groupBy("user_id", "artist")
    user_artists = user_artists.agg(
        count("*").alias("plays"), count_distinct("song").alias("tracks")
    )
    content_stats = user_artists.groupBy("user_id").agg(
        F.sum("tracks").alias("tracks"),
        F.min(struct(-col("plays"), "artist"))["artist"].alias("top_artist"),
    )
    profiles = activity_stats.join(content_stats, "user_id", "left").fillna(0, "tracks")
    activity_columns = ["first_play", "last_play", "active_days", "longest_streak"]
    return profiles.select(
        "user_id", "play_count", "paid_plays", "tracks", *activity_columns, "top_artist"
    )


def active_users(events: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active user counts for each day with plays.

    On any day, a user is counted only through their most recent visit. Visits are aggregated by
    date and days until the next visit, so only the aggregated counts need to be exploded.
    """
    max_window_days = lit(max(ACTIVE_WINDOW_DAYS.values()))
    visits = (
        listener_plays(events).select("user_id", event_date().alias("day")).distinct()
    )
    next_visit = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    intervals = visits.withColumn(
        "lasts", least(datediff(next_visit, "day"), max_window_days)
    )
    interval_counts = intervals.groupBy("day", "lasts").count()
    exploded = interval_counts.withColumn(
        "age", explode(sequence(lit(0), col("lasts") - 1))
    )
    active_counts = exploded.groupBy(date_add("day", "age").alias("play_day")).agg(
        *(
            F.sum(when(col("age") < window_days, col("count"))).alias(name)
            for name, window_days in ACTIVE_WINDOW_DAYS.items()
        )
    )
    return active_counts.filter(all_not_null("daily_users"))


def cohort_retention(songplays: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by the month of each user's first play."""
    month = utc.month_start(utc.to_utc_date("start_time")).alias("month")
    plays = songplays.filter(is_signed_in() & all_not_null("start_time"))
    user_months = plays.select("user_id", month).distinct()
    user_months = user_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
    )
    cohort_counts = user_months.groupBy(
        "cohort_month",
        utc.calendar_months_between("cohort_month", "month").alias("months_since"),
    ).agg(count("*").alias("active_users"))
    # Every user is active in their cohort's first month, so the maximum equals the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohort_counts.withColumns(
        {"cohort_users": cohort_users, "retention": col("active_users") / cohort_users}
    )


def build_level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's subscription level, without overlaps or gaps."""
    keys, order = ["user_id"], ["valid_from"]
    plays = listener_plays(events).filter(all_not_null("level"))
    plays = plays.select("user_id", event_time().alias("valid_from"), "level")
    # Plays with the same timestamp always share a slice; keep only the level that sorts first.
    window = Window.partitionBy("user_id", SLICE).orderBy("valid_from", "level")
    is_tied = lag("valid_from").over(window).eqNullSafe(col("valid_from"))
    sliced = slice_by_hour(plays, keys, "valid_from").withColumn("is_tied", is_tied)
    sliced = sliced.filter(~col("is_tied")).drop("is_tied", "count")

    lagged = apply_sliced_window(sliced, keys, order, earlier=Lag("level"))
    changes = materialize(lagged.filter(~col("level").eqNullSafe(col("earlier"))))
    periods = apply_sliced_window(
        changes, keys, order, version=RunningSum(lit(1)), valid_to=Lead("valid_from")
    )
    version = col("version").cast("int")
    return periods.select("user_id", version, "level", "valid_from", "valid_to")


def level_conversions(songplays: DataFrame) -> DataFrame:
    """Count listeners, free-to-paid upgrades, downgrades and upgraded users per month."""
    level = col("level")
    previous_level = col("earlier")
    plays = songplays.filter(
        is_signed_in() & all_not_null("start_time") & level.isin(FREE, PAID)
    )
    sliced = slice_adaptively(
        plays.select("user_id", *PLAY_ORDER, level), ["user_id"], PLAY_ORDER
    )
    lagged = apply_sliced_window(sliced, ["user_id"], PLAY_ORDER, earlier=Lag("level"))
    month = utc.month_start(utc.to_utc_date("start_time")).alias("month_start")
    user_months = lagged.groupBy(month, "user_id").agg(
        count_if((previous_level == FREE) & (level == PAID)).alias("ups"),
        count_if((previous_level == PAID) & (level == FREE)).alias("downs"),
    )
    return user_months.groupBy("month_start").agg(
        count("*").alias("listeners"),
        F.sum("ups").alias("upgrades"),
        F.sum("downs").alias("downgrades"),
        count_if(col("ups") > 0).alias("upgraded_users"),
    )
