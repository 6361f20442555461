"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
)

from playstar.functions import utc
from playstar.functions.events import event_date, is_signed_in, is_play
from playstar.functions.rows import all_not_null, named_struct
from playstar.plans.audience import listener_plays
from playstar.plans.sessions import SESSION, session_events
from playstar.plans.star import TRACK

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
MERGING_TASKS = 512


def artist_listeners(log: DataFrame) -> DataFrame:
    """Return exact play counts and approximate distinct listeners per month and artist."""
    plays = listener_plays(log).filter(all_not_null("artist"))
    return plays.groupBy(
        utc.month_start(event_date()).alias("month_start"), "artist"
    ).agg(
        count("*").alias("play_count"),
        hll_sketch_estimate(hll_sketch_agg("user_id", HLL_PRECISION)).alias(
            "listeners"
        ),
    )


def daily_audiences(songplays: DataFrame) -> DataFrame:
    """Return the exact play count and an HLL sketch of listeners (``audience``) per UTC day."""
    plays = songplays.filter(is_signed_in() & all_not_null("start_time"))
    return plays.groupBy(utc.to_utc_date("start_time").alias("day")).agg(
        count("*").alias("play_count"),
        hll_sketch_agg("user_id", HLL_PRECISION).alias("audience"),
    )


def audience_rollup(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily audiences to plays and estimated listeners per day, week, month and overall."""
    periods = array(
        named_struct(grain="day", start=col("day")),
        named_struct(grain="week", start=utc.week_start("day")),
        named_struct(grain="month", start=utc.month_start("day")),
        named_struct(grain="all", start=lit(None).cast("date")),
    )
    by_period = daily_sketches.select("*", inline(periods)).groupBy("grain", "start")
    return by_period.agg(
        coalesce("start", F.min("day")).alias("period_start"),
        F.sum("play_count").alias("play_count"),
        hll_sketch_estimate(hll_union_agg("audience")).alias("listeners"),
    ).drop("start")


def find_frequent_tracks(log: DataFrame, k: int = 1000) -> DataFrame:
    """Find heavy hitters: all tracks with at least ``1 / k`` of plays, and none below half that.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of all plays.
    With ``16 * k`` counters, that is under a quarter of the threshold, so filtering at 75% of the
    threshold satisfies both guarantees.
    """
    plays = log.filter(is_play() & all_not_null(*TRACK))
    track_key = to_json(struct(*TRACK))
    num_counters = lit(16 * k)
    # Merge in two stages so that no single task receives a sketch from every input partition.
    buckets = plays.withColumn("share", spark_partition_id() % MERGING_TASKS).groupBy(
        "share"
    )
    sketches = buckets.agg(
        call_function("approx_top_k_accumulate", track_key, num_counters).alias(
            "sketch"
        ),
        count("*").alias("plays"),
    )
    merged = call_function("approx_top_k_combine", col("sketch"), num_counters)
    frequent_items = call_function("approx_top_k_estimate", merged, lit(2 * k))
    estimates = sketches.groupBy(lit("all")).agg(
        frequent_items.alias("frequent"), F.sum("plays").alias("total_plays")
    )
    items = estimates.select(inline("frequent"), "total_plays")
    heavy_hitters = items.filter(col("count") >= 0.75 * col("total_plays") / k)
    return heavy_hitters.withColumn(
        "track", from_json("item", "song string, artist string")
    ).select("track.*", col("count").alias("estimated_plays"), "total_plays")


def session_quantiles(
    log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of session duration, grouped by session start week."""
    sessions = session_events(log).groupBy(SESSION)
    sessions = sessions.agg(
        F.min("ts").alias("ts"), (F.max("ts") - F.min("ts")).alias("duration")
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    weekly = sessions.groupBy(utc.week_start(event_date()).alias("week_start")).agg(
        count("*").alias("sessions"),
        percentile_approx("duration", quantiles, QUANTILE_ACCURACY).alias("durations"),
    )
    entries = explode(map_from_arrays(lit(list(percentiles)), "durations"))
    exploded = weekly.select(
        "week_start", "sessions", entries.alias("percentile", "duration_ms")
    )
    return exploded.select("week_start", "percentile", "sessions", "duration_ms")
