"""Source-to-target reconciliation between the input feeds and the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnull,
    lit,
    when,
)

from playstar.functions.events import event_date, is_play, signed_in_user_id
from playstar.functions.rows import null_safe_hash, all_not_null
from playstar.operators.frames import union_all
from playstar.operators.joins import lookup
from playstar.plans.star import TRACK, select_catalog_tracks
from playstar.schemas import ARTISTS, SONGS, USERS, Table


def natural_key_fanout(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return tracks duplicated in the catalog, with the extra fact rows caused by join fan-out."""
    by_track = (
        select_catalog_tracks(catalog, "song_id")
        .filter(all_not_null(*TRACK))
        .groupBy(TRACK)
    )
    duplicates = by_track.agg(
        count("*").alias("catalog_rows"), count_distinct("song_id").alias("song_ids")
    ).filter(col("catalog_rows") > 1)
    play_counts = log.filter(is_play()).groupBy(TRACK).agg(count("*").alias("plays"))
    return (
        duplicates.join(play_counts, TRACK, "left")
        .fillna(0, "plays")
        .withColumn("surplus_fact_rows", col("plays") * (col("catalog_rows") - 1))
        .withColumnsRenamed({"song": "title", "artist": "artist_name"})
    )


def unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return tracks dropped from the fact table, with the reason and play and listener counts."""
    plays = log.filter(is_play()).select(*TRACK, signed_in_user_id().alias("listener"))
    unmatched = lookup(
        plays, select_catalog_tracks(catalog).distinct(), TRACK, "left_anti"
    )
    tracks = unmatched.groupBy(TRACK).agg(
        count("*").alias("play_count"), count_distinct("listener").alias("listeners")
    )
    artists = (
        select_catalog_tracks(catalog)
        .select("artist")
        .distinct()
        .withColumn("is_listed", lit(True))
    )
    reason = (
        when(~all_not_null(*TRACK), "missing_text")
        .when(col("is_listed"), "unknown_title")
        .otherwise("unknown_artist")
    )
    joined = lookup(tracks, artists, ["artist"], "left", profile=plays)
    return joined.select(*TRACK, reason.alias("reason"), "play_count", "listeners")


def reconcile_deliveries(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count log rows, duplicates, plays, late and unmatched plays, and fact rows per batch date."""
    # Shuffle a 128-bit hash instead of the full row. Even at 10^12 rows, the collision probability
    # is below 10^-14.
    row_hashes = [null_safe_hash(*log.columns, seed=seed) for seed in (1, 2)]
    row_counts = log.groupBy("batch_date").agg(
        count("*").alias("log_rows"),
        (count("*") - count_distinct(*row_hashes)).alias("repeated_rows"),
    )
    # Pre-aggregate to avoid skew: a popular song contributes only one row per day to the join.
    daily_plays = log.filter(is_play()).groupBy("batch_date", *TRACK)
    daily_plays = daily_plays.agg(
        count("*").alias("plays"),
        count_if(event_date() < col("batch_date")).alias("late"),
    )
    catalog_counts = (
        select_catalog_tracks(catalog).groupBy(TRACK).agg(count("*").alias("matches"))
    )
    plays = col("plays")
    play_metrics = (
        daily_plays.join(catalog_counts, TRACK, "left")
        .groupBy("batch_date")
        .agg(
            F.sum(plays).alias("plays"),
            F.sum("late").alias("late_plays"),
            F.sum(when(isnull("matches"), plays)).alias("unmatched_plays"),
            F.sum(plays * col("matches")).alias("fact_rows"),
        )
    )
    return row_counts.join(play_metrics, "batch_date", "left").fillna(0)


def summarize_lateness(log: DataFrame) -> DataFrame:
    """Count ``events`` by ``days_late``, excluding events without a timestamp.

    ``arrived_share`` is the cumulative fraction delivered within that delay. It shows how long a
    day's metrics keep changing, and how much data a watermark of that length would drop.
    """
    delay = datediff("batch_date", event_date()).alias("days_late")
    delays = (
        log.filter(all_not_null("ts")).groupBy(delay).agg(count("*").alias("events"))
    )
    # Unpartitioned windows are safe here because there is only one row per day of delay.
    cumulative_events = F.sum("events").over(Window.orderBy("days_late"))
    total_events = F.sum("events").over(Window.partitionBy())
    return delays.withColumn("arrived_share", cumulative_events / total_events)


def dimension_conflicts(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the dimension keys and columns that have conflicting values in the source records."""
    return union_all(
        [
            _find_conflicts(
                catalog, ARTISTS, [f"artist_{column}" for column in ARTISTS.attributes]
            ),
            _find_conflicts(catalog, SONGS, SONGS.attributes),
            _find_conflicts(log.filter(is_play()), USERS, USERS.attributes),
        ]
    )


def _find_conflicts(
    records: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    variants = (
        records.filter(all_not_null(table.key)).groupBy(table.key, *columns).count()
    )
    # count_distinct ignores nulls, but null must count as a separate value here.
    distinct_counts = [
        (count_distinct(column) + F.max(isnull(column).cast("int"))).alias(column)
        for column in columns
    ]
    per_key = variants.groupBy(table.key).agg(
        F.sum("count").alias("source_rows"), *distinct_counts
    )
    unpivoted = per_key.unpivot(
        [table.key, "source_rows"], columns, "column_name", "distinct_values"
    )
    return unpivoted.filter(col("distinct_values") > 1).select(
        lit(table.name).alias("table_name"),
        col(table.key).alias("key_value"),
        "column_name",
        "distinct_values",
        "source_rows",
    )
