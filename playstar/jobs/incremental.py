"""Incremental loads of new batches into an existing warehouse. All jobs are idempotent."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, timestamp_millis, unix_millis

from playstar.functions import utc
from playstar.functions.events import event_date
from playstar.functions.rows import any_of, sum_or_zero
from playstar.jobs import layout
from playstar.operators.frames import empty_frame, get_shuffle_partitions
from playstar.operators.merge import label_changes, find_new_rows, upsert
from playstar.operators.pruning import find_covering_time_ranges
from playstar.plans import star, trends
from playstar.schemas import (
    ARTISTS,
    PLAY_IDENTITY,
    SONGPLAYS,
    SONGS,
    TIME_TABLE,
    USERS,
    Table,
)
from playstar.sources.warehouse import Load, Warehouse

DAILY_COUNTS_TABLE = "daily_track_counts"
PROCESSED_BATCHES_TABLE = "daily_track_count_batches"


def update_star(log: DataFrame, catalog: DataFrame, warehouse: Warehouse) -> None:
    """Merge new events and a full, current catalog export into the star schema in one load."""
    with warehouse.load() as load:
        merge_catalog(catalog, load)
        merge_users(log, load)
        append_time_rows(star.time_table(log), load)
        append_new_plays(_match_deduplicated_plays(log, catalog), load)


def merge_catalog(catalog: DataFrame, load: Load) -> None:
    """Upsert artists and songs from a full catalog export."""
    _upsert(ARTISTS, star.artists(catalog), load)
    _upsert(SONGS, star.songs(catalog), load)


def merge_users(log: DataFrame, load: Load) -> None:
    """Upsert each user's latest profile by event time, so late-arriving data cannot revert it.

    The dimension is rewritten only if a user is new or has changed.
    """
    profiles = layout.DATED_PROFILES
    has_users = load.has(USERS.name)
    if has_users and not load.has(profiles.name):
        profiles.add(load, layout.derive_dated_profiles(load))
    user_ids = profiles.add(load, star.users_with_last_play(log)).select(USERS.key)
    latest = profiles.read(load, only=user_ids).select(USERS.columns)
    if not (
        has_users
        and latest.subtract(load.read(USERS.name).select(USERS.columns)).isEmpty()
    ):
        _upsert(USERS, latest, load)


def append_new_plays(plays: DataFrame, load: Load) -> DataFrame:
    """Append distinct matched plays missing from the fact table and return them with their IDs."""
    existing = _read_overlapping_rows(plays, SONGPLAYS, load)
    return layout.append_plays(load, find_new_rows(plays, existing, PLAY_IDENTITY))


def append_time_rows(df: DataFrame, load: Load) -> None:
    """Append each ``start_time`` in ``df`` that is missing from the time dimension."""
    key = [TIME_TABLE.key]
    existing = _read_overlapping_rows(df, TIME_TABLE, load)
    load.add_by_month(
        TIME_TABLE.name,
        star.build_time_dimension(find_new_rows(df.select(key), existing, key)),
    )


def upsert_users(log: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert users with the profile from their latest play in ``log``."""
    return upsert_dimension(USERS, star.users(log), warehouse)


def upsert_songs(catalog: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert songs with the values from their latest batch in ``catalog``."""
    return upsert_dimension(SONGS, star.songs(catalog, desc("batch_date")), warehouse)


def upsert_artists(catalog: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert artists with the values from their latest batch in ``catalog``."""
    return upsert_dimension(
        ARTISTS, star.artists(catalog, desc("batch_date")), warehouse
    )


def upsert_dimension(
    table: Table, incoming: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert one row per key into a dimension and return the new table with each row's ``action``.

    Keys absent from ``incoming`` are kept. Duplicate and null keys from earlier loads are removed.
    """
    with warehouse.load() as load:
        previous = _upsert(table, incoming, load)
    return label_changes(previous, load.read(table.name), table.key)


def append_songplays(
    log: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append new plays to the fact table and their timestamps to the time dimension.

    Returns the appended plays. Existing rows keep their IDs. New IDs are higher but not
    consecutive, which avoids an extra pass. Only existing rows on the days covered by ``log`` are
    compared, so the cost scales with the batch size rather than the table size.
    """
    with warehouse.load() as load:
        appended = append_new_plays(_match_deduplicated_plays(log, catalog), load)
        append_time_rows(appended, load)
    return appended


def refresh_daily_counts(log: DataFrame, warehouse: Warehouse) -> list[date]:
    """Add complete batches to the daily play counts per track and return the affected days.

    Only those days' partitions are rewritten, with this refresh's increment in ``added_plays``.
    Batches are marked as processed in the same load and skipped if they are received again.
    """
    with warehouse.load() as load:
        # Batches and days are calendar dates, so there are few enough to collect.
        processed_df = load.read_or_empty(PROCESSED_BATCHES_TABLE, "batch_date date")
        processed_batches = [batch for (batch,) in processed_df.collect()]
        plays = trends.track_plays(
            log.filter(~col("batch_date").isin(processed_batches))
        )
        batch_days = (
            plays.select("batch_date", event_date().alias("play_day"))
            .distinct()
            .collect()
        )
        affected_days = sorted({row.play_day for row in batch_days})
        processed_batches += {row.batch_date for row in batch_days}

        df = trends.daily_track_counts(plays).withColumn(
            "added_plays", col("play_count")
        )
        if load.has(DAILY_COUNTS_TABLE):
            df = _merge_counts(
                load.read(DAILY_COUNTS_TABLE, affected_days).drop("added_plays"), df
            )
        # Range partitioning keeps each day in few files but still splits skewed days across tasks.
        repartitioned = df.repartitionByRange(
            get_shuffle_partitions(df), "play_day", *star.TRACK
        )
        load.replace_partitions(DAILY_COUNTS_TABLE, repartitioned, "play_day")

        batches = explode(lit(processed_batches).cast("array<date>")).alias(
            "batch_date"
        )
        load.replace(
            PROCESSED_BATCHES_TABLE,
            warehouse.spark.range(1, numPartitions=1).select(batches),
        )
    return affected_days


def _upsert(table: Table, incoming: DataFrame, load: Load) -> DataFrame:
    """Upsert rows into a dimension and return its previous contents, deduplicated by key."""
    existing = star.deduplicate_by_key(
        load.read_or_empty(table.name, incoming.schema), table
    )
    load.replace(table.name, upsert(existing, incoming, [table.key]))
    return existing


def _match_deduplicated_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join plays to the deduplicated catalog, since duplicate matches would be dropped anyway."""
    distinct_catalog = catalog.select(
        "title", "artist_name", "song_id", "artist_id"
    ).distinct()
    return star.match_plays_to_catalog(log, distinct_catalog)


def _read_overlapping_rows(df: DataFrame, table: Table, load: Load) -> DataFrame:
    """Read existing rows that may share a ``start_time`` with ``df``, pruning month partitions."""
    if not load.has(table.name):
        return empty_frame(load.spark, table.stored_schema)
    time_col = col("start_time")
    time_ranges = find_covering_time_ranges(
        df.select(unix_millis(time_col).alias("ts")), "ts"
    )
    months = [
        (_epoch_ms_to_month(start), _epoch_ms_to_month(end - 1))
        for start, end in time_ranges
    ]
    months.append((utc.UNKNOWN_MONTH, utc.UNKNOWN_MONTH))
    existing = load.read_months(
        table.name, lambda month: any(a <= month <= b for a, b in months)
    )
    in_time_ranges = any_of(
        (time_col >= timestamp_millis(lit(start)))
        & (time_col < timestamp_millis(lit(end)))
        for start, end in time_ranges
    )
    return existing.filter(time_col.isNull() | in_time_ranges)


def _epoch_ms_to_month(epoch_ms: int) -> str:
    return f"{datetime.fromtimestamp(epoch_ms // 1000, UTC):%Y-%m}"


def _merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    combined = incoming.unionByName(existing, allowMissingColumns=True)
    return combined.groupBy("play_day", *star.TRACK).agg(
        F.sum("play_count").alias("play_count"),
        sum_or_zero("added_plays").alias("added_plays"),
    )
