"""Build the five star schema tables from typed activity events (the log) and catalog records.

When several records share a key, an explicit sort order selects one whole record. The tables
therefore do not depend on row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, monotonically_increasing_id

from playstar.functions import utc
from playstar.functions.events import event_time, is_play
from playstar.functions.rows import ascending, all_not_null
from playstar.operators.joins import lookup
from playstar.operators.numbering import number_in_time_order
from playstar.operators.ranking import first_per_group
from playstar.schemas import ARTISTS, SONGPLAYS, SONGS, USERS, Table

TRACK = ["song", "artist"]
# Event columns copied unchanged to the fact table.
PLAY_CONTEXT = ["user_id", "level", "session_id", "location", "user_agent"]
# Event columns not used by any star schema table.
UNUSED_EVENT_COLUMNS = [
    "auth",
    "item_in_session",
    "length",
    "method",
    "registration",
    "status",
]


def build_table(table_name: str, log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the named star schema table for a full load."""
    builders = {
        "artists": lambda: artists(catalog),
        "songs": lambda: songs(catalog),
        "users": lambda: users(log),
        "time_table": lambda: time_table(log),
        "songplays": lambda: numbered_songplays(log, catalog),
    }
    return builders[table_name]()


def artists(catalog: DataFrame, *order_by: Column) -> DataFrame:
    """Return the first record per artist id, sorted by ``order_by`` and then by song id."""
    column_mapping = {f"artist_{column}": column for column in ARTISTS.attributes}
    records = catalog.withColumnsRenamed(column_mapping)
    return deduplicate_by_key(records, ARTISTS, *order_by, *ascending("song_id"))


def songs(catalog: DataFrame, *order_by: Column) -> DataFrame:
    """Return the first record per song id, sorted by ``order_by`` and then by its attributes."""
    return deduplicate_by_key(catalog, SONGS, *order_by)


def users(log: DataFrame) -> DataFrame:
    """Return one row per user id with at least one play, using the profile from the latest play."""
    return users_with_last_play(log).drop("ts")


def users_with_last_play(log: DataFrame) -> DataFrame:
    """Return :func:`users` with the ``ts`` of each user's latest play."""
    # Hash aggregation reduces the plays to a few profiles per user before sorting.
    profiles = log.filter(is_play()).groupBy(USERS.columns).agg(F.max("ts").alias("ts"))
    return latest_profiles(profiles)


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return each user's latest profile by ``ts``, breaking ties by ascending attribute values."""
    order = [desc_nulls_last("ts"), *ascending(*USERS.attributes)]
    return first_per_group(profiles.filter(all_not_null(USERS.key)), [USERS.key], order)


def time_table(log: DataFrame) -> DataFrame:
    """Return one row per distinct play start time, including plays with no catalog match."""
    return build_time_dimension(
        log.filter(is_play()).select(event_time().alias("start_time"))
    )


def build_time_dimension(df: DataFrame) -> DataFrame:
    """Return the distinct non-null ``start_time`` values with their UTC calendar fields."""
    timestamps = df.filter(all_not_null("start_time")).select("start_time").distinct()
    return timestamps.withColumns(utc.calendar_fields("start_time"))


def select_catalog_tracks(catalog: DataFrame, *columns: str) -> DataFrame:
    """Select the catalog's track columns, renamed to match the log, plus any extra ``columns``."""
    return catalog.select("title", "artist_name", *columns).toDF(*TRACK, *columns)


def match_plays_to_catalog(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join plays to the catalog on exact title and artist, returning fact rows without ids.

    Neither side is deduplicated, so duplicate records cause fan-out. Unmatched plays are dropped.
    """
    plays = log.filter(is_play() & all_not_null(*TRACK))
    plays = plays.select(event_time().alias("start_time"), *PLAY_CONTEXT, *TRACK)
    matched = lookup(
        plays, select_catalog_tracks(catalog, "song_id", "artist_id"), TRACK
    )
    return matched.select(SONGPLAYS.attributes)


def songplays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the fact table with unique, sparse ids that need no shuffle but vary between runs."""
    surrogate_key = monotonically_increasing_id().alias(SONGPLAYS.key)
    return match_plays_to_catalog(log, catalog).select(surrogate_key, "*")


def numbered_songplays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the fact table with deterministic, sequential ids in time order, starting at 1."""
    return number_in_time_order(match_plays_to_catalog(log, catalog), SONGPLAYS.key)


def deduplicate_by_key(
    records: DataFrame, table: Table, *order_by: Column
) -> DataFrame:
    """Keep the first record per non-null key, sorted by ``order_by``, then the table's columns."""
    order = [*order_by, *ascending(*table.attributes)]
    valid_records = records.filter(all_not_null(table.key))
    return first_per_group(valid_records, [table.key], order).select(table.columns)


def cast_to_declared_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's columns to their declared types. Values that cannot be cast become null."""
    return df.select([col(f.name).try_cast(f.type).alias(f.name) for f in table.fields])
