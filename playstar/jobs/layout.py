"""Star schema storage layout: month partitions for large tables and state for incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, unix_millis

from playstar.plans import star
from playstar.schemas import SONGPLAYS, TIME_TABLE, USERS
from playstar.sources.merging import MergingTable
from playstar.sources.warehouse import Load, Snapshot

MONTH_PARTITIONED_TABLES = (TIME_TABLE.name, SONGPLAYS.name)
# The users table has no timestamps, so this one determines if an incoming play is a user's latest.
DATED_PROFILES = MergingTable("user_last_plays", star.latest_profiles)


def replace_table(load: Load, name: str, df: DataFrame) -> None:
    """Overwrite a table, partitioning by month if it is in :data:`MONTH_PARTITIONED_TABLES`."""
    if name not in MONTH_PARTITIONED_TABLES:
        load.replace(name, df)
        return
    load.clear(name, df.schema)
    if name == SONGPLAYS.name:
        _write_plays_with_ids(load, df, last_id=0)
    else:
        load.add_by_month(name, df.repartitionByRange(TIME_TABLE.key))


def append_plays(load: Load, plays: DataFrame) -> DataFrame:
    """Append and return fact rows with new, non-consecutive IDs above the current maximum."""
    last_id = _get_last_play_id(load)
    new_id = (monotonically_increasing_id() + last_id + 1).alias(SONGPLAYS.key)
    return _write_plays_with_ids(
        load, plays.select(new_id, *SONGPLAYS.attributes), last_id
    )


def derive_dated_profiles(snapshot: Snapshot) -> DataFrame:
    """Backfill missing profile timestamps from each user's latest play in the fact table."""
    plays = snapshot.read_or_empty(SONGPLAYS.name, SONGPLAYS.stored_schema)
    last_plays = plays.groupBy(USERS.key).agg(
        unix_millis(F.max("start_time")).alias("ts")
    )
    return star.deduplicate_by_key(snapshot.read(USERS.name), USERS).join(
        last_plays, USERS.key
    )


def _write_plays_with_ids(load: Load, plays: DataFrame, last_id: int) -> DataFrame:
    written = load.add_by_month(SONGPLAYS.name, plays)
    load.note(SONGPLAYS.name, last_id=max(last_id, _scan_max_id(written)))
    return written


def _get_last_play_id(snapshot: Snapshot) -> int:
    """Read the highest play ID from metadata. Externally written tables need a one-time scan."""
    if (last_id := snapshot.notes(SONGPLAYS.name).get("last_id")) is not None:
        return last_id
    return _scan_max_id(snapshot.read_or_empty(SONGPLAYS.name, SONGPLAYS.stored_schema))


def _scan_max_id(plays: DataFrame) -> int:
    return plays.agg(F.max(SONGPLAYS.key)).first()[0] or 0
