"""Repair tables after interrupted or repeated loads, so that reports count every play once.

Lengths and types are not validated, and no play is lost: where the constrained load would reject
a play for a foreign key violation, the repair inserts the missing dimension row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_first, desc, isnull, lit

from playstar.functions.rows import ascending
from playstar.operators.frames import union_all
from playstar.operators.ranking import first_per_group
from playstar.plans.star import build_time_dimension, deduplicate_by_key
from playstar.schemas import PLAY_IDENTITY, SONGPLAYS, SONGS, STAR, TIME_TABLE, Star

UNKNOWN = "(unknown)"


def repair_table(table_name: str, star: Star) -> DataFrame:
    """Return the named table with duplicates removed and missing keys added.

    Duplicate plays keep the row with the minimum id. The time table is rebuilt in UTC. The other
    dimensions keep the first row per key in ascending column order, and get a placeholder for each
    referenced but missing key, which a later merge of the feeds fills in. A placeholder's name or
    title is '(unknown)', and a placeholder song takes the most frequent artist among its plays.
    """
    table = STAR[table_name]
    if table is SONGPLAYS:
        return first_per_group(star[table_name], PLAY_IDENTITY, ascending(table.key))

    child_tables = [child for child in STAR.values() if table_name in child.parents]
    referenced_keys = union_all(
        star[child.name].select(table.key) for child in child_tables
    )
    if table is TIME_TABLE:
        return build_time_dimension(
            star[table_name].select(table.key).union(referenced_keys)
        )
    placeholders = (
        _infer_song_artists(star) if table is SONGS else referenced_keys.distinct()
    )
    missing_columns = [
        f.name
        for f in table.fields
        if f.required and f.name not in placeholders.columns
    ]
    placeholders = placeholders.withColumns(
        {"is_placeholder": lit(True), **dict.fromkeys(missing_columns, lit(UNKNOWN))}
    )
    candidates = star[table_name].unionByName(placeholders, allowMissingColumns=True)
    return deduplicate_by_key(candidates, table, asc_nulls_first("is_placeholder"))


def _infer_song_artists(star: Star) -> DataFrame:
    artist_counts = star[SONGPLAYS.name].groupBy("song_id", "artist_id").count()
    order = [isnull("artist_id"), desc("count"), asc("artist_id")]
    return first_per_group(artist_counts, ["song_id"], order).drop("count")
