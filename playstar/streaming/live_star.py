"""Incrementally update the star schema from both JSON feeds as new files arrive.

The job stores all plays and catalog records. Each micro-batch appends two joins to the fact table:
new plays with all records, and earlier plays with new records. Each pair is thus produced exactly
once, however late the catalog record arrives. Plays are partitioned by arrival version, and each
track's first arrival is recorded so that older partitions can be pruned when joining new records.
"""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from playstar.concurrency import map_concurrently
from playstar.functions.events import is_play
from playstar.jobs import incremental, layout
from playstar.operators.frames import union_all
from playstar.plans import star
from playstar.schemas import LOG_FEED, SONG_FEED, Feed
from playstar.sources import json_lines
from playstar.sources.merging import MergingTable
from playstar.sources.scratch import materialize, release
from playstar.sources.warehouse import Load
from playstar.streaming.runner import StreamJob

SEEN_PLAYS = "star_seen_plays"
SEEN_RECORDS = "star_seen_records"
REJECTS = "star_rejects"

# The warehouse version at the time a play was ingested.
_ARRIVAL_COLUMN = "arrival"
SEEN_TRACKS = MergingTable(
    "star_seen_tracks",
    lambda df: df.groupBy(star.TRACK).agg(
        F.min(_ARRIVAL_COLUMN).alias(_ARRIVAL_COLUMN)
    ),
)


def live_star(
    log_lines: DataFrame, song_lines: DataFrame, keep_repeats: bool = False
) -> StreamJob:
    """Merge two JSON Lines streams into the five star schema tables and quarantine invalid lines.

    With ``keep_repeats``, the tables match a full rebuild from all input so far, except for IDs.
    Otherwise, plays already in the fact table are skipped, as in an incremental update.
    """

    def process_batch(batch: DataFrame, load: Load) -> None:
        staged = _stage_batch(batch)
        plays, rejected_events = _split_accepted_and_rejected(staged, LOG_FEED)
        catalog, rejected_catalog = _split_accepted_and_rejected(staged, SONG_FEED)
        tasks = [
            lambda: _match_plays_to_catalog(plays, catalog, load, keep_repeats),
            lambda: incremental.merge_users(plays, load),
            lambda: incremental.append_time_rows(star.time_table(plays), load),
            lambda: load.append(REJECTS, rejected_events.union(rejected_catalog)),
        ]
        map_concurrently(load.spark, operator.call, tasks)
        release(staged)

    def parse_feed(lines: DataFrame, feed: Feed) -> DataFrame:
        return json_lines.parse_lines(lines, feed).withColumn("feed", lit(feed.name))

    # Micro-batch filters are not pushed down to the file scan, so parse each feed before the union.
    events = parse_feed(log_lines, LOG_FEED)
    songs = parse_feed(song_lines, SONG_FEED)
    return StreamJob(
        "star", events.unionByName(songs, allowMissingColumns=True), process_batch
    )


def _stage_batch(batch: DataFrame) -> DataFrame:
    """Materialize the batch in one pass, partitioned into plays, catalog records and rejects."""
    flagged = batch.drop(*star.UNUSED_EVENT_COLUMNS).withColumn(
        "is_bad", isnotnull("reason")
    )
    filtered = flagged.filter(
        is_play() | (col("feed") == SONG_FEED.name) | col("is_bad")
    )
    return materialize(filtered, split_by=["feed", "is_bad"])


def _split_accepted_and_rejected(
    staged: DataFrame, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    columns = [column for column in feed.columns.values() if column in staged.columns]
    feed_df = staged.filter(col("feed") == feed.name)
    valid_df = feed_df.filter(~col("is_bad"))
    invalid_df = feed_df.filter(col("is_bad"))
    return json_lines.accepted(valid_df).select(columns), json_lines.rejected(
        invalid_df, feed
    )


def _match_plays_to_catalog(
    plays: DataFrame, catalog: DataFrame, load: Load, keep_repeats: bool
) -> None:
    """Join plays to the catalog and append the matches to the fact table.

    Earlier plays, songs and artists are only reprocessed when the batch has new catalog records.
    """
    plays = plays.select("page", "ts", *star.PLAY_CONTEXT, *star.TRACK)
    plays = plays.withColumn(_ARRIVAL_COLUMN, lit(load.version))
    if not keep_repeats:
        catalog = catalog.subtract(load.read_or_empty(SEEN_RECORDS, catalog.schema))
    matches = []
    if not (load.has(SEEN_RECORDS) and catalog.isEmpty()):
        catalog = load.append(SEEN_RECORDS, catalog)
        incremental.merge_catalog(load.read(SEEN_RECORDS), load)
        if arrival_versions := _arrivals_since_first_play(catalog, load):
            matches.append(
                star.match_plays_to_catalog(
                    load.read(SEEN_PLAYS, arrival_versions), catalog
                )
            )
    matches.append(star.match_plays_to_catalog(plays, load.read(SEEN_RECORDS)))
    load.append(SEEN_PLAYS, plays, partition_by=_ARRIVAL_COLUMN)
    SEEN_TRACKS.add(load, SEEN_TRACKS.merge(plays))
    if keep_repeats:
        layout.append_plays(load, union_all(matches))
    else:
        incremental.append_new_plays(union_all(matches), load)


def _arrivals_since_first_play(catalog: DataFrame, load: Load) -> range:
    """Return the arrival versions that may contain plays of these tracks, empty if never played."""
    if not load.has(SEEN_TRACKS.name):
        return range(0)
    played_tracks = SEEN_TRACKS.read(
        load, only=star.select_catalog_tracks(catalog).distinct()
    )
    first_version = played_tracks.agg(F.min(_ARRIVAL_COLUMN)).first()[0]
    return range(0) if first_version is None else range(first_version, load.version)
