"""Handle late-arriving catalog records by holding plays until their track is listed.

A play is releasable once its track's earliest listing date is at most ``MAX_LATENESS_DAYS`` after
the play's batch date. The listing date can only move earlier, so a play becomes releasable in
exactly one micro-batch, regardless of how the two streams interleave. The play journal is therefore
append-only: a play is recorded as 'released' once, preceded by a 'held' entry if it had to wait.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, datediff, isnull, lit, when

from playstar.functions.events import is_play
from playstar.functions.rows import all_not_null
from playstar.operators.joins import lookup
from playstar.plans.star import PLAY_CONTEXT, TRACK, select_catalog_tracks
from playstar.sources.merging import MergingTable
from playstar.sources.scratch import materialize, release
from playstar.sources.warehouse import Load, Warehouse
from playstar.streaming.runner import StreamJob

MAX_LATENESS_DAYS = 30

LISTINGS = MergingTable(
    "track_listings",
    lambda df: df.groupBy(TRACK).agg(F.min("listed_on").alias("listed_on")),
)
PLAY_JOURNAL = "play_journal"
HELD, RELEASED = "held", "released"

_PLAY_COLUMNS = ["batch_date", "ts", *PLAY_CONTEXT, *TRACK]


def late_catalog_match(events: DataFrame, catalog: DataFrame) -> StreamJob:
    """Build a job that holds or releases streamed plays as catalog listings arrive."""
    listings = select_catalog_tracks(catalog, "batch_date").withColumnRenamed(
        "batch_date", "listed_on"
    )
    combined = events.filter(is_play()).select(_PLAY_COLUMNS)
    combined = combined.unionByName(
        listings.filter(all_not_null(*TRACK)), allowMissingColumns=True
    )
    return StreamJob(PLAY_JOURNAL, combined, _release_or_hold)


def released_plays(warehouse: Warehouse) -> DataFrame:
    """Return each released play once, ready to be loaded into the fact table."""
    return (
        warehouse.read(PLAY_JOURNAL)
        .filter(col("state") == RELEASED)
        .select(_PLAY_COLUMNS)
    )


def outcomes(warehouse: Warehouse) -> DataFrame:
    """Count plays by batch date and outcome: 'ready', 'recovered' or still 'unmatched'."""
    snapshot = warehouse.snapshot()
    journal = snapshot.read(PLAY_JOURNAL)
    listings = LISTINGS.read(snapshot)
    counts = (
        journal.groupBy("state", "batch_date", *TRACK)
        .count()
        .join(listings, TRACK, "left")
    )
    is_held = col("state") == HELD
    outcome = (
        when(is_held, "unmatched")
        .when(col("listed_on") <= col("batch_date"), "ready")
        .otherwise("recovered")
    )
    current = counts.filter(~(is_held & _is_releasable("listed_on"))).withColumn(
        "outcome", outcome
    )
    return current.groupBy("batch_date", "outcome").agg(
        F.sum("count").alias("play_count")
    )


def _release_or_hold(batch: DataFrame, load: Load) -> None:
    listing_updates = materialize(
        _get_new_or_earlier_listings(batch.filter(all_not_null("listed_on")), load)
    )
    has_updates = not listing_updates.isEmpty()
    if has_updates or not load.has(LISTINGS.name):
        LISTINGS.add(load, listing_updates.drop("was_listed_on"))

    plays = batch.filter(isnull("listed_on")).select(_PLAY_COLUMNS)
    plays = lookup(
        plays, LISTINGS.read(load, only=plays.select(TRACK).distinct()), TRACK, "left"
    )
    state = when(_is_releasable("listed_on"), RELEASED).otherwise(HELD).alias("state")
    entries = plays.select(*_PLAY_COLUMNS, state)
    if has_updates and load.has(PLAY_JOURNAL):
        releasable_plays = _get_newly_releasable_plays(
            load.read(PLAY_JOURNAL, [HELD]), listing_updates
        )
        entries = entries.union(releasable_plays.select(*_PLAY_COLUMNS, state))
    load.append(PLAY_JOURNAL, entries, partition_by="state")
    release(listing_updates)


def _get_new_or_earlier_listings(incoming: DataFrame, load: Load) -> DataFrame:
    """Return listings that are new or predate the stored listing, with the previous date."""
    incoming = LISTINGS.merge(incoming)
    existing = load.read_or_empty(LISTINGS.name, incoming.schema).toDF(
        *TRACK, "was_listed_on"
    )
    joined = incoming.join(existing, TRACK, "left").groupBy(*TRACK, "listed_on")
    joined = joined.agg(F.min("was_listed_on").alias("was_listed_on"))
    return joined.filter("was_listed_on IS NULL OR listed_on < was_listed_on")


def _get_newly_releasable_plays(
    held_plays: DataFrame, listing_updates: DataFrame
) -> DataFrame:
    min_listing_date = lit(listing_updates.agg(F.min("listed_on")).first()[0]).cast(
        "date"
    )
    # This filter is pushed down to the scan, so long-expired plays are not read again.
    recent_plays = held_plays.filter(
        col("batch_date") >= date_sub(min_listing_date, MAX_LATENESS_DAYS)
    )
    return lookup(recent_plays, listing_updates, TRACK).filter(
        _is_releasable("listed_on") & ~_is_releasable("was_listed_on")
    )


def _is_releasable(listing_date_col: str) -> Column:
    return coalesce(
        datediff(listing_date_col, "batch_date") <= MAX_LATENESS_DAYS, lit(False)
    )
