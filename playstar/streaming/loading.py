"""Stream events into a fact table without IDs or a deduplicated table; quarantine invalid lines."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_millis, xxhash64

from playstar.functions import utc
from playstar.functions.rows import any_of
from playstar.operators.frames import cached
from playstar.operators.joins import lookup
from playstar.operators.merge import find_new_rows
from playstar.operators.pruning import find_covering_time_ranges
from playstar.plans.star import match_plays_to_catalog
from playstar.schemas import LOG_FEED, SONGPLAYS
from playstar.sources import json_lines
from playstar.sources.warehouse import Load, Warehouse
from playstar.streaming.runner import StreamJob

STREAMED_SONGPLAYS = "streamed_songplays"
STREAMED_REJECTS = "streamed_rejects"
UNIQUE_EVENTS = "unique_events"


def json_to_songplays(lines: DataFrame, catalog: DataFrame) -> StreamJob:
    """Join the plays in a JSON Lines stream to a static catalog and append all matches."""

    def append_batch(batch: DataFrame, load: Load) -> None:
        with cached(batch) as parsed:
            load.append(
                STREAMED_SONGPLAYS,
                match_plays_to_catalog(json_lines.accepted(parsed), catalog),
            )
            load.append(STREAMED_REJECTS, json_lines.rejected(parsed, LOG_FEED))

    return StreamJob(
        STREAMED_SONGPLAYS, json_lines.parse_lines(lines, LOG_FEED), append_batch
    )


def build_quarantine_job(job: StreamJob, lines: DataFrame) -> StreamJob:
    """Build a job that writes the invalid lines excluded from ``job`` to ``<job>_rejects``."""
    name = f"{job.name}_rejects"
    rejects = json_lines.rejected(json_lines.parse_lines(lines, LOG_FEED), LOG_FEED)
    return StreamJob(name, rejects, lambda batch, load: load.append(name, batch))


def stored_songplays(warehouse: Warehouse) -> DataFrame:
    """Return the streamed fact rows, which have no ID. Empty until the first file arrives."""
    songplays = warehouse.snapshot().read_or_empty(
        STREAMED_SONGPLAYS, SONGPLAYS.stored_schema
    )
    return songplays.select(SONGPLAYS.attributes)


def unique_events(events: DataFrame) -> StreamJob:
    """Deduplicate events, however late they arrive, into a table partitioned by ``event_month``.

    The state store would have to retain every event indefinitely. Instead, since duplicates share a
    timestamp, each batch is deduplicated against the stored events for the same dates.
    """
    with_month = events.select(
        *LOG_FEED.columns.values(), _month(col("ts")).alias("event_month")
    )
    return StreamJob(UNIQUE_EVENTS, with_month, _append_new_events)


def stored_events(warehouse: Warehouse) -> DataFrame:
    """Return the deduplicated events streamed so far."""
    return (
        warehouse.snapshot()
        .read_or_empty(UNIQUE_EVENTS, LOG_FEED.schema)
        .drop("event_month")
    )


def build_batch_date_filter(batch: DataFrame) -> Column:
    """Build a predicate that prunes stored events to the batch's month partitions and dates."""
    ts, month = col("ts"), col("event_month")
    return ((month == utc.UNKNOWN_MONTH) & ts.isNull()) | any_of(
        month.between(_month(lit(start)), _month(lit(end - 1)))
        & ts.between(start, end - 1)
        for start, end in find_covering_time_ranges(batch, "ts")
    )


def _append_new_events(batch: DataFrame, load: Load) -> None:
    existing = load.read_or_empty(UNIQUE_EVENTS, batch.schema)
    with ExitStack() as stack:
        if load.has(UNIQUE_EVENTS):
            # Late events can overlap weeks of stored events. Shuffle only their hashes, and shuffle
            # full rows only when the hash also occurs in the batch.
            hash_key = xxhash64("ts", "user_id", "session_id").alias("_key")
            candidates = existing.filter(build_batch_date_filter(batch)).select(
                "*", hash_key
            )
            matching_keys = (
                candidates.select("_key")
                .distinct()
                .join(batch.select(hash_key).distinct(), "_key")
            )
            existing = lookup(
                candidates,
                stack.enter_context(cached(matching_keys)),
                ["_key"],
                "left_semi",
            )
        # Sort by timestamp so that later batches can skip data outside their date ranges.
        new_events = find_new_rows(batch, existing, batch.columns).sortWithinPartitions(
            "event_month", "ts"
        )
        load.append(UNIQUE_EVENTS, new_events, "event_month")


def _month(epoch_ms: Column) -> Column:
    return utc.month_label(timestamp_millis(epoch_ms))
