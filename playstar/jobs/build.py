"""Full loads of the star schema."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from playstar.concurrency import map_concurrently
from playstar.functions.events import is_play
from playstar.functions.rows import all_not_null
from playstar.jobs import layout
from playstar.operators.frames import union_all
from playstar.plans import quality, star
from playstar.schemas import LOG_FEED, SONG_FEED, STAR, TIME_TABLE, Feed
from playstar.session import lent_settings
from playstar.sources import files, json_lines
from playstar.sources.scratch import materialize, release
from playstar.sources.warehouse import PARQUET_SETTINGS, Warehouse

REJECTS_TABLE = "rejects"

_FULL_LOAD_TABLES = (*STAR, layout.DATED_PROFILES.name)

logger = logging.getLogger(__name__)


def build_star(
    spark: SparkSession,
    song_dir: str,
    log_dir: str,
    output_dir: str,
    plain: bool = False,
) -> DataFrame:
    """Build the star schema from two JSON Lines directories and return row counts per table.

    Atomically replaces the five tables and the rejects table in the warehouse at ``output_dir``.
    If ``plain`` is set or plain table directories already exist, uses :func:`write_plain_parquet`
    instead. Each line is parsed once, regardless of how many tables are derived from it.
    """

    def parse_songs() -> DataFrame:
        return materialize(_parse_feed(spark, song_dir, SONG_FEED))

    def parse_events() -> DataFrame:
        filtered = _parse_feed(spark, log_dir, LOG_FEED).filter(
            is_play() | all_not_null("reason")
        )
        return materialize(filtered.drop(*star.UNUSED_EVENT_COLUMNS))

    songs, events = map_concurrently(spark, operator.call, [parse_songs, parse_events])
    log = json_lines.accepted(events)
    catalog = json_lines.accepted(songs)
    rejects = json_lines.rejected(events, LOG_FEED).union(
        json_lines.rejected(songs, SONG_FEED)
    )

    def build_output(name: str) -> DataFrame:
        return rejects if name == REJECTS_TABLE else _build_table(name, log, catalog)

    warehouse = Warehouse(spark, output_dir)
    table_names = [*STAR, REJECTS_TABLE]
    if plain or any(map(warehouse.snapshot().has_plain_folder, STAR)):
        write_plain_parquet(
            {name: build_output(name) for name in table_names}, warehouse
        )
    else:
        with warehouse.load() as load:

            def write_table(name: str) -> None:
                layout.replace_table(load, name, build_output(name))

            map_concurrently(spark, write_table, [*_FULL_LOAD_TABLES, REJECTS_TABLE])
    release(songs, events)
    return quality.row_counts(warehouse.read_together(table_names))


def publish_star(log: DataFrame, catalog: DataFrame, output_dir: str) -> None:
    """Build the five tables from parsed input and write them as plain Parquet to ``output_dir``."""
    tables = {name: star.build_table(name, log, catalog) for name in STAR}
    write_plain_parquet(tables, Warehouse(log.sparkSession, output_dir))


def write_plain_parquet(tables: Mapping[str, DataFrame], target: Warehouse) -> None:
    """Overwrite ``<root>/<name>`` with each table, so any Parquet reader can read it directly.

    This uses Spark's overwrite mode, so the write is not atomic and an interrupted run must be
    repeated. The time dimension is sorted by timestamp so that readers can use file statistics
    for data skipping.
    """
    spark = target.spark

    def write_table(name: str) -> None:
        df = tables[name]
        if name == TIME_TABLE.name:
            df = df.orderBy(TIME_TABLE.key)
        df.write.parquet(files.join_path(target.root, name), mode="overwrite")

    with lent_settings(spark, PARQUET_SETTINGS):
        map_concurrently(spark, write_table, tables)
    if target.snapshot().version:
        # Earlier loads must not shadow the new directories or leave stale profile timestamps.
        with target.load() as load:
            for name, df in tables.items():
                load.adopt(name, [files.join_path(target.root, name)], df.schema)
            load.replace(layout.DATED_PROFILES.name, layout.derive_dated_profiles(load))


def ingest_feed(input_dir: str, feed: Feed, quarantine: Warehouse) -> DataFrame:
    """Parse a JSON Lines directory into typed records. Invalid lines go to ``<feed>_rejects``."""
    parsed = materialize(_parse_feed(quarantine.spark, input_dir, feed))
    with quarantine.load() as load:
        load.replace(f"{feed.name}_{REJECTS_TABLE}", json_lines.rejected(parsed, feed))
    return json_lines.accepted(parsed)


def quarantine_lines(
    lines_by_feed: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Write each feed's invalid lines to the ``rejects`` table and return that table."""
    rejects = union_all(
        json_lines.rejected(
            json_lines.parse_lines(lines_by_feed[feed.name], feed), feed
        )
        for feed in (LOG_FEED, SONG_FEED)
    )
    with warehouse.load() as load:
        load.replace(REJECTS_TABLE, rejects)
    return load.read(REJECTS_TABLE)


def refresh_star(
    log: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    refresh_id: str,
    on_staged: Callable[[str], None] = lambda name: logger.info("Staged %s", name),
) -> None:
    """Run a full refresh of the star schema that can be interrupted at any point and resumed.

    Tables are staged one at a time, calling ``on_staged`` for each star schema table. Readers see
    the old tables until all new ones are committed. A rerun with the same ``refresh_id`` reuses
    the staged tables and must have the same input. Plain table directories cannot be replaced
    atomically and raise ``ValueError``.
    """
    if any(map(warehouse.snapshot().has_plain_folder, STAR)):
        raise ValueError(
            f"A refresh would leave the plain tables in {warehouse.root} stale."
        )
    staging = warehouse.staging(refresh_id)
    for name in _FULL_LOAD_TABLES:
        if not staging.snapshot().has(name):
            with staging.load() as load:
                layout.replace_table(load, name, _build_table(name, log, catalog))
            if name in STAR:
                on_staged(name)

    staged = staging.snapshot()
    with warehouse.load() as load:
        for name in _FULL_LOAD_TABLES:
            load.adopt(name, staged.locations(name), staged.read(name).schema)
            load.note(name, **staged.notes(name))


def _build_table(name: str, log: DataFrame, catalog: DataFrame) -> DataFrame:
    return (
        star.build_table(name, log, catalog)
        if name in STAR
        else star.users_with_last_play(log)
    )


def _parse_feed(spark: SparkSession, input_dir: str, feed: Feed) -> DataFrame:
    return json_lines.parse_lines(json_lines.read_lines(spark.read, input_dir), feed)
