"""Readers for the input tables in a data directory, each a ``<name>.parquet`` file or directory.

``log_data`` and ``song_data`` contain the feeds as typed rows with their batch date,
``log_lines`` and ``song_lines`` contain the raw lines of archived JSON files, and the ``dwh_``
tables contain the star schema written by previous loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playstar.concurrency import map_concurrently
from playstar.schemas import LOG_FEED, SONG_FEED, STAR, Feed
from playstar.sources import files, json_lines, scratch
from playstar.sources.streams import file_stream
from playstar.sources.warehouse import Warehouse

LOG_SCHEMA = f"{LOG_FEED.schema}, batch_date date"
CATALOG_SCHEMA = f"{SONG_FEED.schema}, batch_date date"
LINES_SCHEMA = "file_path string, line_no bigint, line string"

STORED_TABLE_NAMES = {
    "artists": "dwh_artists",
    "songs": "dwh_songs",
    "users": "dwh_users",
    "time_table": "dwh_time",
    "songplays": "dwh_songplays",
}


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all activity events."""
    return spark.read.schema(LOG_SCHEMA).parquet(_table_path(data_dir, "log_data"))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all catalog records."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(_table_path(data_dir, "song_data"))


def stream_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream activity events from existing files, then from new files as they arrive."""
    return _stream_table(spark, data_dir, "log_data", LOG_SCHEMA)


def stream_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read catalog records as a stream."""
    return _stream_table(spark, data_dir, "song_data", CATALOG_SCHEMA)


def read_archived_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the raw lines of a feed's archived JSON files."""
    return spark.read.schema(LINES_SCHEMA).parquet(
        _table_path(data_dir, f"{feed.name}_lines")
    )


def unpack_feed(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Write a feed's archived lines, unchanged, to a scratch directory of JSON Lines files."""
    output_dir = scratch.create_scratch_dir(spark, f"{feed.name}-feed")
    json_lines.write_lines(read_archived_lines(spark, data_dir, feed), output_dir)
    return output_dir


def read_star_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a star schema table using the schema that loads write."""
    reader = spark.read.schema(STAR[name].stored_schema)
    return reader.parquet(_table_path(data_dir, STORED_TABLE_NAMES[name]))


def read_star(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read the named star schema tables, or all five by default."""
    return {name: read_star_table(spark, data_dir, name) for name in names or STAR}


def read_star_with_inferred_schema(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Read all five star schema tables, inferring each schema from its Parquet files."""

    def read_table(name: str) -> DataFrame:
        return spark.read.parquet(_table_path(data_dir, STORED_TABLE_NAMES[name]))

    return dict(zip(STAR, map_concurrently(spark, read_table, STAR)))


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *names: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the named star schema tables, or all five by default.

    The source files are referenced rather than copied; later loads write separate files.
    """
    warehouse = Warehouse.temporary(spark)
    with warehouse.load() as load:
        for name in names or STAR:
            schema = StructType.fromDDL(STAR[name].stored_schema)
            load.adopt(name, [_table_path(data_dir, STORED_TABLE_NAMES[name])], schema)
    return warehouse


def _stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    path = _table_path(data_dir, name)
    if files.is_file(spark, path):
        # File streams require a directory or a glob, so use a glob that matches only this file.
        path = _table_path(data_dir, f"{{{name}}}")
    return file_stream(spark).schema(schema).parquet(path)


def _table_path(data_dir: str, name: str) -> str:
    return files.join_path(data_dir, f"{name}.parquet")
