"""Queries that parse JSON lines into typed records and load the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.concurrency import map_concurrently
from playstar.jobs import build
from playstar.operators.frames import union_all
from playstar.plans import reports
from playstar.queries._sql import LOG_RECORDS, SONG_RECORDS, validated_lines_sql
from playstar.schemas import LOG_FEED, SONG_FEED, STAR, Feed
from playstar.sources import json_lines
from playstar.sources.tables import read_archived_lines, unpack_feed
from playstar.sources.warehouse import Warehouse

_FEEDS = (SONG_FEED, LOG_FEED)
_ALL_LINES = f"(FROM {validated_lines_sql(LOG_FEED)} UNION ALL FROM {validated_lines_sql(SONG_FEED)})"


def song_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest catalog JSON as typed records. Invalid lines are quarantined, not read as nulls."""
    return _ingest(spark, data_dir, SONG_FEED)


SONG_JSON_INGEST_SQL = f"SELECT * FROM {SONG_RECORDS}"


def log_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log JSON as typed events with snake_case columns. Invalid lines are quarantined."""
    return _ingest(spark, data_dir, LOG_FEED)


LOG_JSON_INGEST_SQL = f"SELECT * FROM {LOG_RECORDS}"


def json_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine both feeds' invalid lines for repair, with source file and rejection reason."""
    lines_by_feed = {
        feed.name: read_archived_lines(spark, data_dir, feed) for feed in _FEEDS
    }
    return build.quarantine_lines(lines_by_feed, Warehouse.temporary(spark))


JSON_REJECTS_SQL = (
    f"SELECT feed, file_path, line, reason FROM {_ALL_LINES} WHERE reason NOTNULL"
)


def json_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each feed to detect schema drift."""
    return union_all(
        json_lines.profile_fields(read_archived_lines(spark, data_dir, feed), feed)
        for feed in _FEEDS
    )


JSON_SCHEMA_PROFILE_SQL = f"""
    SELECT feed, field,
        CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
             WHEN kind = 'varchar' THEN 'string' ELSE kind END AS json_type,
        count(*) AS line_count,
        field IN if(feed = 'log', {list(LOG_FEED.fields)}, {list(SONG_FEED.fields)}) AS declared
    FROM (
        SELECT feed, field, lower(json_type(doc, '$."' || field || '"')) AS kind
        FROM (SELECT feed, doc, unnest(json_keys(doc)) AS field FROM {_ALL_LINES}))
    GROUP BY ALL"""


def star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema from both JSON feeds and return table and reject row counts."""
    return _build_star(data_dir, Warehouse.temporary(spark))


STAR_BUILD_SQL = f"""
    WITH plays AS (FROM {LOG_RECORDS} WHERE page = 'NextSong'), records AS {SONG_RECORDS}
    SELECT * FROM (VALUES
        ('artists', (SELECT count(DISTINCT artist_id) FROM records)),
        ('songs', (SELECT count(DISTINCT song_id) FROM records)),
        ('users', (SELECT count(DISTINCT user_id) FROM plays)),
        ('time_table', (SELECT count(DISTINCT ts) FROM plays)),
        ('songplays', (
            SELECT count(*) FROM plays JOIN records ON song = title AND artist = artist_name)),
        ('rejects', (SELECT count(reason) FROM {_ALL_LINES}))) AS counts(table_name, row_count)"""


def json_to_daily_top_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: load the star schema from JSON and report daily top tracks."""
    warehouse = Warehouse.temporary(spark)
    _build_star(data_dir, warehouse)
    return reports.top_track_by_day(warehouse.read_together(STAR))


JSON_TO_DAILY_TOP_TRACK_SQL = f"""
    WITH records AS {SONG_RECORDS},
    titles AS (SELECT song_id, min(title) AS title FROM records GROUP BY ALL),
    credits AS (
        SELECT DISTINCT ON (artist_id) artist_id, artist_name
        FROM records ORDER BY song_id, artist_name),
    facts AS (
        SELECT epoch_ms(ts)::DATE AS play_day, song_id, artist_id
        FROM {LOG_RECORDS} JOIN records ON song = title AND artist = artist_name
        WHERE page = 'NextSong')
    SELECT DISTINCT ON (play_day) play_day, title, artist_name, count(*) AS play_count
    FROM facts JOIN titles USING (song_id) JOIN credits USING (artist_id)
    GROUP BY ALL ORDER BY play_count DESC, title, artist_name"""


def _ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return build.ingest_feed(
        unpack_feed(spark, data_dir, feed), feed, Warehouse.temporary(spark)
    )


def _build_star(data_dir: str, warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    song_dir, log_dir = map_concurrently(
        spark, lambda feed: unpack_feed(spark, data_dir, feed), _FEEDS
    )
    return build.build_star(spark, song_dir, log_dir, warehouse.root)
