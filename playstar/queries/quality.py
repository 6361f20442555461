"""Data quality checks on the star schema and source-to-target reconciliation of the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstar.plans import consistency, matching, quality, reconciliation
from playstar.queries._sql import NAMED_PLAYS, PLAYS, STORED_PLAYS
from playstar.schemas import STAR
from playstar.sources.tables import (
    STORED_TABLE_NAMES,
    read_star_with_inferred_schema,
    read_catalog,
    read_log,
    read_star,
)

_FIELDS = [
    (name, STORED_TABLE_NAMES[name], field)
    for name in STAR
    for field in STAR[name].fields
]
_UNMATCHED = (
    f"(FROM {PLAYS} ANTI JOIN song_data ON song = title AND artist = artist_name)"
)


def warehouse_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run post-load checks: count rows in all five tables and plays with no matching song."""
    return quality.load_summary(read_star(spark, data_dir))


WAREHOUSE_CHECKS_SQL = """
    SELECT 'orphan_songplays' AS check_name, count(*) AS row_count
    FROM dwh_songplays ANTI JOIN dwh_songs USING (song_id)""" + "".join(
    f" UNION ALL SELECT '{name}', count(*) FROM {stored_name}"
    for name, stored_name in STORED_TABLE_NAMES.items()
)


def dq_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting primary keys in each table."""
    return quality.primary_keys(read_star(spark, data_dir))


DQ_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, count(*) - count(id) AS null_keys,
        count(DISTINCT id) FILTER (copies > 1) AS repeated_keys,
        count(id) - count(DISTINCT id) AS surplus_rows,
        count(DISTINCT id) FILTER (variants > 1) AS conflicting_keys
    FROM (
        SELECT {table.key} AS id, count(*) OVER same AS copies,
            count(DISTINCT t) OVER same AS variants
        FROM {STORED_TABLE_NAMES[name]} t WINDOW same AS (PARTITION BY {table.key}))"""
    for name, table in STAR.items()
)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column."""
    return quality.missing_values(read_star(spark, data_dir))


DQ_NOT_NULL_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{field.name}' AS column_name,
        count(*) - count({field.name}) AS null_rows, count(*) AS row_count FROM {stored_name}"""
    for name, stored_name, field in _FIELDS
    if field.required
)


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each of the five foreign keys."""
    return quality.foreign_keys(read_star(spark, data_dir))


DQ_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{field.name}' AS column_name,
        (SELECT count({field.name}) FROM {stored_name}) AS checked_rows,
        count({field.name}) AS orphan_rows, count(DISTINCT {field.name}) AS orphan_keys
    FROM {stored_name} ANTI JOIN {STORED_TABLE_NAMES[field.parent]} USING ({field.name})"""
    for name, stored_name, field in _FIELDS
    if field.parent
)


def dq_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count string values that exceed their column's declared maximum length."""
    tables = read_star(spark, data_dir, "artists", "songs", "users", "songplays")
    return quality.text_lengths(tables)


DQ_TEXT_LENGTHS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, '{field.name}' AS column_name, {field.max_length} AS max_allowed,
        max(length({field.name}))::INT AS longest,
        count(*) FILTER (length({field.name}) > {field.max_length}) AS too_long_rows
    FROM {stored_name}""" for name, stored_name, field in _FIELDS if field.max_length)


def dq_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column type mismatches and count values out of range for the declared type."""
    return quality.column_types(read_star_with_inferred_schema(spark, data_dir))


DQ_COLUMN_TYPES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, 'bigint' AS stored_type,
        'int' AS declared_type,
        count(*) FILTER ({column} NOT BETWEEN -2147483648 AND 2147483647) AS unfit_rows,
        min({column}) AS min_value, max({column}) AS max_value
    FROM {STORED_TABLE_NAMES[name]}"""
    for name, column in [("songs", "year"), ("songplays", "session_id")]
)


def dq_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days where the time dimension doesn't match UTC, e.g. if loaded in another time zone."""
    return quality.calendar_fields(read_star(spark, data_dir, "time_table"))


DQ_CALENDAR_FIELDS_SQL = """
    SELECT t::DATE AS utc_day, count(*) AS row_count,
        count(*) FILTER ((clock_ok AND period_ok) IS NOT TRUE) AS wrong_rows,
        count(*) FILTER (period_ok IS NOT TRUE) AS wrong_period_rows
    FROM (
        SELECT make_timestamp(epoch_us(start_time)) AS t,
            hour = hour(t) AND day = day(t) AND weekday = dayofweek(t) + 1 AS clock_ok,
            week = week(t) AND month = month(t) AND year = year(t) AS period_ok
        FROM dwh_time WHERE start_time IS NOT NULL)
    GROUP BY ALL HAVING wrong_rows > 0"""


def dq_duplicate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with duplicate plays stored under different IDs, which primary key checks miss."""
    return consistency.duplicate_plays(read_star(spark, data_dir, "songplays"))


DQ_DUPLICATE_PLAYS_SQL = f"""
    SELECT play_day, count(*) AS row_count, count(*) FILTER (copy_no = 2) AS repeated_plays,
        count(*) FILTER (copy_no > 1) AS surplus_rows
    FROM (
        SELECT play_day,
            row_number() OVER (PARTITION BY start_time, user_id, session_id, song_id) AS copy_no
        FROM {STORED_PLAYS})
    GROUP BY play_day HAVING surplus_rows > 0"""


def dq_artist_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs whose artist ID differs between the fact table and the songs dimension."""
    return consistency.artist_mismatches(
        read_star(spark, data_dir, "songplays", "songs")
    )


DQ_ARTIST_MISMATCHES_SQL = """
    SELECT song_id, p.artist_id, min(s.artist_id) AS song_artist_id,
        count(DISTINCT songplay_id) AS play_count
    FROM dwh_songplays p JOIN dwh_songs s USING (song_id)
    GROUP BY song_id, p.artist_id HAVING bool_and(s.artist_id <> p.artist_id)"""


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per month that report joins drop or duplicate because of invalid join keys."""
    tables = read_star(spark, data_dir, "songplays", "time_table", "songs", "artists")
    return consistency.report_coverage(tables)


REPORT_COVERAGE_SQL = f"""
    SELECT date_trunc('month', play_day)::DATE AS month_start, count(*) AS stored_plays,
        count(*) - count(times) AS dropped_plays, count(*) FILTER (times > 1) AS multiplied_plays,
        coalesce(sum(times), 0)::BIGINT AS reported_plays
    FROM {STORED_PLAYS} LEFT JOIN (
        SELECT songplay_id, count(*) AS times
        FROM {NAMED_PLAYS} JOIN dwh_time USING (start_time) GROUP BY ALL
    ) USING (songplay_id)
    GROUP BY ALL"""


def natural_key_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalog tracks and count the extra fact rows caused by join fan-out."""
    return reconciliation.natural_key_fanout(*_read_feeds(spark, data_dir))


NATURAL_KEY_FANOUT_SQL = f"""
    SELECT *, plays * (catalog_rows - 1) AS surplus_fact_rows FROM (
        SELECT title, artist_name, count(*) AS catalog_rows, count(DISTINCT song_id) AS song_ids,
            (SELECT count(*) FROM {PLAYS} WHERE song = title AND artist = artist_name) AS plays
        FROM song_data WHERE title IS NOT NULL AND artist_name IS NOT NULL
        GROUP BY title, artist_name HAVING count(*) > 1)"""


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tracks dropped from the fact table for having no exact catalog match, with reasons."""
    return reconciliation.unmatched_plays(*_read_feeds(spark, data_dir))


UNMATCHED_PLAYS_SQL = f"""
    SELECT song, artist,
        CASE WHEN song IS NULL OR artist IS NULL THEN 'missing_text'
             WHEN artist IN (SELECT artist_name FROM song_data) THEN 'unknown_title'
             ELSE 'unknown_artist' END AS reason,
        count(*) AS play_count, count(DISTINCT nullif(user_id, '')) AS listeners
    FROM {_UNMATCHED} GROUP BY song, artist"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile log rows to fact rows for each daily batch.

    Covers duplicate rows, late arrivals, unmatched plays and join fan-out.
    """
    return reconciliation.reconcile_deliveries(*_read_feeds(spark, data_dir))


LOAD_RECONCILIATION_SQL = """
    SELECT batch_date, count(*) AS log_rows, count(*) - count(DISTINCT event) AS repeated_rows,
        count(*) FILTER (is_play) AS plays,
        count(*) FILTER (is_play AND epoch_ms(ts)::DATE < batch_date) AS late_plays,
        count(*) FILTER (is_play AND matches = 0) AS unmatched_plays,
        sum(if(is_play, matches, 0))::BIGINT AS fact_rows
    FROM (
        SELECT batch_date, ts, e AS event, page = 'NextSong' AS is_play,
            (SELECT count(*) FROM song_data WHERE title = song AND artist_name = artist) AS matches
        FROM log_data e)
    GROUP BY batch_date"""


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event arrival delay in days, showing how long daily metrics keep changing."""
    return reconciliation.summarize_lateness(read_log(spark, data_dir))


DELIVERY_LATENESS_SQL = """
    SELECT days_late, count(*) AS events, max(arrived) AS arrived_share
    FROM (
        SELECT (batch_date - epoch_ms(ts)::DATE)::INT AS days_late,
            cume_dist() OVER (ORDER BY days_late) AS arrived
        FROM log_data WHERE ts IS NOT NULL)
    GROUP BY days_late"""


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists, songs and users with conflicting source values, by column."""
    return reconciliation.dimension_conflicts(*_read_feeds(spark, data_dir))


DIMENSION_CONFLICTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, {STAR[name].key} AS key_value, '{prefix}{column}' AS column_name,
        count(DISTINCT [{prefix}{column}]) AS distinct_values, count(*) AS source_rows
    FROM {source} WHERE key_value IS NOT NULL GROUP BY ALL HAVING distinct_values > 1"""
    for name, source, prefix in [
        ("artists", "song_data", "artist_"),
        ("songs", "song_data", ""),
        ("users", PLAYS, ""),
    ]
    for column in STAR[name].attributes
)


def loose_match_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve unmatched tracks to catalog songs by normalizing case and whitespace."""
    return matching.find_normalized_matches(*_read_feeds(spark, data_dir))


_WORDS = "list_filter(string_split(lower({}), ' '), lambda word: word <> '')".format
LOOSE_MATCH_RECOVERY_SQL = f"""
    SELECT song, artist, min(song_id) AS song_id, count(DISTINCT song_id) AS candidate_songs,
        play_count
    FROM (SELECT song, artist, count(*) AS play_count FROM {_UNMATCHED} GROUP BY ALL)
    JOIN song_data ON {_WORDS("song")} = {_WORDS("title")}
        AND {_WORDS("artist")} = {_WORDS("artist_name")} AND song_id IS NOT NULL
    GROUP BY ALL"""


def title_typo_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog title within edit distance 2 for unmatched plays of a known artist."""
    return matching.suggest_typo_corrections(*_read_feeds(spark, data_dir))


def _read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_log(spark, data_dir), read_catalog(spark, data_dir)
