"""DuckDB subqueries shared by the SQL versions of the queries."""

from __future__ import annotations

from playstar.schemas import LOG_FEED, SONG_FEED, Feed

PLAYS = """(
    SELECT *, epoch_ms(ts) AS start_time, epoch_ms(ts)::DATE AS play_day
    FROM log_data WHERE page = 'NextSong')"""

LISTENER_PLAYS = f"(SELECT * FROM {PLAYS} WHERE ts IS NOT NULL AND user_id <> '')"

TRACK_PLAYS = f"""(
    SELECT * FROM {PLAYS} WHERE ts IS NOT NULL AND song IS NOT NULL AND artist IS NOT NULL)"""

SESSION_EVENTS = """(
    SELECT * FROM log_data WHERE ts IS NOT NULL AND session_id IS NOT NULL AND user_id <> '')"""

MATCHED_PLAYS = f"""(
    SELECT start_time, user_id, level, session_id, location, user_agent, song_id, artist_id
    FROM {PLAYS} JOIN song_data ON song = title AND artist = artist_name)"""

LATEST_PROFILES = f"""(
    SELECT DISTINCT ON (user_id) user_id, first_name, last_name, gender, level
    FROM {PLAYS} WHERE user_id IS NOT NULL
    ORDER BY ts DESC NULLS LAST, first_name, last_name, gender, level)"""

STORED_PLAYS = """(
    SELECT *, make_timestamp(epoch_us(start_time))::DATE AS play_day FROM dwh_songplays)"""

NAMED_PLAYS = f"""(
    SELECT p.*, s.title, a.name AS artist_name
    FROM {STORED_PLAYS} p, dwh_songs s, dwh_artists a
    WHERE s.song_id = p.song_id AND a.artist_id = p.artist_id)"""


def validated_lines_sql(feed: Feed) -> str:
    """Build a subquery of a feed's non-blank lines with ``doc`` and any rejection ``reason``."""
    invalid_number_conditions = [
        f"""(json_type(doc, '$.{field}') <> 'NULL' AND (
            json_type(doc, '$.{field}') NOT IN ('BIGINT', 'UBIGINT', '{data_type.upper()}')
            OR TRY_CAST(doc ->> '$.{field}' AS {data_type}) IS NULL))"""
        for field, data_type in feed.fields.items()
        if data_type != "string"
    ]
    return f"""(
        SELECT '{feed.name}' AS feed, file_path, line,
            CASE WHEN json_valid(line) THEN line ELSE 'null' END AS doc,
            CASE WHEN json_type(doc) <> 'OBJECT' THEN 'not_json_object'
                 WHEN {" OR ".join(invalid_number_conditions)} THEN 'bad_number' END AS reason
        FROM {feed.name}_lines WHERE regexp_matches(line, '\\S'))"""


def _valid_records_sql(feed: Feed) -> str:
    columns = ", ".join(
        f"TRY_CAST(doc ->> '$.{field}' AS {feed.fields[field]}) AS {column}"
        for field, column in feed.columns.items()
    )
    return f"(SELECT {columns} FROM {validated_lines_sql(feed)} WHERE reason IS NULL)"


LOG_RECORDS = _valid_records_sql(LOG_FEED)
SONG_RECORDS = _valid_records_sql(SONG_FEED)
