"""Test data builders. All names, titles and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playstar.schemas import LOG_FEED, SONG_FEED, Feed
from playstar.sources.tables import CATALOG_SCHEMA, LINES_SCHEMA, LOG_SCHEMA

SCHEMAS = {
    "log_data": LOG_SCHEMA,
    "song_data": CATALOG_SCHEMA,
    "log_lines": LINES_SCHEMA,
    "song_lines": LINES_SCHEMA,
    "dwh_artists": "artist_id string, name string, location string, latitude double, "
    "longitude double",
    "dwh_songs": "song_id string, title string, artist_id string, year bigint, duration double",
    "dwh_users": "user_id string, first_name string, last_name string, gender string, level string",
    "dwh_time": "start_time timestamp, hour int, day int, week int, month int, year int, "
    "weekday int",
    "dwh_songplays": "songplay_id bigint, start_time timestamp, user_id string, level string, "
    "session_id bigint, location string, user_agent string, song_id string, artist_id string",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

Row = Mapping[str, object] | tuple


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def epoch_ms(text: str) -> int:
    return round(instant(text).timestamp() * 1000)


def play(at: str | None = "2025-12-01", **fields: object) -> dict:
    """Build a song play log row. Columns without a default or an override are null."""
    defaults = {
        "page": "NextSong",
        "user_id": "1",
        "session_id": 1,
        "song": "Song",
        "artist": "Band",
    }
    return {
        **defaults,
        "ts": at and epoch_ms(at),
        "batch_date": date(2025, 12, 1),
        **fields,
    }


def catalog_record(**fields: object) -> dict:
    """Build a catalog row whose default title and artist match :func:`play`."""
    defaults = {
        "song_id": "S1",
        "title": "Song",
        "artist_id": "A1",
        "artist_name": "Band",
    }
    return {**defaults, "batch_date": date(2025, 12, 1), **fields}


def frame(spark: SparkSession, schema: str, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is DDL or an input table name."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Row]]) -> str:
    """Write all input tables as Parquet. Any missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def append_file(data_dir: Path, name: str, rows: Iterable[Row]) -> None:
    """Append a Parquet file to a table stored as a directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(SCHEMAS[name], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def to_json_line(row: Mapping[str, object], feed: Feed) -> str:
    """Serialize a typed row to a JSON line using the feed's field names."""
    return json.dumps(
        {field: row[name] for field, name in feed.columns.items() if name in row}
    )


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def edge_case_tables(seed: int = 7) -> dict[str, list[Row]]:
    """Generate all nine tables from a few edge-case values to force ties, nulls and duplicates."""
    rng = random.Random(seed)

    def pick_or_null(*values: object) -> object:
        return None if rng.random() < 0.08 else rng.choice(values)

    # The last two values sort differently by code point than by UTF-16 code unit.
    names = (
        "",
        "ab",
        "Ab",
        " ab  c",
        "ab c",
        "é",
        "e\u0301",
        'q"\\',
        "x" * 300,
        "\uff5e",
        "🎵",
    )
    user_ids = ("", "1", "2", "10", "57", "100", "u" * 70)
    song_ids = ("", *(f"S{i}" for i in range(16)))
    artist_ids = ("", *(f"A{i}" for i in range(13)))
    levels = ("free", "free", "paid", "paid", "Paid", "", "l" * 21)
    session_ids = (1, 1, 2, -1, 2**31 - 1, 2**31)
    offsets_ms = (
        -1,
        0,
        0,
        1,
        29_999,
        30_000,
        60_000,
        1_800_000,
        1_800_001,
        3_600_000,
        86_400_000,
    )
    # Cover year, month and week boundaries, DST transitions and the timestamp range limits.
    base_times = [
        "1970-01-21",
        "2024-12-30",
        "2025-03-09 05:30",
        "2025-07-31",
        "2025-11-02 04:30",
    ]
    base_times += ["2025-12-01", "2025-12-29", "2026-01-01", "2026-01-04", "2099-12-30"]
    times_ms = [
        epoch_ms(base_time) + offset
        for base_time in base_times
        for offset in offsets_ms
    ]
    timestamps = [
        datetime(1970, 1, 1, tzinfo=UTC) + timedelta(milliseconds=ms) for ms in times_ms
    ]
    batch_dates = [
        date(2025, 12, 1) + timedelta(days) for days in (0, 1, 30, 31, 54, 55, 60)
    ]

    def make_event() -> dict:
        return {
            "artist": pick_or_null(*names[:7]),
            "song": pick_or_null(*names),
            "first_name": pick_or_null(*names[:4]),
            "last_name": pick_or_null(*names[-3:]),
            "gender": pick_or_null("F", "M", "unknown"),
            "item_in_session": pick_or_null(-1, 0, 1, 2, 5, 2**40),
            "length": pick_or_null(
                "30", "60.9", "0.9", "99999", "100000", "1.", "n/a", "NaN", "7\n", "٣"
            ),
            "level": pick_or_null(*levels),
            "location": pick_or_null(*names[:3]),
            "page": pick_or_null(*["NextSong"] * 8, "nextsong", "Home"),
            "session_id": pick_or_null(*session_ids),
            "status": pick_or_null(200, 399, 400),
            "ts": pick_or_null(*times_ms),
            "user_agent": pick_or_null(*names[-2:]),
            "user_id": pick_or_null(*user_ids),
            "batch_date": rng.choice(batch_dates),
        }

    def make_catalog_row() -> dict:
        return {
            "song_id": pick_or_null(*song_ids),
            "title": pick_or_null(*names),
            "artist_id": pick_or_null(*artist_ids),
            "artist_name": pick_or_null(*names[:2], *names[4:]),
            "artist_location": pick_or_null(*names[:2]),
            "artist_latitude": pick_or_null(0.0, 1.5),
            "artist_longitude": pick_or_null(-2.5, 1e-9),
            "duration": pick_or_null(0.5, 231.4),
            "year": pick_or_null(0, 1999, 2**31, -(2**31) - 1),
            "batch_date": rng.choice(batch_dates),
        }

    def make_time_row() -> tuple:
        start_time = rng.choice(timestamps)
        local = start_time + timedelta(hours=rng.choice((0, 0, 0, -8)))
        week = local.isocalendar().week
        weekday = local.isoweekday() % 7 + 1
        return tuple(
            map(
                pick_or_null,
                (
                    start_time,
                    local.hour,
                    local.day,
                    week,
                    local.month,
                    local.year,
                    weekday,
                ),
            )
        )

    def make_rows(count: int, *pools: Iterable) -> list[tuple]:
        return add_duplicates(
            [tuple(pick_or_null(*pool) for pool in pools) for _ in range(count)]
        )

    def add_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 8)

    def make_raw_lines(rows: list[dict], feed: Feed, numeric_field: str) -> list[tuple]:
        lines = [to_json_line(row, feed) for row in rows]
        malformed = [
            "",
            "  ",
            "{}",
            "503",
            "[]",
            "not json",
            lines[0][:-9],
            lines[1] + lines[2],
        ]
        malformed += [
            f'{{"{numeric_field}": {value}}}'
            for value in ('"7"', "7.5", 2**63, "true", "[7]")
        ]
        schema_drift = [
            '{"userId": 57, "song_id": 3, "extra": {"deep": [1]}, "flag": false}'
        ]
        all_lines = add_duplicates(lines + malformed + schema_drift)
        return [
            (f"part {n % 3}/a.json", n, line) for n, line in enumerate(all_lines, 1)
        ]

    facts = make_rows(
        500,
        timestamps,
        user_ids,
        levels,
        session_ids,
        names[:3],
        names[-2:],
        song_ids,
        artist_ids,
    )
    fact_ids = rng.sample(range(10**12), len(facts))
    return {
        "log_data": add_duplicates([make_event() for _ in range(700)]),
        "song_data": add_duplicates([make_catalog_row() for _ in range(45)]),
        "log_lines": make_raw_lines([make_event() for _ in range(200)], LOG_FEED, "ts"),
        "song_lines": make_raw_lines(
            [make_catalog_row() for _ in range(45)], SONG_FEED, "year"
        ),
        "dwh_artists": make_rows(20, artist_ids, names, names, (0.0, 1.5), (-2.5,)),
        "dwh_songs": make_rows(
            30, song_ids, names, artist_ids, (0, 1999, 1999, 2**31), (0.5, 231.4)
        ),
        "dwh_users": make_rows(
            14, user_ids, names[:4], names[-3:], ("F", "🎵", "M", "xy"), levels
        ),
        "dwh_time": add_duplicates([make_time_row() for _ in range(200)]),
        "dwh_songplays": [(fact_id, *fact) for fact_id, fact in zip(fact_ids, facts)],
    }


def skewed_tables(copies: int = 9) -> dict[str, list[Row]]:
    """Generate the edge-case tables, skewed toward one session that mostly plays one song."""
    tables = edge_case_tables()
    events, facts = [], []
    for i, event in enumerate(tables["log_data"] * copies):
        hot_track = {"song": "Hit", "artist": "Star"} if i % 4 else {}
        events.append({**event, "user_id": "57", "session_id": 1, **hot_track})
    for i, (
        _,
        start_time,
        _,
        level,
        _,
        *client_fields,
        song_id,
        artist_id,
    ) in enumerate(tables["dwh_songplays"] * copies):
        track = ("hit", "star") if i % 4 else (song_id, artist_id)
        facts.append((-1 - i, start_time, "57", level, 1, *client_fields, *track))

    tables["log_data"] += events
    tables["dwh_songplays"] += facts
    tables["song_data"] += [catalog_record(title="Hit", artist_name="Star")] * 2
    tables["dwh_songs"] += [
        ("hit", title, "star", 0, 1.0) for title in ("Hit", "Hit", "Hit!")
    ]
    tables["dwh_artists"] += [("star", "Star", None, None, None)]
    tables["dwh_users"] += [("57", "Club", "Venue", None, "paid")]
    return tables


def _to_arrow_table(schema: str, rows: Iterable[Row]) -> pa.Table:
    columns = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [
        dict(zip(columns, row)) if isinstance(row, tuple) else row for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))
