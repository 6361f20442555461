"""Compare Spark results with DuckDB or pure Python reference results on the same Parquet tables."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable
from datetime import UTC, date, datetime
from functools import cache
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace as Record

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from playstar.queries import Query


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL from its module, or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            source = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{source}'")
        return pa.table(connection.sql(sql).arrow())


@cache
def records_of(data_dir: str, table: str) -> list[Record]:
    """Read an input table as records with one attribute per column."""
    return [
        Record(**row)
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def to_utc_date(epoch_ms: int) -> date:
    return datetime.fromtimestamp(epoch_ms // 1000, UTC).date()


def read_listener_plays(data_dir: str) -> list[Record]:
    """Read the play events that have a timestamp and a signed-in user."""
    events = records_of(data_dir, "log_data")
    return [
        e for e in events if e.page == "NextSong" and e.user_id and e.ts is not None
    ]


def get_session_plays(facts: Iterable[Record]) -> list[Record]:
    """Return complete play records for signed-in users, sorted by user, session and time."""
    plays = (
        p
        for p in facts
        if p.user_id and None not in (p.start_time, p.session_id, p.song_id)
    )
    return sorted(
        plays, key=lambda p: (p.user_id, p.session_id, p.start_time, p.songplay_id)
    )


def get_song_transitions(facts: Iterable[Record]) -> list[tuple[str, str]]:
    """Return the (from, to) song IDs for consecutive plays of different songs within a session."""
    return [
        (a.song_id, b.song_id)
        for a, b in pairwise(get_session_plays(facts))
        if (a.user_id, a.session_id) == (b.user_id, b.session_id)
        and a.song_id != b.song_id
    ]


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order and normalizing timestamps to UTC."""
    return list(
        zip(*(column.to_pylist() for column in _to_normalized_arrow(result).columns))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with a null-safe key for order-independent comparison."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(type(value).__name__, value) for value in floats_last]

    return sorted(rows, key=sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sort_rows(collect_rows(actual))
    expected_rows = sort_rows(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_same, row, other)
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same column names, column types and rows."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert_rows_equal(actual, collect_rows(expected))


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    utc_type = pa.timestamp("us", "UTC")
    types = [
        utc_type if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _same(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9)
    return value == other
