"""Tests that streaming jobs match their reference SQL despite out-of-order data and crashes."""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from playstar.plans import extracts
from playstar.queries import streams
from playstar.schemas import STAR
from playstar.sources import json_lines
from playstar.sources.streams import BATCH_BYTES_SETTING, file_stream
from playstar.sources.tables import read_catalog, read_log, stream_catalog, stream_log
from playstar.sources.warehouse import Load, Warehouse
from playstar.streaming import aggregates, late_catalog, live_star, loading, sessions
from playstar.streaming.runner import StreamJob
from tests import made_up
from tests.compare import assert_rows_equal, assert_tables_equal, run_sql
from tests.made_up import instant, play

NUM_INPUT_BATCHES = 3


class StreamingCase(NamedTuple):
    """A job factory (taking inbox and full dataset paths), its result reader, and reference SQL."""

    define: Callable[[SparkSession, str, str], StreamJob]
    read: Callable[[Warehouse], DataFrame]
    sql: str


def make_log_job_factory(build_job: Callable[[DataFrame], StreamJob]) -> Callable:
    return lambda spark, inbox, data_dir: build_job(stream_log(spark, inbox))


def make_result_reader(build_job: Callable[[DataFrame], StreamJob]) -> Callable:
    return lambda warehouse: build_job(
        made_up.frame(warehouse.spark, "log_data", [])
    ).result(warehouse)


def star_job(spark: SparkSession, inbox: str, data_dir: str) -> StreamJob:
    feeds = (
        json_lines.read_lines(file_stream(spark), f"{inbox}/{subdir}")
        for subdir in ("json", "songs")
    )
    return live_star.live_star(*feeds, keep_repeats=True)


def star_plays(warehouse: Warehouse) -> DataFrame:
    return extracts.enrich_plays(warehouse.read_together(STAR))


def json_job(spark: SparkSession, inbox: str, data_dir: str) -> StreamJob:
    lines_df = json_lines.read_lines(file_stream(spark), f"{inbox}/json")
    return loading.json_to_songplays(lines_df, read_catalog(spark, data_dir))


def catalog_job(spark: SparkSession, inbox: str, data_dir: str) -> StreamJob:
    return late_catalog.late_catalog_match(
        stream_log(spark, inbox), stream_catalog(spark, inbox)
    )


CASES = {
    "star": StreamingCase(star_job, star_plays, streams.STREAM_STAR_SQL),
    "songplays": StreamingCase(
        json_job, loading.stored_songplays, streams.STREAM_JSON_TO_SONGPLAYS_SQL
    ),
    "late_catalog": StreamingCase(
        catalog_job, late_catalog.outcomes, streams.STREAM_LATE_CATALOG_MATCH_SQL
    ),
    "unique_events": StreamingCase(
        make_log_job_factory(loading.unique_events),
        loading.stored_events,
        streams.STREAM_DEDUP_EVENTS_SQL,
    ),
    "sessions": StreamingCase(
        make_log_job_factory(sessions.listening_sessions),
        sessions.stored_sessions,
        streams.STREAM_LISTENING_SESSIONS_SQL,
    ),
    "users": StreamingCase(
        make_log_job_factory(aggregates.latest_users),
        make_result_reader(aggregates.latest_users),
        streams.STREAM_USERS_LATEST_SQL,
    ),
    "top_track": StreamingCase(
        make_log_job_factory(aggregates.top_track_by_day),
        make_result_reader(aggregates.top_track_by_day),
        streams.STREAM_TOP_TRACK_BY_DAY_SQL,
    ),
    "activity": StreamingCase(
        make_log_job_factory(aggregates.sliding_activity),
        make_result_reader(aggregates.sliding_activity),
        streams.STREAM_SLIDING_ACTIVITY_SQL,
    ),
}


def crash_before_commit(
    job: StreamJob, warehouse: Warehouse, after_publishing: bool
) -> None:
    """Write the job's next micro-batch, then fail before Spark commits it to the checkpoint."""

    def apply_with_failure(batch_df: DataFrame, load: Load) -> None:
        job.apply(batch_df, load)
        original_commit = load.commit

        def failing_commit() -> None:
            if after_publishing:
                original_commit()
            raise RuntimeError("power cut")

        load.commit = failing_commit

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, apply=apply_with_failure).catch_up(warehouse)


def run_with_crashes(
    spark: SparkSession, case: StreamingCase, data_dir: str, inbox: Path
) -> Warehouse:
    warehouse = Warehouse(spark, str(inbox / "warehouse"))
    tables = made_up.edge_case_tables()
    for rows in tables.values():
        random.Random(9).shuffle(rows)
    for batch_id in range(NUM_INPUT_BATCHES):
        batch_rows = {
            name: rows[batch_id::NUM_INPUT_BATCHES] for name, rows in tables.items()
        }
        for name in ("log_data", "song_data"):
            made_up.append_file(inbox, name, batch_rows[name])
        for name, subdir in (("log_lines", "json"), ("song_lines", "songs")):
            lines = [line for *_, line in batch_rows[name]]
            made_up.write_lines(inbox / subdir / f"{batch_id}.json", lines)
        job = case.define(spark, str(inbox), data_dir)
        if batch_id == 1:
            crash_before_commit(job, warehouse, after_publishing=False)
            crash_before_commit(job, warehouse, after_publishing=True)
        job.catch_up(warehouse)
    return warehouse


@pytest.fixture(scope="module")
def finished(spark, data_dirs, tmp_path_factory, side_by_side):
    return {
        name: side_by_side.submit(
            run_with_crashes,
            spark,
            case,
            data_dirs["awkward"],
            tmp_path_factory.mktemp(name),
        )
        for name, case in CASES.items()
    }


@pytest.mark.parametrize("name", CASES)
def test_exactly_once_results_after_crashes(finished, data_dirs, name):
    case = CASES[name]
    warehouse = finished[name].result()
    assert list(warehouse.snapshot().progress.values()) == [NUM_INPUT_BATCHES - 1]
    assert_tables_equal(case.read(warehouse), run_sql(data_dirs["awkward"], case.sql))


def test_catalog_export_rereads_only_batches_matching_new_songs(
    spark, warehouse, tmp_path, monkeypatch
):
    def ingest_batch(batch_id: int, played_songs: str, catalog_songs: str) -> None:
        plays = [
            {"page": "NextSong", "ts": batch_id, "song": song, "artist": "A"}
            for song in played_songs
        ]
        records = [
            {"song_id": song, "title": song, "artist_name": "A"}
            for song in catalog_songs
        ]
        for subdir, rows in (("json", plays), ("songs", records)):
            made_up.write_lines(
                tmp_path / subdir / f"{batch_id}.json", list(map(json.dumps, rows))
            )
        feed_paths = (f"{tmp_path}/json", f"{tmp_path}/songs")
        feeds = (json_lines.read_lines(file_stream(spark), path) for path in feed_paths)
        live_star.live_star(*feeds).catch_up(warehouse)

    original_read, reread_songs = Load.read, []

    def read_spy(load: Load, name: str, *partitions) -> DataFrame:
        df = original_read(load, name, *partitions)
        if name == live_star.SEEN_PLAYS:
            reread_songs.extend(row.song for row in df.collect())
        return df

    monkeypatch.setattr(Load, "read", read_spy)
    ingest_batch(1, played_songs="a", catalog_songs="a")
    ingest_batch(2, played_songs="b", catalog_songs="ac")
    ingest_batch(3, played_songs="c", catalog_songs="abc")
    assert reread_songs == ["b"]
    assert_rows_equal(
        warehouse.read("songplays").select("song_id"), [("a",), ("b",), ("c",)]
    )
    assert warehouse.read(live_star.SEEN_RECORDS).count() == 3


def test_live_star_reads_each_line_once_and_quarantines_malformed_lines(
    spark, warehouse, tmp_path
):
    def ingest_batch(batch_id: int, events: list[str], records: list[str]) -> None:
        made_up.write_lines(tmp_path / "json" / f"{batch_id}.json", events)
        made_up.write_lines(tmp_path / "songs" / f"{batch_id}.json", records)
        query = star_job(spark, str(tmp_path), "").start(warehouse)
        query.awaitTermination()
        assert sum(batch.numInputRows for batch in query.recentProgress) == len(
            events + records
        )

    # Synthetic test data, including the malformed lines.
    play_event = {
        "page": "NextSong",
        "ts": 1,
        "song": "a",
        "artist": "A",
        "userId": "7",
    }
    events = [
        play_event,
        play_event,
        play_event | {"userId": None, "ts": None},
        play_event | {"song": None, "ts": 2},
    ]
    events += [
        play_event | {"page": page, "userId": "8", "ts": 3} for page in ("Home", None)
    ]
    song_record = {"song_id": "S", "title": "a", "artist_name": "A"}
    records = [song_record, song_record, song_record | {"song_id": None}, {}]
    ingest_batch(1, ['{"page": "Home"}'], [" "])
    ingest_batch(
        2,
        [*map(json.dumps, events), '{"page": "Home", "ts": "4"}', " "],
        ['{"title": '],
    )
    ingest_batch(3, [" "], list(map(json.dumps, records)))

    expected = [("7", "S")] * 4 + [("7", None), (None, "S")] * 2 + [(None, None)]
    assert_rows_equal(star_plays(warehouse).select("user_id", "song_id"), expected)
    assert_rows_equal(warehouse.read("users").select("user_id"), [("7",)])
    assert warehouse.read("time_table").count() == 2
    rejects_df = warehouse.read(live_star.REJECTS)
    assert_rows_equal(
        rejects_df.selectExpr(
            "feed", "substring_index(file_path, '/', -2)", "line", "reason"
        ),
        [
            (
                "log",
                "json/2.json",
                '{"page": "Home", "ts": "4"}',
                json_lines.BAD_NUMBER,
            ),
            ("song", "songs/2.json", '{"title": ', json_lines.NOT_JSON_OBJECT),
        ],
    )


@pytest.mark.parametrize("name", ["sessions", "users", "late_catalog"])
def test_single_play_batch_writes_one_row(spark, warehouse, tmp_path, name):
    def run_and_list_files() -> set[Path]:
        CASES[name].define(spark, str(tmp_path), "").catch_up(warehouse)
        return set((tmp_path / "warehouse" / "data").rglob("*.parquet"))

    for feed in ("log_data", "song_data"):
        made_up.append_file(tmp_path, feed, made_up.edge_case_tables()[feed])
    existing_files = run_and_list_files()
    made_up.append_file(tmp_path, "log_data", [play()])
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in run_and_list_files() - existing_files
        )
        == 1
    )


def test_each_matched_play_is_emitted_once(finished):
    warehouse = finished["late_catalog"].result()
    matched_df = late_catalog.outcomes(warehouse).filter("outcome <> 'unmatched'")
    expected = (
        matched_df.groupBy("batch_date").sum("play_count").toDF("batch_date", "count")
    )
    emitted_df = late_catalog.released_plays(warehouse)
    assert_tables_equal(emitted_df.groupBy("batch_date").count(), expected)


def test_late_play_merges_sessions_across_month_boundary(spark, warehouse, tmp_path):
    for timestamps in (["2025-11-30 23:40", "2025-12-01 00:40"], ["2025-12-01 00:10"]):
        made_up.append_file(tmp_path, "log_data", map(play, timestamps))
        sessions.listening_sessions(stream_log(spark, str(tmp_path))).catch_up(
            warehouse
        )
    merged_session = ("1", instant("2025-11-30 23:40"), instant("2025-12-01 00:40"), 3)
    assert_rows_equal(sessions.stored_sessions(warehouse), [merged_session])


def test_backlog_is_processed_in_size_limited_batches(spark, warehouse, tmp_path):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1")
    for _ in range(2):
        made_up.append_file(tmp_path, "log_data", [play(), play(None)])
    loading.unique_events(stream_log(session, str(tmp_path))).catch_up(warehouse)
    assert warehouse.snapshot().progress == {loading.UNIQUE_EVENTS: 1}
    assert loading.stored_events(warehouse).count() == 2


def test_streams_table_partitioned_by_batch_date(spark, data_dirs, warehouse, tmp_path):
    log_df = read_log(spark, data_dirs["awkward"])
    log_df.write.parquet(f"{tmp_path}/log_data.parquet", partitionBy="batch_date")
    events_df = stream_log(spark, str(tmp_path))
    StreamJob(
        "copy", events_df, lambda batch_df, load: load.append("copy", batch_df)
    ).catch_up(warehouse)
    assert_tables_equal(warehouse.read("copy"), log_df)


def test_lost_checkpoint_raises_instead_of_reprocessing(spark, warehouse, tmp_path):
    made_up.append_file(tmp_path, "log_data", [play()])
    job = sessions.listening_sessions(stream_log(spark, str(tmp_path)))
    with warehouse.load() as load:
        load.progress[job.name] = 5
    with pytest.raises(RuntimeError, match="is gone"):
        job.catch_up(warehouse)

    (tmp_path / "warehouse" / "streams" / job.name).mkdir(parents=True)
    with pytest.raises(StreamingQueryException, match="older than its tables"):
        job.catch_up(warehouse)
