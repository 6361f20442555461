"""Test the warehouse state after load jobs, including failure recovery and idempotency."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import coalesce, col, expr, lit, when

from playstar.jobs import build, incremental, layout, maintenance, marts
from playstar.plans import star, trends
from playstar.queries import ingest
from playstar.schemas import STAR, TIME_TABLE, USERS
from playstar.sources import jdbc
from playstar.sources.jdbc import build_ddl_statements
from playstar.sources.tables import (
    read_catalog,
    read_log,
    read_star,
    read_star_table,
    create_scratch_warehouse,
)
from playstar.sources.warehouse import Load, Warehouse
from tests import made_up
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    sort_rows,
    collect_rows,
)
from tests.made_up import catalog_record, play


class SimulatedFailure(Exception):
    """Raised to simulate a job failing before it completes."""


@contextmanager
def stopped_before_publishing():
    def fail_commit(load: Load) -> None:
        raise SimulatedFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Load, "commit", fail_commit)
        yield


def read_all_tables(warehouse) -> dict[str, list[tuple]]:
    snapshot = warehouse.snapshot()
    return {
        name: sort_rows(collect_rows(snapshot.read(name))) for name in snapshot.tables
    }


def assert_key_integrity(tables: dict[str, list[tuple]]) -> None:
    """Assert primary keys are unique and non-null, and non-null foreign keys have a parent row."""
    keys = {name: {row[0] for row in tables[name]} - {None} for name in STAR}
    for name, table in STAR.items():
        assert len(keys[name]) == len(tables[name]) > 0
        for field in table.foreign_keys:
            column_index = table.columns.index(field.name)
            assert {row[column_index] for row in tables[name]} - {None} <= keys[
                field.parent
            ]


@pytest.fixture
def awkward(data_dirs) -> str:
    return data_dirs["awkward"]


def test_refresh_resumes_without_restaging_tables(spark, awkward):
    log = read_log(spark, awkward)
    catalog = read_catalog(spark, awkward)
    warehouse = create_scratch_warehouse(spark, awkward)
    staged = []
    before = read_all_tables(warehouse)

    def fail_after_third_table(name: str) -> None:
        staged.append(name)
        if len(staged) == 3:
            raise SimulatedFailure

    with pytest.raises(SimulatedFailure):
        build.refresh_star(log, catalog, warehouse, "nightly", fail_after_third_table)
    assert read_all_tables(warehouse) == before

    build.refresh_star(log, catalog, warehouse, "nightly", staged.append)
    assert staged == list(STAR)
    for name, df in warehouse.read_together(STAR).items():
        assert_tables_equal(df, star.build_table(name, log, catalog))
        assert df.dtypes == read_star_table(spark, awkward, name).dtypes


@pytest.mark.parametrize(
    "name, upsert, read_feed",
    [
        ("users", incremental.upsert_users, read_log),
        ("songs", incremental.upsert_songs, read_catalog),
        ("artists", incremental.upsert_artists, read_catalog),
    ],
    ids=["users", "songs", "artists"],
)
def test_upsert_is_atomic_and_idempotent(spark, awkward, name, upsert, read_feed):
    warehouse = create_scratch_warehouse(spark, awkward, name)
    feed = read_feed(spark, awkward)
    before = read_all_tables(warehouse)
    with stopped_before_publishing():
        upsert(feed, warehouse)
    assert read_all_tables(warehouse) == before

    upsert(feed, warehouse)
    merged = read_all_tables(warehouse)
    assert_rows_equal(
        upsert(feed, warehouse), [(*row, "unchanged") for row in merged[name]]
    )
    assert read_all_tables(warehouse) == merged != before


def test_incremental_upserts_match_single_batch_upsert(spark, awkward):
    catalog = read_catalog(spark, awkward)
    multi_batch, single_batch = (
        create_scratch_warehouse(spark, awkward, "songs") for _ in range(2)
    )
    is_early = col("batch_date") < date(2026, 1, 1)
    for batch in (catalog.filter(is_early), catalog.filter(~is_early)):
        incremental.upsert_songs(batch, multi_batch)
    incremental.upsert_songs(catalog, single_batch)
    assert read_all_tables(multi_batch) == read_all_tables(single_batch)


def test_append_adds_plays_and_time_dimension_rows_exactly_once(spark, awkward):
    new_events = made_up.frame(spark, "log_data", [play("2026-03-01 23:59:59.5")] * 2)
    log = read_log(spark, awkward).union(new_events)
    catalog = read_catalog(spark, awkward).union(
        made_up.frame(spark, "song_data", [catalog_record()])
    )
    warehouse = create_scratch_warehouse(spark, awkward, "songplays", "time_table")
    before = read_all_tables(warehouse)
    with stopped_before_publishing():
        incremental.append_songplays(log, catalog, warehouse)

    appended = incremental.append_songplays(log, catalog, warehouse)
    after = read_all_tables(warehouse)
    assert after["songplays"] == sort_rows(before["songplays"] + collect_rows(appended))
    assert min(row[0] for row in collect_rows(appended)) > max(
        row[0] for row in before["songplays"]
    )
    existing_times = {row[0] for row in before["time_table"]}
    new_time_rows = [
        row
        for row in collect_rows(star.build_time_dimension(appended))
        if row[0] not in existing_times
    ]
    assert new_time_rows and after["time_table"] == sort_rows(
        before["time_table"] + new_time_rows
    )

    assert_rows_equal(incremental.append_songplays(log, catalog, warehouse), [])
    assert read_all_tables(warehouse) == after


def test_out_of_order_batches_produce_same_users_as_full_build(
    spark, awkward, warehouse
):
    log = read_log(spark, awkward)
    catalog = read_catalog(spark, awkward)
    batch_col = coalesce(
        when(col("ts") > 4e12, 0), when(col("ts") > 1.76e12, 1), lit(2)
    )
    build.refresh_star(log.filter(batch_col == 0), catalog, warehouse, "first")
    for batch_id in (2, 1):
        incremental.update_star(log.filter(batch_col == batch_id), catalog, warehouse)
    assert_tables_equal(warehouse.read("users"), star.users(log))


def test_late_play_does_not_update_user_when_star_lacks_profile_timestamps(
    spark, warehouse
):
    paid = play("2025-12-20", level="paid")
    free = play("2025-12-01", level="free")
    catalog = made_up.frame(spark, "song_data", [catalog_record()])
    build.publish_star(
        made_up.frame(spark, "log_data", [paid]), catalog, warehouse.root
    )
    incremental.update_star(
        made_up.frame(spark, "log_data", [free]), catalog, warehouse
    )
    assert_rows_equal(warehouse.read("users").select("level"), [("paid",)])


def test_append_reads_only_affected_month_partitions(spark, warehouse, monkeypatch):
    log = made_up.frame(spark, "log_data", [play("2025-10-05"), play("2025-12-01")])
    catalog = made_up.frame(spark, "song_data", [catalog_record()])
    build.refresh_star(log, catalog, warehouse, "first")
    read_paths = []
    original_parquet = DataFrameReader.parquet

    def spy_parquet(reader, *paths):
        read_paths.extend(paths)
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    new_events = made_up.frame(
        spark, "log_data", [play("2025-12-01"), play("2025-12-31 23:59")]
    )
    assert_rows_equal(
        incremental.append_songplays(new_events, catalog, warehouse).select(
            "songplay_id"
        ),
        [(3,)],
    )
    assert {path.rpartition("=")[2] for path in read_paths} == {"2025-12"}


@pytest.mark.parametrize(
    "query, table",
    [
        (ingest.star_build, "rejects"),
        (ingest.song_json_ingest, "song_rejects"),
        (ingest.log_json_ingest, "log_rejects"),
    ],
)
def test_quarantine_records_archived_file_paths(
    spark, awkward, warehouse, monkeypatch, query, table
):
    all_rejects = collect_rows(ingest.json_rejects(spark, awkward))
    monkeypatch.setattr(Warehouse, "temporary", lambda session: warehouse)
    query(spark, awkward)
    expected = [row for row in all_rejects if table in ("rejects", f"{row[0]}_rejects")]
    assert expected
    assert_rows_equal(warehouse.read(table), expected)


def test_compaction_is_atomic_reduces_file_count_and_is_idempotent(spark, awkward):
    warehouse = Warehouse.temporary(spark)
    with warehouse.load() as load:
        for name, df in read_star(spark, awkward).items():
            load.replace(name, df.repartition(3))
            if name in layout.MONTH_PARTITIONED_TABLES:
                load.add_by_month(name, df.repartition(2))
    before = read_all_tables(warehouse)
    with stopped_before_publishing():
        maintenance.compact_star(warehouse)
    assert read_all_tables(warehouse) == before

    report = collect_rows(maintenance.compact_star(warehouse))
    assert read_all_tables(warehouse) == before
    for name, row_count, files_before, files_after, _ in report:
        active_paths = warehouse.snapshot().locations(name)
        assert len(warehouse.read(name).inputFiles()) == len(
            {path.split("=")[-1] for path in active_paths}
        )
        assert row_count == len(before[name]) and files_after < files_before
    version = warehouse.snapshot().version
    maintenance.compact_star(warehouse)
    assert warehouse.snapshot().version == version


def test_compaction_partitions_by_month_and_splits_large_partition(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(maintenance, "TARGET_FILE_BYTES", 100_000)
    monkeypatch.setattr(maintenance, "SMALL_FILE_BYTES", 25_000)
    star_tables = read_star(spark, awkward)
    warehouse = Warehouse.temporary(spark)
    start_time_expr = (
        "timestamp_seconds(if(id < 300, 1 + id % 3, 0) * 32 * 86400 + id) AS start_time"
    )
    plays = spark.range(0, 40_000, 1, 40).selectExpr(
        "id AS songplay_id", start_time_expr
    )
    with warehouse.load() as load:
        for name, df in (star_tables | {"songplays": plays}).items():
            load.replace(name, df)
    maintenance.compact_star(warehouse)

    stored = warehouse.read("songplays")
    assert stored.count() == 40_000 and plays.exceptAll(stored).isEmpty()
    task_ids = [file.rpartition("/part-")[2][:5] for file in stored.inputFiles()]
    assert len(set(task_ids)) == len(task_ids) > 4


def test_compaction_keeps_existing_files_in_external_warehouse(
    spark, awkward, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    build.write_plain_parquet(
        {name: df.repartition(2) for name, df in read_star(spark, awkward).items()},
        warehouse,
    )
    original_files = set(tmp_path.rglob("*.parquet"))
    maintenance.compact_star(warehouse)
    assert (
        original_files < set(tmp_path.rglob("*.parquet"))
        and len(warehouse.read("users").inputFiles()) == 1
    )


def test_daily_counts_are_rewritten_only_for_affected_days(spark, warehouse):
    def make_batch(day: int, *plays: dict):
        rows = [{**row, "batch_date": date(2025, 12, day)} for row in plays]
        return made_up.frame(spark, "log_data", rows)

    def list_second_day_files() -> list[str]:
        return (
            warehouse.snapshot()
            .read(incremental.DAILY_COUNTS_TABLE, [date(2025, 12, 2)])
            .inputFiles()
        )

    first_batch = make_batch(2, play(), play(song="Other"), play("2025-12-02"))
    late_batch = make_batch(
        9, play(), play(), play("2025-12-09"), play(None), play("2025-12-02", song=None)
    )
    incremental.refresh_daily_counts(first_batch, warehouse)
    files_before = list_second_day_files()
    affected_days = incremental.refresh_daily_counts(late_batch, warehouse)
    assert affected_days == [date(2025, 12, 1), date(2025, 12, 9)]
    assert list_second_day_files() == files_before != []

    refreshed = read_all_tables(warehouse)
    assert (
        incremental.refresh_daily_counts(first_batch.union(late_batch), warehouse) == []
    )
    assert read_all_tables(warehouse) == refreshed
    counts = warehouse.read(incremental.DAILY_COUNTS_TABLE).drop("added_plays")
    assert_tables_equal(
        counts, trends.daily_track_counts(first_batch.union(late_batch))
    )


def test_monthly_write_keeps_all_rows_and_overwrites_selected_partitions(
    spark, awkward, warehouse
):
    plays = read_star_table(spark, awkward, "songplays")
    stored = marts.write_monthly_songplays(plays, warehouse)
    assert_tables_equal(stored.drop("play_month"), plays)

    months = ["2025-12", "unknown"]
    predicate = expr("level = 'paid' AND start_time IS NOT NULL")
    replaced = marts.write_monthly_songplays(plays.filter(predicate), warehouse, months)
    assert_tables_equal(
        replaced, stored.filter(predicate | ~col("play_month").isin(months))
    )
    changed_files = set(stored.inputFiles()) ^ set(replaced.inputFiles())
    assert {
        file.split("play_month=")[1].split("/")[0] for file in changed_files
    } == set(months)


def test_database_merge_upserts_and_is_idempotent(far_spark, database):
    first = [("1", "Zoë 🎵", None, "F", "free"), ("", None, None, None, None)]
    second = [
        ("1", "Zoë 🎵", "O'Neil", "F", "paid"),
        ("2", "🎵" * 100, "", "🎵", "free"),
    ]
    for rows in (first, second, second):
        database.create_if_missing(USERS)
        database.merge(USERS, made_up.frame(far_spark, "dwh_users", rows))
    assert_rows_equal(far_spark.read.jdbc(database.url, USERS.name), second + first[1:])


def test_merge_retry_completes_after_failure_between_key_ranges(
    spark, database, monkeypatch
):
    monkeypatch.setattr(jdbc, "MIN_RANGE_ROWS", 50)
    users = [(str(i), "Ada", "Moss", "F", "free") for i in range(200)]
    original_execute = jdbc.Database.execute
    insert_counter = iter(range(4))

    def fail_on_last_range(self, *statements: str) -> None:
        if statements[0].startswith("INSERT") and next(insert_counter) == 3:
            raise SimulatedFailure
        original_execute(self, *statements)

    monkeypatch.setattr(jdbc.Database, "execute", fail_on_last_range)
    database.create_if_missing(USERS)
    with pytest.raises(SimulatedFailure):
        database.merge(USERS, made_up.frame(spark, "dwh_users", users))
    assert 0 < database.count(USERS.name) < len(users)
    database.merge(USERS, made_up.frame(spark, "dwh_users", users))
    assert_rows_equal(spark.read.jdbc(database.url, USERS.name), users)


def test_rows_staged_twice_by_task_retry_are_stored_once(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    staging_tables = []

    def duplicate_first_write(writer, url, table, **options):
        staging_tables.append(table)
        for _ in range(2 if len(staging_tables) == 1 else 1):
            original_jdbc(writer, url, table, "append", **options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    users = [("1", "Ada", "Moss", "F", "free")]
    database.create_if_missing(USERS)
    database.merge(USERS, made_up.frame(spark, "dwh_users", users))
    assert_rows_equal(spark.read.jdbc(database.url, USERS.name), users)
    assert [database.has_table(name) for name in staging_tables] == [False, False]


def test_database_stores_utc_regardless_of_session_time_zone(far_spark, database):
    log = made_up.frame(far_spark, "log_data", [play("2025-03-09 05:30:00.250")])
    database.create_if_missing(TIME_TABLE)
    database.merge(TIME_TABLE, star.time_table(log))
    text_query = '(SELECT CAST("start_time" AS VARCHAR(30)) AS shown FROM time_table) t'
    assert_rows_equal(
        far_spark.read.jdbc(database.url, text_query), [("2025-03-09 05:30:00.25",)]
    )


def test_ddl_declares_keys_length_limits_and_foreign_key_indexes():
    create_table, *indexes = build_ddl_statements(STAR["songplays"])
    assert '"songplay_id" BIGINT NOT NULL PRIMARY KEY' in create_table
    assert '"song_id" VARCHAR(64) NOT NULL REFERENCES songs' in create_table
    assert '"user_agent" TEXT' in create_table
    assert len(indexes) == 4
