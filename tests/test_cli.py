"""End-to-end CLI tests on synthetic feeds small enough to compute expected results by hand."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from playstar.cli import main
from playstar.jobs import reporting
from playstar.schemas import LOG_FEED, SONG_FEED, STAR
from playstar.sources.tables import create_scratch_warehouse
from playstar.sources.warehouse import Warehouse
from tests import made_up
from tests.compare import assert_rows_equal, assert_tables_equal, collect_rows
from tests.made_up import instant, catalog_record, play

ADA = {"user_id": "1", "first_name": "Ada", "last_name": "Moss", "level": "free"}
BEN = {"user_id": "2", "first_name": "Ben", "last_name": "Reed", "level": "paid"}
EVENTS = [
    play("2025-01-01 10:00", song="Tide", **ADA),
    play("2025-01-01 10:00", song="Ash", **BEN),
    play("2025-01-05 23:59:59.999", song="Tide", **BEN),
    play("2025-01-06 00:00", song="Unlisted", **BEN),
    play("2025-12-30 08:00", song="Ash", **{**ADA, "level": "paid"}),
    play("2025-12-30 08:05", song="Ash", **{**ADA, "level": "paid"}),
    play("2025-12-31 09:00", song=None, artist=None, page="Logout", **ADA),
]
LISTINGS = [
    catalog_record(song_id="S1", title="Tide"),
    catalog_record(song_id="S2", title="Ash"),
]


@pytest.fixture(scope="module")
def feeds(tmp_path_factory) -> list[str]:
    feed_dir = tmp_path_factory.mktemp("feeds")
    lines = [made_up.to_json_line(event, LOG_FEED) for event in EVENTS]
    made_up.write_lines(
        feed_dir / "log" / "2025" / "a.json", [*lines[:4], "", '{"ts": "7"}']
    )
    made_up.write_lines(feed_dir / "log" / "2025" / "b.json", lines[4:])
    for record in LISTINGS:
        file = feed_dir / "songs" / f"{record['song_id']}.json"
        made_up.write_lines(file, [made_up.to_json_line(record, SONG_FEED)])
    return [
        "--song-data",
        str(feed_dir / "songs"),
        "--log-data",
        (feed_dir / "log").as_uri(),
    ]


@pytest.fixture(scope="module")
def built(spark, feeds, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("built").as_uri())
    main(["build", *feeds, "--warehouse", warehouse.root])
    return warehouse


@pytest.fixture
def results_of(spark, tmp_path):
    def run_command(*args: str) -> Warehouse:
        main([*args, "--save-to", str(tmp_path / "results")])
        return Warehouse(spark, str(tmp_path / "results"))

    return run_command


def read_in_file_order(results: Warehouse, name: str, *columns: str) -> list[tuple]:
    """Read rows in write order. Arrow reads files by name; Spark would read the largest first."""
    [table_dir] = results.snapshot().locations(name)
    return collect_rows(
        pq.read_table(table_dir, columns=list(columns), partitioning=None)
    )


def test_build_writes_star_schema_and_rejects(built):
    assert_rows_equal(built.read("artists"), [("A1", "Band", None, None, None)])
    assert_rows_equal(
        built.read("songs").select("song_id", "title"), [("S1", "Tide"), ("S2", "Ash")]
    )
    assert_rows_equal(
        built.read("users").select("user_id", "level"), [("1", "paid"), ("2", "paid")]
    )
    assert_rows_equal(
        built.read("time_table"),
        [
            (instant("2025-01-01 10:00"), 10, 1, 1, 1, 2025, 4),
            (instant("2025-01-05 23:59:59.999"), 23, 5, 1, 1, 2025, 1),
            (instant("2025-01-06 00:00"), 0, 6, 2, 1, 2025, 2),
            (instant("2025-12-30 08:00"), 8, 30, 1, 12, 2025, 3),
            (instant("2025-12-30 08:05"), 8, 30, 1, 12, 2025, 3),
        ],
    )
    assert_rows_equal(
        built.read("songplays").select("songplay_id", "user_id", "level", "song_id"),
        [
            (1, "1", "free", "S1"),
            (2, "2", "paid", "S2"),
            (3, "2", "paid", "S1"),
            (4, "1", "paid", "S2"),
            (5, "1", "paid", "S2"),
        ],
    )
    [(feed, file, line, reason)] = collect_rows(built.read("rejects"))
    assert (feed, line, reason) == (
        "log",
        '{"ts": "7"}',
        "bad_number",
    ) and file.endswith("/a.json")


def test_rebuild_overwrites_star_schema_with_identical_rows(built, feeds):
    before = built.read_together([*STAR, "rejects"])
    main(["build", *feeds, "--warehouse", built.root])
    for name, df in built.read_together(before).items():
        assert df.inputFiles() != before[name].inputFiles()
        assert_tables_equal(df, before[name])


def test_plain_star_schema_is_overwritten_in_place_even_after_update(
    spark, built, feeds, warehouse
):
    for command in (["build", "--plain"], ["update"], ["build"]):
        main([*command, *feeds, "--warehouse", warehouse.root])
    for name, expected in built.read_together(STAR).items():
        assert_tables_equal(spark.read.parquet(f"{warehouse.root}/{name}"), expected)
        assert_tables_equal(warehouse.read(name), expected)
    with pytest.raises(ValueError, match="stale"):
        main(["refresh", "--refresh-id", "1", *feeds, "--warehouse", warehouse.root])


def test_single_day_report_prunes_to_one_month_partition(spark, built):
    star_tables = reporting.open_star(
        spark, built.root, date(2025, 1, 31), date(2025, 2, 1)
    )
    for name in ("songplays", "time_table"):
        [file] = star_tables[name].inputFiles()
        assert "=2025-01/" in file
        schema = pq.read_metadata(file).schema
        assert schema.column(schema.names.index("start_time")).physical_type == "INT64"


@pytest.mark.parametrize("command", ["update", "refresh --refresh-id 1", "stream star"])
def test_other_load_modes_match_full_build_on_empty_warehouse(
    built, feeds, warehouse, command
):
    main([*command.split(), *feeds, "--warehouse", warehouse.root])
    for name, df in warehouse.read_together(STAR).items():
        assert_tables_equal(
            df.drop("songplay_id"), built.read(name).drop("songplay_id")
        )


def test_reports_are_written_in_sort_order(built, results_of):
    reports = results_of("reports", "--warehouse", built.root)

    def read_report(name: str) -> list[tuple]:
        return read_in_file_order(reports, name, "period", "title", "play_count")

    expected_daily = [
        ("2025-01-01", "Ash", 1),
        ("2025-01-05", "Tide", 1),
        ("2025-12-30", "Ash", 2),
    ]
    assert read_report("day") == expected_daily
    assert read_report("week") == [("2025-W01", "Ash", 3)]
    assert read_report("month") == [("2025-01", "Tide", 2), ("2025-12", "Ash", 2)]
    assert read_report("total") == [("all", "Ash", 3), ("all", "Tide", 2)]


def test_reports_filter_by_date_range(built, results_of):
    date_args = ["--since", "2025-01-05", "--before", "2025-01-06"]
    reports = results_of("reports", "--warehouse", built.root, *date_args)
    assert_rows_equal(reports.read("total"), [("all", "Tide", "Band", 1)])
    assert_rows_equal(reports.read("week"), [("2025-W01", "Tide", "Band", 1)])


def test_store_months_writes_only_selected_month(built, results_of):
    results = results_of("store-months", "--only", "2025-12", "--warehouse", built.root)
    assert_rows_equal(
        results.read("months").select("play_month", "row_count"), [("2025-12", 2)]
    )


def test_count_days_is_idempotent(warehouse, results_of, tmp_path):
    data_dir = made_up.write_tables(tmp_path, {"log_data": EVENTS[4:]})
    for expected in ([(date(2025, 12, 30), "Ash", "Band", 2, 2)], []):
        results = results_of(
            "count-days", "--data-dir", data_dir, "--warehouse", warehouse.root
        )
        assert_rows_equal(results.read("touched_days"), expected)


@pytest.mark.parametrize(
    "source, has_star, weekdays",
    [
        ("auto", True, ["Tuesday", "Wednesday", "Sunday"]),
        ("auto", False, ["Monday", "Tuesday", "Wednesday", "Sunday"]),
        ("json", True, ["Monday", "Tuesday", "Wednesday", "Sunday"]),
    ],
)
def test_charts_prefer_star_schema_in_auto_mode(
    spark, built, warehouse, feeds, tmp_path, capsys, source, has_star, weekdays
):
    root = (built if has_star else warehouse).root
    output_dir = str(tmp_path / "charts")
    options = ["--source", source, "--top-n", "1", *feeds[2:]]
    main(["charts", "--warehouse", root, "--charts-dir", output_dir, *options])

    locations = dict(line.split(": ") for line in capsys.readouterr().out.splitlines())
    assert len(locations) == 6
    assert_rows_equal(
        spark.read.parquet(locations["top_tracks"]), [("Ash — Band", 3, 1)]
    )
    by_weekday = spark.read.parquet(locations["plays_by_weekday"])
    assert_rows_equal(by_weekday.select("position", "label"), enumerate(weekdays, 1))


@pytest.mark.parametrize(
    "events", [[], [play(level="free")]], ids=["empty", "nameless"]
)
def test_writes_every_chart_dataset_even_when_empty(spark, warehouse, tmp_path, events):
    made_up.write_lines(
        tmp_path / "log" / "a.json", [made_up.to_json_line(e, LOG_FEED) for e in events]
    )
    output_dir = str(tmp_path / "charts")
    log_dir = str(tmp_path / "log")
    locations = reporting.write_chart_data(
        spark, "json", warehouse.root, output_dir, log_dir
    )
    row_counts = {
        chart: spark.read.parquet(location).count()
        for chart, location in locations.items()
    }
    assert (
        row_counts.pop("user_activity") == 0
        and list(row_counts.values()) == [len(events)] * 5
    )


def test_charts_raise_when_no_source_is_available(warehouse, tmp_path):
    with pytest.raises(ValueError, match="no log folder"):
        main(["charts", "--warehouse", warehouse.root, "--charts-dir", str(tmp_path)])


def test_checks_pass_on_fresh_star_schema(built, results_of):
    results = results_of("checks", "--strict", "--warehouse", built.root)
    expected_counts = dict(zip([*STAR, "orphan_songplays"], [1, 2, 2, 5, 5, 0]))
    assert_rows_equal(results.read("load_summary"), expected_counts.items())
    assert_rows_equal(
        results.read("foreign_keys").select("orphan_rows").distinct(), [(0,)]
    )
    assert_rows_equal(results.read("duplicate_plays"), [])


def test_strict_checks_fail_on_violations_remaining_after_repair(spark, data_dirs):
    root = create_scratch_warehouse(spark, data_dirs["awkward"]).root
    main(["repair", "--warehouse", root])
    with pytest.raises(
        SystemExit, match="missing_values, text_lengths, column_types"
    ) as exc_info:
        main(["checks", "--strict", "--warehouse", root])
    for repaired_check in (
        "primary_keys",
        "foreign_keys",
        "calendar_fields",
        "duplicate_plays",
    ):
        assert repaired_check not in str(exc_info.value)


def test_export_is_idempotent(built, database, warehouse, results_of):
    options = ["--target", warehouse.root, "--jdbc-url", database.url]
    expected = [
        (name, row_count, 0, row_count)
        for name, row_count in zip(STAR, [1, 2, 2, 5, 5])
    ]
    for _ in range(2):
        results = results_of("export", "--warehouse", built.root, *options)
        assert_rows_equal(results.read("exported"), expected)


def test_extract_is_ordered_by_user_and_time(built, results_of):
    results = results_of("extract", "--warehouse", built.root)
    expected = [
        ("Ada", "Tide"),
        ("Ada", "Ash"),
        ("Ada", "Ash"),
        ("Ben", "Ash"),
        ("Ben", "Tide"),
    ]
    assert (
        read_in_file_order(results, "listening_histories", "first_name", "song")
        == expected
    )


def test_extract_requires_destination(built):
    with pytest.raises(SystemExit):
        main(["extract", "--warehouse", built.root])


def test_sql_queries_star_schema_stored_as_plain_directories(
    built, warehouse, results_of
):
    for _ in range(2):
        main(["copy", warehouse.root, "--warehouse", built.root])
    statement = "SELECT max(play_day) AS day, (SELECT count(*) FROM users) AS n FROM daily_plays"
    result = results_of("sql", statement, "--warehouse", warehouse.root).read("result")
    assert_rows_equal(result, [(date(2025, 12, 30), 2)])


def test_streams_share_a_warehouse(built, feeds, warehouse):
    for job in ("songplays", "unique-events"):
        main(["stream", job, *feeds, "--warehouse", warehouse.root])
    expected = built.read("songplays").drop("songplay_id")
    assert_tables_equal(warehouse.read("streamed_songplays"), expected)
    assert warehouse.read("unique_events").count() == len(EVENTS)
    for name in ("streamed_rejects", "unique_events_rejects"):
        assert_tables_equal(warehouse.read(name), built.read("rejects"))


def test_locations_prints_readable_parquet_paths(spark, built, capsys):
    main(["locations", "songs", "--warehouse", built.root])
    assert_tables_equal(
        spark.read.parquet(*capsys.readouterr().out.split()), built.read("songs")
    )


def test_ddl_creates_parent_tables_first(spark, capsys):
    main(["ddl"])
    lines = capsys.readouterr().out.splitlines()
    assert [
        line.split()[2] for line in lines if line.startswith("CREATE TABLE")
    ] == list(STAR)


def test_query_prints_named_query_result(spark, data_dirs, capsys):
    main(
        ["query", "plays_by_weekday", "--data-dir", data_dirs["sf0.001"], "--rows", "1"]
    )
    stdout = capsys.readouterr().out
    assert "Monday" in stdout and "Tuesday" not in stdout
