"""Build, update, validate and query a music service's star schema warehouse.

Locations are paths or file system URIs such as hdfs:// and s3a://.
"""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playstar.functions import utc
from playstar.jobs import (
    build,
    checks,
    constrained,
    incremental,
    maintenance,
    marts,
    recommend,
    reporting,
)
from playstar.plans import charts, extracts, quality, reports
from playstar.queries import all_queries
from playstar.schemas import LOG_FEED, SONG_FEED, SONGPLAYS, STAR
from playstar.session import get_or_create_session
from playstar.sources import json_lines, tables
from playstar.sources.jdbc import Database, build_ddl_statements
from playstar.sources.streams import file_stream
from playstar.sources.warehouse import Warehouse
from playstar.streaming import aggregates, late_catalog, live_star, loading, sessions
from playstar.streaming.runner import StreamJob

Results = dict[str, DataFrame]
Command = Callable[[SparkSession, Namespace], Results]

EVENT_STREAM_QUERIES = {
    "users": aggregates.latest_users,
    "top-track": aggregates.top_track_by_day,
    "activity": aggregates.sliding_activity,
    "unique-events": loading.unique_events,
    "sessions": sessions.listening_sessions,
}

_PATH_OPTIONS = {
    "--song-data": "folder of the catalog's JSON-lines files",
    "--log-data": "folder of the activity log's JSON-lines files",
    "--warehouse": "folder of the warehouse",
    "--target": "warehouse for the rows that keep the rules, and for the quarantine",
    "--data-dir": "folder of Parquet input tables",
    "--charts-dir": "folder for the charts' data",
    "--save-to": "store the whole results in this folder",
}


def run_build(spark: SparkSession, args: Namespace) -> Results:
    """Build the star schema from both JSON feeds, replacing the existing tables."""
    counts = build.build_star(
        spark, args.song_data, args.log_data, args.warehouse, args.plain
    )
    return {"row_counts": counts}


def run_refresh(spark: SparkSession, args: Namespace) -> Results:
    """Rebuild the star schema table by table, resuming any earlier run with the same ID."""
    warehouse = Warehouse(spark, args.warehouse)
    build.refresh_star(*_ingest_feeds(args, warehouse), warehouse, args.refresh_id)
    return {"row_counts": quality.row_counts(warehouse.read_together(STAR))}


def run_update(spark: SparkSession, args: Namespace) -> Results:
    """Merge new log files and the current catalog into the existing star schema."""
    warehouse = Warehouse(spark, args.warehouse)
    incremental.update_star(*_ingest_feeds(args, warehouse), warehouse)
    return {"row_counts": quality.row_counts(warehouse.read_together(STAR))}


def run_store_months(spark: SparkSession, args: Namespace) -> Results:
    """Write the fact table partitioned by month, or overwrite selected months."""
    warehouse = Warehouse(spark, args.warehouse)
    plays = marts.write_monthly_songplays(
        warehouse.read(SONGPLAYS.name), warehouse, args.only
    )
    return {"months": marts.summarize_months(plays)}


def run_count_days(spark: SparkSession, args: Namespace) -> Results:
    """Add new log batches to the daily play counts per track."""
    warehouse = Warehouse(spark, args.warehouse)
    days = incremental.refresh_daily_counts(
        tables.read_log(spark, args.data_dir), warehouse
    )
    return {
        "touched_days": warehouse.snapshot().read(incremental.DAILY_COUNTS_TABLE, days)
    }


def run_stream(spark: SparkSession, args: Namespace) -> Results:
    """Stream JSON log files into warehouse tables as they arrive."""
    lines = json_lines.read_lines(file_stream(spark), args.log_data)
    if args.job in EVENT_STREAM_QUERIES:
        events = json_lines.accepted(json_lines.parse_lines(lines, LOG_FEED))
        job = EVENT_STREAM_QUERIES[args.job](events)
        return _run_streaming_jobs(args, job, loading.build_quarantine_job(job, lines))
    if not args.song_data:
        raise SystemExit(f"The stream '{args.job}' needs --song-data.")
    if args.job == "star":
        song_lines = json_lines.read_lines(file_stream(spark), args.song_data)
        return _run_streaming_jobs(
            args, live_star.live_star(lines, song_lines, args.keep_repeats)
        )
    catalog = build.ingest_feed(
        args.song_data, SONG_FEED, Warehouse(spark, args.warehouse)
    )
    return _run_streaming_jobs(args, loading.json_to_songplays(lines, catalog))


def run_hold(spark: SparkSession, args: Namespace) -> Results:
    """Stream the log and catalog tables, buffering plays until their track is in the catalog."""
    events = tables.stream_log(spark, args.data_dir)
    catalog = tables.stream_catalog(spark, args.data_dir)
    return _run_streaming_jobs(args, late_catalog.late_catalog_match(events, catalog))


def run_reports(spark: SparkSession, args: Namespace) -> Results:
    """Report the top track per day, week and month, and all-time plays."""
    df = reporting.build_standard_reports(
        spark, args.warehouse, args.since, args.before
    ).persist()
    return {
        name: df.filter(col("report") == name).drop("report")
        for name in reports.STANDARD_REPORTS
    }


def run_charts(spark: SparkSession, args: Namespace) -> Results:
    """Write the data for the six activity charts."""
    locations = reporting.write_chart_data(
        spark, args.source, args.warehouse, args.charts_dir, args.log_data, args.top_n
    )
    for chart, location in locations.items():
        print(f"{chart}: {location}")
    return {}


def run_checks(spark: SparkSession, args: Namespace) -> Results:
    """Check the star schema for constraint violations and duplicate or inconsistent plays."""
    results = checks.run_all_checks(Warehouse(spark, args.warehouse))
    if args.strict:
        results = {name: df.persist() for name, df in results.items()}
        if failed := checks.get_failed_checks(results):
            _output_results(spark, results, args)
            raise SystemExit(f"These checks found faults: {', '.join(failed)}.")
    return results


def run_extract(spark: SparkSession, args: Namespace) -> Results:
    """Export user listening histories for recommender models."""
    star = Warehouse(spark, args.warehouse).read_together(STAR)
    return {"listening_histories": extracts.listening_histories(star)}


def run_recommend(spark: SparkSession, args: Namespace) -> Results:
    """Train the recommender, save it with its recommendations and evaluate it on held-out plays."""
    warehouse = Warehouse(spark, args.warehouse)
    train_before = utc.start_of_day(args.train_before)
    recommend.train_and_recommend(
        warehouse.read(SONGPLAYS.name), train_before, warehouse
    )
    return warehouse.read_together(
        [recommend.RECOMMENDATIONS_TABLE, recommend.EVALUATION_TABLE]
    )


def run_sql(spark: SparkSession, args: Namespace) -> Results:
    """Run Spark SQL against the five star schema tables and the daily_plays view."""
    reporting.open_star(spark, args.warehouse)
    return {"result": spark.sql(args.statement)}


def run_query(spark: SparkSession, args: Namespace) -> Results:
    """Run a named query on a directory of Parquet tables."""
    return {args.name: all_queries()[args.name](spark, args.data_dir)}


def run_constrain(spark: SparkSession, args: Namespace) -> Results:
    """Copy rows that satisfy the declared constraints and quarantine the rest."""
    star = Warehouse(spark, args.warehouse).read_together(STAR)
    return {
        "outcomes": constrained.constrained_load(star, Warehouse(spark, args.target))
    }


def run_export(spark: SparkSession, args: Namespace) -> Results:
    """Create the star schema in a relational database and load rows that meet its constraints."""
    star = Warehouse(spark, args.warehouse).read_together(STAR)
    database = Database(spark, args.jdbc_url)
    audit = Warehouse(spark, args.target)
    return {"exported": constrained.export_star(star, database, audit)}


def run_ddl(spark: SparkSession, args: Namespace) -> Results:
    """Print the DDL that creates the star schema in a relational database."""
    for table in STAR.values():
        print(*build_ddl_statements(table), sep=";\n", end=";\n\n")
    return {}


def run_repair(spark: SparkSession, args: Namespace) -> Results:
    """Repair duplicate and missing keys, duplicate plays and incorrect calendar fields."""
    return {"row_counts": maintenance.repair_star(Warehouse(spark, args.warehouse))}


def run_compact(spark: SparkSession, args: Namespace) -> Results:
    """Compact small files across the star schema, or fully rewrite one table."""
    warehouse = Warehouse(spark, args.warehouse)
    if not args.table:
        return {"files": maintenance.compact_star(warehouse)}
    maintenance.compact(warehouse, args.table, args.order_by)
    return {}


def run_copy(spark: SparkSession, args: Namespace) -> Results:
    """Copy the star schema to one plain Parquet directory per table."""
    maintenance.export_star(Warehouse(spark, args.warehouse), args.folder)
    return {}


def run_locations(spark: SparkSession, args: Namespace) -> Results:
    """Print a table's Parquet directories, or all unused locations if no table is given."""
    snapshot = Warehouse(spark, args.warehouse).snapshot()
    for location in (
        snapshot.locations(args.table) if args.table else snapshot.unused_locations()
    ):
        print(location)
    return {}


def make_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per ``run_`` function, using its docstring as help."""
    parser = argparse.ArgumentParser(prog="playstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(name: str, handler: Command, *path_flags: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for flag in path_flags:
            command.add_argument(flag, required=True, help=_PATH_OPTIONS[flag])
        if "--save-to" not in path_flags:
            command.add_argument("--save-to", help=_PATH_OPTIONS["--save-to"])
        command.add_argument(
            "--rows", type=int, default=20, help="rows to show of each result"
        )
        return command

    feed_flags = ("--song-data", "--log-data", "--warehouse")
    add("build", run_build, *feed_flags).add_argument(
        "--plain",
        action="store_true",
        help="overwrite one plain Parquet folder per table",
    )
    add("refresh", run_refresh, *feed_flags).add_argument("--refresh-id", required=True)
    add("update", run_update, *feed_flags)
    add("store-months", run_store_months, "--warehouse").add_argument(
        "--only",
        nargs="+",
        metavar="month",
        help="the months to replace, such as 2025-03",
    )
    add("count-days", run_count_days, "--data-dir", "--warehouse")

    stream = add("stream", run_stream, "--log-data", "--warehouse")
    stream.add_argument("job", choices=["star", "songplays", *EVENT_STREAM_QUERIES])
    stream.add_argument("--song-data", help=_PATH_OPTIONS["--song-data"])
    stream.add_argument(
        "--keep-repeats",
        action="store_true",
        help="let 'star' store repeated plays, like a build",
    )
    for command in (stream, add("hold", run_hold, "--data-dir", "--warehouse")):
        command.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )

    report = add("reports", run_reports, "--warehouse")
    report.add_argument(
        "--since", type=date.fromisoformat, help="the first day to count"
    )
    report.add_argument(
        "--before", type=date.fromisoformat, help="the first day not to count"
    )
    chart = add("charts", run_charts, "--warehouse", "--charts-dir")
    chart.add_argument("--source", choices=reporting.CHART_SOURCES, default="auto")
    chart.add_argument("--log-data", help=_PATH_OPTIONS["--log-data"])
    chart.add_argument(
        "--top-n", type=int, default=charts.TOP_TRACKS, help="tracks to chart"
    )
    add("checks", run_checks, "--warehouse").add_argument(
        "--strict",
        action="store_true",
        help="end with an error if any check finds a fault",
    )
    add("extract", run_extract, "--warehouse", "--save-to")
    add("recommend", run_recommend, "--warehouse").add_argument(
        "--train-before",
        required=True,
        type=date.fromisoformat,
        help="the first day held out",
    )
    add("sql", run_sql, "--warehouse").add_argument("statement")
    add("query", run_query, "--data-dir").add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )

    add("constrain", run_constrain, "--warehouse", "--target")
    add("export", run_export, "--warehouse", "--target").add_argument(
        "--jdbc-url", required=True
    )
    add("ddl", run_ddl)

    add("repair", run_repair, "--warehouse")
    compact = add("compact", run_compact, "--warehouse")
    compact.add_argument("table", nargs="?")
    compact.add_argument("--order-by", nargs="+", default=(), metavar="column")
    add("copy", run_copy, "--warehouse").add_argument("folder", help="a new folder")
    add("locations", run_locations, "--warehouse").add_argument("table", nargs="?")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and display or save its results."""
    args = make_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("playstar").setLevel(logging.INFO)
    spark = get_or_create_session()
    _output_results(spark, args.run(spark, args), args)


def _ingest_feeds(args: Namespace, warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    log = build.ingest_feed(args.log_data, LOG_FEED, warehouse)
    return log, build.ingest_feed(args.song_data, SONG_FEED, warehouse)


def _run_streaming_jobs(args: Namespace, *jobs: StreamJob) -> Results:
    """Run the jobs concurrently until all finish or one fails."""
    warehouse = Warehouse(jobs[0].stream.sparkSession, args.warehouse)
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(warehouse, args.every))
            stack.callback(queries[-1].stop)
        while queries:
            queries = [query for query in queries if not query.awaitTermination(1)]
    snapshot = warehouse.snapshot()
    return {job.name: job.result(warehouse) for job in jobs if snapshot.has(job.name)}


def _output_results(spark: SparkSession, results: Results, args: Namespace) -> None:
    if args.save_to:
        _save_results(results, Warehouse(spark, args.save_to))
        return
    for name, df in results.items():
        print(name)
        df.show(args.rows, truncate=False)


def _save_results(results: Results, warehouse: Warehouse) -> None:
    with warehouse.load() as load:
        for name, df in results.items():
            load.replace(name, df)
    for name in results:
        print(f"{name}:", *load.locations(name))
