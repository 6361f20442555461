"""Jobs that build the standard reports and chart datasets from the star schema."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playstar.concurrency import map_concurrently
from playstar.functions import utc
from playstar.plans import charts, reports
from playstar.schemas import LOG_FEED, SONGPLAYS, STAR, TIME_TABLE
from playstar.sources import json_lines
from playstar.sources.warehouse import Warehouse

CHART_SOURCES = ("auto", "parquet", "json")


def open_star(
    spark: SparkSession,
    warehouse_path: str,
    since: date | None = None,
    before: date | None = None,
) -> dict[str, DataFrame]:
    """Load the five star schema tables and register them and ``daily_plays`` as temporary views.

    ``since`` (inclusive) and ``before`` (exclusive) filter the songplays and time tables by UTC
    date. Month partitions outside that range are pruned. No rows are read until an action runs.
    """
    first_month = f"{since:%Y-%m}" if since else ""
    last_month = f"{before - timedelta(days=1):%Y-%m}" if before else utc.UNKNOWN_MONTH
    snapshot = Warehouse(spark, warehouse_path).snapshot()
    tables = {
        name: snapshot.read_months(
            name, lambda month: first_month <= month <= last_month
        )
        for name in STAR
    }
    for name in (SONGPLAYS.name, TIME_TABLE.name):
        if since:
            tables[name] = tables[name].filter(
                col("start_time") >= utc.start_of_day(since)
            )
        if before:
            tables[name] = tables[name].filter(
                col("start_time") < utc.start_of_day(before)
            )
    views = {**tables, "daily_plays": reports.daily_track_plays(tables, sample=False)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return tables


def build_standard_reports(
    spark: SparkSession,
    warehouse_path: str,
    since: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Build the four standard reports from the warehouse, each in full with its own sort order."""
    return reports.standard_reports(open_star(spark, warehouse_path, since, before))


def write_chart_data(
    spark: SparkSession,
    source: str,
    warehouse_path: str,
    output_path: str,
    log_dir: str | None = None,
    top_n: int = charts.TOP_TRACKS,
) -> dict[str, str]:
    """Write one Parquet dataset per chart under ``output_path`` and return the paths by chart name.

    ``source`` selects the input: 'parquet' reads the star schema at ``warehouse_path``, 'json'
    reads the event log in ``log_dir``, and 'auto' uses the star schema if it has a songplays
    table and the log otherwise. A chart with no data is written as an empty dataset.
    """
    if source not in CHART_SOURCES:
        raise ValueError(f"The source must be one of {CHART_SOURCES}, not '{source}'.")
    warehouse = Warehouse(spark, warehouse_path)
    if source == "parquet" or (
        source == "auto" and warehouse.snapshot().has(SONGPLAYS.name)
    ):
        chart_data = charts.chart_data_from_star(warehouse.read_together(STAR), top_n)
    elif log_dir:
        lines = json_lines.read_lines(spark.read, log_dir)
        events = json_lines.accepted(json_lines.parse_lines(lines, LOG_FEED))
        chart_data = charts.chart_data_from_log(events, top_n)
    else:
        raise ValueError(
            "The charts are to be made from the JSON log, but no log folder is given."
        )

    with Warehouse(spark, output_path).load() as load:
        map_concurrently(
            spark, lambda chart: load.replace(chart, chart_data[chart]), chart_data
        )
    return {chart: load.locations(chart)[0] for chart in chart_data}
