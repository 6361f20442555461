"""Data marts derived from the songplays fact table to speed up common queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from playstar.functions import utc
from playstar.functions.rows import any_of
from playstar.plans import sketches
from playstar.sources.warehouse import Warehouse

MONTHLY_SONGPLAYS_TABLE = "songplays_by_month"
DAILY_AUDIENCES_TABLE = "daily_audiences"


def write_monthly_songplays(
    songplays: DataFrame, warehouse: Warehouse, months: Sequence[str] | None = None
) -> DataFrame:
    """Write and return the fact table partitioned by ``play_month`` ('2025-03' or 'unknown').

    If ``months`` is given, only those partitions are overwritten. Rows are sorted by time, which
    spreads a skewed month across many tasks while keeping the file count low.
    """
    plays = songplays.withColumn("play_month", utc.month_label("start_time"))
    sort_columns = ["play_month", "start_time", "songplay_id"]
    with warehouse.load() as load:
        if months is None:
            load.replace(
                MONTHLY_SONGPLAYS_TABLE, plays.orderBy(sort_columns), "play_month"
            )
        else:
            selected = plays.filter(any_of(map(_in_month, months))).orderBy(
                sort_columns
            )
            load.replace_partitions(
                MONTHLY_SONGPLAYS_TABLE, selected, "play_month", emptied=months
            )
    return load.read(MONTHLY_SONGPLAYS_TABLE)


def summarize_months(monthly_songplays: DataFrame) -> DataFrame:
    """Return the row count, distinct song count and time range of each month."""
    return monthly_songplays.groupBy("play_month").agg(
        count("*").alias("row_count"),
        count_distinct("song_id").alias("songs"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def write_daily_audiences(songplays: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write one audience sketch per day and return the table."""
    with warehouse.load() as load:
        load.replace(DAILY_AUDIENCES_TABLE, sketches.daily_audiences(songplays))
    return load.read(DAILY_AUDIENCES_TABLE)


def _in_month(month: str) -> Column:
    """Build a timestamp range predicate, which unlike a month label filter can be pushed down."""
    start_time = col("start_time")
    if month == utc.UNKNOWN_MONTH:
        return start_time.isNull()
    month_start = date.fromisoformat(f"{month}-01")
    next_month = (month_start + timedelta(days=31)).replace(day=1)
    return (start_time >= utc.start_of_day(month_start)) & (
        start_time < utc.start_of_day(next_month)
    )
