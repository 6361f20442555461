"""Reports on the star schema: track popularity by period and location.

All joins are inner joins: plays with a null or unmatched key are dropped, and duplicate dimension
keys multiply the counts. A track is a (title, artist name) pair, regardless of its ids. When the
songs table is too large to broadcast, plays are pre-aggregated by id so only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    format_string,
    grouping_id,
    inline,
    lag,
    length,
    lit,
    row_number,
    rpad,
    try_divide,
    weekofyear,
    when,
)

from playstar.functions import utc
from playstar.functions.events import signed_in_user_id
from playstar.functions.rows import ascending, all_not_null, named_struct
from playstar.operators.joins import StarJoins
from playstar.operators.ranking import first_per_group, top_n_per_group
from playstar.schemas import Star

STANDARD_REPORTS = ("day", "week", "month", "total")
TRACK = ["title", "artist_name"]
DAY = ["play_day"]
WEEK = ["week", "year"]
MONTH = ["month", "year"]

_IDS = ["song_id", "artist_id"]


def daily_track_plays(star: Star, sample: bool = True) -> DataFrame:
    """Count plays per UTC day and track. With ``sample=False``, building the plan scans no data."""
    return _plays_per_track(star, sample, play_day=utc.to_utc_date("start_time"))


def total_plays(star: Star) -> DataFrame:
    """Return the all-time play count of each track, in descending order."""
    ranking = _plays_per_track(star).orderBy(_play_count_order())
    return ranking.withColumnRenamed("play_count", "total_plays")


def top_track_by_day(star: Star) -> DataFrame:
    """Return the most played track for each UTC day."""
    return _top_track(daily_track_plays(star), DAY, "play_count")


def top_track_by_week(star: Star) -> DataFrame:
    """Return the most played track per ISO week number and calendar year from the time table.

    The last days of December can fall in week 1, and are then grouped with the preceding January.
    Use :func:`top_track_by_iso_week` to avoid splitting weeks at the year boundary.
    """
    return _top_track(_plays_per_stored_period(star, WEEK), WEEK, "weekly_plays")


def top_track_by_iso_week(star: Star) -> DataFrame:
    """Return the most played track per ISO week and ISO year, derived from UTC start times."""
    day = utc.to_utc_date("start_time")
    counts = _plays_per_track(star, week=weekofyear(day), year=utc.iso_year(day))
    return _top_track(counts, WEEK, "weekly_plays")


def top_track_by_month(star: Star) -> DataFrame:
    """Return the most played track per month and year from the time table."""
    return _top_track(_plays_per_stored_period(star, MONTH), MONTH, "monthly_plays")


def standard_reports(star: Star) -> DataFrame:
    """Compute the four standard reports together as one table, sorted within each report.

    The ``report`` values 'day', 'week' and 'month' give the top track for each ``period``, such as
    '2025-03-09', '2025-W07' or '2025-03'. Plays with an unknown period are grouped under null.
    The 'total' report ranks all tracks under the period 'all'.
    """
    period_columns = ["report", "play_day", "year", "part"]
    report = col("report")
    joins = _build_track_joins(star, ["week", "month", "year"])
    counts = _count_tracks(_plays_per_report(star, joins), joins, period_columns)
    # Group the 'total' report by track as well, so that first_per_group keeps every track.
    total_keys = [when(report == "total", col(column)) for column in TRACK]
    top_tracks = first_per_group(
        counts, [*period_columns, *total_keys], _play_count_order()
    )
    label = (
        when(report == "total", "all")
        .when(report == "day", col("play_day").cast("string"))
        .when(
            all_not_null("year") & (report == "week"),
            format_string("%d-W%02d", "year", "part"),
        )
        .when(
            all_not_null("year") & (report == "month"),
            format_string("%d-%02d", "year", "part"),
        )
    )
    ordered = top_tracks.orderBy(*ascending(*period_columns), *_play_count_order())
    return ordered.select(report, label.alias("period"), *TRACK, "play_count")


def weekly_chart(star: Star, top_n: int = 10) -> DataFrame:
    """Return the top tracks per Monday-to-Sunday week, with prior position and weeks on chart."""
    counts = _plays_per_track(
        star, week_start=utc.week_start(utc.to_utc_date("start_time"))
    )
    weekly_counts = counts.filter(all_not_null("week_start"))
    chart = top_n_per_group(weekly_counts, ["week_start"], _play_count_order(), top_n)
    # Window partitions stay small because a track has at most one chart entry per week.
    track_window = Window.partitionBy(TRACK).orderBy("week_start")
    charted_last_week = lag("week_start").over(track_window) == date_sub(
        "week_start", 7
    )
    return chart.select("week_start", "position", *TRACK, "play_count").withColumns(
        {
            "previous_position": when(
                charted_last_week, lag("position").over(track_window)
            ),
            "weeks_on_chart": row_number().over(track_window),
        }
    )


def plays_cube(star: Star) -> DataFrame:
    """Count plays and listeners by level, weekday and hour, including all subtotals.

    ``rolled_up`` is the grouping id, a bitmask of the aggregated dimensions: 4 for level, 2 for
    weekday and 1 for hour. It distinguishes a subtotal from a stored null.
    """
    dimensions = ["level", "weekday", "hour"]
    joins = StarJoins(star["songplays"], _time_dimension(star, ["weekday", "hour"]))
    plays = _join_time_fields(star, ["level", "user_id"], joins)
    # Pre-aggregate to one row per listener and cell, because the cube expands each row into eight.
    counts = plays.groupBy(*dimensions, signed_in_user_id().alias("listener")).agg(
        _sum_of_plays()
    )
    cube = counts.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        _sum_of_plays(),
        count_distinct("listener").alias("listeners"),
    )
    return cube.select("rolled_up", *dimensions, "play_count", "listeners")


def top_artists_by_location(star: Star, top_n: int = 3) -> DataFrame:
    """Return the most played artists per listener location, with their share of its plays."""
    plays = star["songplays"].filter(all_not_null("location"))
    per_id = plays.groupBy("location", "artist_id").agg(count("*").alias("play_count"))
    joins = StarJoins(star["songplays"], _artist_dimension(star))
    with_names = joins.weighted_join(per_id, "artist_id").filter(
        all_not_null("artist_name")
    )
    counts = with_names.groupBy("location", "artist_name").agg(_sum_of_plays())
    totals = counts.groupBy("location").agg(F.sum("play_count").alias("total"))
    top = top_n_per_group(
        counts, ["location"], [desc("play_count"), asc("artist_name")], top_n
    )
    shares = top.join(totals, "location").withColumn(
        "share", col("play_count") / col("total")
    )
    return shares.select("location", "position", "artist_name", "play_count", "share")


def catalog_long_tail(star: Star) -> DataFrame:
    """Count songs and plays per play-count band (0, 1+, 10+, 100+ and so on).

    ``cumulative_share`` is the fraction of plays in that band and all higher bands.
    """
    plays = star["songplays"].groupBy("song_id").agg(count("*").alias("play_count"))
    songs = star["songs"].filter(all_not_null("song_id")).select("song_id").distinct()
    per_song = songs.join(plays, "song_id", "left").fillna(0, "play_count")
    num_digits = length(col("play_count").cast("string"))
    band = when(col("play_count") > 0, rpad(lit("1"), num_digits, "0").cast("bigint"))
    bands = per_song.groupBy(band.otherwise(0).alias("band")).agg(
        count("*").alias("songs"), _sum_of_plays()
    )
    # A bigint has up to 19 digits, so these unpartitioned windows process at most 20 rows.
    running_total = F.sum("play_count").over(Window.orderBy(desc("band")))
    grand_total = F.sum("play_count").over(Window.partitionBy())
    return bands.withColumn("cumulative_share", try_divide(running_total, grand_total))


def _plays_per_report(star: Star, joins: StarJoins) -> DataFrame:
    """Expand each play to one row per standard report, with ``play_day`` or ``year``/``part``."""

    def build_period_struct(field: str) -> Column:
        year, part = (
            when(all_not_null("year", field), col(name)) for name in ("year", field)
        )
        return named_struct(report=field, year=year, part=part)

    fact_periods = array(
        named_struct(report="day", play_day=utc.to_utc_date("start_time")),
        named_struct(report="total", play_day=lit(None).cast("date")),
    )
    plays = star["songplays"].select(
        *_IDS, lit(1).alias("play_count"), inline(fact_periods)
    )
    week_month_plays = _join_time_fields(star, _IDS, joins).select(
        *_IDS,
        "play_count",
        inline(array(build_period_struct("week"), build_period_struct("month"))),
    )
    return plays.unionByName(week_month_plays, allowMissingColumns=True)


def _plays_per_track(star: Star, sample: bool = True, **periods: Column) -> DataFrame:
    plays = star["songplays"].withColumns({**periods, "play_count": lit(1)})
    return _count_tracks(plays, _build_track_joins(star, sample=sample), list(periods))


def _plays_per_stored_period(star: Star, fields: Sequence[str]) -> DataFrame:
    joins = _build_track_joins(star, fields)
    return _count_tracks(_join_time_fields(star, _IDS, joins), joins, fields)


def _build_track_joins(
    star: Star, time_fields: Sequence[str] = (), sample: bool = True
) -> StarJoins:
    dimensions = {
        "song_id": star["songs"].select("song_id", "title"),
        **_artist_dimension(star),
    }
    if time_fields:
        dimensions |= _time_dimension(star, time_fields)
    return StarJoins(star["songplays"], dimensions, sample)


def _artist_dimension(star: Star) -> dict[str, DataFrame]:
    return {
        "artist_id": star["artists"].select(
            "artist_id", col("name").alias("artist_name")
        )
    }


def _time_dimension(star: Star, fields: Sequence[str]) -> dict[str, DataFrame]:
    return {"start_time": star["time_table"].select("start_time", *fields)}


def _join_time_fields(
    star: Star, columns: Sequence[str], joins: StarJoins
) -> DataFrame:
    plays = star["songplays"].select("start_time", *columns, lit(1).alias("play_count"))
    return joins.weighted_join(plays, "start_time")


def _count_tracks(
    plays: DataFrame, joins: StarJoins, period_columns: Sequence[str]
) -> DataFrame:
    if not joins.is_broadcast("song_id"):
        plays = plays.groupBy(*period_columns, *_IDS).agg(_sum_of_plays())
    with_names = joins.weighted_join(joins.weighted_join(plays, "song_id"), "artist_id")
    return with_names.groupBy(*period_columns, *TRACK).agg(_sum_of_plays())


def _top_track(
    counts: DataFrame, period_columns: Sequence[str], count_alias: str
) -> DataFrame:
    top = first_per_group(counts, period_columns, _play_count_order()).orderBy(
        ascending(*reversed(period_columns))
    )
    return top.withColumnRenamed("play_count", count_alias)


def _play_count_order() -> list[Column]:
    return [desc("play_count"), *ascending(*TRACK)]


def _sum_of_plays() -> Column:
    return F.sum("play_count").alias("play_count")
