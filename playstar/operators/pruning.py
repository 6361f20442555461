"""Prune historical data to the time ranges that a new batch can affect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from playstar.functions.rows import all_not_null
from playstar.functions.utc import DAY_MS

MAX_SPANS = 16


def find_covering_time_ranges(
    batch: DataFrame, epoch_ms_col: str
) -> list[tuple[int, int]]:
    """Return up to ``MAX_SPANS`` [start, end) ranges of whole UTC days that cover the batch.

    A filter on these ranges is pushed down to the Parquet scan. A single min/max range is not
    enough: one outlier from 1970 would defeat pruning. Only distinct days are collected.
    """
    batch_days = batch.filter(all_not_null(epoch_ms_col)).select(
        floor(col(epoch_ms_col) / DAY_MS)
    )
    days = sorted(day for (day,) in batch_days.distinct().collect())
    gaps = [
        (next_day - prev_day, prev_day, next_day)
        for prev_day, next_day in zip(days, days[1:])
    ]
    largest_gaps = sorted((gap for gap in gaps if gap[0] > 1), reverse=True)[
        : MAX_SPANS - 1
    ]
    start_days = sorted(days[:1] + [next_day for _, _, next_day in largest_gaps])
    end_days = sorted(days[-1:] + [prev_day for _, prev_day, _ in largest_gaps])
    return [
        (start * DAY_MS, (end + 1) * DAY_MS) for start, end in zip(start_days, end_days)
    ]
