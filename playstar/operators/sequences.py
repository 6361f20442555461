"""Lag, lead and running sums over skewed groups that are too large for one task.

A standard window sorts each group in a single task. Here a large group is split into consecutive
slices, usually hourly. The window runs within each slice, and a second window over one summary row
per slice carries values across slice boundaries. The result matches the standard window. Unsplit
groups have a null slice and incur no extra cost.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from playstar.functions import utc
from playstar.operators.hot_keys import MAX_HOT_KEYS, find_hot_keys
from playstar.sources.scratch import materialize

SLICE = "_slice"


class SlicedFunction(Protocol):
    """A window function decomposed into within-slice and cross-slice steps."""

    def summary(self, sort_key: Column) -> Column:
        """Aggregate a slice's rows into the value that other slices need."""

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Compute the value carried into a slice from the other slice summaries in its group."""

    def value(self, carried: Column, row_window: WindowSpec) -> Column:
        """Compute a row's result from the rows in its slice and the carried value."""


@dataclass(frozen=True)
class Lag:
    """The previous row's value of a non-null column."""

    column: str

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.column, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lag(summary).over(slice_window)

    def value(self, carried: Column, row_window: WindowSpec) -> Column:
        return coalesce(lag(self.column).over(row_window), carried)


@dataclass(frozen=True)
class Lead:
    """The next row's value of a non-null column."""

    column: str

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.column, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return lead(summary).over(slice_window)

    def value(self, carried: Column, row_window: WindowSpec) -> Column:
        return coalesce(lead(self.column).over(row_window), carried)


@dataclass(frozen=True)
class NextGreater(Lead):
    """The next strictly greater value of the integer column that orders the rows."""

    def value(self, carried: Column, row_window: WindowSpec) -> Column:
        # In descending order the window frame only grows, which Spark evaluates in linear time.
        greater_window = row_window.orderBy(desc(self.column)).rangeBetween(
            Window.unboundedPreceding, -1
        )
        return coalesce(F.min(self.column).over(greater_window), carried)


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a non-null amount, including the current row."""

    amount: Column

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.amount)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(slice_window) - summary

    def value(self, carried: Column, row_window: WindowSpec) -> Column:
        running_window = row_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return coalesce(carried, lit(0)) + F.sum(self.amount).over(running_window)


def slice_by_hour(
    df: DataFrame, keys: Sequence[str], timestamp: Column | str
) -> DataFrame:
    """Slice large groups by hour and add a ``count`` of the input rows each row represents.

    Duplicate rows in large groups are collapsed first so they cannot overload a slice.
    """
    is_large = lit(_in_large_group(df, keys))
    deduplicated = df.filter(is_large).groupBy(df.columns).count()
    unsliced = df.filter(~is_large).withColumns({"count": lit(1), SLICE: lit(None)})
    return deduplicated.withColumn(SLICE, utc.epoch_hour(timestamp)).unionByName(
        unsliced
    )


def slice_adaptively(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Slice large groups by hour, or by range partition if an hourly slice is still too large.

    ``order`` must be unique and start with a timestamp. Range partitions are materialized so that
    every consumer sees the same boundaries.
    """
    is_large = _in_large_group(df, keys)
    hourly = df.withColumn(SLICE, when(lit(is_large), utc.epoch_hour(order[0])))
    if is_large is False or _in_large_group(hourly, [*keys, SLICE]) is False:
        return hourly
    partitioned = df.repartitionByRange(*keys, *order)
    return materialize(
        partitioned.withColumn(SLICE, when(lit(is_large), spark_partition_id()))
    )


def apply_sliced_window(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: SlicedFunction,
) -> DataFrame:
    """Add the named window columns per group. ``keys`` and ``order`` columns must be non-null."""
    row_window = Window.partitionBy(*keys, SLICE).orderBy(*order)
    slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    sort_key = struct(*order) if len(order) > 1 else col(order[0])

    summaries = sliced.filter(isnotnull(SLICE)).groupBy(*keys, SLICE)
    summaries = summaries.agg(
        *(function.summary(sort_key).alias(name) for name, function in columns.items())
    )
    carried = summaries.withColumns(
        {
            name: function.carry(col(name), slice_window)
            for name, function in columns.items()
        }
    )
    # This join leaves the rows partitioned by slice, so the window needs no further shuffle.
    return sliced.join(
        carried.hint("shuffle_hash"), [*keys, SLICE], "left"
    ).withColumns(
        {
            name: function.value(col(name), row_window)
            for name, function in columns.items()
        }
    )


def _in_large_group(df: DataFrame, keys: Sequence[str]) -> Column | bool:
    """Return a predicate matching the groups in ``df`` that would overload a task."""
    hot_keys = find_hot_keys(df, keys)
    if 0 < len(hot_keys) < MAX_HOT_KEYS:
        return hot_keys.parts(keys) > 1
    # Either there are no hot keys, or the list may be truncated and all groups count as large.
    return bool(hot_keys)
