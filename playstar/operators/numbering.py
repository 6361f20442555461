"""Assign consecutive row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    unix_millis,
)

from playstar.functions import utc
from playstar.functions.rows import ascending
from playstar.operators.frames import get_shuffle_partitions
from playstar.operators.hot_keys import MIN_HOT_ROWS
from playstar.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in these low bits, the partition id above them.
_PLACE_BITS = 33
_UNKNOWN_TIME = 2**62
_TASKS_PER_SLICE_OF_AN_HOUR = 100
_MAX_SLICES = 1_000_000
_MIN_ROWS_PER_TASK = 50_000


def number_rows(
    df: DataFrame, name: str, order: Sequence[Column] = (), start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers from ``start``, following ``order`` if given.

    A row's number is its index within its partition plus the size of all preceding partitions. The
    indexes are materialized before counting because a recomputed sort may choose different range
    boundaries. Only the partition sizes are collected to the driver.
    """
    columns = df.columns
    if order:
        # The extra sort key lets range partitioning split a long run of equal rows.
        df = df.withColumn("_origin", spark_partition_id()).orderBy(*order, "_origin")
    indexed = materialize(
        df.select(*columns, monotonically_increasing_id().alias("_place"))
    )

    partition_id = shiftright("_place", _PLACE_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=start
    )
    offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    row_number = offset + col("_place").bitwiseAND((1 << _PLACE_BITS) - 1)
    return indexed.select(row_number.alias(name), *columns)


def number_in_time_order(df: DataFrame, name: str) -> DataFrame:
    """Number rows in ascending order of all columns. The first column must be a timestamp.

    This avoids materializing the table: it is shuffled once and comes out in time order. Rows are
    counted per time slice, with shorter slices at higher parallelism. Each task ranks a contiguous
    range of slices, offset by the row count of all preceding ones. These counts are collected and
    broadcast. Falls back to :func:`number_rows` if there are too many slices or one slice would
    overload a task.
    """
    time_col = df.columns[0]
    order = ascending(*df.columns)
    num_tasks = get_shuffle_partitions(df)
    slice_ms = utc.HOUR_MS // (1 + num_tasks // _TASKS_PER_SLICE_OF_AN_HOUR)
    time_slice = coalesce(floor(unix_millis(time_col) / slice_ms), lit(_UNKNOWN_TIME))
    sliced = df.withColumn("_slice", time_slice)
    slices = (
        sliced.groupBy("_slice")
        .count()
        .orderBy("_slice")
        .limit(_MAX_SLICES + 1)
        .toArrow()
    )
    sizes = slices["count"].to_numpy()
    has_time = slices["_slice"].to_numpy() != _UNKNOWN_TIME
    target_rows = max(sizes.sum() // num_tasks + 1, MIN_HOT_ROWS)
    if len(slices) > _MAX_SLICES or sizes[has_time].max(initial=0) > target_rows:
        return number_rows(df, name, order)

    offsets = sizes.cumsum() - sizes
    _, task_starts, task_ids = np.unique(
        offsets // max(target_rows, _MIN_ROWS_PER_TASK),
        return_index=True,
        return_inverse=True,
    )
    assignments = {
        "_slice": slices["_slice"],
        "_task": task_ids.astype("i4"),
        "_earlier": offsets[task_starts][task_ids],
    }
    assigned = sliced.join(
        broadcast(df.sparkSession.createDataFrame(pa.table(assignments))), "_slice"
    )
    row_number = col("_earlier") + F.row_number().over(
        Window.partitionBy("_task").orderBy(order)
    )

    def add_row_numbers(rows: DataFrame) -> DataFrame:
        repartitioned = rows.repartitionById(max(len(task_starts), 1), "_task")
        return repartitioned.select(row_number.alias(name), *df.columns)

    if sizes[~has_time].sum() <= target_rows:
        return add_row_numbers(assigned)
    null_time_rows = number_rows(
        df.filter(isnull(time_col)), name, order, int(sizes[has_time].sum()) + 1
    )
    return add_row_numbers(assigned.filter(isnotnull(time_col))).union(null_time_rows)
