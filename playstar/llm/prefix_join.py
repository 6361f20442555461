"""Join strings to all their prefixes in another table using a sort-merge range join.

The strings that start with a given prefix form an interval, and these intervals are either nested
or disjoint. Keys and interval endpoints are sorted together and processed in one sweep-line pass.
Window functions implement the stack of open intervals: its height is their running count, and the
entry at each level is the interval most recently opened at that level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    create_map,
    desc,
    explode,
    expr,
    get,
    last,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from playstar.operators.frames import get_shuffle_partitions

_RANGES_PER_TASK = 4
_MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 10
_MAX_SPLITTER_BYTES = 256
# This byte never occurs in UTF-8, so it sorts after every continuation of a prefix.
_UPPER_BOUND_SENTINEL = b"\xff"
_PUSH, _PROBE, _POP = 1, 0, -1


def with_matching_prefixes(
    df: DataFrame, key: Column, prefixes: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the values of the single-column ``prefixes`` that ``key`` starts with.

    Matches are ordered shortest first. Keys are range-partitioned into roughly equal row counts,
    and each prefix is replicated to every range its interval overlaps, so neither side is broadcast
    and one prefix may match any fraction of the rows. Equal keys fall in the same range, so keys
    should be mostly distinct to avoid skew.
    """
    probes = df.select(key.cast("binary").alias("position"), struct("*").alias("row"))
    splitters = _sample_splitters(probes)
    probes = probes.withColumns(
        {"range": _range_index(col("position"), splitters), "step": lit(_PROBE)}
    )
    endpoints = _explode_interval_endpoints(
        prefixes.toDF("prefix").distinct(), splitters
    )

    running_window = Window.partitionBy("range").orderBy("position", desc("step"))
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    height = F.sum("step").over(running_window)
    max_height = (
        endpoints.select(height.alias("height")).agg(F.max("height")).first()[0] or 1
    )

    def get_stack_entry(level: int) -> Column:
        pushed = when((col("step") == _PUSH) & (col("height") == level), col("prefix"))
        return last(pushed, ignorenulls=True).over(running_window)

    stack = F.slice(
        array(*map(get_stack_entry, range(1, max_height + 1))),
        1,
        col("height").cast("int"),
    )
    events = probes.unionByName(endpoints, allowMissingColumns=True).withColumn(
        "height", height
    )
    probe_results = events.withColumn("stack", stack).filter(col("step") == _PROBE)
    return probe_results.select("row.*", col("stack").alias(output_col))


def _explode_interval_endpoints(
    prefixes: DataFrame, splitters: list[bytes]
) -> DataFrame:
    start = col("prefix").cast("binary")
    end = concat(start, lit(_UPPER_BOUND_SENTINEL))
    ranges = sequence(_range_index(start, splitters), _range_index(end, splitters))
    endpoints = create_map(lit(_PUSH), start, lit(_POP), end)
    replicated = prefixes.withColumn("range", explode(ranges))
    return replicated.select(
        "prefix", "range", explode(endpoints).alias("step", "position")
    )


def _sample_splitters(probes: DataFrame) -> list[bytes]:
    """Return quantiles of a bounded sample. They only affect partition balance, not the result."""
    n_ranges = min(get_shuffle_partitions(probes) * _RANGES_PER_TASK, _MAX_RANGES)
    sample = probes.orderBy(xxhash64("position")).limit(n_ranges * _SAMPLES_PER_RANGE)
    keys = sample.select(substring("position", 1, _MAX_SPLITTER_BYTES)).collect()
    return sorted(bytes(key) for (key,) in keys)[::_SAMPLES_PER_RANGE] or [b""]


def _range_index(position: Column, splitters: list[bytes]) -> Column:
    """Count the splitters less than or equal to ``position`` using binary search."""
    boundaries = expr(
        "array(" + ", ".join(f"X'{splitter.hex()}'" for splitter in splitters) + ")"
    )
    strides = array(
        *(lit(1 << bit) for bit in reversed(range(len(splitters).bit_length())))
    )

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(boundaries, index + stride - 1) <= position
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(strides, lit(0), advance)
