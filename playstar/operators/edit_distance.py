"""Find the nearest string by edit distance without comparing all pairs.

If a string is split into ``d + 1`` disjoint segments, ``d`` edits leave at least one unchanged.
Strings are therefore joined on equal segments, and distances are computed only for those candidate
pairs. No match within the maximum distance is missed.
See Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins", VLDB 2012.

When many strings share a segment, as numbered titles do, their bucket is split again. Removing the
shared segment preserves the edit distance, so the remainders are segmented over the span in which
the reference strings differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    left,
    levenshtein,
    lit,
    reverse,
    sequence,
    split,
    substr,
    xxhash64,
    zip_with,
)

from playstar.operators.frames import union_all
from playstar.operators.joins import shuffled_lookup
from playstar.operators.ranking import first_per_group
from playstar.sources.scratch import materialize

BUCKET_SPLIT_THRESHOLD = 32


def find_nearest_text(
    queries: DataFrame,
    reference: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_distance: int,
) -> DataFrame:
    """Add the ``nearest`` reference string with the same keys, and its ``distance``, to each query.

    Both inputs must hold distinct, non-null (keys, text) pairs. Ties are broken lexicographically.
    Rows with no match within ``max_distance`` are dropped.
    """
    pairs = generate_candidate_pairs(queries, reference, keys, text_col, max_distance)
    with_distance = pairs.withColumn(
        "distance", levenshtein(text_col, "nearest", max_distance)
    )
    matches = with_distance.filter(col("distance") >= 0)
    return first_per_group(
        matches, [*keys, text_col], [asc("distance"), asc("nearest")]
    )


def generate_candidate_pairs(
    queries: DataFrame,
    reference: DataFrame,
    keys: Sequence[str],
    text_col: str,
    max_distance: int,
) -> DataFrame:
    """Pair queries with the reference strings (``nearest``) that may be within ``max_distance``."""
    initial_columns = {
        "rest": col(text_col),
        "bucket": lit(0),
        "head": lit(0),
        "tail": lit(0),
    }
    index = (
        reference.select(*keys, text_col)
        .withColumns(initial_columns)
        .withColumnRenamed(text_col, "nearest")
    )
    length_diff = explode(sequence(lit(-max_distance), lit(max_distance)))
    probes = queries.withColumns(initial_columns).withColumn("growth", length_diff)
    bucket_keys, pairs = [*keys, "bucket"], []
    while True:
        index = _split_buckets(index, max_distance, growth=None)
        probes = _split_buckets(probes, max_distance, growth=col("growth"))
        oversized = _find_oversized_buckets(index, bucket_keys, max_distance)
        if oversized.isEmpty():
            pairs.append(shuffled_lookup(probes, index.drop("rest"), bucket_keys))
            return union_all(
                frame.select(*queries.columns, "nearest") for frame in pairs
            )
        oversized = materialize(oversized)
        leaf_index = shuffled_lookup(index, oversized, bucket_keys, "left_anti")
        pairs.append(shuffled_lookup(probes, leaf_index.drop("rest"), bucket_keys))
        index = materialize(shuffled_lookup(index, oversized, bucket_keys))
        probes = materialize(shuffled_lookup(probes, oversized, bucket_keys).distinct())


def _split_buckets(
    frame: DataFrame, max_distance: int, growth: Column | None
) -> DataFrame:
    """Segment ``rest`` between its ``head`` and ``tail``, returning a row per segment and shift.

    Each row's segment is removed from ``rest`` and hashed into ``bucket``. A query is segmented
    like a reference string that is ``growth`` characters shorter. Some unchanged segment ``i`` has
    at most ``i`` edits before it, which bound its shift, and at most ``max_distance - i`` after it.
    """
    part = col("part")
    shift = col("shift")
    prefix_length = col("head")
    frame = frame.withColumn("part", explode(sequence(lit(0), lit(max_distance))))
    if growth is None:
        frame = frame.withColumn("shift", lit(0))
        length = F.length("rest")
    else:
        frame = frame.withColumn("shift", explode(sequence(-part, part)))
        frame = frame.filter(F.abs(growth - shift) <= max_distance - part)
        length = F.length("rest") - growth
    width = length - prefix_length - col("tail")
    start, end = (
        prefix_length + shift + floor(p * width / (max_distance + 1))
        for p in (part, part + 1)
    )
    segment = substr("rest", (start + 1).cast("int"), (end - start).cast("int"))
    remainder = concat(
        left("rest", start.cast("int")), substr("rest", (end + 1).cast("int"))
    )
    bucketed = frame.withColumns(
        {"bucket": xxhash64("bucket", length, part, segment), "rest": remainder}
    )
    return bucketed.drop("part", "shift", "head", "tail")


def _find_oversized_buckets(
    index: DataFrame, bucket_keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Return the buckets to split, with common prefix (``head``) and suffix (``tail``) lengths.

    A bucket is skipped if its remainders differ only within a span of at most ``max_distance``
    characters, as they are then all within that distance of each other.
    """

    def common_prefix_length(text: Column) -> Column:
        min_chars = split(F.min(text), "")
        max_chars = split(F.max(text), "")
        return (
            array_position(zip_with(min_chars, max_chars, lambda a, b: a == b), False)
            - 1
        )

    bucket_stats = index.groupBy(*bucket_keys).agg(
        count("*").alias("size"),
        common_prefix_length(col("rest")).alias("head"),
        common_prefix_length(reverse("rest")).alias("tail"),
        F.max(F.length("rest")).alias("length"),
    )
    should_split = (col("size") > BUCKET_SPLIT_THRESHOLD) & (
        expr("length - head - tail") > max_distance
    )
    return bucket_stats.filter(should_split).select(*bucket_keys, "head", "tail")
