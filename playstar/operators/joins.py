"""Fact-to-dimension joins that handle skew, such as one song accounting for a third of the facts.

Dimensions grow with the data, so each is broadcast only after a size check. Above the threshold,
fact rows with hot keys are salted across many tasks. Adaptive skew join handling alone is not
enough: it is disabled in stateful streaming queries, and it skips a join whose other side comes
directly from an aggregation on the join key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from playstar.operators.frames import (
    broadcast_limit,
    estimate_size_bytes,
    fits_broadcast,
)
from playstar.operators.hot_keys import (
    HotKeys,
    find_hot_join_keys,
    find_hot_keys,
    find_hot_values,
)

_BROADCAST_SIZE_RATIO = 1 / 8


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run a skew-aware ``facts.join(dimension, keys, how)`` as an inner, left, semi or anti join.

    Hot keys are detected in ``profile``, which defaults to ``facts``. Pass their source table
    instead if it is cheaper to scan. This affects only how work is distributed, never the result.
    See :func:`salted_join` for ``tasks``.
    """
    profile = facts if profile is None else profile
    if _should_broadcast(dimension, profile):
        # Without the hint, Spark may replan at runtime and shuffle the facts without salting.
        return facts.join(broadcast(dimension), list(keys), how)
    hot_keys = HotKeys({}) if fits_broadcast(profile) else find_hot_keys(profile, keys)
    return salted_join(facts, dimension, keys, hot_keys, how, tasks)


def lookup_dimensions(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], how: str
) -> DataFrame:
    """Join each dimension on its key as in :func:`lookup`, sampling the facts only once."""
    shuffle_keys = [
        key for key, dim in dimensions.items() if not _should_broadcast(dim, facts)
    ]
    hot_keys = {} if fits_broadcast(facts) else find_hot_values(facts, shuffle_keys)
    joined = facts
    for key, dimension in dimensions.items():
        if key in hot_keys:
            joined = salted_join(joined, dimension, [key], hot_keys[key], how)
        else:
            joined = lookup(joined, dimension, [key], how, profile=facts)
    return joined


def shuffled_lookup(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join as in :func:`lookup` without broadcasting, for inputs expanded by ``explode``.

    Spark estimates their size from the source, regardless of how many rows ``explode`` produces.
    """
    hot_keys = HotKeys({}) if fits_broadcast(facts) else find_hot_keys(facts, keys)
    return salted_join(facts, dimension.hint("merge"), keys, hot_keys, how)


class StarJoins:
    """Inner joins from one fact table to several dimensions, sharing one sample of the fact table.

    ``dimensions`` maps each join key to its dimension. If ``sample`` is False, or the fact table is
    too small for any key to overload a task, nothing is scanned in advance and skew is left to
    adaptive query execution.
    """

    def __init__(
        self, fact: DataFrame, dimensions: Mapping[str, DataFrame], sample: bool = True
    ) -> None:
        self.dimensions = dimensions
        large_dims = {
            k: dim for k, dim in dimensions.items() if not _should_broadcast(dim, fact)
        }
        self._hot = dict.fromkeys(large_dims, HotKeys({}))
        if sample and not fits_broadcast(fact):
            self._hot = find_hot_join_keys(fact, large_dims)

    def is_broadcast(self, key: str) -> bool:
        """Return True if the dimension for this join key is broadcast."""
        return key not in self._hot

    def join(self, facts: DataFrame, key: str) -> DataFrame:
        """Join ``facts``, derived from the fact table, to the dimension for ``key``."""
        if self.is_broadcast(key):
            return facts.join(broadcast(self.dimensions[key]), key)
        return salted_join(facts, self.dimensions[key], [key], self._hot[key])

    def weighted_join(
        self, counts: DataFrame, key: str, weight_col: str = "play_count"
    ) -> DataFrame:
        """Join pre-aggregated rows, each representing ``weight_col`` facts, as in :meth:`join`.

        Duplicate dimension rows multiply the weight instead of fanning out the rows, so sums match
        those of a plain join regardless of how many duplicates the dimension has.
        """
        dimension = self.dimensions[key]
        if self.is_broadcast(key):
            joined = counts.join(broadcast(_collapse_duplicates(dimension)), key)
        else:
            # Without hot keys, partitioning by key lets deduplication and the join share a shuffle.
            prepared = dimension if self._hot[key] else dimension.repartition(key)
            joined = salted_join(
                counts,
                _collapse_duplicates(prepared).hint("merge"),
                [key],
                self._hot[key],
            )
        return joined.withColumn(weight_col, col(weight_col) * col("_copies")).drop(
            "_copies"
        )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Join after salting each hot key's fact rows and replicating its dimension rows per salt.

    Spark sizes a join by its input. For a join that outputs far more rows than it reads, set
    ``tasks`` to fix the partition count, which prevents both partition coalescing and conversion to
    a broadcast join.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on).hint("merge")
        return left.join(right, on, how)

    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A '{how}' join would repeat the salted rows of the dimension."
        )
    if not hot_keys:
        return join(facts, dimension, list(keys))
    num_salts = hot_keys.parts(keys)
    # The partition ID spreads exact duplicates. Unlike rand(), this gives the same salts on retry.
    row_hash = F.hash(*facts.columns, spark_partition_id())
    salted = facts.withColumn("_salt", pmod(row_hash, num_salts))
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def _should_broadcast(dimension: DataFrame, facts: DataFrame) -> bool:
    """Return True if the dimension is within the threshold and worth broadcasting.

    A broadcast is built by a single thread, so it only pays off if the dimension is tiny or far
    smaller than the facts.
    """
    size = estimate_size_bytes(dimension)
    limit = broadcast_limit(dimension)
    if size > limit:
        return False
    return (
        size <= limit * _BROADCAST_SIZE_RATIO
        or size / _BROADCAST_SIZE_RATIO <= estimate_size_bytes(facts)
    )


def _collapse_duplicates(frame: DataFrame) -> DataFrame:
    return frame.groupBy(frame.columns).agg(count("*").alias("_copies"))
