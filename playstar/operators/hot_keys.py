"""Detect hot keys: skewed keys that have too many rows for one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, desc, explode, lit, when, xxhash64

from playstar.operators.frames import get_shuffle_partitions, union_all

SAMPLE_FRACTION = 0.01
MAX_HOT_KEYS = 2_000
MIN_HOT_ROWS = 2_000
PARTS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key, by key hash. Falsy if there are no hot keys.

    This only affects how work is distributed. Misclassifying a key never changes the result.
    """

    parts_by_hash: Mapping[int, int]

    def __len__(self) -> int:
        return len(self.parts_by_hash)

    def parts(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for the row's key, or 1 if it is not hot."""
        column = lit(1)
        for num_salts in sorted(set(self.parts_by_hash.values())):
            hashes = [
                key_hash for key_hash, n in self.parts_by_hash.items() if n == num_salts
            ]
            column = when(xxhash64(*keys).isin(hashes), num_salts).otherwise(column)
        return column


def find_hot_keys(frame: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Use a sample to find the most frequent keys that each fill at least half a shuffle partition.

    Each key gets salt buckets in proportion to its row count, rounded up to a power of two to limit
    the number of distinct bucket counts.
    """
    return _find_hot_keys_per_join([_sample(frame, {0: keys})], 1)[0]


def find_hot_values(frame: DataFrame, columns: Sequence[str]) -> dict[str, HotKeys]:
    """Find hot keys as in :func:`find_hot_keys` for each column separately, in a single scan."""
    joins = {join_id: [column] for join_id, column in enumerate(columns)}
    return (
        dict(zip(columns, _find_hot_keys_per_join([_sample(frame, joins)], len(joins))))
        if joins
        else {}
    )


def find_hot_join_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> dict[str, HotKeys]:
    """Find hot keys on both sides of each join, by join key, scanning the fact table only once."""
    joins = {join_id: [key] for join_id, key in enumerate(dimensions)}
    if not joins:
        return {}
    dimension_samples = [
        _sample(dimensions[key], {join_id: [key]}) for join_id, (key,) in joins.items()
    ]
    return dict(
        zip(
            dimensions,
            _find_hot_keys_per_join(
                [_sample(fact, joins), *dimension_samples], len(joins)
            ),
        )
    )


def _sample(frame: DataFrame, joins: Mapping[int, Sequence[str]]) -> DataFrame:
    """Sample the rows and return the ``join`` ID and key ``hash`` for each row and join."""
    projected = frame.select(*{key for keys in joins.values() for key in keys})
    map_args = [
        arg
        for join_id, keys in joins.items()
        for arg in (lit(join_id), xxhash64(*keys))
    ]
    entries = explode(create_map(map_args)).alias("join", "hash")
    return projected.sample(SAMPLE_FRACTION, seed=0).select(entries)


def _find_hot_keys_per_join(samples: Sequence[DataFrame], joins: int) -> list[HotKeys]:
    # The second grouping set adds each join's total sample size as a row with a null hash.
    counts = (
        union_all(samples)
        .groupingSets([["join", "hash"], ["join"]], "join", "hash")
        .count()
    )
    frequent = counts.filter(col("count") >= MIN_HOT_ROWS * SAMPLE_FRACTION)
    top_counts = frequent.orderBy(desc("count")).take(joins * (MAX_HOT_KEYS + 1))

    def build_hot_keys(join_id: int) -> HotKeys:
        counts_by_hash = {
            key_hash: count for join, key_hash, count in top_counts if join == join_id
        }
        rows_per_task = counts_by_hash.pop(None, 0) / get_shuffle_partitions(counts)
        return HotKeys(
            {
                key_hash: 2
                ** math.ceil(math.log2(PARTS_PER_TASK * count / rows_per_task))
                for key_hash, count in counts_by_hash.items()
                if count >= rows_per_task / 2 > 0
            }
        )

    return [build_hot_keys(join_id) for join_id in range(joins)]
