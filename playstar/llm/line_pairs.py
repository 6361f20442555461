"""Generate near-duplicate candidate pairs from lines that share a blocking key.

Small buckets are expanded into pairs locally. A large bucket, such as one for a frequent phrase,
has far more pairs than lines, so its lines are shuffled instead, in tiles of bounded size. Each
task compares all pairs within its tiles and returns only matching edges. This is quadratic in the
number of unrelated lines in the bucket, but costs only microseconds per pair and misses no pairs.

Each bucket member has either its line length (``chars``) and key positions (``low`` and ``high``)
or its SimHash prefix (``head``). Missing features default to zero, which passes their filter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from playstar.llm.arrays import indices_within_groups, slices_by_size, is_run_start
from playstar.llm.corpus import COMPACT_PARQUET_OPTIONS, store
from playstar.llm.edit_similarity import similar_pairs
from playstar.llm.text import to_string_list
from playstar.operators.frames import get_shuffle_partitions
from playstar.sources.scratch import release

CANDIDATE_SCHEMA = (
    "bucket long, node long, chars int, low int, high int, head long, a long, b long"
)

_FEATURE_DTYPES = {
    "chars": np.int32,
    "low": np.int32,
    "high": np.int32,
    "head": np.int64,
}
_SMALL_BUCKET_SIZE = 8
_LINES_PER_SLICE = 2_000
_CHARS_PER_TASK = 1 << 23
_PAIRS_PER_BATCH = 1 << 20
# Overhead of a member's numeric columns, expressed in characters of line text.
_CHARS_PER_MEMBER = 64


@dataclass(frozen=True)
class MatchRule:
    """Minimum edit similarity (``percent``) and maximum Hamming distance of SimHash prefixes."""

    percent: int
    max_distance: int

    def allows(
        self, members: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that pass the Hamming distance, length and position filters.

        The length difference and the key's shift must both be within the allowed edit distance.
        """
        lengths, low, high, prefix = (members[name] for name in _FEATURE_DTYPES)
        x_len, y_len = lengths[x], lengths[y]
        min_edits = np.maximum(
            np.abs(x_len - y_len), np.maximum(low[x] - high[y], low[y] - high[x])
        )
        is_close = (
            np.bitwise_count((prefix[x] ^ prefix[y]).view(np.uint64))
            <= self.max_distance
        )
        max_edits = (
            np.maximum(x_len, y_len).astype(np.int64) * (100 - self.percent) // 100
        )
        return is_close & (min_edits <= max_edits)


def pairs_or_members(found: np.ndarray, rule: MatchRule) -> pa.Table:
    """Return pairs (``a``, ``b``) for small buckets and member rows for large ones.

    The output follows :data:`CANDIDATE_SCHEMA`. ``found`` holds one task's records with shared
    keys. A bucket with an ``is_shared`` record may span tasks, so it is treated as large.
    """
    found = found.take(np.argsort(found["key"]))
    members = {"bucket": found["key"].copy(), "node": found["owner"].copy()}
    for name, dtype in _FEATURE_DTYPES.items():
        has_feature = name in found.dtype.names
        members[name] = (
            found[name].copy() if has_feature else np.zeros(len(found), dtype)
        )
    bucket = np.cumsum(is_run_start(members["bucket"])) - 1
    sizes = np.bincount(bucket)
    is_large = sizes > _SMALL_BUCKET_SIZE
    is_large[bucket[found["is_shared"]]] = True
    in_large_bucket = is_large[bucket]

    pair_counts = indices_within_groups(sizes) * ~in_large_bucket
    x = np.repeat(np.arange(len(found)), pair_counts)
    y = x - 1 - indices_within_groups(pair_counts)
    is_candidate = rule.allows(members, x, y)
    endpoints = members["node"][x[is_candidate]], members["node"][y[is_candidate]]
    pairs = pa.table({"a": np.minimum(*endpoints), "b": np.maximum(*endpoints)})
    member_rows = pa.table(
        {name: values[in_large_bucket] for name, values in members.items()}
    )
    return pa.concat_tables([member_rows, pairs], promote_options="default")


def find_cross_component_edges(
    members: DataFrame, node_lines: DataFrame, rule: MatchRule, batch_chars: int
) -> list[DataFrame]:
    """Find edges (``a``, ``b``) connecting all components with near-duplicates in the same bucket.

    ``members`` includes each member's component ``root`` and key ``family``, and ``node_lines``
    maps each ``node`` to its ``line``. Returns one materialised DataFrame per batch. Each batch
    shuffles about ``batch_chars`` characters.
    """
    tiles = _assign_tiles(members)
    weights = node_lines.select("node", col("chars").alias("weight"))
    chars = tiles.join(weights.hint("shuffle_hash"), "node")
    chars = chars.agg(F.sum(col("weight") + _CHARS_PER_MEMBER)).first()[0] or 0
    n_batches = math.ceil(chars / batch_chars)
    edge_dfs = []
    for batch_id in range(n_batches):
        n_tasks = max(
            get_shuffle_partitions(tiles),
            math.ceil(chars / n_batches / _CHARS_PER_TASK),
        )
        batch = tiles.filter(pmod("tile", lit(n_batches)) == batch_id)
        batch = batch.withColumn("task", pmod(F.hash("tile"), lit(n_tasks))).hint(
            "shuffle_hash"
        )
        by_task = batch.join(node_lines.select("node", "line"), "node").repartitionById(
            n_tasks, "task"
        )
        edges = by_task.groupBy("task").applyInArrow(
            lambda t: _find_spanning_edges(t, rule), "a long, b long"
        )
        edge_dfs.append(store(edges))
    release(tiles)
    return edge_dfs


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to its tiles, where a ``tile`` is a pair of slices of a bucket.

    Members outside the largest component fill the first slices. Each ``probes`` the targets in its
    own slice and later slices, so the largest component is never compared with itself.

    A phrase produces several consecutive keys. Two members with the same ``context`` also share the
    previous key at the same relative offset, so that key's bucket handles their comparison.
    """
    line_window = Window.partitionBy("node", "family").orderBy("low", "bucket")
    deltas = [col(name) - lag(name).over(line_window) for name in ("low", "high")]
    context = xxhash64(coalesce(lag("bucket").over(line_window), "node"), *deltas)
    columns = ["node", "root", *_FEATURE_DTYPES]
    members = store(
        members.select("bucket", *columns, context.alias("context")),
        **COMPACT_PARQUET_OPTIONS,
    )
    buckets = members.groupBy("bucket", "root").agg(
        count("*").alias("count"),
        F.min("context").alias("least"),
        F.max("context").alias("most"),
    )
    buckets = buckets.groupBy("bucket").agg(
        max_by("root", "count").alias("main"),
        ceil((F.sum("count") - F.max("count")) / _LINES_PER_SLICE).alias(
            "outer_slices"
        ),
        ceil(F.max("count") / _LINES_PER_SLICE).alias("main_slices"),
        (F.min("least") < F.max("most")).alias("has_own_pairs"),
    )
    buckets = store(buckets.filter("has_own_pairs AND outer_slices > 0"))

    n_outer = col("outer_slices")
    n_main = col("main_slices")
    node_hash = xxhash64("node")
    is_outer = expr("root != main")
    slice_id = when(is_outer, pmod(node_hash, n_outer)).otherwise(
        n_outer - 1 + pmod(node_hash, n_main)
    )
    last_slice = when(is_outer, n_outer + n_main - 2).otherwise(n_outer - 1)
    replicated = members.join(buckets, "bucket").withColumn(
        "other", explode(sequence(lit(0), last_slice))
    )
    other_slice = col("other")
    tiles = replicated.select(
        xxhash64(
            "bucket", least(slice_id, other_slice), greatest(slice_id, other_slice)
        ).alias("tile"),
        (is_outer & (slice_id <= other_slice)).alias("probes"),
        (slice_id >= other_slice).alias("is_target"),
        "context",
        *columns,
    )
    tiles = store(tiles, **COMPACT_PARQUET_OPTIONS)
    release(members, buckets)
    return tiles


def _find_spanning_edges(rows: pa.Table, rule: MatchRule) -> pa.Table:
    """Compare the lines within each tile and return one edge per merge of two components.

    Pairs are verified in growing batches so early merges prune comparisons among near-duplicates.
    """
    members = {
        name: rows[name].to_numpy() for name in rows.column_names if name != "line"
    }
    lines = to_string_list(rows["line"])
    components = np.unique(members["root"], return_inverse=True)[1]
    edges, batch_size = [], 4 * len(rows)
    for pairs in _prioritize_representative_pairs(
        _iter_candidate_pairs(members, rule), components
    ):
        while (pairs := pairs[:, components[pairs[0]] != components[pairs[1]]]).size:
            in_batch = (
                np.arange(pairs.shape[1]) % math.ceil(pairs.shape[1] / batch_size) == 0
            )
            batch = pairs[:, in_batch]
            pairs = pairs[:, ~in_batch]
            batch_size = 4 * batch_size
            components, merge_edges = _merge_components(
                components, batch[:, similar_pairs(lines, *batch, rule.percent)]
            )
            edges += merge_edges
        batch_size = min(batch_size, _PAIRS_PER_BATCH)
    a, b = members["node"][np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _prioritize_representative_pairs(
    batches: Iterator[np.ndarray], components: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each batch in two parts: one representative per pair of components, then the rest."""
    for pairs in batches:
        labels = components[pairs]
        _, first_idx = np.unique(
            labels.min(axis=0) * len(components) + labels.max(axis=0), return_index=True
        )
        yield pairs[:, first_idx]
        yield np.delete(pairs, first_idx, axis=1)


def _merge_components(
    components: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, list[list[int]]]:
    """Run union-find and return each row's new component and the edges that caused a merge."""
    parents = list(range(len(components)))
    merge_edges = []

    def find_root(component: int) -> int:
        while parents[component] != component:
            parents[component] = parents[parents[component]]
            component = parents[component]
        return component

    for edge, (left, right) in zip(edges.T.tolist(), components[edges].T.tolist()):
        if (left := find_root(left)) != (right := find_root(right)):
            parents[left] = right
            merge_edges.append(edge)
    return (
        np.array([find_root(component) for component in components.tolist()]),
        merge_edges,
    )


def _iter_candidate_pairs(
    members: dict[str, np.ndarray], rule: MatchRule
) -> Iterator[np.ndarray]:
    """Yield batches of candidate pairs as row indices. Targets are looked up by line length."""
    is_probe, root, context = (members[name] for name in ("probes", "root", "context"))
    lengths = members["chars"].astype(np.int64)
    tile = np.unique(members["tile"], return_inverse=True)[1] << 32
    order = np.argsort(tile | lengths)
    probes = order[is_probe[order]]
    targets = order[members["is_target"][order]]
    max_lengths = (
        np.minimum(lengths * 100 // rule.percent, 2**31) if rule.percent else 2**31
    )
    target_keys = (tile | lengths)[targets]
    starts = np.searchsorted(
        target_keys, (tile | lengths * rule.percent // 100)[probes]
    )
    counts = (
        np.searchsorted(target_keys, (tile | max_lengths)[probes], side="right")
        - starts
    )
    # When two members can probe each other, only the one with the smaller root emits the pair.
    rank = np.where(is_probe, root, np.iinfo(np.int64).max)

    pending = []
    for chunk in slices_by_size(counts, _PAIRS_PER_BATCH // 8):
        x = np.repeat(probes[chunk], counts[chunk])
        y = targets[
            np.repeat(starts[chunk], counts[chunk])
            + indices_within_groups(counts[chunk])
        ]
        candidates = np.flatnonzero((root[x] < rank[y]) & (context[x] != context[y]))
        candidates = candidates[rule.allows(members, x[candidates], y[candidates])]
        pending.append(np.stack([x[candidates], y[candidates]]))
        if (
            chunk.stop == len(probes)
            or sum(part.size for part in pending) >= _PAIRS_PER_BATCH
        ):
            yield np.concatenate(pending, axis=1)
            pending = []
