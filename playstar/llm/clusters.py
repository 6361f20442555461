"""Cluster bucketed candidates into connected components without comparing all pairs in a bucket.

Each node is first compared with one leader node, which resolves a cluster of near-duplicates with
one comparison per member. If many nodes remain unmatched, as when two clusters share buckets, a new
leader is selected among them. Only buckets that still span multiple components need further
comparisons, and those skip pairs within the largest component.

Per-bucket counts are materialized before being joined back, so that adaptive query execution can
split the skewed join for a hot bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    struct,
)

from playstar.llm.corpus import store
from playstar.operators.components import find_connected_components
from playstar.sources.scratch import release

_LINKS_PER_TASK = 1_000_000
_LARGE_CROWD = 500
# Keep selecting new leaders while each round leaves at most this fraction of the previously
# unmatched members of large buckets.
_WORTHWHILE_SHARE = 0.95


def cluster_candidates(
    members: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    find_remaining_edges: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``node`` and ``root`` for the components of verified pairs, omitting root nodes.

    ``members`` has ``bucket`` and ``node`` columns. ``verify_pairs`` filters candidate pairs
    (``a``, ``b``) to true matches. ``find_remaining_edges`` finds the edges between components in
    the output of :func:`find_unresolved_members`.
    """
    members = store(members)
    candidates = _drop_singleton_buckets(members)
    release(members)
    roots = connected_components(verify_pairs(_leader_pairs(candidates)))
    unresolved = find_unresolved_members(
        with_root(candidates.select(members.columns), roots)
    )
    release(candidates)
    roots, unresolved = _cluster_large_buckets(
        roots, unresolved, members.columns, verify_pairs
    )
    final_roots = connected_components(find_remaining_edges(unresolved).union(roots))
    release(unresolved, roots)
    return final_roots


def cluster_by_leaders(
    members: DataFrame,
    verify_pairs: Callable[[DataFrame], DataFrame],
    extra_pairs: DataFrame,
) -> DataFrame:
    """Run the leader rounds of :func:`cluster_candidates`, leaving remaining edges to the caller.

    ``members`` is scanned twice, after which only large buckets are processed. ``extra_pairs``
    holds additional candidates, which are verified in the first round.
    """
    columns = ["bucket", "node"]
    candidates = _drop_singleton_buckets(members.select(columns))
    roots = connected_components(
        verify_pairs(_leader_pairs(candidates).union(extra_pairs))
    )
    large_buckets = candidates.filter(col("count") > _LARGE_CROWD).select(columns)
    unresolved = find_unresolved_members(with_root(large_buckets, roots))
    release(candidates)
    roots, unresolved = _cluster_large_buckets(roots, unresolved, columns, verify_pairs)
    release(unresolved)
    return roots


def find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one ``root``.

    Adds the bucket's ``size``, component count (``groups``) and largest component (``main``).
    """
    members = store(members)
    buckets = members.groupBy("bucket", "root").count().groupBy("bucket")
    buckets = buckets.agg(
        F.sum("count").alias("size"),
        count("*").alias("groups"),
        max_by("root", "count").alias("main"),
    )
    unresolved_buckets = store(buckets.filter("groups > 1"))
    unresolved = store(members.join(unresolved_buckets, "bucket"))
    release(members, unresolved_buckets)
    return unresolved


def cross_component_pairs(
    unresolved: DataFrame, pair_filter: Column | bool = True
) -> DataFrame:
    """Return distinct pairs of nodes that share a bucket but belong to different components.

    ``unresolved`` is the output of :func:`find_unresolved_members`. ``pair_filter`` is an extra
    join predicate on the two sides, aliased ``x`` and ``y``.
    """
    unmatched = unresolved.filter("root != main").alias("x")
    join_condition = expr(
        "x.bucket = y.bucket AND (y.root = y.main OR x.root < y.root)"
    )
    pairs = unmatched.join(unresolved.alias("y"), join_condition & lit(pair_filter))
    endpoints = ["x.node", "y.node"]
    return pairs.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()


def with_both_ends(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the attributes in ``nodes`` to both endpoints, with the prefixes ``a_`` and ``b_``."""
    for endpoint in "ab":
        names = [
            endpoint if name == "node" else f"{endpoint}_{name}"
            for name in nodes.columns
        ]
        pairs = pairs.join(nodes.toDF(*names), endpoint)
    return pairs


def with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root``, defaulting to the node itself."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find connected components, contracting edges per partition first to save most iterations."""
    edges = store(edges.toDF("a", "b"))
    num_partitions = max(1, math.ceil(edges.count() / _LINKS_PER_TASK))
    roots = find_connected_components(
        edges.coalesce(num_partitions).mapInArrow(
            _contract_edges, "node long, root long"
        )
    )
    release(edges)
    return roots


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop single-member buckets and add each bucket's ``count`` and each node's ``weight``."""
    bucket_sizes = store(members.groupBy("bucket").count().filter("count > 1"))
    candidates = store(_with_weight(members.join(bucket_sizes, "bucket")))
    release(bucket_sizes)
    return candidates


def _cluster_large_buckets(
    roots: DataFrame,
    unresolved: DataFrame,
    columns: list[str],
    verify_pairs: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Run more leader rounds on large buckets and return the updated roots and unresolved members.

    Use the results in place of the inputs, which may have been released.
    """
    previous_count = math.inf
    while (
        0
        < (unmatched_count := _large_bucket_members(unresolved).count())
        <= _WORTHWHILE_SHARE * previous_count
    ):
        previous_count = unmatched_count
        stale_dfs = (roots, unresolved)
        roots = connected_components(
            verify_pairs(
                _leader_pairs(_with_weight(_large_bucket_members(unresolved)))
            ).union(roots)
        )
        unresolved = find_unresolved_members(
            with_root(unresolved.select(columns), roots)
        )
        release(*stale_dfs)
    return roots, unresolved


def _large_bucket_members(unresolved: DataFrame) -> DataFrame:
    """Return members outside the largest component, in buckets with a high component ``count``."""
    unmatched = unresolved.filter("root != main").withColumnRenamed("groups", "count")
    return unmatched.filter(col("count") > _LARGE_CROWD)


def _with_weight(members: DataFrame) -> DataFrame:
    return members.withColumn("weight", F.sum("count").over(Window.partitionBy("node")))


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with its largest bucket's leader, the member with the highest ``weight``."""
    leaders = members.groupBy("bucket").agg(
        max_by("node", struct("weight", "node")).alias("b")
    )
    largest_buckets = (
        members.groupBy("node").agg(max_by("bucket", "count")).toDF("a", "bucket")
    )
    return (
        largest_buckets.join(store(leaders), "bucket").filter("a != b").select("a", "b")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one from each node to the smallest node in its component."""
    edges = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    if not edges:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edges, axis=1).ravel(), return_inverse=True
    )
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        endpoints = parent[endpoints]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
