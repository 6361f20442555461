"""Community detection on a bipartite graph, without projecting it onto one side.

Every node on one side starts in its own community. The two sides are then updated alternately: each
node moves to the community with the highest modularity gain. Between iterations, small communities
are merged into larger ones, which single-node moves cannot achieve. See Liu and Murata,
"An Efficient Algorithm for Optimizing Bipartite Modularity in Bipartite Networks", 2010.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, coalesce, col, count, desc, expr, inline

from playstar.functions.rows import named_struct
from playstar.operators.joins import lookup
from playstar.operators.ranking import first_per_group
from playstar.sources.scratch import materialize, release


def detect_bipartite_communities(
    edges: DataFrame, node_col: str, other_col: str, min_gain: float = 0.005
) -> DataFrame:
    """Assign a ``community`` to each node in ``node_col``.

    The result also has each node's degree (``links``) and intra-community edge count (``inside``).
    ``edges`` must hold distinct pairs. The number of communities is unbounded. Iteration stops once
    modularity improves by less than ``min_gain``. Only scalar aggregates are collected to the
    driver.
    """
    edges = materialize(edges)
    num_edges = edges.count() or 1
    degrees, other_degrees = (
        materialize(edges.groupBy(name).agg(count("*").alias("links")))
        for name in (node_col, other_col)
    )
    labels = degrees.withColumn("community", col(node_col))
    modularity = -1.0
    while True:
        other_labels = materialize(
            _reassign_nodes(edges, labels, other_degrees, num_edges)
        )
        new_labels = materialize(
            _reassign_nodes(edges, other_labels, degrees, num_edges)
        )
        new_modularity = (new_labels.agg(F.sum("surplus")).first()[0] or 0) / num_edges
        if new_modularity - modularity < min_gain:
            release(edges, degrees, other_degrees, labels, other_labels)
            return new_labels.select(node_col, "community", "links", "inside")
        merged = _merge_communities(edges, new_labels, other_labels, num_edges)
        release(labels, other_labels, new_labels)
        labels, modularity = merged, new_modularity


def _reassign_nodes(
    edges: DataFrame, fixed_labels: DataFrame, nodes: DataFrame, num_edges: int
) -> DataFrame:
    """Assign each of ``nodes`` to the community with the highest modularity gain.

    Both ``fixed_labels`` and ``nodes`` must have the node ID as their first column.
    """
    fixed_col = fixed_labels.columns[0]
    node_col = nodes.columns[0]
    labelled_edges = lookup(
        edges, fixed_labels.select(fixed_col, "community"), [fixed_col]
    )
    edge_counts = labelled_edges.groupBy(node_col, "community").agg(
        count("*").alias("inside")
    )
    candidates = lookup(
        edge_counts,
        _compute_edge_shares(fixed_labels, num_edges),
        ["community"],
        profile=fixed_labels,
    )
    candidates = lookup(candidates, nodes, [node_col], profile=edges)
    scored = candidates.withColumn(
        "surplus", col("inside") - col("links") * col("share")
    )
    best = first_per_group(scored, [node_col], [desc("surplus"), asc("community")])
    return best.select(node_col, "community", "links", "inside", "surplus")


def _merge_communities(
    edges: DataFrame, labels: DataFrame, other_labels: DataFrame, num_edges: int
) -> DataFrame:
    """Merge each community into its best partner by modularity gain, if that partner is larger."""
    labelled_edges = edges
    for nodes, name in ((labels, "one"), (other_labels, "other")):
        side_labels = nodes.select(nodes.columns[0], col("community").alias(name))
        labelled_edges = lookup(
            labelled_edges, side_labels, nodes.columns[:1], profile=edges
        )
    src, dst = col("one"), col("other")
    both_directions = array(
        named_struct(community=src, partner=dst),
        named_struct(community=dst, partner=src),
    )
    cross_edges = labelled_edges.filter(src != dst).select(inline(both_directions))
    pairs = cross_edges.groupBy("community", "partner").count()

    other_shares = _compute_edge_shares(other_labels, num_edges).withColumnRenamed(
        "share", "pull"
    )
    shares = materialize(
        _compute_edge_shares(labels, num_edges)
        .join(other_shares, "community", "full")
        .fillna(0.0)
    )
    pairs = pairs.join(shares, "community")
    pairs = pairs.join(shares.toDF("partner", "its_share", "its_pull"), "partner")
    gain = col("count") / num_edges - expr("share * its_pull + pull * its_share")
    best = first_per_group(
        pairs.filter(gain > 0), ["community"], [gain.desc(), asc("partner")]
    )
    size_diff = expr("(its_share + its_pull) - (share + pull)")
    merges = best.filter(
        (size_diff > 0) | ((size_diff == 0) & (col("partner") < col("community")))
    )
    merges = materialize(merges.select("community", "partner"))
    with_partner = lookup(labels, merges, ["community"], "left")
    community = coalesce("partner", "community").alias("community")
    merged = materialize(with_partner.select(labels.columns[0], community, "links"))
    release(shares, merges)
    return merged


def _compute_edge_shares(labels: DataFrame, num_edges: int) -> DataFrame:
    """Return each community's ``share`` of all edges, counted on the side given by ``labels``."""
    return labels.groupBy("community").agg((F.sum("links") / num_edges).alias("share"))
