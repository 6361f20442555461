"""PageRank by power iteration, with a guaranteed error bound on every score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    when,
)

from playstar.functions.rows import named_struct
from playstar.operators.hot_keys import HotKeys, find_hot_keys
from playstar.operators.joins import lookup, salted_join
from playstar.sources.scratch import materialize, release

STEPS_PER_CHECKPOINT = 5


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Return a ``score`` per ``node``, summing to 1, for (source, target, positive weight) edges.

    Let ``inflow`` be the damped mass a node receives along edges. The stationary vector is the only
    one, up to scale, for which ``mass - inflow`` is constant across nodes, so dangling nodes need
    no special handling. If that difference varies by at most ``tolerance``, so does the ratio of
    each score to its stationary value.
    """
    edges = materialize(edges.toDF("node", "next_node", "weight"))
    nodes = _index_nodes(edges)
    transitions = _build_transition_edges(edges, nodes, damping)
    release(edges)
    hot_keys = find_hot_keys(transitions, ["id"])
    state = masses = nodes.select("id", lit(1 / (1 - damping)).alias("mass"))
    while True:
        for _ in range(STEPS_PER_CHECKPOINT - 1):
            masses = _propagate_mass(transitions, masses, hot_keys).select(
                "id", (1 + col("inflow")).alias("mass")
            )
        previous_state = state
        state = materialize(_propagate_mass(transitions, masses, hot_keys))
        release(previous_state)

        teleport = col("mass") - col("inflow")
        stats = state.agg(
            F.min(teleport), F.max(teleport), avg(teleport), F.sum("mass")
        )
        min_teleport, max_teleport, mean_teleport, total_mass = stats.first()
        if total_mass is None or max_teleport <= min_teleport * (1 + tolerance):
            return state.join(nodes, "id").select(
                "node", (col("mass") / total_mass).alias("score")
            )
        # Rescaling removes the error in the total mass, which otherwise converges most slowly.
        masses = state.select("id", (1 + col("inflow") / mean_teleport).alias("mass"))


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's ``total`` outgoing weight and a numeric ``id`` for cheaper shuffles."""
    endpoints = array(
        named_struct(node=col("node"), weight=col("weight")),
        named_struct(node=col("next_node"), weight=0),
    )
    totals = (
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg(F.sum("weight").alias("total"))
    )
    return materialize(totals.withColumn("id", monotonically_increasing_id()))


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute damped transition probabilities (``share``) and add zero-weight self-loops."""
    targets = nodes.select("node", "id").toDF("next_node", "target")
    indexed_edges = lookup(
        lookup(edges, nodes, ["node"]), targets, ["next_node"], profile=edges
    )
    probability = damping * col("weight") / col("total")
    # Self-loops keep every node and its current mass in the result without a second join.
    self_loops = nodes.select("id", "id", lit(0.0))
    return materialize(
        indexed_edges.select("id", "target", probability.alias("share")).union(
            self_loops
        )
    )


def _propagate_mass(
    transitions: DataFrame, masses: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    # A hash join avoids sorting the edges, which far outnumber the nodes, on every iteration.
    contributions = salted_join(
        transitions, masses.hint("shuffle_hash"), ["id"], hot_keys
    )
    inflows = contributions.groupBy("target").agg(
        F.sum(col("share") * col("mass")).alias("inflow"),
        F.max(when(col("id") == col("target"), col("mass"))).alias("mass"),
    )
    return inflows.withColumnRenamed("target", "id")
