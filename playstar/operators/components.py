"""Connected components in a number of iterations logarithmic in the length of the longest path.

Large-star and small-star steps alternate until every node points directly to the minimum node of
its component. See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from playstar.operators.joins import lookup
from playstar.sources.scratch import materialize, release


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root``, given undirected edges as two non-null columns.

    The root is the minimum node of the component. Roots have no row of their own.
    """
    endpoints = [
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    ]
    edges = materialize(
        edge_list.select(endpoints).filter(col("high") != col("low")).distinct()
    )
    while not _is_forest_of_stars(edges):
        new_edges = materialize(_small_star(_large_star(edges), edges))
        release(edges)
        edges = new_edges
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", least("low", "least").alias("low"))


def _small_star(edges: DataFrame, profile: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _find_min_neighbours(edges), ["high"], profile=profile)
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    by_node = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    has_extra_edges = bool_or(col("end") == "high") & (count("*") > 1)
    return (
        by_node.agg(has_extra_edges.alias("is_tangled")).filter("is_tangled").isEmpty()
    )
