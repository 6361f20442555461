"""Graph analytics on artists and songs, linked by shared names, listeners and transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from playstar.functions.events import is_signed_in
from playstar.functions.rows import all_not_null
from playstar.operators.communities import detect_bipartite_communities
from playstar.operators.components import find_connected_components
from playstar.operators.joins import lookup
from playstar.operators.pagerank import page_rank
from playstar.operators.similarity import find_similar_sets
from playstar.plans import sessions


def artist_identity_groups(catalog: DataFrame) -> DataFrame:
    """Group artist ids transitively linked by shared names, labeled with the group's minimum id."""
    records = catalog.filter(all_not_null("artist_id"))
    names = records.filter(col("artist_name") != "")
    names = names.select("artist_name", "artist_id").distinct()
    # Linking each id to the minimum id for its name gives the same components as linking all pairs.
    min_ids = names.groupBy("artist_name").agg(F.min("artist_id").alias("least_id"))
    edges = lookup(names, min_ids, ["artist_name"], profile=records)
    components = find_connected_components(edges.select("artist_id", "least_id"))

    non_roots = components.toDF("artist_id", "group_id")
    sizes = non_roots.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    members = (
        records.select("artist_id").distinct().join(non_roots, "artist_id", "left")
    )
    members = members.withColumn("group_id", coalesce("group_id", "artist_id"))
    with_sizes = lookup(members, sizes, ["group_id"], "left", profile=non_roots)
    return with_sizes.fillna(1, "group_size").select(
        "artist_id", "group_id", "group_size"
    )


def song_pagerank(songplays: DataFrame) -> DataFrame:
    """Compute each song's PageRank on the song transition graph."""
    return page_rank(sessions.transitions(songplays)).withColumnRenamed(
        "node", "song_id"
    )


def similar_artists(
    songplays: DataFrame, top_n: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each artist's most similar artists by exact Jaccard similarity of their listeners."""
    return find_similar_sets(_artist_listener_pairs(songplays), top_n, min_shared).toDF(
        "artist_id", "position", "similar_artist_id", "shared_listeners", "similarity"
    )


def artist_communities(songplays: DataFrame) -> DataFrame:
    """Detect communities of artists based on shared listeners.

    ``community_id`` is the id of the member artist with the most listeners. ``loyalty`` is the
    fraction of an artist's listeners in the same community, and is low for broadly popular artists.
    """
    artists = detect_bipartite_communities(
        _artist_listener_pairs(songplays), "artist_id", "user_id"
    )
    communities = artists.groupBy("community").agg(
        F.min(struct(-col("links"), "artist_id"))["artist_id"].alias("community_id"),
        count("*").alias("community_size"),
    )
    return lookup(artists, communities, ["community"]).select(
        "artist_id",
        "community_id",
        "community_size",
        col("links").alias("listeners"),
        (col("inside") / col("links")).alias("loyalty"),
    )


def _artist_listener_pairs(songplays: DataFrame) -> DataFrame:
    plays = songplays.filter(is_signed_in() & all_not_null("artist_id"))
    return plays.select("artist_id", "user_id").distinct()
