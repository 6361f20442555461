"""Song embeddings that give similar vectors to songs that are played together.

Each song is initialized with a pseudo-random vector, which is repeatedly replaced by the normalized
weighted sum of its neighbours' vectors. Unlike Word2Vec, this never holds all vectors on a single
machine. See Rychalska et al., "Cleora: A Simple, Strong and Scalable Graph Embedding Scheme",
ICONIP 2021.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from playstar.models.recommender import count_adjacent_plays
from playstar.operators.hot_keys import find_hot_keys
from playstar.operators.joins import salted_join
from playstar.plans.sessions import session_plays
from playstar.sources.scratch import materialize


def song_embeddings(
    songplays: DataFrame, dimensions: int = 32, min_plays: int = 5, iterations: int = 3
) -> DataFrame:
    """Return a unit ``embedding`` for each song with at least ``min_plays`` ``training_plays``.

    Rarer songs are left out of the result but still connect other songs in the graph. More
    ``iterations`` capture broader neighbourhoods, but too many make all vectors converge.
    """
    songs = (
        session_plays(songplays)
        .groupBy("song_id")
        .agg(count("*").alias("training_plays"))
    )
    # Self-loops ensure that a song with no neighbours still gets a vector.
    self_loops = songs.select("song_id", "song_id", lit(1))
    edges = materialize(count_adjacent_plays(songplays).union(self_loops))
    hot_keys = find_hot_keys(edges, ["song_id"])

    # Use one column per dimension so the sums use codegen; array operations would be interpreted.
    vector_cols = [f"x{i}" for i in range(dimensions)]
    init_exprs = (f"double(xxhash64(song_id, '{c}')) AS {c}" for c in vector_cols)
    vectors = songs.selectExpr("song_id", *init_exprs)
    for _ in range(iterations):
        messages = salted_join(
            edges, _l2_normalize(vectors, vector_cols), ["song_id"], hot_keys
        )
        vectors = messages.groupBy(col("neighbour").alias("song_id")).agg(
            *(expr(f"sum(times * {c}) AS {c}") for c in vector_cols)
        )
    frequent_songs = songs.filter(col("training_plays") >= min_plays)
    return frequent_songs.join(_l2_normalize(vectors, vector_cols), "song_id").select(
        "song_id", "training_plays", array(vector_cols).alias("embedding")
    )


def _l2_normalize(vectors: DataFrame, vector_cols: list[str]) -> DataFrame:
    norm = expr(f"sqrt({' + '.join(f'{c} * {c}' for c in vector_cols)})")
    with_norm = vectors.withColumn("length", norm)
    return with_norm.selectExpr(
        "song_id", *(f"{c} / length AS {c}" for c in vector_cols)
    )
