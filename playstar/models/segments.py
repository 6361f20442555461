"""Cluster listeners by play volume, artist variety, weekend activity and paid usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    when,
)

from playstar.functions import utc
from playstar.functions.events import event_date
from playstar.plans.audience import PAID, listener_plays
from playstar.sources.scratch import materialize

FEATURES = ["log_plays", "paid_share", "variety", "weekend_share"]
SATURDAY = 6


def build_listener_features(events: DataFrame) -> DataFrame:
    """Compute each listener's log play count, paid and weekend shares, and artists per play."""
    play_count = count("*")
    is_weekend = utc.weekday_order(event_date()) >= SATURDAY
    return (
        listener_plays(events)
        .groupBy("user_id")
        .agg(
            log(play_count).alias("log_plays"),
            (count_if(col("level") == PAID) / play_count).alias("paid_share"),
            (count_distinct("artist") / play_count).alias("variety"),
            (count_if(is_weekend) / play_count).alias("weekend_share"),
        )
    )


def segment_listeners(
    events: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment`` to the output of :func:`build_listener_features`.

    Features are scaled to unit variance for clustering, so that they carry equal weight.
    """
    users = materialize(build_listener_features(events))
    stddevs = users.select(
        [when(F.min(f) < F.max(f), stddev_pop(f)) for f in FEATURES]
    ).first()
    scaled = [
        col(feature) / stddev for feature, stddev in zip(FEATURES, stddevs) if stddev
    ]
    if not scaled:
        return users.withColumn("segment", lit(0))
    vectors = users.withColumn("features", array_to_vector(array(scaled)))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(vectors).transform(vectors).drop("features")
