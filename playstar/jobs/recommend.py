"""Train the song recommender, generate recommendations and evaluate them on held-out plays."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playstar.concurrency import map_concurrently
from playstar.models import recommender
from playstar.plans import feedback
from playstar.sources.scratch import materialize
from playstar.sources.warehouse import Warehouse

MODEL_TABLE = "song_neighbours"
RECOMMENDATIONS_TABLE = "song_recommendations"
BASELINE_TABLE = "popular_unheard_songs"
EVALUATION_TABLE = "recommender_evaluation"

logger = logging.getLogger(__name__)


def train_and_recommend(
    songplays: DataFrame, train_before: datetime, warehouse: Warehouse, top_n: int = 10
) -> DataFrame:
    """Train on plays before ``train_before`` and recommend ``top_n`` new songs per user.

    Writes the model, its recommendations, the popularity baseline's recommendations and the hit
    counts of both on the held-out plays to the warehouse. The hit counts are also logged.
    """
    is_training = col("start_time") < train_before
    train_plays = songplays.filter(is_training)
    train_pairs = materialize(feedback.heard_pairs(train_plays))
    builders = {
        MODEL_TABLE: lambda: recommender.train(train_plays, train_pairs),
        BASELINE_TABLE: lambda: feedback.popular_unheard_songs(train_pairs, top_n),
    }
    with warehouse.load() as load:
        map_concurrently(
            warehouse.spark, lambda name: load.replace(name, builders[name]()), builders
        )
        recommendations = recommender.recommend(
            load.read(MODEL_TABLE), train_pairs, load.read(BASELINE_TABLE), top_n
        )
        load.replace(RECOMMENDATIONS_TABLE, recommendations)

        test_pairs = feedback.heard_pairs(songplays.filter(~is_training))
        model_hits = recommender.evaluate(
            "model", load.read(RECOMMENDATIONS_TABLE), test_pairs
        )
        baseline_hits = recommender.evaluate(
            "baseline", load.read(BASELINE_TABLE), test_pairs
        )
        load.replace(EVALUATION_TABLE, model_hits.union(baseline_hits))

    for result in load.read(EVALUATION_TABLE).collect():
        logger.info(
            "%(recommender)s: %(hits)d hits among %(users)d users", result.asDict()
        )
    return load.read(RECOMMENDATIONS_TABLE)
