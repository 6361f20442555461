"""Predict which recent listeners will churn.

A logistic regression is trained on the latest period whose outcome is known at the cutoff date:
features as of one horizon before the cutoff, labelled by activity up to the cutoff. Data on or
after the cutoff is excluded to prevent leakage.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    when,
)

from playstar.functions import utc
from playstar.functions.events import event_date
from playstar.plans.audience import PAID, listener_plays
from playstar.sources.scratch import materialize

HORIZON_DAYS = 28
REGULARIZATION = 0.01


def predict_churn(
    events: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return ``recent_plays`` and ``churn_probability`` per listener active in the last horizon."""
    # Read three horizons: features look back two, and the training set is one horizon older.
    plays = listener_plays(events).filter(
        _in_date_range(cutoff - timedelta(3 * horizon_days), cutoff)
    )
    daily_plays = plays.groupBy("user_id", event_date().alias("day")).agg(
        count("*").alias("plays"), count_if(col("level") == PAID).alias("paid")
    )
    daily_plays = materialize(daily_plays)
    train_df = materialize(
        _build_features(daily_plays, cutoff - timedelta(horizon_days), horizon_days)
    )
    scoring_df = _build_features(daily_plays, cutoff, horizon_days)

    n_total, n_churned = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    if 0 < n_churned < n_total:
        model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(train_df)
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array(col("probability"))[1]
    else:
        # The training set is empty or has a single class, so fall back to the smoothed base rate.
        probability = lit((n_churned + 1) / (n_total + 2))
    return scoring_df.select(
        "user_id", "recent_plays", probability.alias("churn_probability")
    )


def backtest_churn(
    events: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Run :func:`predict_churn` at a past cutoff and add the actual outcome as ``churned``."""
    in_horizon = _in_date_range(cutoff, cutoff + timedelta(horizon_days))
    retained = listener_plays(events).filter(in_horizon).groupBy("user_id").count()
    predictions = predict_churn(events, cutoff, horizon_days).join(
        retained, "user_id", "left"
    )
    churned = isnull("count").alias("churned")
    return predictions.select("user_id", "recent_plays", churned, "churn_probability")


def _in_date_range(since: date, before: date) -> Column:
    """Match UTC dates in ``[since, before)``, using raw ``ts`` for Parquet predicate pushdown."""
    start_ms, end_ms = (
        int(utc.start_of_day(day).timestamp()) * 1000 for day in (since, before)
    )
    return (col("ts") >= start_ms) & (col("ts") < end_ms)


def _build_features(days: DataFrame, as_of: date, horizon_days: int) -> DataFrame:
    """Build features for listeners active in the horizon before ``as_of``.

    ``label`` is 1 if ``days`` has no activity for the listener on or after ``as_of``.
    """
    days_ago = datediff(lit(as_of), "day")
    is_recent = days_ago.between(1, horizon_days)
    recent_plays = F.sum(when(is_recent, col("plays")))
    features = array(
        log(recent_plays),
        F.sum(when(is_recent, col("paid"))) / recent_plays,
        F.min(when(is_recent, days_ago)),
        log1p(count_if(days_ago.between(1, 7))),
        log1p(count_if(is_recent)),
        log1p(count_if(days_ago > horizon_days)),
    )
    users = days.filter(days_ago <= 2 * horizon_days).groupBy("user_id")
    users = users.agg(
        recent_plays.alias("recent_plays"),
        features.alias("features"),
        (F.min(days_ago) > 0).cast("double").alias("label"),
    )
    active_users = users.filter(isnotnull("recent_plays"))
    return active_users.withColumn("features", array_to_vector(col("features")))
