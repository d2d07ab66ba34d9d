"""Detect agent days with an unusual activity mix across all agents, using Mahalanobis distance."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.events import COUNT_COLUMNS
from reachmark.operators.risk import daily_counts

# Keeps the covariance matrix invertible when an event type never occurs or two are collinear.
RIDGE = 0.001
# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
OUTLIER_THRESHOLD = 20.515


def activity_vectors(fact: DataFrame) -> DataFrame:
    """Return one row per agent and day, with ln(1 + count) for each event type."""
    daily_activity = daily_counts(fact, ["agent_sk"])
    return daily_activity.withColumns({name: F.log1p(name) for name in COUNT_COLUMNS})


def fit_activity(vectors: DataFrame) -> DataFrame:
    """Fit a single-row model holding the vectors' ``mean`` and ridge-regularised ``covariance``."""

    def covariance_entry(row: str, col: str) -> Column:
        return F.zeroifnull(F.covar_pop(*sorted([row, col]))) + (
            RIDGE if row == col else 0.0
        )

    covariance = [
        F.array(*[covariance_entry(row, col) for col in COUNT_COLUMNS])
        for row in COUNT_COLUMNS
    ]
    return vectors.agg(
        F.array(*[F.zeroifnull(F.avg(name)) for name in COUNT_COLUMNS]).alias("mean"),
        F.array(*covariance).alias("covariance"),
    )


def score_activity(vectors: DataFrame, model: DataFrame) -> DataFrame:
    """Score training or new agent days by squared Mahalanobis distance under a ``fit_activity`` model."""
    params = model.first()
    # Computing the score as a sum of squares prevents negative values from rounding errors.
    whitening = np.linalg.inv(np.linalg.cholesky(params["covariance"])).tolist()
    centred = [F.col(name) - mean for name, mean in zip(COUNT_COLUMNS, params["mean"])]
    score = sum(
        sum(x * weight for x, weight in zip(centred, row)) ** 2 for row in whitening
    )
    scored = vectors.select("agent_sk", "date_sk", score.alias("outlier_score"))
    return scored.withColumn("is_outlier", F.col("outlier_score") > OUTLIER_THRESHOLD)
