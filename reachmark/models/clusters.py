"""Cluster accounts into peer groups by send volume and conversion rates."""

from operator import itemgetter

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.functions.events import COUNT_COLUMNS
from reachmark.operators.risk import daily_counts
from reachmark.sources.scratch import materialize

FEATURES = ("log_pace", "accept_ratio", "reply_ratio")
_AXES = [f"{name}_z" for name in FEATURES]
_SEEDS = range(20)
_FIRST_ITERATIONS = 300


def build_behavior_profiles(fact: DataFrame) -> DataFrame:
    """Compute each inviting agent's log invite pace, and accept and reply ratios capped at 1."""
    daily_activity = daily_counts(fact, ["agent_sk"])
    totals = daily_activity.groupBy("agent_sk").agg(
        *[F.sum(name).alias(name) for name in COUNT_COLUMNS],
        F.count_if(F.col("invites") > 0).alias("inviting_days"),
    )
    return totals.where("invites > 0").selectExpr(
        "agent_sk",
        "ln(invites / inviting_days) AS log_pace",
        "least(accepts / invites, 1D) AS accept_ratio",
        "least(replies / invites, 1D) AS reply_ratio",
    )


def cluster_agents(fact: DataFrame, clusters: int = 4) -> DataFrame:
    """Cluster the standardised agent profiles with k-means, run to convergence.

    No cluster is empty; fewer are returned only if there are too few distinct profiles. Clusters are
    numbered from 1 by lowest ``agent_sk``, and ``distance`` is measured to the cluster centroid.
    """
    agents = _standardise(materialize(build_behavior_profiles(fact)))
    assigned = _assign_clusters(
        agents, agents.select(_AXES).distinct().limit(clusters).count()
    )
    summaries = assigned.groupBy("cluster").agg(
        F.min("agent_sk"), F.array(*map(F.avg, _AXES))
    )

    cluster_no = F.lit(None).cast("int")
    distance = F.lit(None).cast("double")
    for rank, (cluster, _, centroid) in enumerate(
        sorted(summaries.collect(), key=itemgetter(1)), 1
    ):
        squared_diffs = [
            (F.col(scaled_col) - mean) ** 2 for scaled_col, mean in zip(_AXES, centroid)
        ]
        cluster_no = F.when(F.col("cluster") == cluster, rank).otherwise(cluster_no)
        distance = F.when(
            F.col("cluster") == cluster, F.sqrt(sum(squared_diffs))
        ).otherwise(distance)
    return assigned.select(
        "agent_sk",
        *FEATURES,
        cluster_no.alias("cluster_no"),
        distance.alias("distance"),
    )


def _standardise(profiles: DataFrame) -> DataFrame:
    feature_stats = profiles.agg(
        *[
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        ]
    ).first()
    return profiles.withColumns(
        {
            scaled_col: (F.col(name) - mean) / std if has_variance else F.lit(0.0)
            for scaled_col, name, (mean, std, has_variance) in zip(
                _AXES, FEATURES, feature_stats
            )
        }
    )


def _assign_clusters(agents: DataFrame, clusters: int) -> DataFrame:
    """Add ``cluster``, retrying with more iterations on an empty cluster or non-convergence."""
    if clusters < 2:
        return agents.withColumn("cluster", F.lit(0))
    vectors = VectorAssembler(inputCols=_AXES, outputCol="features").transform(agents)
    for seed in _SEEDS:
        max_iter = _FIRST_ITERATIONS * 2**seed
        kmeans = KMeans(
            k=clusters, seed=seed, initSteps=2 + seed, maxIter=max_iter, tol=1e-9
        )
        model = kmeans.setPredictionCol("cluster").fit(vectors)
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        if non_empty_count == clusters and model.summary.numIter < max_iter:
            return model.transform(vectors)
    raise RuntimeError(
        f"k-means found no {clusters} settled clusters in {len(_SEEDS)} starts"
    )
