"""Per-agent baselines for send volume and acceptance rate variability."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmark.functions.events import INVITE, MESSAGE, is_event_type
from reachmark.functions.values import ratio, round_score
from reachmark.operators.risk import (
    BASELINE_DAYS,
    CRITICAL,
    MIN_BASELINE_DAYS,
    daily_counts,
    score_days,
)
from reachmark.schemas import AGENT
from reachmark.sources.scratch import materialize


def robust_baseline(fact: DataFrame) -> DataFrame:
    """Compute each agent's baseline daily send volume using iterative sigma clipping.

    Clipping only removes the highest-volume days, so the remainder is always the days at or below
    some volume level. One window computes cumulative statistics per level, and a single descending
    fold replaces iterating to convergence. An agent has at most one level per calendar day.
    """
    daily_sends = (
        fact.where(is_event_type(INVITE, MESSAGE)).groupBy(*AGENT, "date_sk").count()
    )
    cumulative_window = Window.partitionBy(*AGENT).orderBy("count")
    level = F.struct(
        F.col("count").alias("top"),
        F.count("*").over(cumulative_window).alias("days"),
        F.avg("count").over(cumulative_window).alias("mean"),
        F.stddev_samp("count").over(cumulative_window).alias("std"),
    )
    agent_levels = (
        daily_sends.select(*AGENT, level.alias("level"))
        .groupBy(*AGENT)
        .agg(F.sort_array(F.collect_set("level"), asc=False).alias("levels"))
        .withColumn("everything", F.col("levels")[0])
    )
    initial_state = _clipping_state(F.col("everything"), F.lit(0))
    return agent_levels.withColumn(
        "end", F.aggregate("levels", initial_state, _advance_clipping)
    ).selectExpr(
        "agent_sk",
        "everything.days AS active_days",
        "everything.days - end.remaining.days AS removed_days",
        "end.cuts AS rounds",
        "end.remaining.mean AS baseline_mean",
        "end.remaining.top AS baseline_max",
        "end.remaining.std AS baseline_std",
    )


def _is_spike(value: Column, stats: Column) -> Column:
    z_score = round_score(ratio(value - stats["mean"], stats["std"]))
    is_spike = (stats["days"] >= MIN_BASELINE_DAYS) & (z_score > CRITICAL.deviations)
    return F.coalesce(is_spike, F.lit(False))


def _clipping_state(remaining_stats: Column, previous_rounds: Column) -> Column:
    """Build the fold state, starting another round if the remaining days still contain a spike."""
    has_spike = _is_spike(remaining_stats["top"], remaining_stats)
    return F.struct(
        remaining_stats.alias("remaining"),
        has_spike.alias("cutting"),
        (previous_rounds + has_spike.cast("int")).alias("cuts"),
    )


def _advance_clipping(state: Column, level: Column) -> Column:
    """End the current round at the first unclipped level and recheck it against its own statistics."""
    ends_round = state["cutting"] & ~_is_spike(level["top"], state["remaining"])
    return F.when(ends_round, _clipping_state(level, state["cuts"])).otherwise(state)


def fit_deviations(fact: DataFrame, min_days: int = BASELINE_DAYS) -> DataFrame:
    """Fit the risk model's standard deviation and count critical days under fixed and fitted values.

    Agents with fewer than ``min_days`` rated days use the standard deviation pooled over all agents.
    """
    residuals = materialize(
        score_days(daily_counts(fact, AGENT), AGENT)
        .where("acceptance_rate IS NOT NULL")
        .select(
            *AGENT,
            F.expr("acceptance_rate - rolling_7d_acceptance_avg AS residual"),
            (F.col("risk_status") == CRITICAL.status).alias("critical"),
        )
    )
    squared = F.col("residual") * F.col("residual")
    agent_window = Window.partitionBy(*AGENT)
    use_pooled = F.count("*").over(agent_window) < min_days
    pooled_variance = residuals.agg(F.avg(squared)).scalar()
    fitted_std = round_score(
        F.sqrt(
            F.when(use_pooled, pooled_variance).otherwise(
                F.avg(squared).over(agent_window)
            )
        )
    )
    is_critical = round_score(ratio("residual", "fitted_std")) < -CRITICAL.deviations
    return (
        residuals.withColumns({"pooled": use_pooled, "fitted_std": fitted_std})
        .groupBy(*AGENT)
        .agg(
            F.count("*").alias("rated_days"),
            F.max("pooled").alias("pooled"),
            F.max("fitted_std").alias("fitted_std"),
            F.count_if("critical").alias("critical_fixed"),
            F.count_if(is_critical).alias("critical_fitted"),
        )
    )
