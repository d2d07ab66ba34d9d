"""Daily send limits estimated from each account's history instead of fixed tiers.

A day is flagged as *harm* if the network warned, restricted or banned the account the next day, or
if an acceptance drop followed: acceptances over the next few days were critically below the number
expected from its invites, as happens when the network silently throttles an account.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmark.functions.values import ratio, round_score
from reachmark.operators.risk import CRITICAL, calendar_counts, with_sanction_flag
from reachmark.schemas import AGENT

ACCEPTANCE_DROP_DAYS = 3

# Volumes are compared on a log scale, as fixed-point integers with a resolution of 1e-9.
_LOG_SCALE = 10**9
_LOG_VOLUME_BANDWIDTH = math.ceil(math.log(1.5) * _LOG_SCALE)

# Fallback limit per action for an account with observed harm and no proven safe volume.
_CONSERVATIVE_LIMITS = {
    "invite": CRITICAL.invite_limit,
    "message": CRITICAL.message_limit,
}


def estimate_safe_limits(
    fact: DataFrame, agents: DataFrame, restrictions: DataFrame, max_risk: float = 0.1
) -> DataFrame:
    """Estimate each account's highest invite and message volumes with harm risk within ``max_risk``.

    A volume's risk is (harm days + 1/2) / (days + 1) over the days on which the account sent 1 to
    1.5 times that volume. A volume therefore needs several observations to be proven safe, and is
    unaffected by much larger spikes. Each limit has one of these bases:

    * PAUSED: the stored limit is 0 and is left unchanged.
    * LEARNED: the proven volume, if it is at least the stored limit or harm followed a higher one.
    * CAUTIOUS: harm occurred and no volume is proven, so the limit is capped at the critical tier's.
    * STORED: no evidence against the stored limit. A null one defaults to the conservative limit.
    """
    agent_days = with_sanction_flag(calendar_counts(fact, AGENT), restrictions)
    agent_days = agent_days.withColumn(
        "harm", F.col("struck") | _precedes_acceptance_drop().eqNullSafe(True)
    )
    risks = agent_days.withColumns(
        {action: _volume_risk(action) for action in _CONSERVATIVE_LIMITS}
    )
    bounds = risks.groupBy(*AGENT).agg(
        *[_aggregate_volume_bounds(action, max_risk) for action in _CONSERVATIVE_LIMITS]
    )
    limit_cols = [
        col for action in _CONSERVATIVE_LIMITS for col in _limit_columns(action)
    ]
    return bounds.join(agents, AGENT, "full").select(
        *AGENT, "account_age_tier", *limit_cols
    )


def _precedes_acceptance_drop() -> Column:
    """Flag days followed by critically low acceptances under a Poisson model, if any are expected."""
    agent_window = Window.partitionBy(*AGENT)
    lookahead_window = agent_window.orderBy(F.unix_date("event_date")).rangeBetween(
        1, ACCEPTANCE_DROP_DAYS
    )
    baseline_rate = ratio(
        F.sum("accepts").over(agent_window), F.sum("invites").over(agent_window)
    )
    expected = F.sum("invites").over(lookahead_window) * baseline_rate
    shortfall_z_score = ratio(
        expected - F.sum("accepts").over(lookahead_window), F.sqrt(expected)
    )
    return round_score(shortfall_z_score) > CRITICAL.deviations


def _volume_risk(action: str) -> Column:
    """Return the day's ``volume`` with ``days`` and ``risk`` at similar volumes; null for volume 0."""
    volume = F.col(f"{action}s").cast("int")
    log_volume = F.floor(F.log(volume) * _LOG_SCALE)
    volume_window = (
        Window.partitionBy(*AGENT)
        .orderBy(log_volume)
        .rangeBetween(0, _LOG_VOLUME_BANDWIDTH)
    )
    day_count = F.count("harm").over(volume_window)
    risk = (F.count_if("harm").over(volume_window) + 0.5) / (day_count + 1)
    estimate = F.struct(
        volume.alias("volume"), day_count.alias("days"), risk.alias("risk")
    )
    return F.when(volume > 0, estimate)


def _aggregate_volume_bounds(action: str, max_risk: float) -> Column:
    """Aggregate the highest-volume safe estimate (``proven``) and highest harmful volume (``harmed``)."""
    estimate = F.col(action)
    safe_estimate = F.max(F.when(round_score(estimate["risk"]) <= max_risk, estimate))
    max_harm_volume = F.max(F.when(F.col("harm"), estimate["volume"]))
    return F.struct(
        safe_estimate.alias("proven"), max_harm_volume.alias("harmed")
    ).alias(action)


def _limit_columns(action: str) -> list[Column]:
    stored = F.col(f"daily_{action}_limit")
    fallback = F.lit(_CONSERVATIVE_LIMITS[action])
    safe_estimate = F.col(action)["proven"]
    max_harm_volume = F.col(action)["harmed"]
    current = F.coalesce(stored, fallback)
    safe_volume = safe_estimate["volume"]

    def build_limit(limit: Column, basis: str) -> Column:
        return F.struct(limit.alias("limit"), F.lit(basis).alias("basis"))

    selected = (
        F.when(current <= 0, build_limit(F.lit(0), "PAUSED"))
        .when(
            (safe_volume >= current) | (max_harm_volume > safe_volume),
            build_limit(safe_volume, "LEARNED"),
        )
        .when(
            safe_volume.isNull() & max_harm_volume.isNotNull(),
            build_limit(F.least(current, fallback), "CAUTIOUS"),
        )
        .otherwise(build_limit(current, "STORED"))
    )
    return [
        stored,
        selected["limit"].alias(f"safe_{action}_limit"),
        selected["basis"].alias(f"{action}_basis"),
        safe_estimate["days"].alias(f"{action}_evidence_days"),
        safe_estimate["risk"].alias(f"{action}_harm_risk"),
    ]
