"""Risk scoring: daily rates, their deviation from a rolling baseline, and recommended limits.

``by`` lists the grouping columns of each time series, such as the agent; omit it for one series.
All windows run after daily aggregation, so each partition has at most one row per calendar day.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reachmark.functions.events import conversion_rates, type_counts
from reachmark.functions.times import to_day
from reachmark.functions.values import ColumnOrName, column, round_score
from reachmark.operators.keyed import lookup
from reachmark.schemas import DAILY_RISK


class Tier(NamedTuple):
    """Risk tier for a day more than ``deviations`` standard deviations worse than its baseline."""

    deviations: float
    score: int
    invite_limit: int
    message_limit: int
    status: str


# Risk tiers, most severe first.
CRITICAL = Tier(2.0, 85, 15, 25, "CRITICAL: Acceptance Collapse")
WARNING = Tier(1.0, 50, 25, 40, "WARNING: Elevated Risk")
HEALTHY = Tier(float("-inf"), 15, 30, 60, "HEALTHY")
ACCEPTANCE_TIERS = (CRITICAL, WARNING, HEALTHY)
ACTIVITY_TIERS = (
    CRITICAL._replace(status="CRITICAL: Activity Spike"),
    WARNING,
    HEALTHY,
)

# Assumed standard deviation of the daily acceptance rate, and the baseline window size.
ACCEPTANCE_DEVIATION = 0.15
BASELINE_DAYS = 7
MIN_BASELINE_DAYS = 3

# Notice types that represent enforcement action by the network against an account.
SANCTIONS = ("WARNED", "RESTRICTED", "BANNED")


def daily_counts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the five event counts per ``date_sk``. Days with only unknown types get zeros."""
    return events.groupBy(*by, "date_sk").agg(*type_counts())


def calendar_counts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the five event counts per ``event_date``, for callers that need date arithmetic."""
    return events.groupBy(*by, to_day("event_timestamp").alias("event_date")).agg(
        *type_counts()
    )


def daily_rates(counts: DataFrame) -> DataFrame:
    """Add the acceptance, reply and ghosting rates; null where nothing was sent."""
    return counts.withColumns(conversion_rates())


def global_mean_rate(rates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``mean_acceptance_rate``, the unweighted mean over all days of the series."""
    series_window = Window.partitionBy(*by)
    return rates.withColumn(
        "mean_acceptance_rate", F.avg("acceptance_rate").over(series_window)
    )


def recent_days_window(by: Sequence[str] = (), day: str = "date_sk") -> WindowSpec:
    """Return a window over the current and six preceding days with events, ignoring date gaps."""
    return (
        Window.partitionBy(*by)
        .orderBy(day)
        .rowsBetween(1 - BASELINE_DAYS, Window.currentRow)
    )


def rolling_mean(
    value: ColumnOrName, by: Sequence[str] = (), day: str = "date_sk"
) -> Column:
    """Return the mean of the non-null values over ``recent_days_window``."""
    return F.avg(value).over(recent_days_window(by, day))


def zscore_fixed(
    value: ColumnOrName, mean: ColumnOrName, stddev: float = ACCEPTANCE_DEVIATION
) -> Column:
    """Return the z-score for a fixed ``stddev``: 0 for a null mean, else null for a null value."""
    value, mean = column(value), column(mean)
    return F.when(mean.isNull(), 0.0).otherwise(round_score((value - mean) / stddev))


def risk_tiers(
    severity: Column, tiers: Sequence[Tier] = ACCEPTANCE_TIERS
) -> dict[str, Column]:
    """Return score, limits and status of the first tier ``severity`` exceeds, or the last tier."""

    def build_tier_column(attribute: str) -> Column:
        case_expr = F.lit(getattr(tiers[-1], attribute))
        for tier in reversed(tiers[:-1]):
            case_expr = F.when(
                severity > tier.deviations, getattr(tier, attribute)
            ).otherwise(case_expr)
        return case_expr

    return {
        "composite_risk_score": build_tier_column("score"),
        "recommended_invite_limit": build_tier_column("invite_limit"),
        "recommended_message_limit": build_tier_column("message_limit"),
        "risk_status": build_tier_column("status"),
    }


def score_days(
    counts: DataFrame, by: Sequence[str] = (), day: str = "date_sk"
) -> DataFrame:
    """Add daily rates, rolling mean, z-score and tier. Only a drop in acceptance raises risk."""
    return (
        daily_rates(counts)
        .withColumn(
            "rolling_7d_acceptance_avg", rolling_mean("acceptance_rate", by, day)
        )
        .withColumn(
            "z_score_acceptance",
            zscore_fixed("acceptance_rate", "rolling_7d_acceptance_avg"),
        )
        .withColumns(risk_tiers(-F.col("z_score_acceptance")))
    )


def as_risk_table(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Project daily scores to the published ``DAILY_RISK`` schema.

    Null rates are filled with 0 only after scoring, so a day without invites is not flagged.
    """
    rate_cols = [
        "acceptance_rate",
        "reply_rate",
        "ghosting_rate",
        "rolling_7d_acceptance_avg",
    ]
    return (
        scored.withColumnsRenamed(
            {"invites": "total_invites", "messages": "total_messages"}
        )
        .withColumn("rolling_7d_acceptance_std", F.lit(ACCEPTANCE_DEVIATION))
        .fillna(0.0, rate_cols)
        .select(*by, *DAILY_RISK.names)
    )


def risk_scores(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the daily risk table from the fact table."""
    return as_risk_table(score_days(daily_counts(fact, by), by), by)


def zscore_trailing(
    daily_metrics: DataFrame,
    value: str,
    by: Sequence[str] = (),
    lookback_days: int = BASELINE_DAYS,
    min_days: int = MIN_BASELINE_DAYS,
) -> DataFrame:
    """Compute the z-score of ``value`` against the preceding ``lookback_days`` calendar days.

    Adds ``baseline_days``, ``baseline_mean``, ``baseline_std`` and ``z_score``, which is null if
    the baseline is too short or has zero variance. The current day is excluded from its baseline,
    because including a value in a small sample caps its z-score.
    """
    baseline_window = (
        Window.partitionBy(*by)
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = daily_metrics.withColumns(
        {
            "baseline_days": F.count(value).over(baseline_window),
            "baseline_mean": F.avg(value).over(baseline_window),
            "baseline_std": F.stddev_samp(value).over(baseline_window),
        }
    )
    has_valid_baseline = (F.col("baseline_days") >= min_days) & (
        round_score("baseline_std") > 0
    )
    z_score = (F.col(value) - F.col("baseline_mean")) / F.col("baseline_std")
    return with_baseline.withColumns(
        {
            "baseline_std": round_score("baseline_std"),
            "z_score": F.when(has_valid_baseline, round_score(z_score)),
        }
    )


def throughput_spike(
    counts: DataFrame, by: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Assign risk tiers to ``calendar_counts`` rows by the trailing z-score of their send volume.

    ``keep`` lists additional columns to pass through to the output.
    """
    with_throughput = counts.withColumn(
        "throughput", F.col("invites") + F.col("messages")
    )
    return (
        zscore_trailing(with_throughput, "throughput", by)
        .select(*by, "event_date", "throughput", "baseline_mean", "z_score", *keep)
        .withColumns(risk_tiers(F.col("z_score"), ACTIVITY_TIERS))
        .withColumnRenamed("composite_risk_score", "risk_score")
    )


def with_sanction_flag(agent_days: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Add a ``struck`` flag: true if the agent received one of the ``SANCTIONS`` the next day."""
    day_before = F.date_sub(to_day("issued_at"), 1).alias("event_date")
    sanctions = restrictions.where(F.col("notice_type").isin(*SANCTIONS))
    sanction_flags = sanctions.groupBy("agent_sk", day_before).agg(
        F.lit(True).alias("struck")
    )
    return lookup(agent_days, sanction_flags, ["agent_sk", "event_date"]).fillna(
        False, ["struck"]
    )
