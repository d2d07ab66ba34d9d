"""Seven-day forecast of acceptances per campaign.

A forecast is the campaign's exponentially weighted daily level times a weekday factor. Most
campaigns are too small to estimate their own weekly seasonality or decay rate, so the factors
and the half-life are fitted across all campaigns.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.events import ACCEPT, is_event_type
from reachmark.functions.times import to_day
from reachmark.sources.scratch import materialize

DAYS_PER_WEEK = 7
HALF_LIVES = (14.0, 7.0, 28.0, 3.5)

# Half-life, in weeks, of the weights used to fit the weekday factors.
_SEASONALITY_HALF_LIFE = 6
# Pseudo-count added to every weekday to dampen seasonality estimated from few events.
_SEASONALITY_PRIOR = 50


def forecast_acceptances(fact: DataFrame, start_date: date) -> DataFrame:
    """Forecast the seven days from ``start_date`` for each campaign with earlier acceptances.

    Only earlier events are used for fitting. ``actual`` is the observed count on the forecast date,
    where the fact table covers it, and ``last_week`` is the count seven days earlier.
    """
    counts = materialize(
        fact.where(is_event_type(ACCEPT) & F.col("campaign_sk").isNotNull())
        .groupBy(
            "campaign_sk",
            F.datediff(to_day("event_timestamp"), F.lit(start_date)).alias("day"),
        )
        .agg(F.count("*").alias("accepts"))
        .where(F.col("day") < DAYS_PER_WEEK)
    )
    seasonality = _weekday_factors(counts)
    counts = counts.withColumn(
        "adjusted", F.col("accepts") / F.lit(seasonality)[F.pmod("day", DAYS_PER_WEEK)]
    )
    half_life = _select_half_life(counts.where("day < 0"))

    def sum_accepts_on(day: int) -> Column:
        return F.expr(f"sum(IF(day = {day}, accepts, 0))")

    daily_forecasts = [
        F.struct(
            F.date_add(F.lit(start_date), day).alias("forecast_date"),
            sum_accepts_on(day).alias("actual"),
            sum_accepts_on(day - DAYS_PER_WEEK).alias("last_week"),
            (_weighted_level(half_life, origin=0) * seasonality[day]).alias("forecast"),
        )
        for day in range(DAYS_PER_WEEK)
    ]
    return (
        counts.groupBy("campaign_sk")
        .agg(F.min("day").alias("first_day"), F.array(*daily_forecasts).alias("week"))
        .where("first_day < 0")
        .select("campaign_sk", F.inline("week"))
    )


def _weekday_factors(counts: DataFrame) -> list[float]:
    """Return seven seasonal factors with mean 1, starting from the weekday of day 0."""
    weight = F.pow(
        0.5, F.floor((-1 - F.col("day")) / DAYS_PER_WEEK) / _SEASONALITY_HALF_LIFE
    )
    by_weekday = counts.where("day < 0").groupBy(F.pmod("day", DAYS_PER_WEEK))
    totals = dict(by_weekday.agg(F.sum(F.col("accepts") * weight)).collect())
    smoothed = [
        totals.get(weekday, 0) + _SEASONALITY_PRIOR for weekday in range(DAYS_PER_WEEK)
    ]
    return [DAYS_PER_WEEK * total / sum(smoothed) for total in smoothed]


def _weighted_level(half_life: float, origin: int) -> Column:
    """Aggregate a campaign's weighted daily mean from its first day up to, but excluding, ``origin``.

    Missing days count as 0, so the exponential weights are summed as a geometric series.
    """
    decay = 0.5 ** (1 / half_life)
    age = F.when(F.col("day") < origin, origin - 1 - F.col("day"))
    total_weight = (1 - F.pow(decay, F.max(age) + 1)) / (1 - decay)
    return F.sum(F.col("adjusted") * F.pow(decay, age)) / total_weight


def _select_half_life(history: DataFrame) -> float:
    """Select the half-life with the lowest squared error in a backtest on the last observed week."""
    observed = F.expr(
        f"sum(IF(day >= -{DAYS_PER_WEEK}, adjusted, 0)) / {DAYS_PER_WEEK}"
    )
    residuals = history.groupBy("campaign_sk").agg(
        F.array(
            *[
                _weighted_level(half_life, -DAYS_PER_WEEK) - observed
                for half_life in HALF_LIVES
            ]
        ).alias("miss")
    )
    squared_errors = residuals.agg(
        *[F.zeroifnull(F.sum(F.col("miss")[i] ** 2)) for i in range(len(HALF_LIVES))]
    ).first()
    return HALF_LIVES[list(squared_errors).index(min(squared_errors))]
