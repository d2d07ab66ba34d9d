"""Funnel and cohort reports that track per-lead conversion, which same-day ratios cannot show."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmark.functions.events import (
    ACCEPT,
    INVITE,
    REPLY,
    STATE_BY_EVENT_TYPE,
    state_name,
)
from reachmark.functions.times import (
    to_day,
    timestamp_literal,
    seconds_between,
    week_start,
    periods_between,
)
from reachmark.functions.values import ratio
from reachmark.operators.journeys import (
    FUNNEL,
    first_since_touch,
    first_touches,
    funnel_steps,
    within,
)
from reachmark.operators.keyed import merge_counts
from reachmark.operators.ordered import with_running_total

STAGES = tuple(STATE_BY_EVENT_TYPE[event_type].lower() for event_type in FUNNEL)


def _count_leads_per_stage(
    fact: DataFrame, leads: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    counts = [
        F.count_if(F.col("stage_no") == stage_no).alias(name)
        for stage_no, name in enumerate(STAGES, 1)
    ]
    return funnel_steps(fact, leads, by).groupBy(*by).agg(*counts)


def lead_funnel(fact: DataFrame, leads: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the lead count and the step and overall conversion rates for each funnel stage."""

    def build_stage_struct(index: int) -> Column:
        stage = STAGES[index]
        previous_count = F.col(STAGES[index - 1]) if index else F.lit(None).cast("long")
        return F.struct(
            F.lit(index + 1).alias("stage_no"),
            F.lit(stage.upper()).alias("stage"),
            F.col(stage).alias("leads"),
            ratio(stage, previous_count).alias("step_rate"),
            ratio(stage, STAGES[0]).alias("overall_rate"),
        )

    stage_counts = _count_leads_per_stage(fact, leads, by)
    return stage_counts.select(
        *by, F.inline(F.array(*map(build_stage_struct, range(len(STAGES)))))
    )


def account_health_funnel(
    fact: DataFrame, leads: DataFrame, agents: DataFrame
) -> DataFrame:
    """Compute the funnel per agent, including agents with no leads or no dimension row."""
    stage_counts = _count_leads_per_stage(fact, leads, ["agent_sk"])
    all_agent_counts = merge_counts(
        ["agent_sk"], stage_counts, fact.select("agent_sk"), agents.select("agent_sk")
    )
    return all_agent_counts.join(agents, "agent_sk", "left").select(
        "agent_sk",
        "agent_name",
        "account_age_tier",
        *STAGES,
        ratio("accepted", "invited").alias("accept_step"),
        ratio("messaged", "accepted").alias("message_step"),
        ratio("replied", "messaged").alias("reply_step"),
    )


def stage_wait_percentiles(
    fact: DataFrame, leads: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the wait between funnel stages, in seconds."""
    wait = F.col("wait")
    wait_counts = (
        funnel_steps(fact, leads)
        .where("stage_no > 1")
        .groupBy("stage_no", seconds_between("previous_at", "reached_at").alias("wait"))
        .agg(F.count("*").alias("ties"))
    )
    ranked = with_running_total(wait_counts, "rank", "ties", ["stage_no"], [wait])
    stage_counts = ranked.groupBy("stage_no").agg(F.sum("ties").alias("leads"))

    def compute_percentile(percentile: int) -> Column:
        meets_rank = F.col("rank") * 100 >= F.col("leads") * percentile
        return F.min(F.when(meets_rank, wait)).alias(f"p{percentile}_seconds")

    # Only three stages have a wait time, so the broadcast table has at most three rows.
    return (
        ranked.join(F.broadcast(stage_counts), "stage_no")
        .groupBy(state_name(F.col("stage_no")).alias("stage"), "leads")
        .agg(
            (F.sum(wait * F.col("ties")) / F.col("leads")).alias("mean_seconds"),
            *map(compute_percentile, percentiles),
            F.max(wait).alias("max_seconds"),
        )
    )


def _first_invites(
    fact: DataFrame, leads: DataFrame, *attributes: str, **response_types: str
) -> DataFrame:
    """Return each lead's first invite and the first response time since then per given type."""
    response_aggs = {
        name: first_since_touch(event_type)
        for name, event_type in response_types.items()
    }
    return first_touches(
        fact, leads, INVITE, attributes, list(response_types.values()), **response_aggs
    )


def invite_cohorts(fact: DataFrame, leads: DataFrame) -> DataFrame:
    """Count acceptances and replies by conversion window, per campaign and first-invite week."""

    def count_within_days(response_col: str, days: int) -> Column:
        return F.count_if(within(response_col, timedelta(days=days))).alias(
            f"{response_col}_{days}d"
        )

    return (
        _first_invites(fact, leads, "campaign_sk", accepted=ACCEPT, replied=REPLY)
        .groupBy("campaign_sk", week_start("touched_at").alias("cohort_week"))
        .agg(
            F.count("*").alias("invited"),
            *[count_within_days("accepted", days) for days in (1, 3, 7, 14)],
            count_within_days("replied", 14),
        )
        .withColumn("acceptance_14d", ratio("accepted_14d", "invited"))
    )


def invite_timing(fact: DataFrame, leads: DataFrame) -> DataFrame:
    """Compute the 7-day acceptance rate by weekday (1 is Monday) and hour of the first invite."""
    return (
        _first_invites(fact, leads, accepted_at=ACCEPT)
        .groupBy(
            (F.weekday(to_day("touched_at")) + 1).alias("weekday_no"),
            F.hour("touched_at").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("invited"),
            F.count_if(within("accepted_at")).alias("accepted"),
        )
        .withColumn("acceptance_rate", ratio("accepted", "invited"))
    )


def acceptance_survival(
    fact: DataFrame, leads: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute each campaign's Kaplan-Meier survival curve for days from invite to acceptance.

    Leads that have not accepted before ``cutoff`` are right-censored at that time.
    """
    observed_events = fact.where(F.col("event_timestamp") < timestamp_literal(cutoff))
    observation_end = F.coalesce("accepted_at", timestamp_literal(cutoff))
    wait_days = periods_between("touched_at", observation_end, timedelta(days=1)).cast(
        "int"
    )
    outcome_counts = (
        _first_invites(observed_events, leads, "campaign_sk", accepted_at=ACCEPT)
        .groupBy("campaign_sk", wait_days.alias("wait_days"))
        .agg(F.count("*").alias("ended"), F.count("accepted_at").alias("accepted"))
    )
    campaign_window = Window.partitionBy("campaign_sk")
    at_risk = F.sum("ended").over(campaign_window.orderBy(F.desc("wait_days")))
    survival_probability = F.product(1 - F.col("accepted") / F.col("at_risk"))
    return outcome_counts.withColumn("at_risk", at_risk).select(
        "campaign_sk",
        "wait_days",
        "at_risk",
        "accepted",
        (F.col("ended") - F.col("accepted")).alias("censored"),
        survival_probability.over(campaign_window.orderBy("wait_days")).alias(
            "still_waiting"
        ),
    )
