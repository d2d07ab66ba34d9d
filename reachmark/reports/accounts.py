"""Sending account health reports: limit usage, invite bursts, risk episodes and lead overlap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachmark.functions.events import INVITE, is_event_type
from reachmark.functions.times import add_duration
from reachmark.functions.values import ratio
from reachmark.operators.graph import connected_components
from reachmark.operators.journeys import with_lead_id
from reachmark.operators.keyed import merge_counts, lookup
from reachmark.operators.ordered import with_running_total
from reachmark.operators.risk import (
    CRITICAL,
    HEALTHY,
    calendar_counts,
    daily_counts,
    score_days,
    throughput_spike,
    with_sanction_flag,
)
from reachmark.schemas import AGENT
from reachmark.sources.scratch import materialize


def risk_summary(risk_scores: DataFrame) -> DataFrame:
    """Return the day count, share of days, minimum z-score and date range per risk status."""
    status_stats = risk_scores.groupBy("risk_status").agg(
        F.count("*").alias("days"),
        F.min("z_score_acceptance").alias("lowest_z"),
        F.min("date_sk").alias("first_date_sk"),
        F.max("date_sk").alias("last_date_sk"),
    )
    day_share = F.col("days") / F.sum("days").over(Window.partitionBy())
    return status_stats.select(
        "risk_status",
        "days",
        day_share.alias("day_share"),
        "lowest_z",
        "first_date_sk",
        "last_date_sk",
    )


def cap_usage(fact: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute utilization of each daily limit per agent and day, flagging exceeded limits."""
    return (
        daily_counts(fact, AGENT)
        .join(agents, AGENT, "left")
        .select(
            "agent_sk",
            "date_sk",
            "invites",
            "messages",
            ratio("invites", "daily_invite_limit").alias("invite_usage"),
            ratio("messages", "daily_message_limit").alias("message_usage"),
            (F.col("invites") > F.col("daily_invite_limit")).alias("over_invite_limit"),
            (F.col("messages") > F.col("daily_message_limit")).alias(
                "over_message_limit"
            ),
        )
    )


def invite_bursts(
    fact: DataFrame, agents: DataFrame, window_duration: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return each agent's peak sliding-window invite count and invites sent over its daily limit.

    Each invite adds 1 when sent and subtracts 1 after ``window_duration``, so the windowed count
    (``load``) is a running total and needs no self-join.
    """
    deltas = (
        fact.where(is_event_type(INVITE))
        .withColumns(
            {
                "start": F.col("event_timestamp"),
                "end": add_duration("event_timestamp", window_duration),
            }
        )
        .selectExpr(
            "agent_sk", "stack(2, start, 1, 1, end, 0, -1) AS (at, sent, change)"
        )
    )
    net_deltas = merge_counts(["agent_sk", "at"], deltas)
    rolling_counts = with_running_total(net_deltas, "load", "change", AGENT, ["at"])
    limit = F.col("daily_invite_limit")
    invites_by_load = (
        rolling_counts.where("sent > 0")
        .groupBy("agent_sk", "load")
        .agg(F.sum("sent").alias("sent"), F.min("at").alias("first_at"))
    )
    return (
        lookup(invites_by_load, agents, AGENT)
        .groupBy("agent_sk")
        .agg(
            F.sum("sent").alias("invites"),
            F.max("load").alias("peak_load"),
            F.max_by("first_at", "load").alias("peak_at"),
            F.max(limit).alias("daily_invite_limit"),
            F.sum((F.col("load") > limit).cast("long") * F.col("sent")).alias(
                "invites_over_limit"
            ),
        )
    )


def risk_episodes(fact: DataFrame) -> DataFrame:
    """Group each agent's consecutive unhealthy days into episodes, with the next active day."""
    agent_window = Window.partitionBy("agent_sk").orderBy("date_sk")
    is_healthy = F.col("risk_status") == HEALTHY.status
    return (
        score_days(daily_counts(fact, AGENT), AGENT)
        .withColumns(
            {
                "healthy_days_so_far": F.count_if(is_healthy).over(agent_window),
                "following": F.lead("date_sk").over(agent_window),
            }
        )
        .where(~is_healthy)
        .groupBy("agent_sk", "healthy_days_so_far")
        .agg(
            F.min("date_sk").alias("start_date_sk"),
            F.max("date_sk").alias("end_date_sk"),
            F.count("*").alias("days"),
            F.count_if(F.col("risk_status") == CRITICAL.status).alias("critical_days"),
            F.min("z_score_acceptance").alias("lowest_z"),
            F.sum("invites").alias("invites"),
            F.max_by("following", "date_sk").alias("next_date_sk"),
        )
        .drop("healthy_days_so_far")
    )


def throttle_compliance(fact: DataFrame) -> DataFrame:
    """Check compliance with the reduced limits on the calendar day after each unhealthy day."""
    next_day_window = (
        Window.partitionBy("agent_sk")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(1, 1)
    )
    excess_expr = "greatest(next_invites - invite_limit, 0) + greatest(next_messages - message_limit, 0)"
    return (
        score_days(calendar_counts(fact, AGENT), AGENT, day="event_date")
        .select(
            "agent_sk",
            F.col("event_date").alias("flagged_date"),
            F.col("recommended_invite_limit").alias("invite_limit"),
            F.col("recommended_message_limit").alias("message_limit"),
            F.zeroifnull(F.sum("invites").over(next_day_window)).alias("next_invites"),
            F.zeroifnull(F.sum("messages").over(next_day_window)).alias(
                "next_messages"
            ),
            "risk_status",
        )
        .where(F.col("risk_status") != HEALTHY.status)
        .drop("risk_status")
        .withColumn("excess", F.expr(excess_expr))
        .withColumn("complied", F.col("excess") == 0)
    )


def score_backtest(fact: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Count agent days, and those followed by a sanction, per signal and risk score.

    ``struck_rate`` is the fraction of the group's days that were sanctioned. ``struck_share`` is
    the group's share of all sanctioned days for that signal.
    """
    scored_days = score_days(
        with_sanction_flag(calendar_counts(fact, AGENT), restrictions),
        AGENT,
        "event_date",
    )
    acceptance_scores = scored_days.withColumnRenamed(
        "composite_risk_score", "drop_score"
    )
    signals = throughput_spike(
        acceptance_scores, AGENT, keep=["drop_score", "struck"]
    ).selectExpr(
        "stack(2, 'ACCEPTANCE', drop_score, 'ACTIVITY', risk_score) AS (signal, risk_score)",
        "struck",
    )
    score_counts = signals.groupBy("signal", "risk_score").agg(
        F.count("*").alias("agent_days"), F.count_if("struck").alias("struck_days")
    )
    total_sanctioned_days = F.sum("struck_days").over(Window.partitionBy("signal"))
    return score_counts.select(
        "*",
        ratio("struck_days", "agent_days").alias("struck_rate"),
        ratio("struck_days", total_sanctioned_days).alias("struck_share"),
    )


def overlap_groups(fact: DataFrame, leads: DataFrame) -> DataFrame:
    """Group agents into connected components, linking those that invited the same lead.

    Each inviter of a lead is linked to the inviter with the lowest ``agent_sk``. This gives the
    same components as linking every pair, with only one edge per inviter.
    """
    invited_versions = (
        fact.where(is_event_type(INVITE)).select("lead_sk", "agent_sk").distinct()
    )
    lead_agent_pairs = (
        with_lead_id(invited_versions, leads).select("lead_id", "agent_sk").distinct()
    )
    lead_stats = lead_agent_pairs.groupBy("lead_id").agg(
        F.min("agent_sk").alias("least_inviter"), (F.count("*") > 1).alias("shared")
    )
    edges = materialize(
        lookup(lead_agent_pairs, lead_stats, ["lead_id"], "inner")
        .groupBy(
            F.col("agent_sk").alias("source"), F.col("least_inviter").alias("target")
        )
        .agg(F.count("*").alias("leads"), F.count_if("shared").alias("shared_leads"))
    )
    # Each lead is counted on exactly one self-loop, so self-loops sum to the distinct lead count.
    agent_stats = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("shared_leads").alias("shared_leads"),
        F.expr("sum(IF(source = target, leads, 0))").alias("own_leads"),
    )
    members = materialize(agent_stats.join(connected_components(edges), "node"))
    group_stats = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_agents"),
        F.sum("own_leads").alias("group_leads"),
    )
    return lookup(members, group_stats, ["component"], "inner").select(
        F.col("node").alias("agent_sk"),
        "group_id",
        "group_agents",
        "group_leads",
        "shared_leads",
    )
