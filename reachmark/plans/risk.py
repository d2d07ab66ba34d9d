"""Publish risk scores and throttle agents to the recommended limits."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.functions.times import date_key
from reachmark.operators.keyed import (
    anti_join_stored,
    merge_counts,
    dedupe_last,
    replace_by_key,
    union_by_name,
    upsert_columns,
)
from reachmark.operators.risk import (
    as_risk_table,
    daily_counts,
    recent_days_window,
    risk_scores,
    score_days,
)
from reachmark.plans.changes import get_changes_since
from reachmark.schemas import AGENT
from reachmark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_risk_scores(warehouse: Warehouse) -> DataFrame:
    """Score every day in the fact table, upsert into the daily risk table and return it."""
    return _publish(
        warehouse, risk_scores(warehouse.fact.read()), warehouse.daily_risk.read()
    )


def refresh_risk_scores(warehouse: Warehouse, recount: bool = False) -> DataFrame:
    """Like ``publish_risk_scores``, but read only the days marked as changed in the star schema's
    change log. Other days reuse their stored counts unless ``recount`` is set."""
    stored_counts = warehouse.daily_counts.read()
    last_change_no = (
        None if recount else stored_counts.agg(F.max("change_no")).first()[0]
    )
    changes = get_changes_since(warehouse, last_change_no or 0)
    is_stale = (
        F.lit(True) if last_change_no is None else F.col("date_sk").isin(changes.days)
    )
    # Keep days with no remaining facts as tombstones (null counts) so their scores are deleted.
    base_counts = union_by_name(
        stored_counts.where(~is_stale), stored_counts.where(is_stale).select("date_sk")
    ).drop("change_no")
    updated_counts = replace_by_key(
        base_counts, daily_counts(warehouse.fact.read().where(is_stale)), ["date_sk"]
    )
    versioned_counts = updated_counts.withColumn("change_no", F.lit(changes.change_no))
    counts = warehouse.daily_counts.replace(versioned_counts)
    unmatched_scores = warehouse.daily_risk.read().join(counts, "date_sk", "left_anti")
    return _publish(
        warehouse, as_risk_table(score_days(counts.dropna())), unmatched_scores
    )


def _publish(
    warehouse: Warehouse, scores: DataFrame, existing_scores: DataFrame
) -> DataFrame:
    table = warehouse.daily_risk
    table.create()
    published = table.replace(replace_by_key(existing_scores, scores, table.key))
    log.info("Published the daily risk scores")
    return published


def publish_agent_risk_scores(warehouse: Warehouse) -> DataFrame:
    """Like ``publish_risk_scores``, but score each agent against its own history."""
    warehouse.agent_risk.create()
    return warehouse.agent_risk.replace_by_key(
        risk_scores(warehouse.fact.read(), AGENT)
    )


def rescore_with_staged(warehouse: Warehouse) -> DataFrame:
    """Update the daily risk table with staged events not yet in the fact table and return it.

    Only days whose rolling window contains such an event are replaced.
    """
    fact = warehouse.fact.read()
    pending = anti_join_stored(fact, warehouse.staging.read(), ["event_id"])
    pending_counts = daily_counts(
        pending.withColumn("date_sk", date_key("event_timestamp"))
    )
    counts = merge_counts(
        ["date_sk"], daily_counts(fact), pending_counts.withColumn("changed", F.lit(1))
    )
    scored = score_days(counts).withColumn(
        "affected", F.max("changed").over(recent_days_window()) > 0
    )
    return warehouse.daily_risk.replace_by_key(as_risk_table(scored.where("affected")))


def throttle_agents(warehouse: Warehouse, through_date_sk: int) -> DataFrame:
    """Lower each agent's limits to those recommended for its latest day with invites.

    Limits are never raised, so reruns are idempotent. Agents not in the dimension are inserted.
    Returns the full dimension with each row's ``outcome``: INSERTED, UPDATED or UNCHANGED.
    """
    fact = warehouse.fact.read().where(F.col("date_sk") <= through_date_sk)
    scored = score_days(daily_counts(fact, AGENT), AGENT).where("invites > 0")
    recommendations = scored.select(
        "agent_sk", "date_sk", "recommended_invite_limit", "recommended_message_limit"
    )

    existing_agents = warehouse.dim_agent.read()
    new_limits = (
        dedupe_last(recommendations, AGENT, ["date_sk"])
        .join(existing_agents, AGENT, "left")
        .selectExpr(
            "agent_sk",
            "least(daily_invite_limit, recommended_invite_limit) AS daily_invite_limit",
            "least(daily_message_limit, recommended_message_limit) AS daily_message_limit",
        )
    )
    updated_agents = warehouse.dim_agent.replace(
        upsert_columns(existing_agents, new_limits, AGENT)
    )

    limits = F.struct("daily_invite_limit", "daily_message_limit")
    previous_limits = F.col("former")
    outcome = (
        F.when(previous_limits.isNull(), "INSERTED")
        .when(previous_limits == limits, "UNCHANGED")
        .otherwise("UPDATED")
    )
    joined = updated_agents.join(
        existing_agents.select("agent_sk", limits.alias("former")), AGENT, "left"
    )
    return joined.select(*updated_agents.columns, outcome.alias("outcome"))
