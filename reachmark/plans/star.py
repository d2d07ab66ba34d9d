"""Build and incrementally load the star schema.

Dimensions are written before the fact table. A failure in between leaves dimension rows that the
next build reuses, and never leaves orphaned fact rows.
"""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reachmark.functions.times import timestamp_literal
from reachmark.operators import dimensions
from reachmark.operators.dimensions import (
    DEFAULT_AGENT,
    LEAD_HASH,
    Agent,
    Members,
    with_lead_hash,
)
from reachmark.operators.keyed import anti_join_stored
from reachmark.plans.changes import StarState, logged_change, get_star_state
from reachmark.schemas import EVENT_FIELDS
from reachmark.session import run_concurrently, meanwhile
from reachmark.sources.scratch import materialize
from reachmark.sources.tables import Table
from reachmark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StarBuildResult:
    """The number of fact rows a build inserted and the resulting total row count."""

    facts_added: int
    total_facts: int


def build_star(
    warehouse: Warehouse, agent: Agent = DEFAULT_AGENT, measure: bool = False
) -> StarBuildResult:
    """Incrementally load the star schema from staging, creating any missing tables.

    Staging is read from the earliest unprocessed load run, a filter that lets the scan skip older
    files. Runs are tracked with their row counts, so one that was still writing during the last
    build counts as unprocessed. Pass ``measure`` after modifying the tables externally, so that
    the build does not rely on its recorded state.
    """
    warehouse.create_tables()
    staging = warehouse.staging.read()
    modelled_runs = warehouse.modelled_runs
    runs = staging.groupBy("run_id").agg(
        F.count("*").alias("staged_rows"), F.min("ingested_at").alias("since")
    )
    new_runs = runs.join(modelled_runs.read(), list(modelled_runs.key), "left_anti")
    with meanwhile(warehouse.spark, lambda: materialize(new_runs)) as new_runs_future:
        state = get_star_state(warehouse, measure)
        if state.change_no and state.facts and not measure:
            (since,) = new_runs_future.result().agg(F.min("since")).first()
            if since is None:
                return StarBuildResult(0, state.facts)
            staging = staging.where(F.col("ingested_at") >= timestamp_literal(since))
        facts_added = _add_events(warehouse, staging, state, agent)
    modelled_runs.append(new_runs_future.result())
    log.info("Added %d facts, for a total of %d", facts_added, state.facts)
    return StarBuildResult(facts_added, state.facts)


def extend_star(
    warehouse: Warehouse, events: DataFrame, agent: Agent = DEFAULT_AGENT
) -> int:
    """Load new events from any source into the star schema and return the number of facts added.

    The load is insert-only: existing rows and surrogate keys never change.
    """
    return _add_events(
        warehouse, events, replace(get_star_state(warehouse), all_staged=False), agent
    )


def add_members(warehouse: Warehouse, members: Members, state: StarState) -> DataFrame:
    """Insert missing lead, campaign and date dimension rows. Call within ``logged_change``.

    Returns the current versions of the leads in ``members``, for ``with_stored_keys``.
    """

    def add_campaigns() -> None:
        new_rows = dimensions.dim_campaign(
            members, warehouse.dim_campaign.read(), state.campaign_sk
        )
        _append_keyed(warehouse.dim_campaign, new_rows, "campaign_sk", state)

    leads, *_ = run_concurrently(
        warehouse.spark,
        lambda: _add_leads(warehouse.dim_lead, members, state),
        add_campaigns,
        lambda: warehouse.dim_date.insert_if_absent(dimensions.dim_date(members.dates)),
    )
    return leads


def _add_leads(table: Table, members: Members, state: StarState) -> DataFrame:
    """Insert new leads and return the surrogate keys of both new and existing leads.

    A single shuffle of the stored versions both identifies new leads and looks up existing keys.
    """
    matched = materialize(dimensions.match_leads(members, table.read()))
    prev_max_sk = state.lead_sk
    _append_keyed(
        table, dimensions.dim_lead(members, matched, prev_max_sk), "lead_sk", state
    )
    lead_keys = matched.selectExpr(
        "lead_id", "lead_sk", "lead_sk IS NOT NULL AS is_current"
    )
    return lead_keys.union(
        table.read().where(F.col("lead_sk") > prev_max_sk).select(lead_keys.columns)
    )


def _append_keyed(table: Table, df: DataFrame, key_col: str, state: StarState) -> int:
    """Append rows, record their maximum surrogate key in ``state``, and return the row count."""
    observation = Observation()
    if rows_added := table.append(
        df.observe(observation, F.max(key_col).alias(key_col))
    ):
        setattr(state, key_col, observation.get[key_col])
    return rows_added


def with_stored_keys(
    warehouse: Warehouse, events: DataFrame, members: Members, leads: DataFrame
) -> DataFrame:
    """Add dimension surrogate keys to the events, using the ``leads`` from ``add_members``."""
    hashed_dfs = map(with_lead_hash, (events, leads))
    campaigns = warehouse.dim_campaign.read()
    return dimensions.with_dimension_keys(
        *hashed_dfs, campaigns, members.hot_leads
    ).drop(LEAD_HASH)


def _add_events(
    warehouse: Warehouse, events: DataFrame, state: StarState, agent: Agent
) -> int:
    members, _ = run_concurrently(
        warehouse.spark,
        lambda: Members(events),
        lambda: warehouse.dim_agent.insert_if_absent(
            dimensions.dim_agent(warehouse.spark, agent)
        ),
    )
    with logged_change(warehouse, state, members.days):
        new_events, leads = run_concurrently(
            warehouse.spark,
            lambda: _filter_new_events(
                warehouse, events.select(*EVENT_FIELDS), members, state
            ),
            lambda: add_members(warehouse, members, state),
        )
        keyed_events = with_stored_keys(warehouse, new_events, members, leads)
        facts = dimensions.load_fact(
            keyed_events, state.event_sk, members.events, agent
        )
        facts_added = _append_keyed(warehouse.fact, facts, "event_sk", state)
        state.facts += facts_added
    return facts_added


def _filter_new_events(
    warehouse: Warehouse, events: DataFrame, members: Members, state: StarState
) -> DataFrame:
    """Return the events whose ``event_id`` is not yet in the fact table.

    Event IDs are unique in staging, so a fact loaded from it can only be in its staged row's date
    partition. Other partitions can therefore be pruned when all events come from staging.
    """
    if not state.facts:
        return events
    existing_facts = warehouse.fact.read()
    if state.all_staged:
        existing_facts = existing_facts.where(F.col("date_sk").isin(members.days))
    return anti_join_stored(existing_facts, events, ["event_id"], members.count)
