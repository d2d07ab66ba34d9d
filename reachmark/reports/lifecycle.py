"""Reports on lead lifecycle states and transitions."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmark.functions.events import (
    ACCEPT,
    INITIAL_STATE,
    INVITE,
    VALID_JOURNEYS,
    STATE_BY_EVENT_TYPE,
    STATES,
    is_event_type,
    state_name,
)
from reachmark.functions.times import to_day, timestamp_literal, seconds_between
from reachmark.operators.dimensions import DEFAULT_AGENT
from reachmark.operators.journeys import (
    EVENT_ORDER,
    lead_events,
    state_events,
    with_lead_id,
)
from reachmark.operators.keyed import merge_counts, dedupe_last
from reachmark.operators.ordered import (
    SLICE,
    with_range_slice,
    with_previous,
    with_row_number,
)
from reachmark.sources.scratch import materialize

PATH_SEPARATOR = ">"


def lead_state(
    fact: DataFrame,
    leads: DataFrame,
    attributes: Sequence[str] = ("agent_sk", "campaign_sk"),
) -> DataFrame:
    """Return the state and attributes from each lead's latest event of a valid type."""
    return (
        state_events(fact, leads)
        .groupBy("lead_id")
        .agg(
            F.max(F.struct(*EVENT_ORDER, "state", *attributes)).alias("latest"),
            F.count("*").alias("state_events"),
        )
        .select(
            "lead_id",
            state_name(F.col("latest.state")).alias("lead_state"),
            F.col("latest.event_timestamp").alias("state_since"),
            F.col("latest.event_id").alias("last_event_id"),
            *[f"latest.{name}" for name in attributes],
            "state_events",
        )
    )


def lead_transitions(fact: DataFrame, leads: DataFrame) -> DataFrame:
    """Return the count, mean duration and validity of each state transition."""
    state_struct = F.struct("state", "event_timestamp")
    events = state_events(fact, leads).select("lead_id", "state", *EVENT_ORDER)
    transitions = with_previous(
        events, "before", state_struct, ["lead_id"], EVENT_ORDER
    )
    valid_transitions = {
        PATH_SEPARATOR.join(transition)
        for journey in VALID_JOURNEYS
        for transition in pairwise((INITIAL_STATE, *journey))
    }
    seconds = seconds_between("before.event_timestamp", "event_timestamp")
    return (
        transitions.groupBy(
            F.coalesce(state_name(F.col("before.state")), F.lit(INITIAL_STATE)).alias(
                "from_state"
            ),
            state_name(F.col("state")).alias("to_state"),
        )
        .agg(F.count("*").alias("transitions"), F.avg(seconds).alias("mean_seconds"))
        .withColumn(
            "legal",
            F.concat_ws(PATH_SEPARATOR, "from_state", "to_state").isin(
                *valid_transitions
            ),
        )
    )


def journey_paths(fact: DataFrame, leads: DataFrame) -> DataFrame:
    """Count leads by their full sequence of states, collapsing consecutive duplicates.

    Paths are encoded as one digit per state and built per range slice, so only the encoded path is
    collected for each lead, never its full event history.
    """
    events = state_events(fact, leads).select("lead_id", "state", *EVENT_ORDER)
    slice_window = Window.partitionBy("lead_id", SLICE).orderBy(*EVENT_ORDER)
    partial_paths = (
        with_range_slice(events, ["lead_id"], EVENT_ORDER)
        .withColumns(
            {
                "place": F.row_number().over(slice_window),
                "before": F.lag("state").over(slice_window),
            }
        )
        .where("before IS DISTINCT FROM state")
        .groupBy("lead_id", SLICE)
        .agg(_concat_ordered("place", "state").alias("piece"))
    )
    # Collapse states that repeat across slice boundaries.
    encoded_path = F.regexp_replace(_concat_ordered(SLICE, "piece"), r"(\d)\1++", "$1")
    paths = materialize(
        partial_paths.groupBy("lead_id")
        .agg(encoded_path.alias("digits"))
        .groupBy("digits")
        .agg(F.count("*").alias("leads"))
    )

    path = F.col("digits")
    for state_code, state in enumerate(STATES, start=1):
        path = F.replace(path, F.lit(str(state_code)), F.lit(PATH_SEPARATOR + state))
    valid_paths = {
        PATH_SEPARATOR.join(journey[:length])
        for journey in VALID_JOURNEYS
        for length in range(1, len(journey) + 1)
    }
    return paths.select(
        F.substr(path, F.lit(len(PATH_SEPARATOR) + 1)).alias("state_path"),
        "leads",
        (F.col("leads") / paths.agg(F.sum("leads")).scalar()).alias("lead_share"),
        F.length("digits").alias("path_length"),
    ).withColumn("legal", F.col("state_path").isin(*valid_paths))


def _concat_ordered(order_col: str, value_col: str) -> Column:
    """Return an aggregate that concatenates ``value_col``, sorted by ``order_col``."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, value_col)))[value_col], ""
    )


def lead_states_daily(
    fact: DataFrame, leads: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count leads by end-of-day state from ``start_date`` through ``end_date``.

    Uses a running sum of daily net changes to avoid generating a row per lead per day.
    """
    # Assign earlier events to the day before the start date to form the opening balance.
    opening_date = start_date - timedelta(days=1)
    snapshot_date = F.greatest(to_day("event_timestamp"), F.lit(opening_date))
    events = state_events(fact.where(to_day("event_timestamp") <= end_date), leads)
    closing_states = dedupe_last(
        events.select(
            "lead_id", snapshot_date.alias("snapshot_date"), "state", *EVENT_ORDER
        ),
        ["lead_id", "snapshot_date"],
        EVENT_ORDER,
    )
    lead_window = Window.partitionBy("lead_id").orderBy("snapshot_date")
    deltas = (
        closing_states.withColumn("before", F.lag("state").over(lead_window))
        .selectExpr(
            "snapshot_date", "stack(2, state, 1, before, -1) AS (state, net_change)"
        )
        .where("state IS NOT NULL")
    )
    calendar = (
        fact.sparkSession.range(1, numPartitions=1)
        .select(
            F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
                "snapshot_date"
            )
        )
        .withColumn("state", F.explode(F.sequence(F.lit(1), F.lit(len(STATES)))))
    )
    cumulative_window = Window.partitionBy("state").orderBy("snapshot_date")
    return (
        merge_counts(["snapshot_date", "state"], deltas, calendar)
        .select(
            "snapshot_date",
            state_name(F.col("state")).alias("lead_state"),
            F.sum("net_change").over(cumulative_window).alias("leads"),
            "net_change",
        )
        .where(F.col("snapshot_date") >= start_date)
    )


def message_queue(
    fact: DataFrame, leads: DataFrame, agents: DataFrame, start_date: date
) -> DataFrame:
    """Queue leads whose last state before ``start_date`` is ACCEPTED, per agent and oldest first.

    Send dates begin at ``start_date`` and respect each agent's daily message limit. Agents without
    a limit use the default, and leads of paused agents get a null send date.
    """
    prior_events = fact.where(
        F.col("event_timestamp")
        < timestamp_literal(datetime.combine(start_date, time.min))
    )
    accepted_leads = (
        lead_state(prior_events, leads, ["agent_sk"])
        .where(F.col("lead_state") == STATE_BY_EVENT_TYPE[ACCEPT])
        .select("lead_id", "agent_sk", F.col("state_since").alias("accepted_at"))
    )
    queue = with_row_number(
        accepted_leads, "queue_no", ["agent_sk"], ["accepted_at", "lead_id"]
    )
    limit = F.coalesce("daily_message_limit", F.lit(DEFAULT_AGENT.daily_message_limit))
    delay_days = F.when(limit > 0, F.floor((F.col("queue_no") - 1) / limit).cast("int"))
    return queue.join(agents, "agent_sk", "left").select(
        *accepted_leads.columns,
        "queue_no",
        F.date_add(F.lit(start_date), delay_days).alias("send_date"),
    )


def repeat_invites(fact: DataFrame, leads: DataFrame) -> DataFrame:
    """Summarize the agents, campaigns and invite timing for leads invited more than once."""
    invites = fact.where(is_event_type(INVITE))
    per_lead = with_lead_id(invites.groupBy("lead_sk").count(), leads).groupBy(
        "lead_id"
    )
    reinvited_leads = per_lead.agg(F.sum("count").alias("invites")).where("invites > 1")
    order_cols = ["event_timestamp", "event_sk"]
    repeated_invites = lead_events(
        invites, leads.join(reinvited_leads, "lead_id", "left_semi")
    ).select("lead_id", "agent_sk", "campaign_sk", *order_cols)
    return (
        with_previous(
            repeated_invites, "previous_at", "event_timestamp", ["lead_id"], order_cols
        )
        .groupBy("lead_id")
        .agg(
            F.count("*").alias("invites"),
            F.count_distinct("agent_sk").alias("agents"),
            F.count_distinct("campaign_sk").alias("campaigns"),
            F.expr("max(IF(previous_at IS NULL, agent_sk, NULL))").alias(
                "first_agent_sk"
            ),
            F.min("event_timestamp").alias("first_invited_at"),
            F.max("event_timestamp").alias("last_invited_at"),
            F.min(seconds_between("previous_at", "event_timestamp")).alias(
                "shortest_gap_seconds"
            ),
        )
    )
