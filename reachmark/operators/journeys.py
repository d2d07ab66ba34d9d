"""Lead journeys: first touches, funnel stages and milestones derived from events.

Milestones are computed with aggregations, salted joins and bounded chunks. No step collects all of
a lead's events in one task, so even a test lead with a third of all events causes no straggler.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.events import (
    ACCEPT,
    EVENT_TYPES,
    INVITE,
    MESSAGE,
    REPLY,
    STATE_BY_EVENT_TYPE,
    is_event_type,
    state_number,
)
from reachmark.functions.times import add_duration
from reachmark.operators.keyed import (
    broadcast_if_small,
    dedupe_first,
    lookup,
    union_by_name,
)
from reachmark.operators.skew import HotKeys, find_hot_keys, find_hot_keys_by_column
from reachmark.schemas import LEAD
from reachmark.sources.scratch import materialize

EVENT_ORDER = ("event_timestamp", "event_id", "event_sk")
FUNNEL = (INVITE, ACCEPT, MESSAGE, REPLY)
MILESTONES = {
    event_type: f"{state.lower()}_at"
    for event_type, state in STATE_BY_EVENT_TYPE.items()
}

# Conversion window for an invitation or a message.
RESPONSE_TIME = timedelta(hours=168)

# At most 2**16 of a lead's events are collected into a single row.
_CHUNK_BITS = 16


def with_lead_id(rows: DataFrame, leads: DataFrame) -> DataFrame:
    """Add ``lead_id``, dropping rows with no matching lead. Use only on rows without hot keys."""
    return rows.join(leads.select("lead_sk", "lead_id"), "lead_sk")


def join_versions(
    fact: DataFrame, versions: DataFrame, how: str, hot: HotKeys | None = None
) -> DataFrame:
    """Join event-level facts to lead dimension columns on ``lead_sk``, salting hot keys.

    If ``hot`` is not given, hot keys are detected by sampling the fact table.
    """
    hot = hot or find_hot_keys(fact, "lead_sk")
    if not hot.pieces:
        return fact.join(versions, "lead_sk", how)
    return hot.lookup(fact, versions, "event_sk", how)


def lead_events(
    fact: DataFrame, leads: DataFrame, *attributes: str, hot: HotKeys | None = None
) -> DataFrame:
    """Inner-join facts to their lead version, adding ``lead_id`` and the given ``attributes``."""
    return join_versions(
        fact, leads.select("lead_sk", "lead_id", *attributes), "inner", hot
    )


def find_hot_versions_and_leads(fact: DataFrame, leads: DataFrame) -> list[HotKeys]:
    """Detect hot ``lead_sk`` and ``lead_id`` values from a single sample of the fact table."""
    lead_keys = leads.select("lead_sk", "lead_id")
    return find_hot_keys_by_column(
        fact,
        lead_keys.columns,
        lambda sample: sample.join(lead_keys, "lead_sk", "left"),
    )


def state_events(fact: DataFrame, leads: DataFrame) -> DataFrame:
    """Return the ``lead_events`` with a valid type, adding the resulting ``state`` number."""
    return lead_events(
        fact.where(is_event_type(*EVENT_TYPES)).withColumn("state", state_number()),
        leads,
    )


def first_touches(
    fact: DataFrame,
    leads: DataFrame,
    event_type: str,
    attributes: Sequence[str],
    related_types: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return ``lead_id``, ``touched_at`` and ``attributes`` of each lead's first event of a type.

    ``aggregates`` run over the lead's events of ``related_types`` and may reference ``touched_at``.
    """
    hot_versions, hot_leads = find_hot_versions_and_leads(fact, leads)
    events = lead_events(fact, leads, "target_segment", hot=hot_versions)
    touches = events.where(is_event_type(event_type)).withColumnRenamed(
        "event_timestamp", "touched_at"
    )
    if attributes:
        touches = touches.select("lead_id", "touched_at", "event_sk", *attributes)
        touches = dedupe_first(touches, LEAD, ["touched_at", "event_sk"]).drop(
            "event_sk"
        )
    else:
        touches = touches.groupBy("lead_id").agg(
            F.min("touched_at").alias("touched_at")
        )

    related_events = events.where(is_event_type(*related_types)).drop(*attributes)
    joined = hot_leads.lookup(related_events, touches, "event_sk", "inner")
    # Use a union rather than an outer join, which could not split a hot lead's events across tasks.
    return (
        union_by_name(joined, touches)
        .groupBy(*touches.columns)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
    )


def first_since_touch(event_type: str) -> Column:
    """Build a ``first_touches`` aggregate: earliest ``event_type`` time at or after the touch."""
    event_time = F.col("event_timestamp")
    return F.min(
        F.when(
            is_event_type(event_type) & (event_time >= F.col("touched_at")), event_time
        )
    )


def last_before_touch(event_type: str) -> Column:
    """Build a ``first_touches`` aggregate: latest ``event_type`` time strictly before the touch."""
    event_time = F.col("event_timestamp")
    return F.max(
        F.when(
            is_event_type(event_type) & (event_time < F.col("touched_at")), event_time
        )
    )


def within(time_col: str, limit: timedelta = RESPONSE_TIME) -> Column:
    """Check that a ``first_since_touch`` time is non-null and at most ``limit`` after the touch."""
    return F.coalesce(
        F.col(time_col) <= add_duration("touched_at", limit), F.lit(False)
    )


def funnel_steps(
    fact: DataFrame, leads: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``stage_no``, ``reached_at`` and ``previous_at`` per lead and funnel stage reached.

    A stage is reached by the earliest event of its type at or after the previous stage, so a lead
    that skips a stage reaches no later one. With ``by``, each group is evaluated independently.

    The first and last timestamp of each type are almost always enough, and take one aggregation.
    Only leads with events of a type both before and after the previous stage are processed event
    by event.
    """
    keys = [*by, "lead_id"]
    fact = fact.where(is_event_type(*FUNNEL))
    bounds = materialize(_stage_times_from_bounds(fact, leads, by))
    ambiguous_keys = bounds.where("times IS NULL").select(*keys)
    versions = materialize(
        lookup(leads.select("lead_sk", "lead_id"), ambiguous_keys, LEAD, "left_semi")
    )
    resolved = _stage_times_from_events(
        fact.join(broadcast_if_small(versions), "lead_sk"), keys
    )
    if by:
        resolved = lookup(resolved, ambiguous_keys, keys, "left_semi")
    steps = union_by_name(bounds, resolved).select(
        "*", F.posexplode("times").alias("place", "reached_at")
    )
    return steps.selectExpr(
        *keys,
        "place + 1 AS stage_no",
        "reached_at",
        "get(times, place - 1) AS previous_at",
    )


def _stage_times_from_bounds(
    fact: DataFrame, leads: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Derive each lead's stage ``times`` from min/max timestamps per type; null if ambiguous."""
    bounds = {
        f"{prefix}_{stage}": (
            agg_fn,
            F.when(is_event_type(event_type), F.col("event_timestamp")),
        )
        for stage, event_type in enumerate(FUNNEL)
        for prefix, agg_fn in (("first", F.min), ("last", F.max))
    }
    version_bounds = fact.groupBy(*by, "lead_sk").agg(
        *[
            agg_fn(event_time).alias(name)
            for name, (agg_fn, event_time) in bounds.items()
        ]
    )
    by_lead = with_lead_id(version_bounds, leads).groupBy(*by, "lead_id")
    times = [F.col("first_0")]
    is_ambiguous = F.lit(False)
    for stage in range(1, len(FUNNEL)):
        first = F.col(f"first_{stage}")
        last = F.col(f"last_{stage}")
        is_ambiguous |= (first < times[-1]) & (times[-1] <= last)
        times.append(F.when(first >= times[-1], first))
    resolved_times = F.when(
        ~is_ambiguous.eqNullSafe(True), F.array_compact(F.array(*times))
    )
    return by_lead.agg(
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in bounds.items()]
    ).select(*by, "lead_id", resolved_times.alias("times"))


def _stage_times_from_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive each lead's stage ``times`` from its individual events, at any event volume.

    Events are sorted by time and split into bounded chunks. Each chunk computes its transitions
    from every possible starting stage, and the results are then merged in order.
    """
    step = F.struct(
        F.col("event_timestamp").alias("time"), (state_number() - 1).alias("stage")
    )
    sort_cols = [*keys, "step", "event_sk"]
    steps = events.select(*keys, step.alias("step"), "event_sk")
    sorted_steps = steps.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    chunk_id = F.shiftright(F.monotonically_increasing_id(), _CHUNK_BITS)
    by_chunk = sorted_steps.withColumn("run", chunk_id).groupBy(*keys, "run")
    empty_times = F.array().cast("array<timestamp_ntz>")

    def compute_transitions(start_stage: Column) -> Column:
        def advance_stage(times: Column, step: Column) -> Column:
            is_next = step["stage"] == start_stage + F.size(times)
            return F.when(is_next, F.array_append(times, step["time"])).otherwise(times)

        return F.aggregate("steps", empty_times, advance_stage)

    def merge_chunk(times: Column, chunk: Column) -> Column:
        return F.concat(times, chunk["onward"][F.size(times)])

    chunk_steps = by_chunk.agg(F.sort_array(F.collect_list("step")).alias("steps"))
    transitions = F.transform(
        F.lit(list(range(len(FUNNEL) + 1))), compute_transitions
    ).alias("onward")
    chunks = F.sort_array(F.collect_list(F.struct("run", transitions)))
    return chunk_steps.groupBy(*keys).agg(
        F.aggregate(chunks, empty_times, merge_chunk).alias("times")
    )


def summarize_journeys(events: DataFrame) -> DataFrame:
    """Return each lead's earliest time per event type, ``event_count`` and ``last_event_at``."""
    event_time = F.col("event_timestamp")
    return events.groupBy("lead_id").agg(
        *[
            F.min(F.when(is_event_type(event_type), event_time)).alias(name)
            for event_type, name in MILESTONES.items()
        ],
        F.count("*").alias("event_count"),
        F.max(event_time).alias("last_event_at"),
    )


def merge_journey_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge ``summarize_journeys`` results for disjoint sets of events into one row per lead."""
    return (
        union_by_name(*summaries)
        .groupBy("lead_id")
        .agg(
            *[F.min(name).alias(name) for name in MILESTONES.values()],
            F.sum("event_count").alias("event_count"),
            F.max("last_event_at").alias("last_event_at"),
        )
    )
