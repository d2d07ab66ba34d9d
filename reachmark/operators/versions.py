"""SCD Type 2 operators for the lead dimension: change merges, history repair and as-of lookups.

Each version is valid over the half-open interval ``[valid_from, valid_to)``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.times import MAX_TIMESTAMP, timestamp_literal
from reachmark.functions.values import is_present
from reachmark.operators.dimensions import UNKNOWN_SEGMENT
from reachmark.operators.keyed import (
    dedupe_last,
    lookup,
    prefilter_by_keys,
    union_by_name,
)
from reachmark.operators.ordered import (
    with_surrogate_keys,
    with_next,
    with_previous,
    with_row_number,
    with_running_max,
)
from reachmark.operators.skew import HotKeys, find_hot_keys
from reachmark.schemas import LEAD
from reachmark.sources.scratch import materialize

# Maximum number of versions per lead to collect into a single array for an as-of lookup.
MAX_SHORT_HISTORY = 64


def clean_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by lead and timestamp, renaming ``changed_at`` to ``valid_from``.

    Changes missing a lead or timestamp are dropped. Among duplicates, the highest ``change_id``
    is kept.
    """
    valid_changes = changes.where(
        is_present("lead_id") & F.col("changed_at").isNotNull()
    ).select(
        "lead_id",
        F.col("changed_at").alias("valid_from"),
        F.coalesce("target_segment", F.lit(UNKNOWN_SEGMENT)).alias("target_segment"),
        "change_id",
    )
    return dedupe_last(valid_changes, ["lead_id", "valid_from"], ["change_id"])


def versions_from_changes(
    changes: DataFrame, initial_segment: Column | None = None
) -> DataFrame:
    """Build versions from ``clean_changes`` output, skipping rows whose segment is unchanged.

    ``initial_segment`` is the lead's segment before its first change, if any.
    """
    lagged = with_previous(
        changes, "segment_before", "target_segment", LEAD, ["valid_from"]
    )
    previous_segment = F.coalesce("segment_before", F.lit(initial_segment))
    segment_changes = lagged.where(
        ~previous_segment.eqNullSafe(F.col("target_segment"))
    )
    return with_next(
        segment_changes, "next_start", "valid_from", LEAD, ["valid_from"]
    ).select(
        "lead_id",
        "target_segment",
        "valid_from",
        F.coalesce("next_start", timestamp_literal(MAX_TIMESTAMP)).alias("valid_to"),
        F.col("next_start").isNull().alias("is_current"),
    )


def scd2_apply(leads: DataFrame, changes: DataFrame, max_lead_sk: int) -> DataFrame:
    """Apply SCD2 changes and return the full dimension, with new keys above ``max_lead_sk``.

    Existing history is not rewritten: a change applies only if it is later than the start of the
    lead's latest version. This makes the operation idempotent.
    """
    latest_versions = dedupe_last(
        prefilter_by_keys(leads, changes, LEAD).select(
            "lead_id", "valid_from", "lead_sk", "target_segment"
        ),
        LEAD,
        ["valid_from", "lead_sk"],
    ).selectExpr(
        "lead_id", "valid_from AS stored_from", "target_segment AS stored_segment"
    )
    joined_changes = find_hot_keys(changes, "lead_id").lookup(
        clean_changes(changes), latest_versions, "change_id"
    )
    new_changes = joined_changes.where(
        "stored_from IS NULL OR valid_from > stored_from"
    )
    new_versions = materialize(
        versions_from_changes(new_changes, F.col("stored_segment"))
    )

    first_change = new_versions.groupBy("lead_id").agg(
        F.min("valid_from").alias("closed_at")
    )
    should_expire = F.col("is_current") & F.col("closed_at").isNotNull()
    joined_leads = find_hot_keys(leads, "lead_id").lookup(
        leads, first_change, "lead_sk"
    )
    existing_versions = joined_leads.withColumns(
        {
            "valid_to": F.when(should_expire, F.col("closed_at")).otherwise(
                F.col("valid_to")
            ),
            "is_current": F.col("is_current") & ~should_expire,
        }
    )
    inserts = with_surrogate_keys(
        new_versions, "lead_sk", ["valid_from", "lead_id"], max_lead_sk
    )
    return existing_versions.select(leads.columns).unionByName(inserts)


def repair_versions(leads: DataFrame) -> DataFrame:
    """Return the full dimension with contiguous validity intervals and a ``fault`` column.

    Each version ends where the next begins, and only the last is open-ended and current. ``fault``
    names the defect that was repaired, and is null for rows that were already correct.
    """
    next_start = F.col("next_start")
    valid_to = F.col("valid_to")
    is_current = F.col("is_current")
    is_open = is_current & (valid_to == timestamp_literal(MAX_TIMESTAMP))
    fault = (
        F.when(next_start.isNull(), F.when(~is_open, "NOT_OPEN"))
        .when(is_current, "STALE_CURRENT")
        .when(valid_to > next_start, "OVERLAP")
        .when(valid_to < next_start, "GAP")
    )
    repaired_cols = {
        "fault": fault,
        "valid_to": F.coalesce(next_start, timestamp_literal(MAX_TIMESTAMP)),
        "is_current": next_start.isNull(),
    }
    with_next_start = with_next(
        leads, "next_start", "valid_from", LEAD, ["valid_from", "lead_sk"]
    )
    return with_next_start.withColumns(repaired_cols).drop("next_start")


def lookup_as_of(
    events: DataFrame,
    leads: DataFrame,
    row_id: str = "event_id",
    hot_keys: HotKeys | None = None,
    short_history: int = MAX_SHORT_HISTORY,
) -> DataFrame:
    """Add a ``version`` struct holding the lead version valid at ``event_timestamp``.

    If versions overlap, the one with the latest start is used. Events before a lead's first version
    get that first version. Events in a history gap or with an unknown lead get null.

    To avoid join fan-out, events are never paired with every version of their lead. Short histories
    are joined as a single array; longer ones become a timeline that is merged with the events in
    timestamp order. Pass ``hot_keys`` if sampling the events for skewed leads is too expensive.
    """
    hot_keys = hot_keys or find_hot_keys(events, "lead_id")
    versions = leads.select(
        "lead_id",
        F.struct("valid_from", "lead_sk", "valid_to", "target_segment").alias(
            "version"
        ),
    )
    version_counts = leads.groupBy("lead_id").count()
    long_history_leads = materialize(
        version_counts.where(F.col("count") > short_history).select("lead_id")
    )
    if long_history_leads.isEmpty():
        return _lookup_from_array(events, versions, row_id, hot_keys)
    array_inputs = [
        lookup(df, long_history_leads, LEAD, "left_anti") for df in (events, versions)
    ]
    timeline_inputs = [
        materialize(lookup(df, long_history_leads, LEAD, "left_semi"))
        for df in (events, versions)
    ]
    return union_by_name(
        _lookup_from_array(*array_inputs, row_id, hot_keys),
        _lookup_from_timeline(*timeline_inputs, row_id),
    )


def _lookup_from_array(
    events: DataFrame, versions: DataFrame, row_id: str, hot_keys: HotKeys
) -> DataFrame:
    histories = versions.groupBy("lead_id").agg(
        F.collect_list("version").alias("history")
    )
    event_time = F.col("event_timestamp")
    valid_versions = F.filter(
        "history",
        lambda v: (v["valid_from"] <= event_time) & (event_time < v["valid_to"]),
    )
    first_version = F.array_min("history")
    matched_version = F.when(
        event_time < first_version["valid_from"], first_version
    ).otherwise(F.array_max(valid_versions))
    return (
        hot_keys.lookup(events, histories, row_id)
        .withColumn("version", matched_version)
        .drop("history")
    )


def _lookup_from_timeline(
    events: DataFrame, versions: DataFrame, row_id: str
) -> DataFrame:
    transitions = _build_timeline(versions).select(
        "lead_id",
        F.col("at").alias("event_timestamp"),
        F.struct("at", "version").alias("turn"),
    )
    merged = with_running_max(
        union_by_name(events, transitions),
        "last_turn",
        "turn",
        LEAD,
        # Sort transitions before events with the same timestamp. The row ID breaks ties so that
        # many events sharing a timestamp can be split across partitions.
        ["event_timestamp", F.col("turn").isNull(), row_id],
    )
    first_versions = versions.groupBy("lead_id").agg(
        F.min("version").alias("first_version")
    )
    matched_version = F.expr("IF(last_turn IS NULL, first_version, last_turn.version)")
    return lookup(merged.where("turn IS NULL"), first_versions, LEAD).select(
        *events.columns, matched_version.alias("version")
    )


def _build_timeline(versions: DataFrame) -> DataFrame:
    """Return the ``version`` in effect from each version start or end timestamp (``at``).

    Boundaries are numbered so that each version covers an index range. As in a segment tree, that
    range is the union of at most two aligned blocks of each power-of-two size. Each block keeps its
    latest version, and each boundary takes the latest across the blocks that contain it. This
    produces O(n log n) rows even if all versions overlap.
    """
    nonempty_versions = versions.where("version.valid_from < version.valid_to")
    boundaries = union_by_name(
        versions.selectExpr("lead_id", "version.valid_from AS at"),
        nonempty_versions.selectExpr("lead_id", "version.valid_to AS at"),
    ).distinct()
    indexed_boundaries = materialize(
        with_row_number(boundaries, "number", LEAD, ["at"])
    )

    endpoints = nonempty_versions.withColumn(
        "at", F.explode(F.array("version.valid_from", "version.valid_to"))
    )
    ranges = (
        lookup(endpoints, indexed_boundaries, ["lead_id", "at"], "inner")
        .groupBy("lead_id", "version")
        .agg(F.min("number").alias("low"), F.max("number").alias("high"))
    )
    latest_per_block = (
        ranges.withColumn("level", _explode_levels(F.col("high") - F.col("low")))
        .withColumn("first_block", F.expr("shiftright(low - 1, level) + 1"))
        .withColumn("last_block", F.expr("shiftright(high, level) - 1"))
        .where("first_block <= last_block")
        .withColumn("block", F.explode(F.array("first_block", "last_block")))
        .groupBy("lead_id", "level", "block")
        .agg(F.max("version").alias("version"))
    )
    boundary_blocks = indexed_boundaries.withColumn(
        "level", _explode_levels(F.col("number"))
    ).withColumn("block", F.expr("shiftright(number, level)"))
    return (
        lookup(boundary_blocks, latest_per_block, ["lead_id", "level", "block"])
        .groupBy("lead_id", "at")
        .agg(F.max("version").alias("version"))
    )


def _explode_levels(size: Column) -> Column:
    """Generate one row per ``level`` whose block size, 2 ** level, is at most ``size``."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(size)) - 1))
