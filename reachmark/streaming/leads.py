"""Streaming lead tracking. These jobs use no watermarks because late data must not be dropped."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.functions.events import (
    ACCEPT,
    EVENT_TYPES,
    GHOST,
    INVITE,
    MESSAGE,
    REPLY,
    is_event_type,
    state_name,
    state_number,
)
from reachmark.functions.times import (
    to_day,
    timestamp_literal,
    is_on_days,
    seconds_between,
    add_duration,
    utc_now,
)
from reachmark.operators.journeys import RESPONSE_TIME
from reachmark.operators.keyed import semi_join_batch, union_by_name
from reachmark.operators.ordered import with_running_min
from reachmark.operators.validation import has_required_fields
from reachmark.operators.versions import clean_changes, versions_from_changes
from reachmark.schemas import BOOLEAN, DOUBLE, LEAD, LEAD_CHANGES, TEXT, TIME, schema
from reachmark.sources.folders import Folder
from reachmark.sources.tables import Table
from reachmark.streaming.job import StreamJob, collect_distinct_days
from reachmark.streaming.sinks import UpsertSink, WeeklyTable

REPLY_TIMEOUT = timedelta(hours=72)


class LeadStateStream(StreamJob):
    """Track each lead's latest state by event time. Late events never overwrite newer state."""

    output_mode = "update"

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        state_schema = schema(
            lead_id=TEXT, lead_state=TEXT, state_since=TIME, first_seen=TIME
        )
        self.states = UpsertSink(folder / "states", state_schema, LEAD)

    def plan(self, source_df: DataFrame) -> DataFrame:
        # Break ties on timestamp and event ID in favor of the earliest row in the feed.
        rank_cols = ["event_timestamp", "event_id", F.bitwise_not("feed_seq")]
        return (
            source_df.where(has_required_fields() & is_event_type(*EVENT_TYPES))
            .groupBy("lead_id")
            .agg(
                F.max(F.struct(*rank_cols, state_number().alias("state"))).alias(
                    "latest"
                ),
                F.min("event_timestamp").alias("first_seen"),
            )
            .withColumns(
                {
                    "lead_state": state_name(F.col("latest.state")),
                    "state_since": F.col("latest.event_timestamp"),
                }
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.states.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.states.read()


class UnansweredMessagesStream(StreamJob):
    """Track leads whose latest message has had no reply for three days.

    A message opens a case and a reply retracts it. Due times are checked on read, so a case becomes
    due without a write. If ``clock`` is set, it is the fixed as-of time and later events are
    ignored; otherwise the current time is used.
    """

    output_mode = "update"

    def __init__(self, folder: Folder, clock: datetime | None = None) -> None:
        super().__init__(folder)
        self.clock = clock
        case_schema = schema(
            lead_id=TEXT, messaged_at=TIME, due_at=TIME, marked_ghosted=BOOLEAN
        )
        self.cases = UpsertSink(folder / "cases", case_schema, LEAD)

    def plan(self, source_df: DataFrame) -> DataFrame:
        event_time = F.col("event_timestamp")
        if self.clock is not None:
            source_df = source_df.where(event_time <= timestamp_literal(self.clock))
        event_type_by_col = {
            "messaged_at": MESSAGE,
            "replied_at": REPLY,
            "ghosted_at": GHOST,
        }
        return (
            source_df.where(
                has_required_fields() & is_event_type(*event_type_by_col.values())
            )
            .groupBy("lead_id")
            .agg(
                *[
                    F.max(F.when(is_event_type(event_type), event_time)).alias(name)
                    for name, event_type in event_type_by_col.items()
                ]
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        cases_df = batch_df.where("messaged_at IS NOT NULL").withColumns(
            {
                "due_at": add_duration("messaged_at", REPLY_TIMEOUT),
                "marked_ghosted": F.expr("(ghosted_at >= messaged_at) IS TRUE"),
            }
        )
        self.cases.write(
            cases_df, batch_id, withdraw=F.expr("(replied_at >= messaged_at) IS TRUE")
        )

    def result(self) -> DataFrame:
        return self.cases.read().where(
            F.col("due_at") <= timestamp_literal(self.clock or utc_now())
        )


class InviteAcceptanceStream(StreamJob):
    """Match each invitation to the lead's next acceptance within a week, in any arrival order.

    A stream-stream join would pair every invitation with every acceptance for a high-volume lead.
    Instead, both are stored, and each batch scans only the events for its leads near its dates.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        signal_schema = schema(
            lead_id=TEXT, event_timestamp=TIME, is_acceptance=BOOLEAN
        )
        match_schema = schema(
            lead_id=TEXT, invited_at=TIME, accepted_at=TIME, wait_seconds=DOUBLE
        )
        self.signals = WeeklyTable(folder / "signals", signal_schema)
        self.matches = UpsertSink(
            folder / "matches", match_schema, ["lead_id", "invited_at"]
        )

    def plan(self, source_df: DataFrame) -> DataFrame:
        signals_df = source_df.where(
            has_required_fields() & is_event_type(INVITE, ACCEPT)
        )
        return signals_df.select(
            "lead_id", "event_timestamp", is_event_type(ACCEPT).alias("is_acceptance")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Safe to replay: a duplicate signal only produces the same match again.
        self.signals.append(batch_df.distinct())

        # The batch can affect invitations up to a week earlier, and each needs a week of lookahead.
        batch_days = collect_distinct_days(batch_df, to_day("event_timestamp"))
        window_days = RESPONSE_TIME.days
        signals_df = semi_join_batch(
            self.signals.read(_expand_dates(batch_days, -window_days, window_days)),
            batch_df,
            LEAD,
        )

        event_time = F.col("event_timestamp")
        is_acceptance = F.col("is_acceptance")
        descending_order = [event_time.desc(), is_acceptance.desc()]
        next_acceptance_df = with_running_min(
            signals_df.distinct(),
            "accepted_at",
            F.when(is_acceptance, event_time),
            LEAD,
            descending_order,
        )
        matches_df = (
            next_acceptance_df.where(
                ~is_acceptance
                & is_on_days(
                    "event_timestamp", _expand_dates(batch_days, -window_days, 0)
                )
            )
            .where(F.col("accepted_at") <= add_duration(event_time, RESPONSE_TIME))
            .withColumns(
                {
                    "invited_at": event_time,
                    "wait_seconds": seconds_between(event_time, "accepted_at"),
                }
            )
        )
        self.matches.write(matches_df, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()


def _expand_dates(
    days: Iterable[date], start_offset: int, end_offset: int
) -> set[date]:
    """Return all dates ``start_offset`` to ``end_offset`` days (inclusive) from any given day."""
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(start_offset, end_offset + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


class LeadHistoryStream(StreamJob):
    """Build SCD Type 2 lead history from segment changes, ordering late changes by event time.

    All changes are retained because a no-op change may take effect once an earlier one arrives.
    Each batch rebuilds the history of its leads from this change log.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        version_schema = schema(
            lead_id=TEXT,
            valid_from=TIME,
            target_segment=TEXT,
            valid_to=TIME,
            is_current=BOOLEAN,
        )
        self.changes = Table(folder / "changes", LEAD_CHANGES, ["change_id"])
        self.history = UpsertSink(
            folder / "history", version_schema, ["lead_id", "valid_from"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Safe to replay: a duplicate change is applied only once.
        self.changes.append(batch_df.distinct())

        changes_df = semi_join_batch(self.changes.read(), batch_df, LEAD)
        prior_versions_df = self.history.versions(
            F.col("batch_id") < batch_id, among=batch_df.select(*LEAD)
        )
        updates_df = union_by_name(
            versions_from_changes(clean_changes(changes_df)),
            prior_versions_df.select("lead_id", "valid_from"),
        )
        self.history.write(updates_df, batch_id, withdraw=F.col("valid_to").isNull())

    def result(self) -> DataFrame:
        return self.history.read()
