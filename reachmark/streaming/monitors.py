"""Streaming metrics on the raw feed: daily event counts and data quality per delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.events import COUNT_COLUMNS, type_counts
from reachmark.functions.times import to_day, is_on_days
from reachmark.functions.values import is_present
from reachmark.operators import quality
from reachmark.operators.alerts import breach_alert_columns
from reachmark.operators.keyed import anti_join_stored, merge_counts
from reachmark.operators.validation import has_required_fields
from reachmark.schemas import (
    ALERTS,
    DATE,
    EVENT_FEED,
    LONG,
    QUALITY_SCORES,
    TEXT,
    schema,
)
from reachmark.sources.folders import Folder
from reachmark.streaming.job import StreamJob, collect_distinct_days
from reachmark.streaming.sinks import AppendSink, UpsertSink

# GHOSTED events are dated up to three days ahead, so daily windows allow that plus one day.
ALLOWED_DELAY_DAYS = 4

DELIVERY_KEY = ["delivery_date"]


def _is_too_late(allowed_days: int) -> Column:
    """Check whether a row was delivered more than ``allowed_days`` after its event date.

    A watermark is avoided because one future-dated row would close every open daily window.
    """
    return F.datediff("delivery_date", to_day("event_timestamp")) > allowed_days


class DailyCountsStream(StreamJob):
    """Count valid feed rows per event date and campaign, excluding rows delivered too late."""

    output_mode = "update"

    def __init__(self, folder: Folder, allowed_days: int = ALLOWED_DELAY_DAYS) -> None:
        super().__init__(folder)
        self.allowed_days = allowed_days
        key_schema = schema(event_date=DATE, campaign_id=TEXT)
        counts_schema = schema(
            key_schema, feed_rows=LONG, **dict.fromkeys(COUNT_COLUMNS, LONG)
        )
        self.counts = UpsertSink(folder / "counts", counts_schema, key_schema.names)

    def plan(self, source: DataFrame) -> DataFrame:
        return (
            source.where(has_required_fields() & ~_is_too_late(self.allowed_days))
            .groupBy(to_day("event_timestamp").alias("event_date"), "campaign_id")
            .agg(F.count("*").alias("feed_rows"), *type_counts())
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class LateRowsStream(StreamJob):
    """Store the valid feed rows that ``DailyCountsStream`` excludes for arriving too late."""

    def __init__(self, folder: Folder, allowed_days: int = ALLOWED_DELAY_DAYS) -> None:
        super().__init__(folder)
        self.allowed_days = allowed_days
        self.rows = AppendSink(folder / "late_rows", EVENT_FEED, ["feed_seq"])

    def plan(self, source: DataFrame) -> DataFrame:
        return source.where(has_required_fields() & _is_too_late(self.allowed_days))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.rows.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.rows.read()


class DeliveryQualityStream(StreamJob):
    """Score each raw delivery on the five quality checks and keep one alert per failing delivery.

    A delivery may span batches, so its violation counts are stored with its scores and accumulated
    across batches. If a later batch brings the delivery up to PASS, its alert is deleted.
    """

    _FAULTS = tuple(f"bad_{check}" for check in quality.WEIGHTS)

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        ids_schema = schema(delivery_date=DATE, event_id=TEXT)
        dq_schema = schema(delivery_date=DATE, **dict.fromkeys(self._FAULTS, LONG))
        self.ids = AppendSink(folder / "ids", ids_schema, ids_schema.names)
        self.scores = UpsertSink(
            folder / "scores", schema(dq_schema, QUALITY_SCORES), DELIVERY_KEY
        )
        self.alerts = UpsertSink(folder / "alerts", ALERTS, ["alert_type", "run_id"])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        date_filter = is_on_days(
            "delivery_date", collect_distinct_days(batch, "delivery_date")
        )
        key = self.ids.table.key
        ids = batch.where(is_present("event_id")).select(*key).distinct()
        self.ids.write(
            anti_join_stored(self.ids.read().where(date_filter), ids, key), batch_id
        )

        # Duplicate count = rows with an id minus the number of ids seen for the first time.
        new_ids = self.ids.written_by(batch_id).selectExpr(
            *DELIVERY_KEY, "-1 AS bad_uniqueness"
        )
        previous = self.scores.versions(date_filter & (F.col("batch_id") < batch_id))
        counts = self._faults(batch)
        totals = merge_counts(
            DELIVERY_KEY, counts, new_ids, previous.select(counts.columns)
        )
        self.scores.write(
            quality.dq_composite(totals, [*DELIVERY_KEY, *self._FAULTS]), batch_id
        )

        day = F.col("delivery_date")
        alert_cols = breach_alert_columns(
            F.concat(F.lit("dq-"), day), day.cast("timestamp_ntz")
        )
        alert_updates = self.scores.written_by(batch_id).select("status", *alert_cols)
        self.alerts.write(
            alert_updates, batch_id, withdraw=F.col("status") == quality.PASS
        )

    @staticmethod
    def _faults(batch: DataFrame) -> DataFrame:
        missing_lead = ~is_present("lead_id")
        return batch.groupBy(*DELIVERY_KEY).agg(
            quality.fact_count(),
            F.count_if(is_present("event_id")).alias("bad_uniqueness"),
            F.count_if(missing_lead | ~is_present("campaign_id")).alias(
                "bad_completeness"
            ),
            quality.dq_validity(),
            F.count_if(to_day("event_timestamp") > F.col("delivery_date")).alias(
                "bad_timeliness"
            ),
            F.count_if(missing_lead).alias("bad_referential_integrity"),
        )

    def result(self) -> DataFrame:
        return self.scores.read().drop(*self._FAULTS)
