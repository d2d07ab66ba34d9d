"""Watermark filtering, row validation and dead-letter handling for feed ingestion."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.csv_lines import MISSING_TOKENS, null_if_missing, split_fields
from reachmark.functions.payloads import from_payload, to_payload
from reachmark.functions.times import timestamp_literal, parse_time
from reachmark.functions.values import evaluate_once, is_present
from reachmark.operators.keyed import dedupe_first
from reachmark.schemas import EVENT_FIELDS

MALFORMED = "Malformed row"
MISSING_LEAD = "Missing lead_id"
MISSING_EVENT_ID = "Missing event_id"
INVALID_TIME = "Invalid event_timestamp"


def required_field_rules() -> dict[str, Column]:
    """Return the default validation rules, mapping each rejection reason to its condition.

    Campaign and event type are not validated here. Rows with bad values in those fields are
    loaded and reported by the quality score.
    """
    return {
        MISSING_LEAD: ~is_present("lead_id"),
        MISSING_EVENT_ID: ~is_present("event_id"),
        INVALID_TIME: F.col("event_timestamp").isNull(),
    }


def has_required_fields() -> Column:
    """Return a filter for rows that pass the default rules. Supports predicate pushdown."""
    return (
        is_present("lead_id")
        & is_present("event_id")
        & F.col("event_timestamp").isNotNull()
    )


def classify(
    events: DataFrame,
    rules: Mapping[str, Column] | None = None,
    payload: Column | None = None,
) -> DataFrame:
    """Add ``reason`` (the first rule the row fails) and its dead-letter ``payload``.

    Both are null for accepted rows. The default payload is the five event fields as JSON.
    """
    rules = required_field_rules() if rules is None else rules
    payload = to_payload(*EVENT_FIELDS) if payload is None else payload
    reason = F.coalesce(
        *[F.when(condition, message) for message, condition in rules.items()]
    )
    return events.withColumn("reason", reason).withColumn(
        "payload", F.when(F.col("reason").isNotNull(), payload)
    )


def classify_lines(
    lines: DataFrame,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
    parse_expr: Column | None = None,
) -> DataFrame:
    """Parse ``line_text`` into the five event fields and ``classify`` the result.

    A rejected line's payload includes the raw line and the unparsed timestamp. Pass ``parse_expr``
    to replace ``split_fields`` for other line formats.
    """
    fields = F.col("_fields")
    parse_expr = split_fields(F.col("line_text")) if parse_expr is None else parse_expr
    parsed = lines.withColumn("_fields", evaluate_once(parse_expr))
    raw_events = parsed.withColumns(
        {name: null_if_missing(fields[name], missing_tokens) for name in EVENT_FIELDS}
    )
    raw_timestamp = fields["event_timestamp"].alias("event_timestamp")
    payload_cols = [
        raw_timestamp if name == "event_timestamp" else name for name in EVENT_FIELDS
    ]
    return classify(
        raw_events.withColumn("event_timestamp", parse_time("event_timestamp")),
        rules={MALFORMED: fields.isNull(), **required_field_rules()},
        payload=to_payload(*payload_cols, "line_text"),
    ).drop("_fields")


def after_watermark(
    events: DataFrame, watermark: datetime, lookback: timedelta = timedelta(0)
) -> DataFrame:
    """Return rows with an event timestamp strictly after ``watermark - lookback``.

    Rows with a null timestamp are kept so that they are rejected rather than silently dropped.
    """
    event_time = F.col("event_timestamp")
    return events.where(
        event_time.isNull() | (event_time > timestamp_literal(watermark - lookback))
    )


def split_accepted_rejected(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split classified rows into ``(accepted, rejected)``."""
    accepted = classified.where("reason IS NULL").drop("reason", "payload")
    return accepted, classified.where("reason IS NOT NULL")


def aggregate_outcomes(classified: DataFrame) -> DataFrame:
    """Compute the row count (``copies``) and max event timestamp (``latest``) per outcome.

    Each distinct rejected row forms its own group, and all accepted rows share one group.
    """
    return classified.groupBy("reason", "payload").agg(
        F.count("*").alias("copies"), F.max("event_timestamp").alias("latest")
    )


def ingest_stats(outcomes: DataFrame) -> DataFrame:
    """Summarize the output of ``aggregate_outcomes`` as a single row.

    The columns are ``rows_read``, ``rows_rejected`` and ``latest_accepted``.
    """
    is_accepted = F.col("reason").isNull()
    return outcomes.agg(
        F.zeroifnull(F.sum("copies")).alias("rows_read"),
        F.zeroifnull(F.sum(F.when(~is_accepted, F.col("copies")))).alias(
            "rows_rejected"
        ),
        F.max(F.when(is_accepted, F.col("latest"))).alias("latest_accepted"),
    )


def dead_letter_id(feed_name: str) -> Column:
    """Return a content hash for a rejected row, so that duplicates get the same ID."""
    return F.sha2(F.concat_ws("\n", F.lit(feed_name), "reason", "payload"), 256)


def build_dead_letters(
    rejected: DataFrame, feed_name: str, run_id: str, now: datetime
) -> DataFrame:
    """Build one dead-letter record per distinct rejected row."""
    return (
        rejected.select("payload", "reason")
        .distinct()
        .select(
            dead_letter_id(feed_name).alias("dlq_id"),
            F.lit(run_id).alias("run_id"),
            "payload",
            "reason",
            timestamp_literal(now).alias("created_at"),
        )
    )


def extract_replayable_events(dead_letters: DataFrame) -> DataFrame:
    """Return dead-lettered events that now pass validation, with their ``dlq_id``.

    The stored rejection reason is ignored. Deduplicates by ``event_id``, keeping the oldest record.
    """
    events = (
        dead_letters.withColumn("event", evaluate_once(from_payload("payload")))
        .select("dlq_id", "created_at", "event.*")
        .withColumn("event_timestamp", parse_time("event_timestamp"))
        .where(has_required_fields())
    )
    deduped = dedupe_first(events, ["event_id"], ["created_at", "dlq_id"])
    return deduped.select(*EVENT_FIELDS, "dlq_id")
