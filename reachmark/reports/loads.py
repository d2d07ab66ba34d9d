"""Ingestion reports covering validation, missed events, duplicates, dead letters and run audits."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmark.functions.csv_lines import is_record
from reachmark.functions.payloads import from_payload
from reachmark.functions.times import EPOCH, to_day, timestamp_literal, seconds_between
from reachmark.functions.values import evaluate_once, is_present, null_if_empty, ratio
from reachmark.operators import validation
from reachmark.operators.keyed import anti_join_stored, merge_counts, prefilter_by_keys
from reachmark.operators.skew import find_hot_keys
from reachmark.schemas import EVENT_FIELDS
from reachmark.sources.scratch import materialize


def file_validation(lines: DataFrame) -> DataFrame:
    """Return line counts by outcome and the time range of accepted events per ``file_name``."""
    is_data_row = is_record(F.col("line_text"))
    reason = F.col("reason")
    reject_reasons = {
        "malformed": validation.MALFORMED,
        "missing_lead": validation.MISSING_LEAD,
        "missing_event_id": validation.MISSING_EVENT_ID,
        "invalid_time": validation.INVALID_TIME,
    }
    accepted_time = F.when(reason.isNull(), F.col("event_timestamp"))
    return (
        validation.classify_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count_if(~is_data_row).alias("skipped"),
            *[
                F.count_if(is_data_row & (reason == text)).alias(name)
                for name, text in reject_reasons.items()
            ],
            F.count_if(reason.isNull()).alias("accepted"),
            F.min(accepted_time).alias("first_event"),
            F.max(accepted_time).alias("last_event"),
        )
    )


def load_preview(
    batch: DataFrame, staging: DataFrame, watermark: datetime
) -> DataFrame:
    """Dry-run a classified batch, returning one row of audit counts and old and new watermarks."""
    accepted, _ = validation.split_accepted_rejected(batch)
    new_ids = anti_join_stored(
        staging, accepted.select("event_id").distinct(), ["event_id"]
    )
    return (
        validation.ingest_stats(validation.aggregate_outcomes(batch))
        .withColumn("rows_inserted", new_ids.agg(F.count("*")).scalar())
        .select(
            timestamp_literal(watermark).alias("cursor_before"),
            "rows_read",
            "rows_rejected",
            _duplicate_count(),
            "rows_inserted",
            F.greatest("latest_accepted", timestamp_literal(watermark)).alias(
                "cursor_after"
            ),
        )
    )


def daily_load_outcomes(
    batch: DataFrame, inserted: DataFrame, watermark: datetime
) -> DataFrame:
    """Count a load's classified rows by event date and outcome.

    ``rows_recovered`` counts inserted rows at or before the watermark, which only a lookback reads.
    """
    event_date = to_day("event_timestamp").alias("event_date")
    read_counts = batch.groupBy(event_date).agg(
        F.count("*").alias("rows_read"), F.count("reason").alias("rows_rejected")
    )
    insert_counts = inserted.groupBy(event_date).agg(
        F.count("*").alias("rows_inserted"),
        F.count_if(F.col("event_timestamp") <= timestamp_literal(watermark)).alias(
            "rows_recovered"
        ),
    )
    return merge_counts(["event_date"], read_counts, insert_counts).select(
        "event_date",
        "rows_read",
        "rows_rejected",
        _duplicate_count(),
        "rows_inserted",
        "rows_recovered",
    )


def _duplicate_count() -> Column:
    return F.expr("rows_read - rows_inserted - rows_rejected").alias("rows_duplicate")


def cursor_losses(feed: DataFrame) -> DataFrame:
    """Count the valid rows per delivery that daily loads with a strict watermark would skip.

    An event is lost if all of its rows are skipped. ``ahead_rows`` are the usual cause:
    one future-dated row advances the watermark past subsequent deliveries.
    """
    valid_rows = feed.where(validation.has_required_fields())
    event_time = F.col("event_timestamp")
    preceding_window = Window.orderBy("delivery_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = F.greatest(
        F.max("latest").over(preceding_window), timestamp_literal(EPOCH)
    )
    watermarks = (
        valid_rows.groupBy("delivery_date")
        .agg(F.max(event_time).alias("latest"))
        .select("delivery_date", watermark.alias("cursor_before"))
    )
    # The broadcast table and each event's window partition hold at most one row per calendar day.
    event_counts = (
        valid_rows.join(F.broadcast(watermarks), "delivery_date")
        .groupBy("delivery_date", "cursor_before", "event_id")
        .agg(
            F.count("*").alias("valid_rows"),
            F.count_if(event_time <= F.col("cursor_before")).alias("skipped_rows"),
            F.count_if(to_day(event_time) > F.col("delivery_date")).alias("ahead_rows"),
        )
    )
    never_read = F.every(F.expr("skipped_rows = valid_rows")).over(
        Window.partitionBy("event_id")
    )
    group_cols = ["delivery_date", "cursor_before"]
    lost_events = never_read.cast("long").alias("lost_events")
    counts = event_counts.select(
        *group_cols, "valid_rows", "skipped_rows", lost_events, "ahead_rows"
    )
    return merge_counts(group_cols, counts)


def reused_event_ids(feed: DataFrame) -> DataFrame:
    """Classify duplicate event IDs as REDELIVERED if their event fields match, else CONFLICT.

    Most IDs are unique, so IDs are counted first and fields are compared only for duplicates.
    """
    duplicate_ids = materialize(
        feed.where(is_present("event_id"))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            F.min("delivery_date").alias("first_delivery"),
            F.max("delivery_date").alias("last_delivery"),
        )
        .where("copies > 1")
    )
    candidates = prefilter_by_keys(feed, duplicate_ids, ["event_id"])
    duplicate_rows = find_hot_keys(feed, "event_id").lookup(
        candidates, duplicate_ids, "feed_seq", "inner"
    )
    return (
        duplicate_rows.dropDuplicates(list(EVENT_FIELDS))
        .groupBy(*duplicate_ids.columns)
        .agg(
            F.count("*").alias("variants"),
            F.count_distinct(null_if_empty("lead_id")).alias("leads"),
        )
        .selectExpr(
            "event_id",
            "copies",
            "copies - 1 AS surplus",
            "variants",
            "leads",
            "first_delivery",
            "last_delivery",
            "IF(variants = 1, 'REDELIVERED', 'CONFLICT') AS kind",
        )
    )


def dead_letter_triage(dead_letters: DataFrame, staging: DataFrame) -> DataFrame:
    """Count dead letters by payload and reason, and label each UNREADABLE, RESOLVED or OPEN."""
    rejects = dead_letters.groupBy("payload", "reason").agg(
        F.min("dlq_id").alias("first_dlq_id"),
        F.count("*").alias("rejections"),
        F.count_distinct("run_id").alias("runs"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )
    parsed = rejects.withColumn(
        "event", evaluate_once(from_payload("payload"))
    ).withColumns(
        {
            "unreadable": F.col("event").isNull(),
            "event_id": null_if_empty("event.event_id"),
            "campaign_id": null_if_empty("event.campaign_id"),
        }
    )
    staged_ids = prefilter_by_keys(staging, parsed, ["event_id"]).select(
        "event_id", F.lit(True).alias("staged")
    )
    return parsed.join(staged_ids, "event_id", "left").selectExpr(
        "first_dlq_id",
        "reason",
        "event_id",
        "campaign_id",
        "rejections",
        "runs",
        "first_seen",
        "last_seen",
        "IF(unreadable, 'UNREADABLE', IF(staged, 'RESOLVED', 'OPEN')) AS outcome",
    )


def run_health(runs: DataFrame) -> DataFrame:
    """Count runs by status per feed and day, with row counts and durations for successful runs."""
    status = F.col("status")
    is_success = status == "SUCCESS"
    count_cols = ["rows_read", "rows_inserted", "rows_rejected"]
    seconds = F.when(is_success, seconds_between("start_time", "end_time"))
    daily = runs.groupBy("feed_name", to_day("start_time").alias("run_date")).agg(
        F.count("*").alias("runs"),
        F.count_if(is_success).alias("succeeded"),
        F.count_if(status == "FAILED").alias("failed"),
        F.count_if(status == "RUNNING").alias("unfinished"),
        *[
            F.sum(F.when(is_success, F.col(name)).otherwise(0)).alias(name)
            for name in count_cols
        ],
        F.avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
    )
    duration_cols = ["mean_seconds", "max_seconds"]
    reject_rate = ratio("rows_rejected", "rows_read").alias("reject_rate")
    return daily.select(
        *daily.drop(*duration_cols).columns,
        _duplicate_count(),
        reject_rate,
        *duration_cols,
    )


def run_reconciliation(
    runs: DataFrame, staging: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Reconcile each run's audit counts with its rows in the staging and dead-letter tables.

    A previously stored reject is counted but not written again, which also produces a MISMATCH.
    """
    stored_counts = merge_counts(
        ["run_id"],
        staging.groupBy("run_id").agg(F.count("*").alias("staged_rows")),
        dead_letters.groupBy("run_id").agg(F.count("*").alias("dead_letter_rows")),
    )
    audit_counts = runs.selectExpr(
        "run_id",
        "status",
        "rows_inserted AS audited_inserted",
        "rows_rejected AS audited_rejected",
    )
    counts_match = F.expr(
        "staged_rows = audited_inserted AND dead_letter_rows = audited_rejected"
    )
    verdict = (
        F.when(F.col("status").isNull(), "NO_AUDIT")
        .when(counts_match, "MATCH")
        .when(F.col("status") != "SUCCESS", "PARTIAL_WRITE")
        .otherwise("MISMATCH")
    )
    joined = audit_counts.join(stored_counts, "run_id", "full").fillna(
        0, ["staged_rows", "dead_letter_rows"]
    )
    return joined.withColumn("verdict", verdict)
