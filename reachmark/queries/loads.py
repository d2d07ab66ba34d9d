"""Queries for ingesting the feed into staging and handling rejected rows."""

from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmark.functions.csv_lines import HEADER, MISSING_TOKENS
from reachmark.operators.validation import (
    classify,
    dead_letter_id,
    split_accepted_rejected,
)
from reachmark.plans.audit import Run
from reachmark.plans.drill import run_recovery_drill
from reachmark.plans.ingest import (
    DEFAULT_FEED,
    backfill_by_month,
    ingest,
    replay_dead_letters,
    read_staged_rows,
    store_rejects,
)
from reachmark.queries import shared_sql as sql
from reachmark.reports.loads import file_validation, daily_load_outcomes, load_preview
from reachmark.schemas import DATE, EVENT_FIELDS, INT, LONG, TEXT, TIME, schema
from reachmark.sources.exports import export_sorted_csv, read_export
from reachmark.sources.feeds import ParquetFeed, land_lines
from reachmark.sources.literals import create_literal_df
from reachmark.sources.scratch import new_scratch_folder
from reachmark.sources.warehouse import (
    dataset_path,
    create_empty_warehouse,
    read_table,
    create_sandbox_warehouse,
)

_RUN_COUNTS = schema(rows_read=LONG, rows_inserted=LONG, rows_rejected=LONG)

_CSV_FIELD = '("(?:[^"]|"")*"|[^",]*)'
PARSED_LINES = f"""
split AS (
    SELECT file_name, line_id, line_text IN ('', '{HEADER}') AS skipped,
        regexp_full_match(line_text, '{",".join([_CSV_FIELD] * 5)}') AS well_formed,
        [IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD},', 1)] AS unquoted,
        [IF(f = '' OR f IN {MISSING_TOKENS}, NULL, f) FOR f IN unquoted] AS field
    FROM landing_lines
),
parsed AS (
    SELECT file_name, line_id, field[1] AS event_id, field[3] AS lead_id, field[4] AS campaign_id,
        field[5] AS event_type,
        IF(regexp_full_match(field[2], {sql.TIME_PATTERN}),
            try_cast(field[2] AS TIMESTAMP), NULL) AS event_timestamp,
        CASE WHEN skipped THEN 'skipped' WHEN NOT well_formed THEN 'malformed'
             WHEN lead_id IS NULL THEN 'missing_lead' WHEN event_id IS NULL THEN 'missing_event_id'
             WHEN event_timestamp IS NULL THEN 'invalid_time' ELSE 'accepted' END AS outcome
    FROM split
)"""

_STORED_CURSOR = f"""coalesce(
    (SELECT last_watermark FROM load_cursors WHERE feed_name = '{DEFAULT_FEED}'), {sql.EPOCH}
)"""


def _parquet_feed(data_dir: str) -> ParquetFeed:
    return ParquetFeed(dataset_path(data_dir, "event_feed"))


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an audited initial load of ``landing_lines`` as CSV files and return the staging table.

    Invalid lines are dead-lettered. Events are deduplicated by ID, keeping the earliest row.
    """
    warehouse = create_empty_warehouse(spark)
    ingest(warehouse, land_lines(read_table(spark, data_dir, "landing_lines")))
    return warehouse.staging.read().select(*EVENT_FIELDS)


INGEST_CSV_FILES_SQL = f"""
WITH {PARSED_LINES}
SELECT {sql.FIELDS} FROM parsed
WHERE outcome = 'accepted' AND event_timestamp > {sql.EPOCH}
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY event_timestamp, lead_id, campaign_id NULLS FIRST, event_type NULLS FIRST
) = 1
"""


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each landed file's lines by validation outcome to catch bad sources before loading."""
    return file_validation(read_table(spark, data_dir, "landing_lines"))


CSV_FILE_VALIDATION_SQL = f"""
WITH {PARSED_LINES}
SELECT file_name,
    count(*) FILTER (outcome = 'skipped') AS skipped,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'missing_lead') AS missing_lead,
    count(*) FILTER (outcome = 'missing_event_id') AS missing_event_id,
    count(*) FILTER (outcome = 'invalid_time') AS invalid_time,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    min(event_timestamp) FILTER (outcome = 'accepted') AS first_event,
    max(event_timestamp) FILTER (outcome = 'accepted') AS last_event
FROM parsed GROUP BY file_name
"""


def scan_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed CSV files and return every record with its rejection reason, if any."""
    feed = land_lines(read_table(spark, data_dir, "landing_lines"))
    return feed.scan(spark).select(*EVENT_FIELDS, "reason")


SCAN_EVENTS_CSV_SQL = f"""
WITH {PARSED_LINES}
SELECT IF(outcome = 'malformed', NULL, COLUMNS({list(EVENT_FIELDS)})) AS '\\0',
    CASE outcome WHEN 'malformed' THEN 'Malformed row' WHEN 'missing_lead' THEN 'Missing lead_id'
        WHEN 'missing_event_id' THEN 'Missing event_id'
        WHEN 'invalid_time' THEN 'Invalid event_timestamp' END AS reason
FROM (SELECT {sql.FIELDS}, outcome FROM parsed) WHERE outcome <> 'skipped'
"""


def ingest_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next watermark and row counts of an incremental load without writing."""
    warehouse = create_sandbox_warehouse(spark, data_dir, "stg_events", "load_cursors")
    watermark = warehouse.cursors.watermark(DEFAULT_FEED)
    return load_preview(
        _parquet_feed(data_dir).read(spark, watermark),
        warehouse.staging.read(),
        watermark,
    )


INGEST_DRY_RUN_SQL = f"""
WITH batch AS (
    SELECT *, {sql.ACCEPTED} IS TRUE AS accepted FROM event_feed
    WHERE coalesce(event_timestamp > {_STORED_CURSOR}, true)
),
totals AS (
    SELECT count(*) AS rows_read, count(*) FILTER (NOT accepted) AS rows_rejected,
        count(DISTINCT event_id) FILTER (
            accepted AND event_id NOT IN (SELECT event_id FROM stg_events)
        ) AS rows_inserted,
        max(event_timestamp) FILTER (accepted) AS latest
    FROM batch
)
SELECT {_STORED_CURSOR} AS cursor_before, rows_read, rows_rejected,
    rows_read - rows_rejected - rows_inserted AS rows_duplicate, rows_inserted,
    greatest(latest, {_STORED_CURSOR}) AS cursor_after
FROM totals
"""


def ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load from the stored watermark and return the newly staged events."""
    warehouse = create_sandbox_warehouse(spark, data_dir, "stg_events", "load_cursors")
    return read_staged_rows(warehouse, ingest(warehouse, _parquet_feed(data_dir)))


INGEST_INCREMENTAL_SQL = f"""
SELECT {sql.FIELDS} FROM event_feed ANTI JOIN stg_events USING (event_id)
WHERE {sql.ACCEPTED} AND event_timestamp > {_STORED_CURSOR}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY feed_seq) = 1
"""


def ingest_lookback_reload(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=96)
) -> DataFrame:
    """Reload with a lookback window to recover late-arriving events and report daily outcomes."""
    warehouse = create_sandbox_warehouse(spark, data_dir, "stg_events", "load_cursors")
    feed = _parquet_feed(data_dir)
    watermark = warehouse.cursors.watermark(DEFAULT_FEED)
    run = ingest(warehouse, feed, lookback=lookback)
    return daily_load_outcomes(
        feed.read(spark, watermark, lookback),
        read_staged_rows(warehouse, run),
        watermark,
    )


INGEST_LOOKBACK_RELOAD_SQL = f"""
WITH batch AS (
    SELECT *, {sql.ACCEPTED} IS TRUE AS accepted, {_STORED_CURSOR} AS stored_cursor FROM event_feed
),
judged AS (
    SELECT *, accepted AND event_id NOT IN (SELECT event_id FROM stg_events)
        AND row_number() OVER (PARTITION BY event_id, accepted ORDER BY feed_seq) = 1 AS inserted
    FROM batch
    WHERE event_timestamp IS NULL OR event_timestamp > stored_cursor - INTERVAL 96 HOUR
)
SELECT event_timestamp::DATE AS event_date, count(*) AS rows_read,
    count(*) FILTER (NOT accepted) AS rows_rejected,
    count(*) FILTER (accepted AND NOT inserted) AS rows_duplicate,
    count(*) FILTER (inserted) AS rows_inserted,
    count(*) FILTER (inserted AND event_timestamp <= stored_cursor) AS rows_recovered
FROM judged GROUP BY 1
"""


def ingest_successive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feed in incremental monthly runs and return the audit trail."""
    warehouse = create_empty_warehouse(spark)
    audit_rows = [
        {
            "delivery_month": month,
            **asdict(run),
            "rows_duplicate": run.rows_duplicate,
            "cursor_after": warehouse.cursors.watermark(DEFAULT_FEED),
        }
        for month, run in backfill_by_month(warehouse, _parquet_feed(data_dir))
    ]
    outcome_schema = schema(rows_duplicate=LONG, cursor_after=TIME, status=TEXT)
    return create_literal_df(
        spark,
        schema(schema(delivery_month=DATE), _RUN_COUNTS, outcome_schema),
        *audit_rows,
    )


INGEST_SUCCESSIVE_RUNS_SQL = f"""
WITH feed AS (
    SELECT *, date_trunc('month', delivery_date)::DATE AS delivered,
        {sql.ACCEPTED} IS TRUE AS accepted
    FROM event_feed
),
months AS (
    SELECT delivered AS delivery_month, greatest(
        max(max(event_timestamp) FILTER (accepted)) OVER (ORDER BY delivered), {sql.EPOCH}
    ) AS cursor_after
    FROM feed GROUP BY delivered
),
runs AS (
    SELECT *, lag(cursor_after, 1, {sql.EPOCH}) OVER (ORDER BY delivery_month) AS cursor_before
    FROM months
),
seen AS (
    SELECT delivery_month, cursor_after, accepted,
        row_number() OVER (PARTITION BY event_id, accepted ORDER BY delivery_month) AS sighting
    FROM runs LEFT JOIN feed
        ON delivered <= delivery_month AND coalesce(event_timestamp > cursor_before, true)
)
SELECT delivery_month, count(accepted) AS rows_read,
    count(*) FILTER (accepted AND sighting = 1) AS rows_inserted,
    count(*) FILTER (NOT accepted) AS rows_rejected,
    count(*) FILTER (accepted AND sighting > 1) AS rows_duplicate,
    cursor_after, 'SUCCESS' AS status
FROM seen GROUP BY delivery_month, cursor_after
"""


def ingest_restart_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report audit counts and table sizes for the recovery drill: two loads fail, two succeed."""
    states = run_recovery_drill(spark, _parquet_feed(data_dir))
    attempts = [
        {"attempt": attempt, **state.asDict()}
        for attempt, state in enumerate(states, start=1)
    ]
    state_schema = schema(
        staged_rows=LONG, dead_letter_rows=LONG, alerts=LONG, stored_cursor=TIME
    )
    report_schema = schema(schema(attempt=INT, status=TEXT), _RUN_COUNTS, state_schema)
    return create_literal_df(spark, report_schema, *attempts)


INGEST_RESTART_AFTER_CRASH_SQL = f"""
WITH batch AS (
    SELECT *, {sql.ACCEPTED} IS TRUE AS accepted FROM event_feed
    WHERE coalesce(event_timestamp > {sql.EPOCH}, true)
),
clean AS (
    SELECT count(*) AS first_read, count(*) FILTER (NOT accepted) AS first_rejected,
        count(DISTINCT event_id) FILTER (accepted) AS staged,
        count(DISTINCT ({sql.FIELDS})) FILTER (NOT accepted) AS letters,
        max(event_timestamp) FILTER (accepted) AS latest
    FROM batch
),
totals AS (
    SELECT *, (SELECT count(*) FROM batch WHERE coalesce(event_timestamp > latest, true)) AS again
    FROM clean
)
SELECT 1 AS attempt, 'FAILED' AS status, 0 AS rows_read, 0::BIGINT AS rows_inserted,
    0 AS rows_rejected, 0 AS staged_rows, 0 AS dead_letter_rows, 1::BIGINT AS alerts,
    NULL AS stored_cursor
UNION ALL SELECT 2, 'FAILED', 0, 0, 0, staged, letters, 2, NULL FROM totals
UNION ALL SELECT 3, 'SUCCESS', first_read, 0, first_rejected, staged, letters, 2, latest FROM totals
UNION ALL SELECT 4, 'SUCCESS', again, 0, again, staged, letters, 2, latest FROM totals
"""


def feed_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter all invalid feed rows and return each with its fields and rejection count."""
    warehouse = create_empty_warehouse(spark)
    _, rejected = split_accepted_rejected(
        classify(read_table(spark, data_dir, "event_feed"))
    )
    store_rejects(warehouse, rejected, Run(DEFAULT_FEED))
    rejection_counts = rejected.groupBy(
        dead_letter_id(DEFAULT_FEED).alias("dlq_id"), *EVENT_FIELDS
    ).agg(F.count("*").alias("rejections"))
    dead_letters = warehouse.dead_letters.read().join(rejection_counts, "dlq_id")
    return dead_letters.select(
        *EVENT_FIELDS, "reason", "rejections", "payload", "dlq_id"
    )


FEED_DEAD_LETTERS_SQL = f"""
SELECT {sql.FIELDS},
    CASE WHEN coalesce(lead_id, '') = '' THEN 'Missing lead_id'
         WHEN coalesce(event_id, '') = '' THEN 'Missing event_id'
         ELSE 'Invalid event_timestamp' END AS reason,
    count(*) AS rejections
FROM event_feed WHERE {sql.ACCEPTED} IS NOT TRUE GROUP BY {sql.FIELDS}
"""


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dead letters, including corrected ones, and return the newly staged events."""
    warehouse = create_sandbox_warehouse(spark, data_dir, "dead_letters", "stg_events")
    return replay_dead_letters(warehouse).select(*EVENT_FIELDS, "dlq_id")


DEAD_LETTER_REPLAY_SQL = f"""
WITH {sql.PARSED_DEAD_LETTERS}
SELECT event_id, try_cast(written_time AS TIMESTAMP) AS event_timestamp, lead_id, campaign_id,
    event_type, dlq_id
FROM opened ANTI JOIN stg_events USING (event_id)
WHERE {sql.ACCEPTED} AND regexp_full_match(written_time, {sql.TIME_PATTERN})
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY created_at, dlq_id) = 1
"""


def feed_export_sorted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full feed to CSV files sorted by event time and read the records back."""
    export_dir = new_scratch_folder(spark, "export")
    export_sorted_csv(
        read_table(spark, data_dir, "event_feed"), export_dir, ["feed_seq"]
    )
    return read_export(export_dir)


FEED_EXPORT_SORTED_CSV_SQL = """
SELECT row_number() OVER (ORDER BY event_timestamp NULLS LAST, feed_seq) AS record_no,
    nullif(event_id, '') AS event_id, event_timestamp, nullif(lead_id, '') AS lead_id,
    nullif(campaign_id, '') AS campaign_id, nullif(event_type, '') AS event_type
FROM event_feed
"""
