"""Operational load reports: lost events, duplicate IDs, rejected records and run audits."""

from pyspark.sql import DataFrame, SparkSession

from reachmark.queries import shared_sql as sql
from reachmark.reports import loads
from reachmark.sources.warehouse import read_table, read_tables


def dead_letter_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated dead letters with their rejection counts and resolution status."""
    return loads.dead_letter_triage(
        *read_tables(spark, data_dir, "dead_letters", "stg_events")
    )


DEAD_LETTER_TRIAGE_SQL = f"""
WITH {sql.PARSED_DEAD_LETTERS}
SELECT min(dlq_id) AS first_dlq_id, reason, nullif(any_value(event_id), '') AS event_id,
    nullif(any_value(campaign_id), '') AS campaign_id, count(*) AS rejections,
    count(DISTINCT run_id) AS runs, min(created_at) AS first_seen, max(created_at) AS last_seen,
    any_value(CASE WHEN body IS NULL THEN 'UNREADABLE'
        WHEN nullif(event_id, '') IN (SELECT event_id FROM stg_events) THEN 'RESOLVED'
        ELSE 'OPEN' END) AS outcome
FROM opened GROUP BY payload, reason
"""


def cursor_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per delivery that a timestamp cursor with no lookback would silently skip."""
    return loads.cursor_losses(read_table(spark, data_dir, "event_feed"))


CURSOR_LOST_EVENTS_SQL = f"""
WITH valid AS (SELECT * FROM event_feed WHERE {sql.ACCEPTED}),
cursors AS (
    SELECT delivery_date, greatest({sql.EPOCH}, max(max(event_timestamp)) OVER (
        ORDER BY delivery_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS cursor_before
    FROM valid GROUP BY delivery_date
),
judged AS (
    SELECT *, event_timestamp <= cursor_before AS skipped
    FROM valid JOIN cursors USING (delivery_date)
)
SELECT delivery_date, cursor_before, count(*) AS valid_rows,
    count(*) FILTER (skipped) AS skipped_rows,
    count(DISTINCT event_id) FILTER (
        event_id NOT IN (SELECT event_id FROM judged WHERE NOT skipped)
    ) AS lost_events,
    count(*) FILTER (event_timestamp::DATE > delivery_date) AS ahead_rows
FROM judged GROUP BY delivery_date, cursor_before
"""


def reused_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event IDs in the feed and classify them as redeliveries or conflicts."""
    return loads.reused_event_ids(read_table(spark, data_dir, "event_feed"))


REUSED_EVENT_IDS_SQL = f"""
SELECT event_id, count(*) AS copies, copies - 1 AS surplus,
    count(DISTINCT ({sql.FIELDS})) AS variants, count(DISTINCT nullif(lead_id, '')) AS leads,
    min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery,
    IF(variants = 1, 'REDELIVERED', 'CONFLICT') AS kind
FROM event_feed WHERE event_id <> '' GROUP BY event_id HAVING copies > 1
"""


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's audited row counts against the rows it actually wrote."""
    tables = read_tables(spark, data_dir, "load_runs", "stg_events", "dead_letters")
    return loads.run_reconciliation(*tables)


RUN_RECONCILIATION_SQL = """
WITH ids AS (
    SELECT run_id FROM load_runs UNION SELECT run_id FROM stg_events
    UNION SELECT run_id FROM dead_letters
),
compared AS (
    SELECT run_id, status, rows_inserted AS audited_inserted, rows_rejected AS audited_rejected,
        (SELECT count(*) FROM stg_events s WHERE s.run_id = ids.run_id) AS staged_rows,
        (SELECT count(*) FROM dead_letters d WHERE d.run_id = ids.run_id) AS dead_letter_rows
    FROM ids LEFT JOIN load_runs USING (run_id)
)
SELECT *, CASE WHEN status IS NULL THEN 'NO_AUDIT'
    WHEN staged_rows = audited_inserted AND dead_letter_rows = audited_rejected THEN 'MATCH'
    WHEN status <> 'SUCCESS' THEN 'PARTIAL_WRITE' ELSE 'MISMATCH' END AS verdict
FROM compared
"""


def run_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize load runs per feed and day: statuses, row counts, reject rate and duration."""
    return loads.run_health(read_table(spark, data_dir, "load_runs"))


RUN_HEALTH_DAILY_SQL = f"""
WITH days AS (
    SELECT feed_name, start_time::DATE AS run_date, count(*) AS runs,
        count(*) FILTER (status = 'SUCCESS') AS succeeded,
        count(*) FILTER (status = 'FAILED') AS failed,
        count(*) FILTER (status = 'RUNNING') AS unfinished,
        sum(IF(status = 'SUCCESS', rows_read, 0))::BIGINT AS rows_read,
        sum(IF(status = 'SUCCESS', rows_inserted, 0))::BIGINT AS rows_inserted,
        sum(IF(status = 'SUCCESS', rows_rejected, 0))::BIGINT AS rows_rejected,
        avg({sql.seconds_between("start_time", "end_time")}) FILTER (status = 'SUCCESS') AS mean_seconds,
        max({sql.seconds_between("start_time", "end_time")}) FILTER (status = 'SUCCESS') AS max_seconds
    FROM load_runs GROUP BY 1, 2
)
SELECT * EXCLUDE (mean_seconds, max_seconds),
    rows_read - rows_inserted - rows_rejected AS rows_duplicate,
    rows_rejected / nullif(rows_read, 0) AS reject_rate, mean_seconds, max_seconds
FROM days
"""
