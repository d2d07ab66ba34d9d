"""Queries for fact table data quality checks and alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reachmark.operators.quality import run_quality
from reachmark.plans import quality
from reachmark.queries import shared_sql as sql
from reachmark.sources.warehouse import read_tables, create_sandbox_warehouse

AS_OF = datetime(2024, 3, 1, 2)

_CHECKED = ("fct_agent_events", "dim_lead")

_FLAGGED = f"""
flagged AS (
    SELECT event_sk, event_id, date_sk, agent_sk,
        lead_sk IS NULL OR campaign_sk IS NULL AS incomplete,
        (event_type NOT IN {sql.VALID_TYPES}) IS TRUE AS invalid_type,
        event_timestamp > TIMESTAMP '{AS_OF}' AS future_dated,
        (lead_sk IN (SELECT lead_sk FROM dim_lead)) IS NOT TRUE AS orphan_lead
    FROM fct_agent_events
)"""

_FAULTS = """
    count(*) AS total_records, count(event_id) - count(DISTINCT event_id) AS surplus,
    count(*) FILTER (incomplete) AS incomplete, count(*) FILTER (invalid_type) AS invalid,
    count(*) FILTER (future_dated) AS future, count(*) FILTER (orphan_lead) AS orphans"""


def quality_scorecard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the quality checks and return the history row: five scores, composite and PASS/FAIL."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *_CHECKED)
    quality.check_quality(warehouse, as_of)
    return warehouse.quality_history.read()


QUALITY_SCORECARD_SQL = f"""
WITH {_FLAGGED}
SELECT TIMESTAMP '{AS_OF}' AS run_timestamp, {sql.quality_scores(rounded=False)}
FROM (SELECT {_FAULTS} FROM flagged) WHERE total_records > 0
"""


def quality_daily_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Record quality scores per event date to expose bad days that a table-level score hides."""
    return quality.record_daily_quality(
        create_sandbox_warehouse(spark, data_dir, *_CHECKED), as_of
    )


QUALITY_DAILY_HISTORY_SQL = f"""
WITH {_FLAGGED},
days AS (
    SELECT date_sk, {sql.quality_scores(rounded=True)}
    FROM (SELECT date_sk, {_FAULTS} FROM flagged GROUP BY date_sk)
)
SELECT *, lag(composite_score) OVER (ORDER BY date_sk) AS previous_composite FROM days
"""


def quality_by_agent(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute quality scores per account to trace a low overall score to its source."""
    return run_quality(*read_tables(spark, data_dir, *_CHECKED), as_of, by=["agent_sk"])


QUALITY_BY_AGENT_SQL = f"""
WITH {_FLAGGED}
SELECT agent_sk, {sql.quality_scores(rounded=True)}
FROM (SELECT agent_sk, {_FAULTS} FROM flagged GROUP BY agent_sk)
"""


def quality_quarantine(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Quarantine fact rows that fail quality checks and return them with a flag per check."""
    quarantined = quality.quarantine_facts(
        create_sandbox_warehouse(spark, data_dir, *_CHECKED), as_of
    )
    flag_cols = ("incomplete", "invalid_type", "future_dated", "orphan_lead")
    return quarantined.select("event_sk", "event_id", "date_sk", *flag_cols)


QUALITY_QUARANTINE_SQL = f"""
WITH {_FLAGGED}
SELECT * EXCLUDE (agent_sk) FROM flagged
WHERE incomplete OR invalid_type OR future_dated OR orphan_lead
"""


def alert_log(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return one alert for each failed load and each day below the quality threshold."""
    return quality.collect_alerts(
        create_sandbox_warehouse(spark, data_dir, "load_runs", *_CHECKED), as_of
    )


ALERT_LOG_SQL = f"""
WITH {_FLAGGED}
SELECT 'PIPELINE_CRASH' AS alert_type, run_id, error_msg AS details,
    coalesce(end_time, start_time) AS alert_time, NULL AS score
FROM load_runs WHERE status = 'FAILED'
UNION ALL
SELECT 'DQ_BREACH', 'dq-' || date_sk, 'Score below 95', TIMESTAMP '{AS_OF}',
    100 - (25 * orphans + 20 * incomplete + 20 * invalid + 10 * future) / total_records AS score
FROM (SELECT date_sk, {_FAULTS} FROM flagged GROUP BY date_sk) WHERE score < 95
"""
