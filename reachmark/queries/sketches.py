"""Approximate queries based on sketches. The reference SQL covers only the exact columns."""

from pyspark.sql import DataFrame, SparkSession

from reachmark.functions.values import is_present
from reachmark.operators import sketches
from reachmark.queries import shared_sql as sql
from reachmark.sources.warehouse import create_empty_warehouse, read_table, read_tables


def approx_lead_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and all-time distinct leads per campaign from stored sketches."""
    daily_sketches = sketches.reach_sketches(read_table(spark, data_dir, "event_feed"))
    return sketches.lead_reach(
        create_empty_warehouse(spark).publish("lead_reach_sketches", daily_sketches)
    )


APPROX_LEAD_REACH_SQL = """
WITH periods AS (
    SELECT campaign_id, unnest(['DAY', 'MONTH', 'ALL']) AS grain, unnest([
        event_timestamp::DATE, date_trunc('month', event_timestamp)::DATE, NULL
    ]) AS period_start
    FROM event_feed WHERE lead_id <> '' AND event_timestamp IS NOT NULL
)
SELECT *, count(*) AS feed_rows FROM periods GROUP BY ALL
"""


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of event-to-staging lag to help size the lookback window."""
    return sketches.ingest_lag(read_table(spark, data_dir, "stg_events"))


APPROX_INGEST_LAG_SQL = f"""
SELECT ingested_at::DATE AS ingest_date, count(*) AS staged_rows,
    min({sql.seconds_between("event_timestamp", "ingested_at")}) AS min_seconds,
    max({sql.seconds_between("event_timestamp", "ingested_at")}) AS max_seconds
FROM stg_events GROUP BY 1
"""


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: every ID in at least 0.2% of feed rows, and none below 0.1%."""
    return sketches.frequent_keys(read_table(spark, data_dir, "event_feed"))


def approx_staged_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check feed IDs against a stored Bloom filter of staged IDs; only hits need a lookup."""
    feed, staging = read_tables(spark, data_dir, "event_feed", "stg_events")
    bloom_filter = create_empty_warehouse(spark).publish(
        "staged_id_filter", sketches.build_bloom_filter(staging)
    )
    incoming_ids = feed.where(is_present("event_id")).select("feed_seq", "event_id")
    return sketches.probe_bloom_filter(incoming_ids, bloom_filter)


APPROX_STAGED_FILTER_SQL = (
    "SELECT feed_seq, event_id FROM event_feed WHERE event_id <> ''"
)


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile string columns per delivery to detect completeness, length and cardinality drift."""
    return sketches.feed_profile(read_table(spark, data_dir, "event_feed"))


APPROX_FEED_PROFILE_SQL = """
WITH fields AS (
    SELECT delivery_date,
        unnest(['event_id', 'lead_id', 'campaign_id', 'event_type']) AS field_name,
        unnest([event_id, lead_id, campaign_id, event_type]) AS content
    FROM event_feed
)
SELECT delivery_date, field_name, count(*) AS feed_rows, count(*) - count(content) AS null_rows,
    count(*) FILTER (content = '') AS empty_rows, max(length(content))::INT AS max_length
FROM fields GROUP BY 1, 2
"""
