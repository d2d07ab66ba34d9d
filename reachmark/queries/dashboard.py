"""Dashboard queries: core KPIs, campaign and segment performance, and the event extract."""

from pyspark.sql import DataFrame, SparkSession

from reachmark.queries import shared_sql as sql
from reachmark.reports import kpis
from reachmark.sources.warehouse import create_empty_warehouse, read_tables

_FACT = "fct_agent_events"

_KPIS = f"""
    count(*) AS total_events, {sql.COUNTS}, count(DISTINCT lead_id) AS leads, {sql.RATES}"""

_PACE = """
    count(DISTINCT date_sk) AS active_days,
    invites / nullif(active_days, 0) AS invites_per_active_day"""


def core_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core KPIs over all events as a single row."""
    return kpis.core_kpis(*read_tables(spark, data_dir, _FACT, "dim_lead"))


CORE_KPIS_SQL = f"""
SELECT {_KPIS}, {_PACE} FROM fct_agent_events LEFT JOIN dim_lead USING (lead_sk)
"""


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, reach, conversion rates and replies per invite for each campaign."""
    tables = read_tables(spark, data_dir, _FACT, "dim_lead", "dim_campaign")
    return kpis.campaign_performance(*tables)


CAMPAIGN_PERFORMANCE_SQL = f"""
SELECT campaign_sk, campaign_id, campaign_name, {_KPIS},
    replies / nullif(invites, 0) AS replies_per_invite, {_PACE}
FROM fct_agent_events LEFT JOIN dim_lead USING (lead_sk) LEFT JOIN dim_campaign USING (campaign_sk)
GROUP BY 1, 2, 3
"""


def campaign_roi(
    spark: SparkSession,
    data_dir: str,
    invite_cents: float = 0.0,
    message_cents: float = 0.0,
    reply_cents: float = 0.0,
) -> DataFrame:
    """Compute campaign ROI from the cost ledger and any supplied unit prices it does not cover."""
    tables = read_tables(spark, data_dir, _FACT, "dim_campaign", "campaign_costs")
    return kpis.campaign_roi(*tables, invite_cents, message_cents, reply_cents)


CAMPAIGN_ROI_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM campaign_costs),
entries AS (
    SELECT campaign_sk, event_type, IF(event_type = 'REPLY_RECEIVED', (
        SELECT first(reply_value_cents ORDER BY cost_date DESC, cost_id DESC) FROM lines
        WHERE lines.campaign_sk IS NOT DISTINCT FROM f.campaign_sk
            AND reply_value_cents IS NOT NULL AND cost_date <= f.event_timestamp::DATE
    ), 0) AS worth
    FROM fct_agent_events f
    UNION ALL BY NAME SELECT campaign_sk, spend_cents AS booked, 0 AS worth FROM lines
),
totals AS (
    SELECT campaign_sk, {sql.COUNTS}, count(*) - count(worth) AS unvalued_replies,
        coalesce(sum(booked), 0)::DOUBLE AS spend_cents,
        coalesce(sum(worth), 0)::DOUBLE AS return_cents
    FROM entries GROUP BY 1
)
SELECT campaign_sk, campaign_id, campaign_name, invites, messages, replies, unvalued_replies,
    spend_cents, return_cents, IF(spend_cents > 0, return_cents / spend_cents - 1, NULL) AS roi,
    spend_cents / nullif(replies, 0) AS cents_per_reply,
    0::DOUBLE AS invite_cents, 0::DOUBLE AS message_cents, 0::DOUBLE AS reply_cents
FROM totals LEFT JOIN dim_campaign USING (campaign_sk)
"""


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly KPIs by segment, using each lead's segment as of the event time."""
    return kpis.segment_performance(*read_tables(spark, data_dir, _FACT, "dim_lead"))


SEGMENT_PERFORMANCE_SQL = f"""
WITH events AS (SELECT f.*, lead_id FROM fct_agent_events f LEFT JOIN dim_lead USING (lead_sk)),
{sql.version_at("events", "event_sk")}
SELECT date_trunc('month', event_timestamp)::DATE AS event_month,
    coalesce(version_segment, 'Unknown') AS segment, count(*) AS total_events,
    {sql.COUNTS}, {sql.RATES}
FROM versioned GROUP BY 1, 2
"""


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a KPI cube over month, campaign and account age tier."""
    cube = kpis.kpi_cube(*read_tables(spark, data_dir, _FACT, "dim_lead", "dim_agent"))
    return create_empty_warehouse(spark).publish("kpi_cube", cube)


KPI_CUBE_SQL = f"""
WITH events AS (
    SELECT *, date_trunc('month', event_timestamp)::DATE AS event_month FROM fct_agent_events
    LEFT JOIN dim_lead USING (lead_sk) LEFT JOIN dim_agent USING (agent_sk)
)
SELECT grouping(event_month, campaign_sk, account_age_tier)::INT AS rolled_up,
    event_month, campaign_sk, account_age_tier, {_KPIS}
FROM events GROUP BY CUBE (event_month, campaign_sk, account_age_tier) HAVING count(*) > 0
"""


def top_campaigns_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten campaigns by replies, with their rank in the previous week."""
    return kpis.top_campaigns_weekly(
        *read_tables(spark, data_dir, _FACT, "dim_campaign")
    )


TOP_CAMPAIGNS_WEEKLY_SQL = """
WITH weekly AS (
    SELECT date_trunc('week', event_timestamp)::DATE AS week_start, campaign_sk, count(*) AS replies
    FROM fct_agent_events WHERE event_type = 'REPLY_RECEIVED' AND campaign_sk IS NOT NULL
    GROUP BY 1, 2
),
placed AS (
    SELECT *, replies / sum(replies) OVER (PARTITION BY week_start) AS reply_share,
        row_number() OVER (PARTITION BY week_start ORDER BY replies DESC, campaign_sk)::INT AS place
    FROM weekly
)
SELECT now.week_start, now.place, now.campaign_sk, campaign_name, now.replies, now.reply_share,
    earlier.place AS previous_place
FROM placed now
LEFT JOIN dim_campaign USING (campaign_sk)
LEFT JOIN placed earlier
    ON earlier.campaign_sk = now.campaign_sk AND earlier.week_start = now.week_start - 7
WHERE now.place <= 10
"""


def rolling_active_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, rolling 7-day, new and cumulative distinct lead counts per campaign."""
    return kpis.rolling_active_leads(*read_tables(spark, data_dir, _FACT, "dim_lead"))


ROLLING_ACTIVE_LEADS_SQL = f"""
WITH {sql.LEAD_EVENTS},
active AS (
    SELECT DISTINCT campaign_sk, lead_id, event_timestamp::DATE AS day,
        min(event_timestamp::DATE) OVER (PARTITION BY campaign_sk, lead_id) AS first_day
    FROM lead_events
),
days AS (SELECT DISTINCT campaign_sk, day AS event_date FROM active)
SELECT days.campaign_sk, event_date,
    count(DISTINCT lead_id) FILTER (day = event_date) AS leads_today,
    count(DISTINCT lead_id) FILTER (day > event_date - 7) AS leads_7d,
    count(DISTINCT lead_id) FILTER (first_day = event_date) AS new_leads,
    count(DISTINCT lead_id) AS leads_to_date
FROM days JOIN active
    ON active.campaign_sk IS NOT DISTINCT FROM days.campaign_sk AND day <= event_date
GROUP BY 1, 2
"""


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema as one denormalized event table for dashboards to import."""
    tables = read_tables(
        spark, data_dir, _FACT, "dim_lead", "dim_campaign", "dim_agent"
    )
    extract = kpis.wide_events(*tables).drop("date_sk")
    return create_empty_warehouse(spark).publish("dashboard_extract", extract)


DASHBOARD_EXTRACT_SQL = """
SELECT event_sk, event_id, event_type, event_timestamp, event_timestamp::DATE AS full_date,
    date_trunc('month', event_timestamp)::DATE AS event_month,
    dayname(event_timestamp) AS day_of_week, lead_id, target_segment, campaign_id, campaign_name,
    status AS campaign_status, agent_name, account_age_tier
FROM fct_agent_events LEFT JOIN dim_lead USING (lead_sk)
LEFT JOIN dim_campaign USING (campaign_sk) LEFT JOIN dim_agent USING (agent_sk)
"""
