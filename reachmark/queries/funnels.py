"""Funnel, cohort and wait time queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reachmark.queries import shared_sql as sql
from reachmark.reports import funnels
from reachmark.sources.warehouse import read_tables

OBSERVED_UNTIL = datetime(2024, 3, 1)

_LEAD_TABLES = ("fct_agent_events", "dim_lead")

_FIRST_INVITES = """
invites AS (
    SELECT lead_id, campaign_sk, event_timestamp AS invited_at FROM lead_events
    WHERE state = 'INVITED'
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY event_timestamp, event_sk) = 1
),
answered AS (
    SELECT lead_id, invites.campaign_sk, invited_at,
        min(event_timestamp) FILTER (state = 'ACCEPTED') AS accepted_at,
        min(event_timestamp) FILTER (state = 'REPLIED') AS replied_at
    FROM invites JOIN lead_events USING (lead_id)
    WHERE event_timestamp >= invited_at GROUP BY ALL
)"""

_STAGES = """
    unnest([1, 2, 3, 4]) AS stage_no,
    unnest(['INVITED', 'ACCEPTED', 'MESSAGED', 'REPLIED']) AS stage,
    unnest([count(t1), count(t2), count(t3), count(t4)]) AS leads"""

_CONVERSION = """
    leads / nullif(lag(leads) OVER steps, 0) AS step_rate,
    leads / nullif(first_value(leads) OVER steps, 0) AS overall_rate"""


def _funnel_stages_sql(keys: str) -> str:
    """Build the CTEs ending in ``reached``, which holds the four stage timestamps per ``keys``."""
    first_ts = f"min(event_timestamp) FILTER ({{}}) OVER (PARTITION BY {keys})".format
    return f"""
one AS (SELECT *, {first_ts("state = 'INVITED'")} AS t1 FROM lead_events),
two AS (SELECT *, {first_ts("state = 'ACCEPTED' AND event_timestamp >= t1")} AS t2 FROM one),
three AS (SELECT *, {first_ts("state = 'MESSAGED' AND event_timestamp >= t2")} AS t3 FROM two),
reached AS (
    SELECT DISTINCT {keys}, t1, t2, t3, {first_ts("state = 'REPLIED' AND event_timestamp >= t3")} AS t4
    FROM three
)"""


def lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the leads reaching each ordered funnel stage: invited, accepted, messaged, replied."""
    return funnels.lead_funnel(*read_tables(spark, data_dir, *_LEAD_TABLES))


LEAD_FUNNEL_SQL = f"""
WITH {sql.LEAD_EVENTS}, {_funnel_stages_sql("lead_id")}
SELECT *, {_CONVERSION} FROM (SELECT {_STAGES} FROM reached) WINDOW steps AS (ORDER BY stage_no)
"""


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel for each campaign that sent invites, to show where leads drop off."""
    return funnels.lead_funnel(
        *read_tables(spark, data_dir, *_LEAD_TABLES), by=["campaign_sk"]
    )


CAMPAIGN_FUNNEL_SQL = f"""
WITH {sql.LEAD_EVENTS}, {_funnel_stages_sql("campaign_sk, lead_id")}
SELECT *, {_CONVERSION}
FROM (SELECT campaign_sk, {_STAGES} FROM reached WHERE t1 IS NOT NULL GROUP BY campaign_sk)
WINDOW steps AS (PARTITION BY campaign_sk ORDER BY stage_no)
"""


def account_health_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's ordered funnel over its own leads, for the dashboard's account panel."""
    return funnels.account_health_funnel(
        *read_tables(spark, data_dir, *_LEAD_TABLES, "dim_agent")
    )


ACCOUNT_HEALTH_FUNNEL_SQL = f"""
WITH {sql.LEAD_EVENTS}, {_funnel_stages_sql("agent_sk, lead_id")},
agents AS (SELECT agent_sk FROM dim_agent UNION SELECT agent_sk FROM fct_agent_events)
SELECT agent_sk, agent_name, account_age_tier,
    count(t1) AS invited, count(t2) AS accepted, count(t3) AS messaged, count(t4) AS replied,
    accepted / nullif(invited, 0) AS accept_step, messaged / nullif(accepted, 0) AS message_step,
    replied / nullif(messaged, 0) AS reply_step
FROM agents LEFT JOIN dim_agent USING (agent_sk) LEFT JOIN reached USING (agent_sk)
GROUP BY 1, 2, 3
"""


def stage_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the wait time between consecutive funnel stages."""
    return funnels.stage_wait_percentiles(*read_tables(spark, data_dir, *_LEAD_TABLES))


STAGE_WAIT_PERCENTILES_SQL = f"""
WITH {sql.LEAD_EVENTS}, {_funnel_stages_sql("lead_id")},
waits AS (
    SELECT unnest(['ACCEPTED', 'MESSAGED', 'REPLIED']) AS stage, unnest([
        {sql.seconds_between("t1", "t2")}, {sql.seconds_between("t2", "t3")}, {sql.seconds_between("t3", "t4")}
    ]) AS wait
    FROM reached
),
stages AS (
    SELECT stage, count(*) AS leads, avg(wait) AS mean_seconds, list(wait ORDER BY wait) AS sorted
    FROM waits WHERE wait IS NOT NULL GROUP BY stage
)
SELECT stage, leads, mean_seconds, sorted[(50 * leads + 99) // 100] AS p50_seconds,
    sorted[(90 * leads + 99) // 100] AS p90_seconds,
    sorted[(99 * leads + 99) // 100] AS p99_seconds, sorted[leads] AS max_seconds
FROM stages
"""


def invite_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track acceptances and replies by weekly invite cohort, so conversion rates never exceed 1."""
    return funnels.invite_cohorts(*read_tables(spark, data_dir, *_LEAD_TABLES))


INVITE_COHORTS_SQL = f"""
WITH {sql.LEAD_EVENTS}, {_FIRST_INVITES}
SELECT campaign_sk, date_trunc('week', invited_at)::DATE AS cohort_week, count(*) AS invited,
    count(*) FILTER (accepted_at <= invited_at + INTERVAL 1 DAY) AS accepted_1d,
    count(*) FILTER (accepted_at <= invited_at + INTERVAL 3 DAY) AS accepted_3d,
    count(*) FILTER (accepted_at <= invited_at + INTERVAL 7 DAY) AS accepted_7d,
    count(*) FILTER (accepted_at <= invited_at + INTERVAL 14 DAY) AS accepted_14d,
    count(*) FILTER (replied_at <= invited_at + INTERVAL 14 DAY) AS replied_14d,
    accepted_14d / invited AS acceptance_14d
FROM answered GROUP BY 1, 2
"""


def invite_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the acceptance rate by the weekday and hour the invite was sent."""
    return funnels.invite_timing(*read_tables(spark, data_dir, *_LEAD_TABLES))


INVITE_TIMING_SQL = f"""
WITH {sql.LEAD_EVENTS}, {_FIRST_INVITES}
SELECT isodow(invited_at)::INT AS weekday_no, hour(invited_at)::INT AS hour_of_day,
    count(*) AS invited,
    count(*) FILTER (accepted_at <= invited_at + INTERVAL 168 HOUR) AS accepted,
    accepted / invited AS acceptance_rate
FROM answered GROUP BY 1, 2
"""


def acceptance_survival(
    spark: SparkSession, data_dir: str, until: datetime = OBSERVED_UNTIL
) -> DataFrame:
    """Estimate each campaign's share of invites still pending by days waited (Kaplan-Meier)."""
    return funnels.acceptance_survival(
        *read_tables(spark, data_dir, *_LEAD_TABLES), until
    )


ACCEPTANCE_SURVIVAL_SQL = f"""
WITH {sql.LEAD_EVENTS}, {_FIRST_INVITES},
observed AS (
    SELECT *, TIMESTAMP '{OBSERVED_UNTIL}' AS cutoff, least(accepted_at, cutoff) AS ended_at
    FROM answered WHERE invited_at < cutoff
),
endings AS (
    SELECT campaign_sk, floor({sql.seconds_between("invited_at", "ended_at")} / 86400)::INT AS wait_days,
        count(*) FILTER (ended_at < cutoff) AS accepted, count(*) - accepted AS censored
    FROM observed GROUP BY 1, 2
),
exposed AS (
    SELECT campaign_sk, wait_days, sum(accepted + censored) OVER (
        PARTITION BY campaign_sk ORDER BY wait_days DESC
    )::BIGINT AS at_risk, accepted, censored
    FROM endings
)
SELECT *, product(1 - accepted / at_risk) OVER (PARTITION BY campaign_sk ORDER BY wait_days)
    AS still_waiting
FROM exposed
"""
