"""Sending account reports: limit usage, invite bursts, risk episodes and lead overlap."""

from pyspark.sql import DataFrame, SparkSession

from reachmark.queries import shared_sql as sql
from reachmark.reports import accounts
from reachmark.sources.warehouse import read_table, read_tables

_FACT = "fct_agent_events"


def agent_cap_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's usage of its daily invite and message limits, flagging breaches."""
    return accounts.cap_usage(*read_tables(spark, data_dir, _FACT, "dim_agent"))


AGENT_CAP_USAGE_SQL = f"""
SELECT agent_sk, date_sk, invites, messages,
    invites / nullif(daily_invite_limit, 0) AS invite_usage,
    messages / nullif(daily_message_limit, 0) AS message_usage,
    invites > daily_invite_limit AS over_invite_limit,
    messages > daily_message_limit AS over_message_limit
FROM (SELECT agent_sk, date_sk, {sql.COUNTS} FROM fct_agent_events GROUP BY 1, 2)
LEFT JOIN dim_agent USING (agent_sk)
"""


def agent_invite_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each agent's peak rolling 24-hour invite count, to catch breaches that span midnight."""
    return accounts.invite_bursts(*read_tables(spark, data_dir, _FACT, "dim_agent"))


AGENT_INVITE_BURSTS_SQL = """
WITH loads AS (
    SELECT agent_sk, event_timestamp, count(*) OVER (
        PARTITION BY agent_sk ORDER BY epoch_us(event_timestamp) RANGE 86399999999 PRECEDING
    ) AS sent
    FROM fct_agent_events WHERE event_type = 'INVITE_SENT'
)
SELECT agent_sk, count(*) AS invites, max(sent) AS peak_load,
    first(event_timestamp ORDER BY sent DESC, event_timestamp) AS peak_at, daily_invite_limit,
    sum((sent > daily_invite_limit)::INT)::BIGINT AS invites_over_limit
FROM loads LEFT JOIN dim_agent USING (agent_sk) GROUP BY agent_sk, daily_invite_limit
"""


def risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each agent's consecutive at-risk days into episodes with severity and recovery date."""
    return accounts.risk_episodes(read_table(spark, data_dir, _FACT))


RISK_EPISODES_SQL = f"""
WITH {sql.scored_days(series="agent_sk")},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY day)
        - row_number() OVER (PARTITION BY series, z < -1 ORDER BY day) AS run
    FROM scored
),
episodes AS (
    SELECT series AS agent_sk, min(day) AS start_date_sk, max(day) AS end_date_sk, count(*) AS days,
        count(*) FILTER (z < -2) AS critical_days, min(z) AS lowest_z,
        sum(invites)::BIGINT AS invites
    FROM runs WHERE z < -1 GROUP BY series, run
)
SELECT *,
    (SELECT min(day) FROM scored WHERE series = agent_sk AND day > end_date_sk) AS next_date_sk
FROM episodes
"""


def throttle_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether agents respected throttled limits the day after a warning or critical score."""
    return accounts.throttle_compliance(read_table(spark, data_dir, _FACT))


THROTTLE_COMPLIANCE_SQL = f"""
WITH {sql.scored_days(series="agent_sk", day="event_timestamp::DATE")}
SELECT flagged.series AS agent_sk, flagged.day AS flagged_date,
    flagged.recommended_invite_limit AS invite_limit,
    flagged.recommended_message_limit AS message_limit,
    coalesce(later.invites, 0) AS next_invites, coalesce(later.messages, 0) AS next_messages,
    greatest(next_invites - invite_limit, 0) + greatest(next_messages - message_limit, 0) AS excess,
    excess = 0 AS complied
FROM scored flagged
LEFT JOIN counted later ON later.series = flagged.series AND later.day = flagged.day + 1
WHERE flagged.z < -1
"""


def agent_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of agents that invited the same leads, where a ban could spread."""
    return accounts.overlap_groups(*read_tables(spark, data_dir, _FACT, "dim_lead"))


AGENT_OVERLAP_GROUPS_SQL = f"""
WITH RECURSIVE {sql.LEAD_EVENTS},
invited AS (
    SELECT lead_id, agent_sk, count(*) OVER (PARTITION BY lead_id) AS inviters
    FROM lead_events WHERE event_type = 'INVITE_SENT' GROUP BY lead_id, agent_sk
),
links AS (
    SELECT DISTINCT a.agent_sk, b.agent_sk AS other FROM invited a JOIN invited b USING (lead_id)
),
reach AS (
    SELECT * FROM links
    UNION SELECT reach.agent_sk, links.other FROM reach JOIN links ON links.agent_sk = reach.other
),
members AS (
    SELECT agent_sk, min(other) AS group_id, count(*) AS group_agents FROM reach GROUP BY agent_sk
),
totals AS (
    SELECT group_id, count(DISTINCT lead_id) AS group_leads
    FROM members JOIN invited USING (agent_sk) GROUP BY group_id
)
SELECT agent_sk, group_id, group_agents, group_leads, count(*) FILTER (inviters > 1) AS shared_leads
FROM members JOIN totals USING (group_id) JOIN invited USING (agent_sk) GROUP BY ALL
"""
