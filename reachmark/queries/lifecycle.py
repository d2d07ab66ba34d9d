"""Lead lifecycle queries: states, transitions, journey paths and the message queue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reachmark.plans.leads import JourneyTable
from reachmark.queries import shared_sql as sql
from reachmark.reports import lifecycle
from reachmark.sources.warehouse import read_tables, create_sandbox_warehouse

FIRST_DAY = date(2023, 12, 1)
LAST_DAY = date(2024, 2, 29)
QUEUE_START = date(2024, 3, 1)

_LEAD_TABLES = ("fct_agent_events", "dim_lead")

_IN_ORDER = "PARTITION BY lead_id ORDER BY event_timestamp, event_id"
_IS_LAST = f"lead(event_id) OVER ({_IN_ORDER}) IS NULL"


def lead_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's current lifecycle state and the event that set it."""
    return lifecycle.lead_state(*read_tables(spark, data_dir, *_LEAD_TABLES))


LEAD_CURRENT_STATE_SQL = f"""
WITH {sql.LEAD_EVENTS}
SELECT lead_id, state AS lead_state, event_timestamp AS state_since, event_id AS last_event_id,
    agent_sk, campaign_sk, count(*) OVER (PARTITION BY lead_id) AS state_events
FROM lead_events WHERE state IS NOT NULL QUALIFY {_IS_LAST}
"""


def lead_state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count state transitions, with their mean duration and whether the lifecycle allows them."""
    return lifecycle.lead_transitions(*read_tables(spark, data_dir, *_LEAD_TABLES))


LEAD_STATE_TRANSITIONS_SQL = f"""
WITH {sql.LEAD_EVENTS},
moves AS (
    SELECT lag(state, 1, 'NEW') OVER own AS from_state, state AS to_state, event_timestamp,
        lag(event_timestamp) OVER own AS since
    FROM lead_events WHERE state IS NOT NULL WINDOW own AS ({_IN_ORDER})
)
SELECT from_state, to_state, count(*) AS transitions,
    avg({sql.seconds_between("since", "event_timestamp")}) AS mean_seconds,
    from_state || '>' || to_state IN (
        'NEW>INVITED', 'INVITED>ACCEPTED', 'ACCEPTED>MESSAGED', 'MESSAGED>REPLIED',
        'MESSAGED>GHOSTED'
    ) AS legal
FROM moves GROUP BY from_state, to_state
"""


def journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed lead state sequences and the frequency of each."""
    return lifecycle.journey_paths(*read_tables(spark, data_dir, *_LEAD_TABLES))


JOURNEY_PATHS_SQL = f"""
WITH {sql.LEAD_EVENTS},
changes AS (
    SELECT * FROM lead_events WHERE state IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER ({_IN_ORDER})
),
paths AS (
    SELECT string_agg(state, '>' ORDER BY event_timestamp, event_id) AS state_path,
        count(*)::INT AS path_length
    FROM changes GROUP BY lead_id
)
SELECT state_path, count(*) AS leads, count(*) / (SELECT count(*) FROM paths) AS lead_share,
    path_length, starts_with('INVITED>ACCEPTED>MESSAGED>REPLIED', state_path)
        OR starts_with('INVITED>ACCEPTED>MESSAGED>GHOSTED', state_path) AS legal
FROM paths GROUP BY state_path, path_length
"""


def lead_states_daily(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Count the leads in each state at the end of each day, with the day-over-day change."""
    return lifecycle.lead_states_daily(
        *read_tables(spark, data_dir, *_LEAD_TABLES), first, last
    )


LEAD_STATES_DAILY_SQL = f"""
WITH {sql.LEAD_EVENTS},
stays AS (
    SELECT state, event_timestamp::DATE AS entered,
        lead(event_timestamp::DATE, 1, 'infinity') OVER ({_IN_ORDER}) AS exited
    FROM lead_events WHERE state IS NOT NULL
),
grid AS (
    SELECT generate_series::DATE AS snapshot_date,
        unnest(['INVITED', 'ACCEPTED', 'MESSAGED', 'REPLIED', 'GHOSTED']) AS lead_state
    FROM generate_series(DATE '{FIRST_DAY}' - 1, DATE '{LAST_DAY}', INTERVAL 1 DAY)
),
counted AS (
    SELECT snapshot_date, lead_state, count(state) AS leads FROM grid
    LEFT JOIN stays ON state = lead_state AND entered <= snapshot_date AND snapshot_date < exited
    GROUP BY 1, 2
)
SELECT *, leads - lag(leads) OVER (PARTITION BY lead_state ORDER BY snapshot_date) AS net_change
FROM counted QUALIFY net_change IS NOT NULL
"""


def lead_journey_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each lead's milestone timestamps from the fact table, then merge in staged events."""
    warehouse = create_sandbox_warehouse(spark, data_dir, *_LEAD_TABLES, "stg_events")
    journeys = JourneyTable(warehouse)
    journeys.rebuild()
    journeys.merge(warehouse.staging.read())
    return journeys.read()


LEAD_JOURNEY_SNAPSHOT_SQL = f"""
WITH {sql.LEAD_EVENTS},
events AS (
    SELECT lead_id, event_type, event_timestamp FROM lead_events
    UNION ALL SELECT lead_id, event_type, event_timestamp
    FROM stg_events ANTI JOIN fct_agent_events USING (event_id)
)
SELECT lead_id, min(event_timestamp) FILTER (event_type = 'INVITE_SENT') AS invited_at,
    min(event_timestamp) FILTER (event_type = 'INVITE_ACCEPTED') AS accepted_at,
    min(event_timestamp) FILTER (event_type = 'MESSAGE_SENT') AS messaged_at,
    min(event_timestamp) FILTER (event_type = 'REPLY_RECEIVED') AS replied_at,
    min(event_timestamp) FILTER (event_type = 'GHOSTED') AS ghosted_at,
    count(*) AS event_count, max(event_timestamp) AS last_event_at
FROM events GROUP BY lead_id
"""


def message_queue(
    spark: SparkSession, data_dir: str, start: date = QUEUE_START
) -> DataFrame:
    """Schedule first messages to each agent's accepted leads within its daily message limit."""
    return lifecycle.message_queue(
        *read_tables(spark, data_dir, *_LEAD_TABLES, "dim_agent"), start
    )


MESSAGE_QUEUE_SQL = f"""
WITH {sql.LEAD_EVENTS},
latest AS (
    SELECT * FROM lead_events WHERE state IS NOT NULL AND event_timestamp < DATE '{QUEUE_START}'
    QUALIFY {_IS_LAST}
),
queue AS (
    SELECT lead_id, agent_sk, event_timestamp AS accepted_at,
        row_number() OVER (PARTITION BY agent_sk ORDER BY event_timestamp, lead_id) AS queue_no,
        coalesce(daily_message_limit, 60) AS per_day
    FROM latest LEFT JOIN dim_agent USING (agent_sk) WHERE state = 'ACCEPTED'
)
SELECT * EXCLUDE (per_day),
    IF(per_day > 0, DATE '{QUEUE_START}' + ((queue_no - 1) // per_day)::INT, NULL) AS send_date
FROM queue
"""


def repeat_invites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find leads invited more than once. Repeat invites waste daily quota and risk complaints."""
    return lifecycle.repeat_invites(*read_tables(spark, data_dir, *_LEAD_TABLES))


REPEAT_INVITES_SQL = f"""
WITH {sql.LEAD_EVENTS},
invitations AS (
    SELECT *, lag(event_timestamp) OVER ({_IN_ORDER}) AS since
    FROM lead_events WHERE state = 'INVITED'
)
SELECT lead_id, count(*) AS invites, count(DISTINCT agent_sk) AS agents,
    count(DISTINCT campaign_sk) AS campaigns,
    first(agent_sk ORDER BY event_timestamp, event_sk) AS first_agent_sk,
    min(event_timestamp) AS first_invited_at, max(event_timestamp) AS last_invited_at,
    min({sql.seconds_between("since", "event_timestamp")}) AS shortest_gap_seconds
FROM invitations GROUP BY lead_id HAVING invites > 1
"""
