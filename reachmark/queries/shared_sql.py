"""DuckDB SQL fragments shared across queries."""

FIELDS = "event_id, event_timestamp, lead_id, campaign_id, event_type"
VALID_TYPES = (
    "('INVITE_SENT', 'INVITE_ACCEPTED', 'MESSAGE_SENT', 'REPLY_RECEIVED', 'GHOSTED')"
)
ACCEPTED = "(lead_id <> '' AND event_id <> '' AND event_timestamp IS NOT NULL)"
EPOCH = "TIMESTAMP '1970-01-01 00:00:00'"
END_OF_TIME = "TIMESTAMP '9999-12-31 23:59:59'"
TIME_FORMAT = "'%Y-%m-%d %H:%M:%S.%f'"
TIME_PATTERN = r"'\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'"
DATE_KEY = "strftime(event_timestamp, '%Y%m%d')::INT"

COUNTS = """
    count(*) FILTER (event_type = 'INVITE_SENT') AS invites,
    count(*) FILTER (event_type = 'INVITE_ACCEPTED') AS accepts,
    count(*) FILTER (event_type = 'MESSAGE_SENT') AS messages,
    count(*) FILTER (event_type = 'REPLY_RECEIVED') AS replies,
    count(*) FILTER (event_type = 'GHOSTED') AS ghosted"""

RATES = """
    accepts / nullif(invites, 0) AS acceptance_rate,
    replies / nullif(messages, 0) AS reply_rate,
    ghosted / nullif(messages, 0) AS ghosting_rate"""

RISK_COLUMNS = """
    day AS date_sk, invites AS total_invites, messages AS total_messages,
    coalesce(acceptance_rate, 0) AS acceptance_rate, coalesce(reply_rate, 0) AS reply_rate,
    coalesce(ghosting_rate, 0) AS ghosting_rate, coalesce(mean, 0) AS rolling_7d_acceptance_avg,
    0.15::DOUBLE AS rolling_7d_acceptance_std, z AS z_score_acceptance, composite_risk_score,
    recommended_invite_limit, recommended_message_limit, risk_status"""

STATE = """
    CASE event_type
        WHEN 'INVITE_SENT' THEN 'INVITED' WHEN 'INVITE_ACCEPTED' THEN 'ACCEPTED'
        WHEN 'MESSAGE_SENT' THEN 'MESSAGED' WHEN 'REPLY_RECEIVED' THEN 'REPLIED'
        WHEN 'GHOSTED' THEN 'GHOSTED'
    END"""

LEAD_EVENTS = f"""
lead_events AS (
    SELECT f.*, lead_id, target_segment, {STATE} AS state
    FROM fct_agent_events f JOIN dim_lead USING (lead_sk)
)"""

LOADED_FEED = f"""
loaded AS (
    SELECT *, {DATE_KEY} AS date_sk
    FROM event_feed
    WHERE {ACCEPTED} AND event_timestamp > {EPOCH}
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY feed_seq) = 1
)"""

SANCTION_DAYS = """
strikes AS (
    SELECT DISTINCT agent_sk, issued_at::DATE - 1 AS day, true AS struck FROM agent_restrictions
    WHERE notice_type IN ('WARNED', 'RESTRICTED', 'BANNED')
)"""

PARSED_DEAD_LETTERS = """
letters AS (
    SELECT *, IF(json_valid(payload) AND regexp_matches(payload, '^\\s*[{]'), payload, NULL) AS body
    FROM dead_letters
),
opened AS (
    SELECT *,
        IF(json_type(body, 'event_id') = 'VARCHAR', body ->> 'event_id', NULL) AS event_id,
        IF(json_type(body, 'lead_id') = 'VARCHAR', body ->> 'lead_id', NULL) AS lead_id,
        IF(json_type(body, 'campaign_id') = 'VARCHAR', body ->> 'campaign_id', NULL) AS campaign_id,
        IF(json_type(body, 'event_type') = 'VARCHAR', body ->> 'event_type', NULL) AS event_type,
        body ->> 'event_timestamp' AS written_time
    FROM letters
)"""


def seconds_between(start: str, end: str) -> str:
    """Build a SQL expression for the seconds elapsed between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1000000)"


def scored_days(
    events_table: str = "fct_agent_events", series: str = "0", day: str = "date_sk"
) -> str:
    """Build the CTEs, ending in ``scored``, that compute risk scores per ``series`` and ``day``."""
    return f"""
counted AS (SELECT {series} AS series, {day} AS day, {COUNTS} FROM {events_table} GROUP BY 1, 2),
rated AS (SELECT *, {RATES} FROM counted),
averaged AS (
    SELECT *, avg(acceptance_rate) OVER (PARTITION BY series ORDER BY day ROWS 6 PRECEDING) AS mean
    FROM rated
),
scored AS (
    SELECT *,
        IF(mean IS NULL, 0, round((acceptance_rate - mean) / 0.15, 9) + 0) AS z,
        CASE WHEN z < -2 THEN 85 WHEN z < -1 THEN 50 ELSE 15 END AS composite_risk_score,
        CASE WHEN z < -2 THEN 15 WHEN z < -1 THEN 25 ELSE 30 END AS recommended_invite_limit,
        CASE WHEN z < -2 THEN 25 WHEN z < -1 THEN 40 ELSE 60 END AS recommended_message_limit,
        CASE WHEN z < -2 THEN 'CRITICAL: Acceptance Collapse'
             WHEN z < -1 THEN 'WARNING: Elevated Risk' ELSE 'HEALTHY' END AS risk_status
    FROM averaged
)"""


def quality_scores(rounded: bool) -> str:
    """Build the quality score columns from ``total_records`` and the failed-check counts."""
    composite_expr = """
        score_uniqueness * 0.25 + score_referential_integrity * 0.25 + score_validity * 0.20
        + score_completeness * 0.20 + score_timeliness * 0.10"""
    return f"""
    total_records,
    100 * (1 - surplus / total_records) AS score_uniqueness,
    100 * (1 - incomplete / total_records) AS score_completeness,
    100 * (1 - invalid / total_records) AS score_validity,
    100 * (1 - future / total_records) AS score_timeliness,
    100 * (1 - orphans / total_records) AS score_referential_integrity,
    {f"round({composite_expr}, 9)" if rounded else composite_expr} AS composite_score,
    IF(composite_score >= 95, 'PASS', 'FAIL') AS status"""


def version_at(events_table: str, key_col: str) -> str:
    """Build the ``versioned`` CTE, a point-in-time join of each event to its lead version."""
    return f"""
versioned AS (
    SELECT e.*, v.lead_sk AS version_sk, v.valid_from, v.target_segment AS version_segment
    FROM {events_table} e
    LEFT JOIN (SELECT *, min(valid_from) OVER (PARTITION BY lead_id) AS first_from FROM dim_lead) v
        ON v.lead_id = e.lead_id AND (
            v.valid_from <= e.event_timestamp AND e.event_timestamp < v.valid_to
            OR v.valid_from = v.first_from AND e.event_timestamp < v.first_from
        )
    QUALIFY row_number() OVER (PARTITION BY e.{key_col} ORDER BY v.valid_from DESC) = 1
)"""
