"""Schemas for the input feeds and warehouse tables.

All timestamps are ``TIMESTAMP_NTZ`` in UTC, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Source data

EVENT = schema(
    event_id=TEXT, event_timestamp=TIME, lead_id=TEXT, campaign_id=TEXT, event_type=TEXT
)
EVENT_FIELDS = tuple(EVENT.names)
EVENT_AS_TEXT = schema(**dict.fromkeys(EVENT_FIELDS, TEXT))
EVENT_FEED = schema(schema(feed_seq=LONG, delivery_date=DATE), EVENT)
LANDING_LINES = schema(line_id=LONG, file_name=TEXT, line_text=TEXT)
LEAD_CHANGES = schema(
    change_id=LONG, lead_id=TEXT, target_segment=TEXT, changed_at=TIME
)
CAMPAIGN_COSTS = schema(
    cost_id=LONG,
    campaign_sk=LONG,
    cost_date=DATE,
    spend_cents=LONG,
    reply_value_cents=LONG,
)
AGENT_RESTRICTIONS = schema(
    restriction_id=LONG, agent_sk=LONG, notice_type=TEXT, issued_at=TIME
)

# Ingestion tables

STAGING = schema(EVENT, run_id=TEXT, ingested_at=TIME)
DEAD_LETTERS = schema(
    dlq_id=TEXT, run_id=TEXT, payload=TEXT, reason=TEXT, created_at=TIME
)
LOAD_CURSORS = schema(feed_name=TEXT, last_watermark=TIME, updated_at=TIME)
LOAD_RUNS = schema(
    run_id=TEXT,
    feed_name=TEXT,
    start_time=TIME,
    end_time=TIME,
    rows_read=LONG,
    rows_inserted=LONG,
    rows_rejected=LONG,
    status=TEXT,
    error_msg=TEXT,
)
ALERTS = schema(
    alert_type=TEXT, run_id=TEXT, details=TEXT, alert_time=TIME, score=DOUBLE
)

# Star schema

DIM_DATE = schema(
    date_sk=INT, full_date=DATE, year=INT, month=INT, day=INT, day_of_week=TEXT
)
DIM_AGENT = schema(
    agent_sk=LONG,
    agent_name=TEXT,
    account_age_tier=TEXT,
    daily_invite_limit=INT,
    daily_message_limit=INT,
)
DIM_CAMPAIGN = schema(
    campaign_sk=LONG, campaign_id=TEXT, campaign_name=TEXT, status=TEXT
)
DIM_LEAD = schema(
    lead_sk=LONG,
    lead_id=TEXT,
    target_segment=TEXT,
    valid_from=TIME,
    valid_to=TIME,
    is_current=BOOLEAN,
)
FACT = schema(
    event_sk=LONG,
    event_id=TEXT,
    date_sk=INT,
    lead_sk=LONG,
    campaign_sk=LONG,
    agent_sk=LONG,
    event_type=TEXT,
    event_timestamp=TIME,
)
MODELLED_RUNS = schema(run_id=TEXT, staged_rows=LONG)
STAR_CHANGES = schema(
    change_no=LONG,
    finished=BOOLEAN,
    days=ArrayType(INT),
    event_sk=LONG,
    lead_sk=LONG,
    campaign_sk=LONG,
    facts=LONG,
    all_staged=BOOLEAN,
)

# Key columns for an account, and for a lead across its versions.
AGENT = ["agent_sk"]
LEAD = ["lead_id"]

# Published tables derived from the star schema

QUALITY_SCORES = schema(
    total_records=LONG,
    score_uniqueness=DOUBLE,
    score_completeness=DOUBLE,
    score_validity=DOUBLE,
    score_timeliness=DOUBLE,
    score_referential_integrity=DOUBLE,
    composite_score=DOUBLE,
    status=TEXT,
)
QUALITY_HISTORY = schema(schema(dq_run_id=TEXT, run_timestamp=TIME), QUALITY_SCORES)
DAILY_COUNTS = schema(
    date_sk=INT,
    invites=LONG,
    accepts=LONG,
    messages=LONG,
    replies=LONG,
    ghosted=LONG,
    change_no=LONG,
)
DAILY_RISK = schema(
    date_sk=INT,
    total_invites=LONG,
    total_messages=LONG,
    acceptance_rate=DOUBLE,
    reply_rate=DOUBLE,
    ghosting_rate=DOUBLE,
    rolling_7d_acceptance_avg=DOUBLE,
    rolling_7d_acceptance_std=DOUBLE,
    z_score_acceptance=DOUBLE,
    composite_risk_score=INT,
    recommended_invite_limit=INT,
    recommended_message_limit=INT,
    risk_status=TEXT,
)
AGENT_RISK = schema(schema(agent_sk=LONG), DAILY_RISK)
