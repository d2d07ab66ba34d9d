"""Streaming queries. Each replays a full table in batches, restarting the job between them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmark.functions.times import format_time
from reachmark.operators.keyed import lookup
from reachmark.queries import shared_sql as sql
from reachmark.queries.loads import PARSED_LINES
from reachmark.schemas import EVENT_FIELDS
from reachmark.sources.feeds import (
    CsvFeed,
    ParquetFeed,
    land_in_order,
    with_file_numbers,
)
from reachmark.sources.scratch import new_scratch_folder
from reachmark.sources.warehouse import (
    create_empty_warehouse,
    read_table,
    create_sandbox_warehouse,
)
from reachmark.streaming.accounts import CapAlertStream, RiskStream
from reachmark.streaming.job import StreamJob, process_available
from reachmark.streaming.leads import (
    InviteAcceptanceStream,
    LeadHistoryStream,
    LeadStateStream,
    UnansweredMessagesStream,
)
from reachmark.streaming.loads import DedupeStream, IngestStream, StarStream
from reachmark.streaming.monitors import (
    DailyCountsStream,
    DeliveryQualityStream,
    LateRowsStream,
)
from reachmark.streaming.replay import replay, split_into_batches

FINAL_CLOCK = datetime(2024, 6, 7)


def _replay_stream(
    job: StreamJob, data_dir: str, table_name: str, arrival_col: str
) -> DataFrame:
    replay(read_table(job.folder.spark, data_dir, table_name), arrival_col, job)
    return job.result()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into staging, deduplicating by event ID and keeping late events."""
    feed = ParquetFeed(new_scratch_folder(spark, "landing").path)
    job = IngestStream(create_empty_warehouse(spark), feed)
    for batch in split_into_batches(
        read_table(spark, data_dir, "event_feed"), "feed_seq"
    ):
        batch.write.parquet(feed.path, mode="append")
        process_available(feed.stream(spark), job)
    return job.result().select(*EVENT_FIELDS)


STREAM_INGEST_SQL = f"""
SELECT {sql.FIELDS} FROM event_feed WHERE {sql.ACCEPTED}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY feed_seq) = 1
"""


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV files into staging as they land, keeping the first valid row per event ID."""
    feed = CsvFeed(new_scratch_folder(spark, "landing").path, by_header=False)
    job = IngestStream(create_empty_warehouse(spark), feed)
    for batch in split_into_batches(
        with_file_numbers(read_table(spark, data_dir, "landing_lines")), "file_no"
    ):
        land_in_order(batch, feed.path)
        process_available(feed.stream(spark), job)
    return job.result().select(*EVENT_FIELDS)


STREAM_INGEST_CSV_SQL = f"""
WITH {PARSED_LINES}
SELECT {sql.FIELDS} FROM parsed WHERE outcome = 'accepted'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_name, line_id) = 1
"""


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events, keeping rows that share an ID but differ in content."""
    job = DedupeStream(new_scratch_folder(spark, "dedupe"))
    return _replay_stream(job, data_dir, "event_feed", "feed_seq")


STREAM_DEDUPE_SQL = f"""
SELECT DISTINCT {sql.FIELDS} FROM event_feed WHERE event_id <> '' AND event_timestamp IS NOT NULL
"""


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows per campaign and day. Rows over four days late go to a separate sink."""
    folder = new_scratch_folder(spark, "daily-counts")
    counts_job = DailyCountsStream(folder / "on-time")
    late_rows_job = LateRowsStream(folder / "too-late")
    replay(
        read_table(spark, data_dir, "event_feed"),
        "delivery_date",
        counts_job,
        late_rows_job,
    )
    return counts_job.result()


STREAM_DAILY_COUNTS_SQL = f"""
SELECT event_timestamp::DATE AS event_date, campaign_id, count(*) AS feed_rows, {sql.COUNTS}
FROM event_feed WHERE {sql.ACCEPTED} AND delivery_date - event_date <= 4 GROUP BY 1, 2
"""


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged events into a star schema and return each lead with its fact aggregates."""
    warehouse = create_empty_warehouse(spark)
    facts = _replay_stream(StarStream(warehouse), data_dir, "stg_events", "ingested_at")
    lead_stats = facts.groupBy("lead_sk").agg(
        F.count("*").alias("facts"),
        F.count_distinct("campaign_sk").alias("campaigns"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
    )
    leads = warehouse.dim_lead.read().select(
        "lead_id", "lead_sk", "target_segment", "is_current"
    )
    return lookup(leads, lead_stats, ["lead_sk"])


STREAM_STAR_LOAD_SQL = """
SELECT lead_id, 'Unknown' AS target_segment, true AS is_current, count(*) AS facts,
    count(DISTINCT campaign_id) AS campaigns, min(event_timestamp) AS first_event,
    max(event_timestamp) AS last_event
FROM stg_events GROUP BY lead_id
"""


def stream_lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 lead history from streamed segment changes, including out-of-order ones."""
    job = LeadHistoryStream(new_scratch_folder(spark, "lead-history"))
    history = _replay_stream(job, data_dir, "lead_changes", "change_id")
    return history.withColumn("valid_to", format_time("valid_to"))


STREAM_LEAD_HISTORY_SQL = f"""
WITH changes AS (
    SELECT lead_id, changed_at AS valid_from,
        arg_max(coalesce(target_segment, 'Unknown'), change_id) AS target_segment
    FROM lead_changes WHERE lead_id <> '' AND changed_at IS NOT NULL GROUP BY 1, 2
),
opening AS (
    SELECT * FROM changes QUALIFY target_segment IS DISTINCT FROM
        lag(target_segment) OVER (PARTITION BY lead_id ORDER BY valid_from)
)
SELECT *, strftime(lead(valid_from, 1, {sql.END_OF_TIME}) OVER own, {sql.TIME_FORMAT}) AS valid_to,
    lead(valid_from) OVER own IS NULL AS is_current
FROM opening WINDOW own AS (PARTITION BY lead_id ORDER BY valid_from)
"""


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each agent's daily risk score as facts arrive, correcting for late data."""
    job = RiskStream(new_scratch_folder(spark, "risk"))
    return _replay_stream(job, data_dir, "fct_agent_events", "event_sk")


STREAM_RISK_SCORES_SQL = f"""
WITH {sql.scored_days(series="agent_sk")}
SELECT series AS agent_sk, day AS date_sk, invites AS total_invites, accepts AS total_accepts,
    z AS z_score_acceptance, composite_risk_score, recommended_invite_limit,
    recommended_message_limit
FROM scored
"""


def stream_cap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time an agent first exceeds its daily invite or message limit."""
    agents = create_sandbox_warehouse(spark, data_dir, "dim_agent").dim_agent
    job = CapAlertStream(new_scratch_folder(spark, "cap-alerts"), agents)
    return _replay_stream(job, data_dir, "fct_agent_events", "event_sk")


STREAM_CAP_ALERTS_SQL = """
SELECT agent_sk, date_sk, event_type,
    IF(event_type = 'INVITE_SENT', daily_invite_limit, daily_message_limit) AS daily_limit,
    event_id, event_timestamp
FROM fct_agent_events JOIN dim_agent USING (agent_sk)
WHERE event_type IN ('INVITE_SENT', 'MESSAGE_SENT')
QUALIFY row_number() OVER (PARTITION BY agent_sk, date_sk, event_type ORDER BY event_sk) - 1
    = daily_limit
"""


def stream_lead_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each lead's lifecycle state, handling late and duplicate events."""
    job = LeadStateStream(new_scratch_folder(spark, "lead-state"))
    return _replay_stream(job, data_dir, "event_feed", "feed_seq")


STREAM_LEAD_STATE_SQL = f"""
SELECT lead_id,
    first({sql.STATE} ORDER BY event_timestamp DESC, event_id DESC, feed_seq) AS lead_state,
    max(event_timestamp) AS state_since, min(event_timestamp) AS first_seen
FROM event_feed WHERE {sql.ACCEPTED} AND event_type IN {sql.VALID_TYPES} GROUP BY lead_id
"""


def stream_invite_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each invite to its first acceptance within seven days, regardless of arrival order."""
    job = InviteAcceptanceStream(new_scratch_folder(spark, "invite-acceptance"))
    return _replay_stream(job, data_dir, "event_feed", "feed_seq")


STREAM_INVITE_ACCEPTANCE_SQL = f"""
WITH valid AS (
    SELECT DISTINCT lead_id, event_type, event_timestamp FROM event_feed WHERE {sql.ACCEPTED}
),
matched AS (
    SELECT lead_id, sent.event_timestamp AS invited_at, min(taken.event_timestamp) AS accepted_at
    FROM valid sent JOIN valid taken USING (lead_id)
    WHERE sent.event_type = 'INVITE_SENT' AND taken.event_type = 'INVITE_ACCEPTED'
        AND taken.event_timestamp BETWEEN invited_at AND invited_at + INTERVAL 168 HOUR
    GROUP BY 1, 2
)
SELECT *, {sql.seconds_between("invited_at", "accepted_at")} AS wait_seconds FROM matched
"""


def stream_unanswered_messages(
    spark: SparkSession, data_dir: str, clock: datetime = FINAL_CLOCK
) -> DataFrame:
    """Detect leads whose latest message has had no reply for three days as of ``clock``."""
    job = UnansweredMessagesStream(new_scratch_folder(spark, "unanswered"), clock)
    return _replay_stream(job, data_dir, "event_feed", "feed_seq")


STREAM_UNANSWERED_MESSAGES_SQL = f"""
WITH valid AS (
    SELECT * FROM event_feed WHERE {sql.ACCEPTED} AND event_timestamp <= TIMESTAMP '{FINAL_CLOCK}'
),
messaged AS (
    SELECT lead_id, max(event_timestamp) AS messaged_at, messaged_at + INTERVAL 72 HOUR AS due_at
    FROM valid WHERE event_type = 'MESSAGE_SENT' GROUP BY lead_id
)
SELECT lead_id, messaged_at, due_at, bool_or(event_type = 'GHOSTED') AS marked_ghosted
FROM messaged JOIN valid USING (lead_id)
WHERE event_timestamp >= messaged_at AND due_at <= TIMESTAMP '{FINAL_CLOCK}'
GROUP BY ALL HAVING NOT bool_or(event_type = 'REPLY_RECEIVED')
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw delivery's data quality on arrival, before the load filters out bad rows."""
    job = DeliveryQualityStream(new_scratch_folder(spark, "delivery-quality"))
    return _replay_stream(job, data_dir, "event_feed", "delivery_date")


STREAM_QUALITY_MONITOR_SQL = f"""
WITH deliveries AS (
    SELECT delivery_date, count(*) AS total_records,
        count(nullif(event_id, '')) - count(DISTINCT nullif(event_id, '')) AS surplus,
        count(*) FILTER ((lead_id <> '' AND campaign_id <> '') IS NOT TRUE) AS incomplete,
        count(*) FILTER (event_type NOT IN {sql.VALID_TYPES}) AS invalid,
        count(*) FILTER (event_timestamp::DATE > delivery_date) AS future,
        count(*) FILTER ((lead_id <> '') IS NOT TRUE) AS orphans
    FROM event_feed GROUP BY delivery_date
)
SELECT delivery_date, {sql.quality_scores(rounded=True)} FROM deliveries
"""
