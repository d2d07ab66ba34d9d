"""Queries for star schema loads, SCD Type 2 lead history and integrity checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmark.functions.times import format_time
from reachmark.operators.dimensions import dim_date
from reachmark.operators.versions import lookup_as_of
from reachmark.plans.leads import merge_lead_changes, repair_lead_versions
from reachmark.plans.star import build_star
from reachmark.plans.upkeep import restate_facts
from reachmark.queries import shared_sql as sql
from reachmark.reports import integrity
from reachmark.sources.warehouse import (
    Warehouse,
    create_empty_warehouse,
    read_table,
    read_tables,
    create_sandbox_warehouse,
)

_STAGED = """
staged AS (
    SELECT *, min(event_timestamp) OVER (PARTITION BY lead_id) AS first_staged FROM stg_events
)"""


def _with_lead_and_campaign(facts: DataFrame, warehouse: Warehouse) -> DataFrame:
    return (
        facts.join(warehouse.dim_campaign.read(), "campaign_sk", "left")
        .join(warehouse.dim_lead.read(), "lead_sk", "left")
        .withColumnsRenamed(
            {"valid_from": "lead_valid_from", "status": "campaign_status"}
        )
    )


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging into an empty star schema and return the facts joined to their dimensions."""
    warehouse = create_sandbox_warehouse(spark, data_dir, "stg_events")
    build_star(warehouse)
    facts = (
        warehouse.fact.read()
        .join(warehouse.dim_date.read(), "date_sk", "left")
        .join(warehouse.dim_agent.read(), "agent_sk", "left")
    )
    return _with_lead_and_campaign(facts, warehouse).select(
        *("event_id", "event_sk", "event_type", "event_timestamp"),
        *("date_sk", "full_date", "day_of_week"),
        *("agent_sk", "agent_name"),
        *("lead_sk", "lead_id", "target_segment", "lead_valid_from"),
        *("campaign_sk", "campaign_name", "campaign_status"),
    )


STAR_SCHEMA_BUILD_SQL = f"""
WITH {_STAGED}
SELECT event_id, event_type, event_timestamp,
    {sql.DATE_KEY} AS date_sk, event_timestamp::DATE AS full_date,
    dayname(event_timestamp) AS day_of_week, 1::BIGINT AS agent_sk, 'Primary_Agent' AS agent_name,
    lead_id, 'Unknown' AS target_segment, first_staged AS lead_valid_from,
    campaign_id AS campaign_name, IF(campaign_id IS NULL, NULL, 'ACTIVE') AS campaign_status
FROM staged
"""


def star_schema_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load staged events into the star schema and return the inserted facts.

    ``stored_lead_sk`` and ``stored_campaign_sk`` hold the surrogate keys that predate the load.
    """
    table_names = (
        "stg_events",
        "fct_agent_events",
        "dim_lead",
        "dim_campaign",
        "dim_agent",
    )
    warehouse = create_sandbox_warehouse(spark, data_dir, *table_names)
    build_star(warehouse)

    previous_max_keys = warehouse.star_changes.changes().where("NOT finished").first()
    new_facts = warehouse.fact.read().where(
        F.col("event_sk") > previous_max_keys.event_sk
    )
    return _with_lead_and_campaign(new_facts, warehouse).select(
        *("event_id", "date_sk", "event_type", "event_timestamp", "agent_sk"),
        *(
            "lead_id",
            "lead_valid_from",
            "campaign_id",
            "event_sk",
            "lead_sk",
            "campaign_sk",
        ),
        *[
            F.when(F.col(key) <= previous_max_keys[key], F.col(key)).alias(
                f"stored_{key}"
            )
            for key in ("lead_sk", "campaign_sk")
        ],
    )


STAR_SCHEMA_INCREMENTAL_SQL = f"""
WITH {_STAGED},
known AS (
    SELECT lead_id, min(lead_sk) FILTER (is_current) AS lead_sk,
        arg_min(valid_from, lead_sk) FILTER (is_current) AS valid_from
    FROM dim_lead GROUP BY lead_id
)
SELECT event_id, {sql.DATE_KEY} AS date_sk, event_type, event_timestamp, 1::BIGINT AS agent_sk,
    IF(known.lead_id IS NOT NULL AND lead_sk IS NULL, NULL, staged.lead_id) AS lead_id,
    IF(known.lead_id IS NULL, first_staged, valid_from) AS lead_valid_from,
    campaign_id, lead_sk AS stored_lead_sk, campaign_sk AS stored_campaign_sk
FROM staged
ANTI JOIN fct_agent_events USING (event_id)
LEFT JOIN known ON known.lead_id = staged.lead_id
LEFT JOIN dim_campaign USING (campaign_id)
"""


def fact_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate stored facts that differ from staging and return the updated rows."""
    table_names = ("stg_events", "fct_agent_events", "dim_lead", "dim_campaign")
    warehouse = create_sandbox_warehouse(spark, data_dir, *table_names)
    changes = restate_facts(warehouse)
    restated = warehouse.fact.read().join(changes, "event_sk")
    return _with_lead_and_campaign(restated, warehouse).select(
        *(
            "event_sk",
            "event_id",
            "old_date_sk",
            "date_sk",
            "event_timestamp",
            "event_type",
        ),
        *("lead_id", "campaign_id", "lead_rekeyed", "campaign_rekeyed"),
    )


FACT_RESTATEMENT_SQL = f"""
WITH leads AS (SELECT lead_id, bool_or(is_current) AS has_current FROM dim_lead GROUP BY lead_id),
stored AS (
    SELECT event_sk, event_id, date_sk AS old_date_sk, event_timestamp AS old_time,
        event_type AS old_type, lead_sk, lead_id AS old_lead,
        campaign_sk, campaign_id AS old_campaign
    FROM fct_agent_events
    LEFT JOIN dim_lead USING (lead_sk) LEFT JOIN dim_campaign USING (campaign_sk)
),
mended AS (
    SELECT *, {sql.DATE_KEY} AS date_sk,
        IF(old_lead = lead_id OR has_current IS NOT FALSE, lead_id, NULL) AS new_lead,
        IF(new_lead IS NULL, lead_sk IS NOT NULL, new_lead IS DISTINCT FROM old_lead)
            AS lead_rekeyed,
        IF(campaign_id IS NULL, campaign_sk IS NOT NULL, campaign_id IS DISTINCT FROM old_campaign)
            AS campaign_rekeyed
    FROM stored JOIN stg_events USING (event_id) LEFT JOIN leads USING (lead_id)
)
SELECT event_sk, event_id, old_date_sk, date_sk, event_timestamp, event_type, new_lead AS lead_id,
    campaign_id, lead_rekeyed, campaign_rekeyed
FROM mended
WHERE lead_rekeyed OR campaign_rekeyed OR date_sk <> old_date_sk OR event_timestamp <> old_time
    OR event_type IS DISTINCT FROM old_type
"""


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a missing date dimension from the fact and staging tables."""
    warehouse = create_empty_warehouse(spark)
    for events in read_tables(spark, data_dir, "fct_agent_events", "stg_events"):
        warehouse.dim_date.insert_if_absent(dim_date(events))
    return warehouse.dim_date.read()


DATE_DIMENSION_SQL = f"""
SELECT DISTINCT {sql.DATE_KEY} AS date_sk, event_timestamp::DATE AS full_date,
    year(full_date)::INT AS year, month(full_date)::INT AS month, day(full_date)::INT AS day,
    dayname(full_date) AS day_of_week
FROM (SELECT event_timestamp FROM fct_agent_events UNION SELECT event_timestamp FROM stg_events)
"""


def lead_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead dimension after an SCD Type 2 merge of pending segment changes.

    ``valid_to`` is a string because the year 9999 sentinel overflows many clients' timestamp types.
    """
    warehouse = create_sandbox_warehouse(spark, data_dir, "dim_lead")
    merged = merge_lead_changes(warehouse, read_table(spark, data_dir, "lead_changes"))
    return merged.withColumn("valid_to", format_time("valid_to")).select(
        "lead_id", "valid_from", "target_segment", "valid_to", "is_current", "lead_sk"
    )


LEAD_SCD2_MERGE_SQL = f"""
WITH latest AS (
    SELECT lead_id, valid_from AS stored_from, target_segment AS stored_segment FROM dim_lead
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY valid_from DESC) = 1
),
changes AS (
    SELECT lead_id, changed_at, stored_segment,
        arg_max(coalesce(target_segment, 'Unknown'), change_id) AS segment
    FROM lead_changes LEFT JOIN latest USING (lead_id)
    WHERE lead_id <> '' AND changed_at > coalesce(stored_from, '-infinity')
    GROUP BY ALL
),
effective AS (
    SELECT * FROM changes
    QUALIFY segment IS DISTINCT FROM
        coalesce(lag(segment) OVER (PARTITION BY lead_id ORDER BY changed_at), stored_segment)
),
closings AS (SELECT lead_id, min(changed_at) AS closed_at FROM effective GROUP BY lead_id),
versions AS (
    SELECT lead_id, valid_from, target_segment,
        IF(is_current, coalesce(closed_at, valid_to), valid_to) AS valid_to,
        is_current AND closed_at IS NULL AS is_current
    FROM dim_lead LEFT JOIN closings USING (lead_id)
    UNION ALL
    SELECT lead_id, changed_at, segment, lead(changed_at, 1, {sql.END_OF_TIME}) OVER own,
        lead(changed_at) OVER own IS NULL
    FROM effective WINDOW own AS (PARTITION BY lead_id ORDER BY changed_at)
)
SELECT * REPLACE (strftime(valid_to, {sql.TIME_FORMAT}) AS valid_to) FROM versions
"""


def lead_version_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each staged event to the lead version valid as of its event time."""
    staging, leads = read_tables(spark, data_dir, "stg_events", "dim_lead")
    return lookup_as_of(
        staging.select("event_id", "lead_id", "event_timestamp"), leads
    ).select(
        "event_id",
        "lead_id",
        "version.lead_sk",
        "version.valid_from",
        "version.target_segment",
    )


LEAD_VERSION_AS_OF_SQL = f"""
WITH {sql.version_at("stg_events", "event_id")}
SELECT event_id, lead_id, version_sk AS lead_sk, valid_from, version_segment AS target_segment
FROM versioned
"""


def lead_version_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair gaps, overlaps and wrong current flags in lead history; return changed versions."""
    return repair_lead_versions(
        create_sandbox_warehouse(spark, data_dir, "dim_lead")
    ).select(
        "lead_sk",
        "lead_id",
        "valid_from",
        format_time("valid_to").alias("new_valid_to"),
        F.col("is_current").alias("new_is_current"),
        "fault",
    )


LEAD_VERSION_REPAIR_SQL = f"""
WITH versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY lead_id ORDER BY valid_from) AS next_from
    FROM dim_lead
)
SELECT lead_sk, lead_id, valid_from,
    strftime(coalesce(next_from, {sql.END_OF_TIME}), {sql.TIME_FORMAT}) AS new_valid_to,
    next_from IS NULL AS new_is_current,
    CASE WHEN next_from IS NULL THEN 'NOT_OPEN' WHEN is_current THEN 'STALE_CURRENT'
         WHEN valid_to > next_from THEN 'OVERLAP' ELSE 'GAP' END AS fault
FROM versions
WHERE valid_to <> coalesce(next_from, {sql.END_OF_TIME}) OR is_current <> new_is_current
"""


def staging_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the star schema with staging, counting missing and mismatched events per day."""
    table_names = ("stg_events", "fct_agent_events", "dim_lead", "dim_campaign")
    return integrity.staging_fact_reconciliation(
        *read_tables(spark, data_dir, *table_names)
    )


STAGING_FACT_RECONCILIATION_SQL = """
WITH facts AS (
    SELECT event_id, event_timestamp, event_type, lead_id, campaign_id FROM fct_agent_events
    LEFT JOIN dim_lead USING (lead_sk) LEFT JOIN dim_campaign USING (campaign_sk)
),
events AS (
    SELECT coalesce(s.event_timestamp, f.event_timestamp)::DATE AS event_date,
        s.event_id IS NULL AS unstaged, f.event_id IS NULL AS unloaded,
        s.event_id = f.event_id AS paired,
        s.event_timestamp <> f.event_timestamp AS other_time,
        s.event_type IS DISTINCT FROM f.event_type AS other_type,
        s.lead_id IS DISTINCT FROM f.lead_id AS other_lead,
        s.campaign_id IS DISTINCT FROM f.campaign_id AS other_campaign
    FROM stg_events s FULL JOIN facts f ON s.event_id = f.event_id
)
SELECT event_date, count(*) FILTER (unloaded) AS staging_only,
    count(*) FILTER (unstaged) AS fact_only, count(*) FILTER (paired) AS in_both,
    count(*) FILTER (paired AND other_time) AS time_differs,
    count(*) FILTER (paired AND other_type) AS type_differs,
    count(*) FILTER (paired AND other_lead) AS lead_differs,
    count(*) FILTER (paired AND other_campaign) AS campaign_differs,
    count(*) FILTER (
        paired AND NOT (other_time OR other_type OR other_lead OR other_campaign)
    ) AS identical
FROM events GROUP BY event_date
"""


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lead, campaign and agent keys in the fact table with no matching dimension row."""
    table_by_key = {
        "lead_sk": "dim_lead",
        "campaign_sk": "dim_campaign",
        "agent_sk": "dim_agent",
    }
    dimensions = {
        key: read_table(spark, data_dir, name) for key, name in table_by_key.items()
    }
    fact = read_table(spark, data_dir, "fct_agent_events")
    return integrity.foreign_key_orphans(fact, dimensions)


FOREIGN_KEY_ORPHANS_SQL = """
WITH orphans AS (
    SELECT 'lead_sk' AS foreign_key, lead_sk AS key_value, event_timestamp
    FROM fct_agent_events ANTI JOIN dim_lead USING (lead_sk)
    UNION ALL SELECT 'campaign_sk', campaign_sk, event_timestamp
    FROM fct_agent_events ANTI JOIN dim_campaign USING (campaign_sk)
    UNION ALL SELECT 'agent_sk', agent_sk, event_timestamp
    FROM fct_agent_events ANTI JOIN dim_agent USING (agent_sk)
)
SELECT foreign_key, key_value, count(*) AS orphan_rows,
    count(*) / (SELECT count(*) FROM fct_agent_events) AS orphan_share,
    min(event_timestamp) AS first_event, max(event_timestamp) AS last_event
FROM orphans GROUP BY foreign_key, key_value
"""
