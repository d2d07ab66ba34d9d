"""Build the star schema's dimension and fact rows from staged events."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmark import schemas
from reachmark.functions.times import (
    MAX_TIMESTAMP,
    date_key,
    to_day,
    timestamp_literal,
    weekday_name,
)
from reachmark.operators.keyed import lookup, prefilter_by_keys, union_by_name
from reachmark.operators.ordered import with_sparse_surrogate_keys
from reachmark.operators.skew import MAX_HOT_KEYS, HotKeys
from reachmark.session import run_concurrently
from reachmark.sources.literals import create_literal_df
from reachmark.sources.scratch import materialize

UNKNOWN_SEGMENT = "Unknown"
NEW_CAMPAIGN_STATUS = "ACTIVE"
LEAD_HASH = "_lead_hash"


class Agent(NamedTuple):
    """A row of the agent dimension: an account and its daily limits."""

    agent_sk: int
    agent_name: str
    account_age_tier: str
    daily_invite_limit: int
    daily_message_limit: int


# Events are attributed to this account because the source feed does not identify one.
DEFAULT_AGENT = Agent(1, "Primary_Agent", "1+ Year", 30, 60)


def with_lead_hash(rows: DataFrame) -> DataFrame:
    """Add ``LEAD_HASH``, an 8-byte hash that is cheaper to shuffle than ``lead_id``."""
    return rows.withColumn(LEAD_HASH, F.xxhash64("lead_id"))


class Members:
    """The distinct ``leads``, ``campaigns`` and ``dates`` in a batch of events, from a single scan.

    Each member has its earliest ``event_timestamp``. The same aggregation provides the event count
    (``events``), the date keys (``days``) and the skewed lead keys (``hot_leads``). The lead join
    key is ``LEAD_HASH``, falling back to ``lead_id`` if there is a hash collision.
    """

    def __init__(self, events: DataFrame) -> None:
        spark = events.sparkSession
        key_cols = ["lead_id", "campaign_id", "date_sk"]
        dated_events = events.withColumn("date_sk", date_key("event_timestamp"))
        members = materialize(
            dated_events.groupingSets([[name] for name in key_cols], *key_cols).agg(
                F.min("event_timestamp").alias("event_timestamp"),
                F.count("*").alias("events"),
                F.coalesce(
                    *[F.when(F.grouping(name) == 0, name) for name in key_cols]
                ).alias("kind"),
            )
        )
        self.leads, self.campaigns, self.dates = (
            members.where(F.col("kind") == name).select(
                name, "events", "event_timestamp"
            )
            for name in key_cols
        )
        hashed_leads = with_lead_hash(self.leads.select("lead_id", "events"))
        top_leads = hashed_leads.sort(F.desc("events")).limit(MAX_HOT_KEYS)
        collisions = hashed_leads.groupBy(LEAD_HASH).count().where("count > 1")
        date_rows, top_lead_rows, collision_count = run_concurrently(
            spark, self.dates.collect, top_leads.collect, collisions.count
        )
        self.dates = create_literal_df(
            spark, self.dates.schema, *(row.asDict() for row in date_rows)
        )
        self.days = sorted(row.date_sk for row in date_rows if row.date_sk is not None)
        self.events = sum(row.events for row in date_rows)
        join_key = "lead_id" if collision_count else LEAD_HASH
        key_counts = [(lead[join_key], lead.events) for lead in top_lead_rows]
        self.hot_leads = HotKeys.among(spark, join_key, key_counts, self.events)

    def count(self) -> int:
        """Return the event count, an upper bound on the number of members of any dimension."""
        return self.events


def dim_date(events: DataFrame) -> DataFrame:
    """Build one date dimension row for each day with events."""
    dates = events.select(to_day("event_timestamp").alias("full_date")).distinct()
    return dates.select(
        date_key("full_date").alias("date_sk"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        weekday_name("full_date").alias("day_of_week"),
    )


def dim_agent(spark: SparkSession, agent: Agent = DEFAULT_AGENT) -> DataFrame:
    """Build the dimension row for the agent that a load attributes its events to."""
    return create_literal_df(spark, schemas.DIM_AGENT, agent._asdict())


def dim_campaign(members: Members, existing: DataFrame, key_offset: int) -> DataFrame:
    """Build rows for new campaigns, named by their id, with surrogate keys above ``key_offset``."""
    new_rows = (
        members.campaigns.select("campaign_id")
        .dropna()
        .join(existing, "campaign_id", "left_anti")
    )
    return with_sparse_surrogate_keys(
        new_rows, "campaign_sk", ["campaign_id"], key_offset, members.events
    ).select(
        "campaign_sk",
        "campaign_id",
        F.col("campaign_id").alias("campaign_name"),
        F.lit(NEW_CAMPAIGN_STATUS).alias("status"),
    )


def match_leads(members: Members, existing: DataFrame) -> DataFrame:
    """Return the batch's leads, each with an ``is_stored`` flag and its lowest current ``lead_sk``."""
    versions = prefilter_by_keys(
        existing, members.leads, schemas.LEAD, members.count
    ).selectExpr(
        "lead_id", "true AS is_stored", "IF(is_current, lead_sk, NULL) AS lead_sk"
    )
    unioned = union_by_name(
        members.leads.selectExpr("lead_id", "true AS seen", "event_timestamp"), versions
    )
    merged = unioned.groupBy("lead_id").agg(
        *[F.min(name).alias(name) for name in unioned.columns[1:]]
    )
    return merged.where("seen").drop("seen").fillna({"is_stored": False})


def dim_lead(members: Members, matched_leads: DataFrame, key_offset: int) -> DataFrame:
    """Build the first SCD2 version of each new lead in ``match_leads``, valid from its earliest event.

    Existing leads are skipped, so a late-arriving event cannot create a second current version.
    """
    new_leads = matched_leads.where("lead_id IS NOT NULL AND NOT is_stored")
    new_rows = new_leads.select("lead_id", F.col("event_timestamp").alias("valid_from"))
    return with_sparse_surrogate_keys(
        new_rows, "lead_sk", ["valid_from", "lead_id"], key_offset, members.events
    ).select(
        "lead_sk",
        "lead_id",
        F.lit(UNKNOWN_SEGMENT).alias("target_segment"),
        "valid_from",
        timestamp_literal(MAX_TIMESTAMP).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def with_dimension_keys(
    events: DataFrame, leads: DataFrame, campaigns: DataFrame, hot_leads: HotKeys
) -> DataFrame:
    """Add ``lead_sk`` and ``campaign_sk`` to the events, with nulls where there is no match.

    Events use their lead's current version, or the lowest key if a corrupt dimension has several.
    Events and leads are joined on ``hot_leads.key``.
    """
    by_lead = leads.where("is_current").groupBy(hot_leads.key)
    lead_keys = by_lead.agg(F.min("lead_sk").alias("lead_sk"))
    campaign_keys = campaigns.groupBy("campaign_id").agg(
        F.min("campaign_sk").alias("campaign_sk")
    )
    return hot_leads.lookup(
        lookup(events, campaign_keys, ["campaign_id"]), lead_keys, "event_id"
    )


def load_fact(
    resolved_events: DataFrame,
    key_offset: int,
    max_rows: int,
    agent: Agent = DEFAULT_AGENT,
) -> DataFrame:
    """Build a fact row for each of at most ``max_rows`` events, keyed in time order above ``key_offset``."""
    events = resolved_events.drop("lead_id", "campaign_id")
    return (
        with_sparse_surrogate_keys(
            events, "event_sk", ["event_timestamp", "event_id"], key_offset, max_rows
        )
        .withColumn("date_sk", date_key("event_timestamp"))
        .withColumn("agent_sk", F.lit(agent.agent_sk).cast("long"))
        .select(schemas.FACT.names)
    )
