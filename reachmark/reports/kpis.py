"""Dashboard volume, reach and conversion KPIs, overall and by campaign, segment or tier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmark.functions.events import (
    COUNT_COLUMNS,
    REPLY,
    conversion_rates,
    is_event_type,
    type_counts,
)
from reachmark.functions.times import to_day, month_start, week_start, weekday_name
from reachmark.functions.values import ratio
from reachmark.operators.dimensions import UNKNOWN_SEGMENT
from reachmark.operators.journeys import (
    find_hot_versions_and_leads,
    join_versions,
    lead_events,
    with_lead_id,
)
from reachmark.operators.keyed import (
    merge_counts,
    broadcast_if_small,
    dedupe_first,
    union_by_name,
)
from reachmark.operators.risk import calendar_counts
from reachmark.operators.skew import find_hot_keys_by_column
from reachmark.operators.versions import lookup_as_of

VOLUMES = ("total_events", *COUNT_COLUMNS)
CUBE_FILTERS = ("event_month", "campaign_sk", "account_age_tier")


def _volume_aggregates() -> list[Column]:
    return [F.count("*").alias("total_events"), *type_counts()]


def _with_campaign(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    joined = df.join(campaigns, "campaign_sk", "left")
    metric_cols = [name for name in df.columns if name != "campaign_sk"]
    return joined.select("campaign_sk", "campaign_id", "campaign_name", *metric_cols)


def core_kpis(fact: DataFrame, leads: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute event volumes, distinct leads, conversion rates and invites per active day.

    All versions of a lead count as one lead.
    """
    daily = fact.groupBy(*by, "date_sk").agg(
        *_volume_aggregates(), F.lit(1).alias("active_days")
    )
    versions = fact.select(*by, "lead_sk").distinct()
    distinct_leads = (
        with_lead_id(versions, leads)
        .groupBy(*by, "lead_id")
        .agg(F.lit(1).alias("leads"))
    )
    rates = conversion_rates()
    return (
        merge_counts(by, daily.drop("date_sk"), distinct_leads.drop("lead_id"))
        .withColumns(
            {**rates, "invites_per_active_day": ratio("invites", "active_days")}
        )
        .select(*by, *VOLUMES, "leads", *rates, "active_days", "invites_per_active_day")
    )


def campaign_performance(
    fact: DataFrame, leads: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute ``core_kpis`` and replies per invite by campaign, including the null campaign."""
    kpis = core_kpis(fact, leads, ["campaign_sk"])
    activity_cols = ["active_days", "invites_per_active_day"]
    replies_per_invite = ratio("replies", "invites").alias("replies_per_invite")
    return _with_campaign(
        kpis.select(
            *kpis.drop(*activity_cols).columns, replies_per_invite, *activity_cols
        ),
        campaigns,
    )


def campaign_roi(
    fact: DataFrame,
    campaigns: DataFrame,
    costs: DataFrame,
    invite_cents: float = 0.0,
    message_cents: float = 0.0,
    reply_cents: float = 0.0,
) -> DataFrame:
    """Compute spend, reply value and ROI per campaign, with amounts in cents.

    Spend is the deduplicated cost ledger total, including refunds, plus any per-invite and
    per-message cost. Each reply uses the ledger's reply value as of its date, taking the latest
    entry within a day. Replies before the first ledger value count as ``unvalued_replies`` and use
    ``reply_cents``. ``roi`` is null unless spend is positive. ``cents_per_reply`` is also the
    campaign's break-even reply value.
    """
    valued_cost_id = F.when(F.col("reply_value_cents").isNotNull(), F.col("cost_id"))
    daily_costs = (
        dedupe_first(costs, ["cost_id"], ["cost_id"])
        .groupBy("campaign_sk", F.col("cost_date").alias("event_date"))
        .agg(
            F.sum("spend_cents").alias("booked"),
            F.max_by("reply_value_cents", valued_cost_id).alias("value"),
        )
    )
    # Ledger entries sort before same-day replies; undated entries sort after all replies.
    campaign_window = Window.partitionBy("campaign_sk").orderBy(
        F.asc_nulls_last("event_date"), "replies"
    )
    daily = union_by_name(daily_costs, calendar_counts(fact, ["campaign_sk"]))
    daily_returns = daily.withColumn(
        "value", F.last("value", ignorenulls=True).over(campaign_window)
    ).selectExpr(
        *("campaign_sk", "invites", "messages", "replies", "booked"),
        "IF(value IS NULL, replies, 0) AS unvalued_replies",
        "replies * value AS earned",
    )
    prices = dict(
        invite_cents=invite_cents, message_cents=message_cents, reply_cents=reply_cents
    )
    totals = (
        merge_counts(["campaign_sk"], daily_returns)
        .withColumns({name: F.lit(float(price)) for name, price in prices.items()})
        .selectExpr(
            *("campaign_sk", "invites", "messages", "replies", "unvalued_replies"),
            "booked + invites * invite_cents + messages * message_cents AS spend_cents",
            "earned + unvalued_replies * reply_cents AS return_cents",
            "IF(spend_cents > 0, (return_cents - spend_cents) / spend_cents, NULL) AS roi",
            "try_divide(spend_cents, replies) AS cents_per_reply",
            *prices,
        )
    )
    return _with_campaign(totals, campaigns)


def segment_performance(fact: DataFrame, leads: DataFrame) -> DataFrame:
    """Compute monthly volumes and conversion rates by the lead's segment at event time.

    Facts reference the lead version that was current at load time, so this needs an as-of join.
    """
    hot_versions, hot_leads = find_hot_versions_and_leads(fact, leads)
    events = join_versions(
        fact, leads.select("lead_sk", "lead_id"), "left", hot_versions
    ).select("event_sk", "lead_id", "event_timestamp", "event_type")
    segment = F.coalesce("version.target_segment", F.lit(UNKNOWN_SEGMENT))
    return (
        lookup_as_of(events, leads, "event_sk", hot_leads)
        .groupBy(
            month_start("event_timestamp").alias("event_month"),
            segment.alias("segment"),
        )
        .agg(*_volume_aggregates())
        .withColumns(conversion_rates())
    )


def kpi_cube(fact: DataFrame, leads: DataFrame, agents: DataFrame) -> DataFrame:
    """Compute KPIs for every grouping set of month, campaign and account tier.

    ``rolled_up`` is a bitmask of the omitted columns (4 month, 2 campaign, 1 tier), which
    distinguishes subtotals from real nulls. Rows are expanded only after the large shuffles:
    volumes after aggregation, and distinct lead rows after repartitioning by lead.
    """
    tiers = agents.select("agent_sk", "account_age_tier")
    group_cols = [
        month_start("event_timestamp").alias("event_month"),
        "campaign_sk",
        "agent_sk",
    ]

    volumes = (
        fact.groupBy(*group_cols)
        .agg(*_volume_aggregates())
        .join(tiers, "agent_sk", "left")
    )
    totals = merge_counts(CUBE_FILTERS, volumes.select(*CUBE_FILTERS, *VOLUMES))

    versions = (
        fact.select(*group_cols, "lead_sk").distinct().join(tiers, "agent_sk", "left")
    )
    lead_groups = (
        with_lead_id(versions, leads).select(*CUBE_FILTERS, "lead_id").distinct()
    )
    distinct_leads = (
        _expand_grouping_sets(lead_groups.repartition("lead_id"))
        .distinct()
        .withColumn("leads", F.lit(1))
    )

    cube = merge_counts(
        ["rolled_up", *CUBE_FILTERS],
        _expand_grouping_sets(totals),
        distinct_leads.drop("lead_id"),
    )
    return cube.withColumns(conversion_rates())


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row per ``rolled_up`` value. Unlike ``cube``, this preserves partitioning."""
    grouping_ids = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(CUBE_FILTERS) - 1)))
    masked_cols = {
        name: F.expr(f"IF(getbit(rolled_up, {bit}) = 0, {name}, NULL)")
        for bit, name in enumerate(reversed(CUBE_FILTERS))
    }
    return df.withColumn("rolled_up", grouping_ids).withColumns(masked_cols)


def top_campaigns_weekly(
    fact: DataFrame, campaigns: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's top campaigns by reply count, with their rank in the previous week."""
    weekly = (
        fact.where(is_event_type(REPLY) & F.col("campaign_sk").isNotNull())
        .groupBy(week_start("event_timestamp").alias("week_start"), "campaign_sk")
        .agg(F.count("*").alias("replies"))
    )
    week_window = Window.partitionBy("week_start")
    ranked = weekly.withColumns(
        {
            "place": F.row_number().over(
                week_window.orderBy(F.desc("replies"), "campaign_sk")
            ),
            "reply_share": F.col("replies") / F.sum("replies").over(week_window),
        }
    )
    campaign_window = Window.partitionBy("campaign_sk").orderBy(
        F.unix_date("week_start")
    )
    return (
        ranked.withColumn(
            "previous_place", F.max("place").over(campaign_window.rangeBetween(-7, -7))
        )
        .where(F.col("place") <= top_n)
        .join(campaigns, "campaign_sk", "left")
        .select(
            "week_start",
            "place",
            "campaign_sk",
            "campaign_name",
            "replies",
            "reply_share",
            "previous_place",
        )
    )


def rolling_active_leads(fact: DataFrame, leads: DataFrame) -> DataFrame:
    """Compute exact daily, rolling seven-day and cumulative distinct lead counts per campaign.

    Each active day keeps a lead in the rolling count for seven days. Emit +1 and -1 deltas at the
    bounds of that interval, excluding overlap with the lead's previous one, then take running sums.
    """
    activity = lead_events(fact, leads).select(
        "campaign_sk", "lead_id", to_day("event_timestamp").alias("day")
    )
    lead_window = Window.partitionBy("campaign_sk", "lead_id").orderBy("day")
    deltas = (
        activity.distinct()
        .withColumn("previous", F.lag("day").over(lead_window))
        .selectExpr(
            "campaign_sk",
            """stack(3,
                day, 1, int(previous IS NULL), 0,
                greatest(day, previous + 7), 0, 0, 1,
                day + 7, 0, 0, -1
            ) AS (event_date, leads_today, new_leads, cover)""",
        )
    )
    cumulative_window = Window.partitionBy("campaign_sk").orderBy("event_date")
    return (
        merge_counts(["campaign_sk", "event_date"], deltas)
        .select(
            "campaign_sk",
            "event_date",
            "leads_today",
            F.sum("cover").over(cumulative_window).alias("leads_7d"),
            "new_leads",
            F.sum("new_leads").over(cumulative_window).alias("leads_to_date"),
        )
        .where("leads_today > 0")
    )


def wide_events(
    fact: DataFrame, leads: DataFrame, campaigns: DataFrame, agents: DataFrame
) -> DataFrame:
    """Denormalize facts with their dimension attributes, leaving nulls for unmatched keys.

    Leads are joined first so that fact rows are shuffled before other joins widen them.
    """
    campaigns = broadcast_if_small(campaigns)
    agents = broadcast_if_small(agents)
    events = fact
    dimensions = {"lead_sk": leads, "agent_sk": agents, "campaign_sk": campaigns}
    for hot_keys in find_hot_keys_by_column(fact, list(dimensions)):
        events = hot_keys.lookup(events, dimensions[hot_keys.key], "event_sk")
    return events.select(
        "event_sk",
        "event_id",
        "event_type",
        "event_timestamp",
        to_day("event_timestamp").alias("full_date"),
        month_start("event_timestamp").alias("event_month"),
        weekday_name("event_timestamp").alias("day_of_week"),
        "lead_id",
        "target_segment",
        "campaign_id",
        "campaign_name",
        F.col("status").alias("campaign_status"),
        "agent_name",
        "account_age_tier",
        "date_sk",
    )
