"""Checks that Parquet cannot enforce: referential integrity and staging-to-fact consistency."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.times import to_day
from reachmark.operators.keyed import union_by_name


def foreign_key_orphans(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign key values in ``fact``, including null, with no matching dimension row."""

    def find_orphans(key: str) -> DataFrame:
        key_stats = fact.groupBy(key).agg(
            F.count("*").alias("orphan_rows"),
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
        orphans = key_stats.join(dimensions[key], key, "left_anti")
        return orphans.withColumnRenamed(key, "key_value").withColumn(
            "foreign_key", F.lit(key)
        )

    orphan_share = F.col("orphan_rows") / fact.agg(F.count("*")).scalar()
    return union_by_name(*map(find_orphans, dimensions)).select(
        "foreign_key",
        "key_value",
        "orphan_rows",
        orphan_share.alias("orphan_share"),
        "first_event",
        "last_event",
    )


def staging_fact_reconciliation(
    staging: DataFrame, fact: DataFrame, leads: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Count staging-only, fact-only and matched events per day, with mismatches by field."""
    staged = staging.selectExpr(
        "event_id",
        "event_timestamp AS staged_at",
        "event_type AS staged_type",
        "lead_id AS staged_lead",
        "campaign_id AS staged_campaign",
    )
    in_staging = F.col("staged_at").isNotNull()
    in_fact = F.col("event_timestamp").isNotNull()
    # Unmatched events dominate a long history, so pre-aggregate them by day before the lead join.
    comparison_cols = ["staged_lead", "lead_sk", "staged_campaign", "campaign_sk"]
    comparison_counts = (
        staged.join(fact, "event_id", "full")
        .groupBy(
            to_day(F.coalesce("staged_at", "event_timestamp")).alias("event_date"),
            in_staging.alias("in_staging"),
            in_fact.alias("in_fact"),
            F.expr("staged_at <=> event_timestamp AS same_time"),
            F.expr("staged_type <=> event_type AS same_type"),
            *[
                F.when(in_staging & in_fact, F.col(name)).alias(name)
                for name in comparison_cols
            ],
        )
        .count()
        .join(campaigns.select("campaign_sk", "campaign_id"), "campaign_sk", "left")
        .join(leads.select("lead_sk", "lead_id"), "lead_sk", "left")
        .withColumns(
            {
                "matched": F.expr("in_staging AND in_fact"),
                "same_lead": F.expr("staged_lead <=> lead_id"),
                "same_campaign": F.expr("staged_campaign <=> campaign_id"),
            }
        )
    )

    def count_events(condition: str) -> Column:
        return F.expr(f"sum(IF({condition}, count, 0))")

    fields = ("time", "type", "lead", "campaign")
    all_fields_match = " AND ".join(f"same_{field}" for field in fields)
    return comparison_counts.groupBy("event_date").agg(
        count_events("NOT in_fact").alias("staging_only"),
        count_events("NOT in_staging").alias("fact_only"),
        count_events("matched").alias("in_both"),
        *[
            count_events(f"matched AND NOT same_{name}").alias(f"{name}_differs")
            for name in fields
        ],
        count_events(f"matched AND {all_fields_match}").alias("identical"),
    )
