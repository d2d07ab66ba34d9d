"""Fact table maintenance: restate rows left stale by insert-only builds and compact small files."""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.times import date_key
from reachmark.operators.dimensions import Members
from reachmark.operators.keyed import union_by_name
from reachmark.operators.skew import find_hot_keys_by_column
from reachmark.plans.changes import logged_change, get_star_state
from reachmark.plans.star import add_members, with_stored_keys
from reachmark.schemas import EVENT_FIELDS, FACT
from reachmark.sources.scratch import materialize
from reachmark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def restate_facts(warehouse: Warehouse) -> DataFrame:
    """Update each fact's timestamp, type, lead and campaign from staging, joined on ``event_id``.

    Surrogate keys that already reference the staged lead or campaign are preserved. The rest are
    looked up again after inserting any missing leads, campaigns and dates. Only date partitions
    with changes are rewritten. Returns ``event_sk``, ``old_date_sk``, ``lead_rekeyed`` and
    ``campaign_rekeyed`` for the changed facts.
    """
    warehouse.create_tables()
    mismatches = materialize(_find_staging_mismatches(warehouse))
    members = Members(mismatches)
    state = get_star_state(warehouse)
    with logged_change(warehouse, state, days=[]):
        leads = add_members(warehouse, members, state)

    def resolve_key(dimension: str) -> Column:
        key_col = f"{dimension}_sk"
        return F.when(F.col(f"same_{dimension}"), F.col("old")[key_col]).otherwise(
            F.col(key_col)
        )

    corrections = {
        "event_sk": F.col("old.event_sk"),
        "agent_sk": F.col("old.agent_sk"),
        "date_sk": date_key("event_timestamp"),
        "lead_sk": resolve_key("lead"),
        "campaign_sk": resolve_key("campaign"),
    }
    corrected = with_stored_keys(warehouse, mismatches, members, leads).withColumns(
        corrections
    )
    changed = materialize(corrected.where(F.struct(*FACT.names) != F.col("old")))

    affected_days = changed.select(
        F.explode(F.array("date_sk", "old.date_sk"))
    ).distinct()
    if days := [day for (day,) in affected_days.collect()]:
        existing = warehouse.fact.read().where(F.col("date_sk").isin(days))
        restated = union_by_name(
            existing.join(changed, "event_sk", "left_anti"), changed.select(FACT.names)
        )
        with logged_change(warehouse, state, days):
            warehouse.fact.replace_partitions(
                restated.hint("rebalance", "date_sk"), days
            )
    log.info("Restated facts on %d days", len(days))
    return changed.selectExpr(
        "event_sk",
        "old.date_sk AS old_date_sk",
        "lead_sk IS DISTINCT FROM old.lead_sk AS lead_rekeyed",
        "campaign_sk IS DISTINCT FROM old.campaign_sk AS campaign_rekeyed",
    )


def _find_staging_mismatches(warehouse: Warehouse) -> DataFrame:
    """Return staged events that differ from their fact row, with that row in the ``old`` struct."""
    fact = warehouse.fact.read()
    hot_leads, hot_campaigns = find_hot_keys_by_column(fact, ["lead_sk", "campaign_sk"])
    old_facts = fact.select(
        "event_id", "event_sk", "lead_sk", "campaign_sk", F.struct("*").alias("old")
    )
    joined = old_facts.join(warehouse.staging.read(), "event_id")
    leads = warehouse.dim_lead.read().selectExpr("lead_sk", "lead_id AS old_lead")
    campaigns = warehouse.dim_campaign.read().selectExpr(
        "campaign_sk", "campaign_id AS old_campaign"
    )
    enriched = hot_campaigns.lookup(
        hot_leads.lookup(joined, leads, "event_sk"), campaigns, "event_sk"
    )
    compared = enriched.selectExpr(
        *EVENT_FIELDS,
        "old",
        "coalesce(old_lead = lead_id, false) AS same_lead",
        "nvl2(campaign_id, old_campaign <=> campaign_id, campaign_sk IS NULL) AS same_campaign",
    )
    same_event = F.expr(
        "old.event_type <=> event_type AND old.event_timestamp <=> event_timestamp"
    )
    same_day = F.col("old.date_sk") == date_key("event_timestamp")
    return compared.where(
        ~(same_event & same_day & F.col("same_lead") & F.col("same_campaign"))
    )


def get_fact_file_stats(warehouse: Warehouse) -> DataFrame:
    """Return the fact table's data file count (``files``) and size (``bytes``) per ``date_sk``."""
    listing = warehouse.spark.read.format("binaryFile").load(warehouse.fact.folder.path)
    day = (
        F.regexp_extract("path", r"/date_sk=(-?\d+)/[^/]+$", 1)
        .cast("int")
        .alias("date_sk")
    )
    return listing.groupBy(day).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact_fact(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> list[int]:
    """Compact partitions that have too many files for their size and return their date keys.

    Compaction shrinks the data, which may lower the target file count further, so it repeats until
    no partition has too many files. This makes it idempotent: a second call rewrites nothing.
    """
    warehouse.create_tables()
    compacted_days = set()
    while target_file_counts := {
        day: max(size_bytes // target_bytes, 1)
        for day, file_count, size_bytes in get_fact_file_stats(warehouse).collect()
        if file_count > math.ceil(size_bytes / target_bytes)
    }:
        days = list(target_file_counts)
        num_buckets = F.map_from_arrays(
            F.lit(days), F.lit(list(target_file_counts.values()))
        )[F.col("date_sk")]
        compacted = (
            warehouse.fact.read()
            .where(F.col("date_sk").isin(days))
            .repartition("date_sk", F.pmod(F.xxhash64("event_sk"), num_buckets))
            .sortWithinPartitions("date_sk", "event_sk")
        )
        warehouse.fact.replace_partitions(compacted, days)
        compacted_days.update(days)
    log.info("Compacted the fact on %d days", len(compacted_days))
    return sorted(compacted_days)
