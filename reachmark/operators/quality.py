"""The five data quality checks and their weighted composite score."""

import operator
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.events import EVENT_TYPES, is_event_type
from reachmark.functions.times import timestamp_literal
from reachmark.functions.values import round_score
from reachmark.operators.journeys import join_versions
from reachmark.operators.keyed import merge_counts
from reachmark.schemas import QUALITY_SCORES

PASS, FAIL = "PASS", "FAIL"

# Minimum passing composite score, and the weight of each check.
THRESHOLD = 95.0
WEIGHTS = {
    "uniqueness": 0.25,
    "referential_integrity": 0.25,
    "validity": 0.20,
    "completeness": 0.20,
    "timeliness": 0.10,
}


def is_incomplete(required_cols: Sequence[str] = ("lead_sk", "campaign_sk")) -> Column:
    """Check whether any required column is null."""
    return reduce(operator.or_, [F.col(name).isNull() for name in required_cols])


def has_invalid_type(allowed_types: Sequence[str] = EVENT_TYPES) -> Column:
    """Check whether the event type is outside ``allowed_types``. Null types are not flagged."""
    return F.col("event_type").isNotNull() & ~is_event_type(*allowed_types)


def is_future_dated(as_of: datetime) -> Column:
    """Check whether the event timestamp is later than ``as_of``."""
    return F.col("event_timestamp") > timestamp_literal(as_of)


def fact_count() -> Column:
    """Count all records, as the denominator for every check."""
    return F.count("*").alias("total_records")


def dq_uniqueness(key: str = "event_id") -> Column:
    """Count duplicates of ``key``, excluding the first occurrence of each value."""
    return (F.count(key) - F.count_distinct(key)).alias("bad_uniqueness")


def dq_completeness(
    required_cols: Sequence[str] = ("lead_sk", "campaign_sk")
) -> Column:
    """Count rows with a null in at least one required column."""
    return F.count_if(is_incomplete(required_cols)).alias("bad_completeness")


def dq_validity(allowed_types: Sequence[str] = EVENT_TYPES) -> Column:
    """Count rows with an invalid event type."""
    return F.count_if(has_invalid_type(allowed_types)).alias("bad_validity")


def dq_timeliness(as_of: datetime) -> Column:
    """Count future-dated rows. This does not measure staleness."""
    return F.count_if(is_future_dated(as_of)).alias("bad_timeliness")


def dq_referential(
    fact: DataFrame, dimension: DataFrame, key: str = "lead_sk", by: Sequence[str] = ()
) -> DataFrame:
    """Count fact rows whose ``key`` is null or missing from the dimension."""
    key_counts = fact.groupBy(*by, key).agg(
        F.count("*").alias("bad_referential_integrity")
    )
    return merge_counts(by, key_counts.join(dimension, key, "left_anti").drop(key))


def count_violations(
    fact: DataFrame,
    leads: DataFrame,
    as_of: datetime,
    by: Sequence[str] = (),
    uniqueness: bool = True,
) -> DataFrame:
    """Return ``total_records`` and ``bad_<check>`` counts. Uniqueness reports 0 when disabled.

    Checks are aggregated separately, so the two that need a shuffle move only the key they test.
    """
    groups = fact.groupBy(*by)
    row_level_counts = groups.agg(
        fact_count(), dq_completeness(), dq_validity(), dq_timeliness(as_of)
    )
    counts = [
        row_level_counts.withColumn("bad_uniqueness", F.lit(0)),
        dq_referential(fact, leads, by=by),
    ]
    return merge_counts(
        by, *counts, *([groups.agg(dq_uniqueness())] if uniqueness else [])
    )


def dq_composite(
    violations: DataFrame,
    by: Sequence[str] = (),
    weights: Mapping[str, float] = WEIGHTS,
    threshold: float = THRESHOLD,
    rounded: bool = True,
) -> DataFrame:
    """Convert violation counts to 0-100 scores, a weighted composite and a PASS/FAIL status.

    Empty groups are dropped. If ``rounded`` is true, the composite is rounded to remove
    floating-point error before it is compared with the threshold.
    """
    total = F.col("total_records")
    scores = {
        f"score_{check}": F.greatest(
            F.lit(0.0), 100 * (1 - F.col(f"bad_{check}") / total)
        )
        for check in WEIGHTS
    }
    composite = sum(
        F.col(f"score_{check}") * weight for check, weight in weights.items()
    )
    return (
        violations.where(total > 0)
        .withColumns(scores)
        .withColumn("composite_score", round_score(composite) if rounded else composite)
        .withColumn(
            "status",
            F.when(F.col("composite_score") >= threshold, PASS).otherwise(FAIL),
        )
        .select(*by, *QUALITY_SCORES.names)
    )


def run_quality(
    fact: DataFrame,
    leads: DataFrame,
    as_of: datetime,
    by: Sequence[str] = (),
    rounded: bool = True,
) -> DataFrame:
    """Compute quality scores for the whole fact table, or per group if ``by`` is given."""
    return dq_composite(count_violations(fact, leads, as_of, by), by, rounded=rounded)


def find_failing_facts(fact: DataFrame, leads: DataFrame, as_of: datetime) -> DataFrame:
    """Return the full fact rows that fail any row-level check, with one flag column per check."""
    flags = {
        "incomplete": is_incomplete(),
        "invalid_type": has_invalid_type(),
        "future_dated": is_future_dated(as_of),
        "orphan_lead": F.col("is_known").isNull(),
    }
    known_leads = leads.selectExpr("lead_sk", "true AS is_known")
    flagged = join_versions(fact, known_leads, "left").withColumns(flags)
    return flagged.where(" OR ".join(flags)).drop("is_known")
