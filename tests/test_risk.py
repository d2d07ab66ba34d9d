"""Tests for the risk model against hand-calculated results."""

from pyspark.sql import functions as F

from reachmark.functions.events import ACCEPT, INVITE, MESSAGE
from reachmark.operators import risk
from reachmark.plans.risk import (
    publish_risk_scores,
    rescore_with_staged,
    throttle_agents,
)
from reachmark.schemas import DAILY_RISK, DIM_AGENT, FACT, STAGING
from tests.building import ts, event, facts, create_df
from tests.comparing import assert_same_rows, collect_sorted_rows

# Inputs: day of January, invites, acceptances. Expected: rate, rolling mean, z-score, risk score.
EXAMPLE_DAYS = [
    (1, 0, 2, 0.0, 0.0, 0.0, 15),
    (2, 10, 8, 0.8, 0.8, 0.0, 15),
    (3, 10, 8, 0.8, 0.8, 0.0, 15),
    (4, 10, 5, 0.5, 0.7, -4 / 3, 50),
    (5, 0, 1, 0.0, 0.7, None, 15),
    (20, 10, 1, 0.1, 0.55, -3.0, 85),
    (21, 10, 13, 1.3, 0.7, 4.0, 15),
    (22, 10, 7, 0.7, 0.7, 0.0, 15),
    (23, 10, 2, 0.2, 0.6, -8 / 3, 85),
]


def create_example_facts(spark, agents=(1,)):
    events = [
        event(event_type, f"2024-01-{day:02d}", agent_sk=agent_sk)
        for agent_sk in agents
        for day, invites, accepts, *_ in EXAMPLE_DAYS
        for event_type in [INVITE] * invites + [ACCEPT] * accepts
    ]
    return create_df(spark, FACT, facts(*events))


def test_risk_scores_handle_zero_invites_date_gaps_and_rates_above_one(spark):
    metric_columns = (
        "acceptance_rate",
        "rolling_7d_acceptance_avg",
        "z_score_acceptance",
    )
    scores_df = risk.risk_scores(create_example_facts(spark))
    actual = collect_sorted_rows(
        scores_df, "date_sk", *metric_columns, "composite_risk_score"
    )
    assert_same_rows(
        actual, [(20240100 + day, *expected) for day, _, _, *expected in EXAMPLE_DAYS]
    )


def test_risk_tier_thresholds_are_exclusive(spark):
    expected = [
        (None, 15, 30, 60, "HEALTHY"),
        (-2.000000001, 85, 15, 25, "CRITICAL: Acceptance Collapse"),
        (-2.0, 50, 25, 40, "WARNING: Elevated Risk"),
        (-1.000000001, 50, 25, 40, "WARNING: Elevated Risk"),
        (-1.0, 15, 30, 60, "HEALTHY"),
        (9.0, 15, 30, 60, "HEALTHY"),
    ]
    tiers_df = create_df(spark, "z double", expected).withColumns(
        risk.risk_tiers(-F.col("z"))
    )
    assert set(collect_sorted_rows(tiers_df)) == set(expected)


def test_spike_baseline_uses_calendar_days_across_month_boundary(spark):
    message_counts = {
        "2024-01-24": 50,
        "2024-01-29": 2,
        "2024-01-30": 3,
        "2024-01-31": 4,
        "2024-02-01": 6,
    }
    events = [
        event(MESSAGE, day)
        for day, count in message_counts.items()
        for _ in range(count)
    ]
    scores_df = risk.throughput_spike(
        risk.calendar_counts(create_df(spark, FACT, facts(*events)))
    )
    assert collect_sorted_rows(scores_df)[-1][1:] == (
        6,
        3.0,
        3.0,
        85,
        15,
        25,
        "CRITICAL: Activity Spike",
    )


def test_publish_upserts_risk_scores_by_date(spark, warehouse):
    warehouse.fact.append(create_example_facts(spark))
    warehouse.daily_risk.append(
        create_df(spark, DAILY_RISK, [(20231231, 77), (20240102, 77)])
    )
    publish_risk_scores(warehouse)
    daily_invites = collect_sorted_rows(
        publish_risk_scores(warehouse), "date_sk", "total_invites"
    )
    assert (
        daily_invites[:3] == [(20231231, 77), (20240101, 0), (20240102, 10)]
        and len(daily_invites) == 10
    )


def test_late_event_rescores_only_affected_days(spark, warehouse):
    warehouse.fact.append(create_example_facts(spark))
    sentinel_rows = [(20240100 + day, -1) for day, *_ in EXAMPLE_DAYS]
    warehouse.daily_risk.append(create_df(spark, DAILY_RISK, sentinel_rows))
    warehouse.staging.append(
        create_df(spark, STAGING, [("late", ts("2024-01-02"), "L", "C", INVITE)])
    )
    daily_invites = collect_sorted_rows(
        rescore_with_staged(warehouse), "date_sk", "total_invites"
    )
    assert [invites for _, invites in daily_invites] == [
        -1,
        11,
        10,
        10,
        0,
        10,
        10,
        10,
        -1,
    ]


def test_throttling_only_lowers_limits_and_is_idempotent(spark, warehouse):
    warehouse.fact.append(create_example_facts(spark, agents=(1, 2, 3)))
    existing_agents = [
        (1, "one", "tier", 30, None),
        (2, "two", None, 0, 10),
        (4, "idle", None, 30, 60),
    ]
    warehouse.dim_agent.append(create_df(spark, DIM_AGENT, existing_agents))
    expected = [
        (1, "one", "tier", 15, 25, "UPDATED"),
        (2, "two", None, 0, 10, "UNCHANGED"),
        (3, None, None, 15, 25, "INSERTED"),
        (4, "idle", None, 30, 60, "UNCHANGED"),
    ]
    assert collect_sorted_rows(throttle_agents(warehouse, 20240131)) == expected
    expected_on_rerun = [(*row[:-1], "UNCHANGED") for row in expected]
    assert (
        collect_sorted_rows(throttle_agents(warehouse, 20240131)) == expected_on_rerun
    )
