"""Tests for data quality scores, score history, alerts and the quality gate."""

import pytest

from reachmark.functions.events import INVITE
from reachmark.operators.quality import run_quality
from reachmark.plans import quality
from reachmark.plans.refresh import full_refresh, gated_refresh
from reachmark.schemas import DIM_LEAD, FACT
from reachmark.sources.warehouse import create_sandbox_warehouse
from tests.building import (
    EXAMPLE_FEED,
    ts,
    write_csv_feed,
    event,
    facts,
    create_df,
    make_current_leads,
)
from tests.comparing import collect_sorted_rows
from tests.crashing import crash_at

AS_OF = ts("2024-01-02 09:30")


def compute_quality_scores(spark, *events):
    fact_df = create_df(spark, FACT, facts(*events))
    leads_df = create_df(spark, DIM_LEAD, make_current_leads(1))
    return run_quality(fact_df, leads_df, AS_OF, rounded=False).first()


def test_each_violation_lowers_corresponding_score(spark):
    scores = compute_quality_scores(
        spark,
        *[event(INVITE, AS_OF, event_id="reused")] * 4,
        event(None, AS_OF, lead_sk=None, campaign_sk=None),
        event("invite_sent", AS_OF, lead_sk=99),
        *[event(INVITE, AS_OF)] * 2,
    )
    assert tuple(scores) == (8, 62.5, 87.5, 87.5, 100.0, 75.0, 79.375, "FAIL")


def test_score_equal_to_threshold_passes(spark):
    scores = compute_quality_scores(
        spark, event(INVITE, AS_OF), event(INVITE, "2024-01-02 09:30:00.000001")
    )
    assert (scores.score_timeliness, scores.composite_score, scores.status) == (
        50.0,
        95.0,
        "PASS",
    )


def test_empty_fact_table_is_not_scored(warehouse):
    assert quality.check_quality(warehouse, AS_OF) is None
    assert warehouse.quality_history.read().isEmpty()


def test_quality_gate_blocks_on_fail_and_publishes_on_pass(warehouse, tmp_path):
    failed_run = gated_refresh(
        warehouse, write_csv_feed(tmp_path / "1.csv", *EXAMPLE_FEED), AS_OF
    )
    assert tuple(failed_run.quality)[1:] == (
        AS_OF,
        4,
        100.0,
        75.0,
        75.0,
        75.0,
        100.0,
        87.5,
        "FAIL",
    )
    assert not failed_run.published and warehouse.daily_risk.read().isEmpty()
    expected_alert = (
        "DQ_BREACH",
        failed_run.quality.dq_run_id,
        "Score below 95",
        AS_OF,
        87.5,
    )
    assert collect_sorted_rows(warehouse.alerts.read()) == [expected_alert]

    valid_lines = [f"s{i},2024-01-05 10:00:00,L{i},C1,INVITE_SENT" for i in range(10)]
    passed_run = gated_refresh(
        warehouse, write_csv_feed(tmp_path / "2.csv", *valid_lines), ts("2024-01-06")
    )
    assert passed_run.published
    published_rows = collect_sorted_rows(warehouse.daily_risk.read())
    assert [row[:2] for row in published_rows] == [
        (20240101, 2),
        (20240102, 0),
        (20240105, 10),
    ]

    invalid_lines = [f"x{i},2024-01-06 10:00:00,L{i},,BOGUS" for i in range(10)]
    blocked_run = gated_refresh(
        warehouse, write_csv_feed(tmp_path / "3.csv", *invalid_lines), ts("2024-01-07")
    )
    assert not blocked_run.published
    assert collect_sorted_rows(warehouse.daily_risk.read()) == published_rows
    history = collect_sorted_rows(
        warehouse.quality_history.read(), "run_timestamp", "status"
    )
    assert [status for _, status in history] == ["FAIL", "PASS", "FAIL"]
    assert warehouse.alerts.read().count() == 2


def test_failed_stage_skips_downstream_stages(warehouse, tmp_path):
    feed = write_csv_feed(tmp_path / "feed.csv", *EXAMPLE_FEED)
    with crash_at(warehouse.cursors):
        full_refresh(warehouse, feed)
    assert warehouse.fact.read().isEmpty()
    with crash_at(warehouse.modelled_runs):
        gated_refresh(warehouse, feed, AS_OF)
    assert (
        warehouse.quality_history.read().isEmpty()
        and warehouse.daily_risk.read().isEmpty()
    )

    published_rows = collect_sorted_rows(full_refresh(warehouse, feed))
    assert (
        len(published_rows) == 2
        and collect_sorted_rows(full_refresh(warehouse, feed)) == published_rows
    )


@pytest.mark.parametrize(
    "job",
    [quality.record_daily_quality, quality.quarantine_facts, quality.collect_alerts],
)
def test_quality_jobs_are_idempotent(spark, awkward_dir, job):
    warehouse = create_sandbox_warehouse(
        spark, awkward_dir, "fct_agent_events", "dim_lead", "load_runs"
    )
    first_result = collect_sorted_rows(job(warehouse, ts("2024-03-01")))
    assert (
        first_result
        and collect_sorted_rows(job(warehouse, ts("2024-03-01"))) == first_result
    )


def test_duplicate_id_alone_does_not_trigger_daily_alert(spark, warehouse):
    warehouse.dim_lead.append(create_df(spark, DIM_LEAD, make_current_leads(1)))
    invites = [event(INVITE, "2024-01-01", event_id=event_id) for event_id in "aabc"]
    warehouse.fact.append(
        create_df(spark, FACT, facts(*invites, event("BOGUS", "2024-01-02")))
    )
    assert collect_sorted_rows(
        quality.collect_alerts(warehouse, AS_OF), "run_id", "score"
    ) == [("dq-20240102", 80)]
