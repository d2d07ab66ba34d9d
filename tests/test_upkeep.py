"""Tests for fact restatement and compaction, incremental risk refresh, and the dashboard."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from reachmark.functions.events import ACCEPT, INVITE
from reachmark.operators.risk import daily_counts, risk_scores
from reachmark.plans.dashboard import read_dashboard, refresh_dashboard
from reachmark.plans.refresh import gated_refresh
from reachmark.plans.risk import refresh_risk_scores
from reachmark.plans.star import build_star
from reachmark.plans.upkeep import compact_fact, get_fact_file_stats, restate_facts
from reachmark.schemas import DIM_LEAD, FACT, STAGING
from reachmark.sources.folders import Folder
from reachmark.sources.warehouse import Warehouse
from tests.building import (
    ts,
    write_csv_feed,
    event,
    facts,
    create_df,
    make_current_leads,
)
from tests.comparing import physical_plan, collect_sorted_rows
from tests.crashing import MESSAGE, crash_at


@contextmanager
def crash_at_move(number):
    """Simulate a crash just before the folder rename with the given zero-based index."""
    move_counter = count()
    original_move_to = Folder.move_to

    def move_or_fail(folder, target):
        if next(move_counter) == number:
            raise RuntimeError(MESSAGE)
        original_move_to(folder, target)

    with patch.object(Folder, "move_to", move_or_fail), pytest.raises(
        RuntimeError, match=MESSAGE
    ):
        yield


@pytest.fixture
def misstated(spark, warehouse):
    """Seed three facts: one correct, one in the wrong date partition, one with orphaned keys."""
    warehouse.dim_lead.append(create_df(spark, DIM_LEAD, make_current_leads(1)))
    fact_rows = facts(
        event(INVITE, "2024-01-01", event_id="right", campaign_sk=None),
        event(INVITE, "2024-01-02", event_id="moved", campaign_sk=None),
        event(INVITE, "2024-01-01", event_id="orphan", lead_sk=70, campaign_sk=9),
    )
    warehouse.fact.append(create_df(spark, FACT, fact_rows))
    staging_rows = [
        ("right", ts("2024-01-01"), "L1", None, INVITE),
        ("moved", ts("2024-01-03"), "L1", None, ACCEPT),
        ("orphan", ts("2024-01-01"), "new", "C", INVITE),
    ]
    warehouse.staging.append(create_df(spark, STAGING, staging_rows))
    return warehouse


RESTATED_FACTS = [
    (1, "right", 20240101, 1, None, 1, INVITE, ts("2024-01-01")),
    (2, "moved", 20240103, 1, None, 1, ACCEPT, ts("2024-01-03")),
    (3, "orphan", 20240101, 71, 10, 1, INVITE, ts("2024-01-01")),
]


def test_restatement_moves_and_rekeys_facts_once_and_propagates_to_risk_scores(
    misstated,
):
    refresh_risk_scores(misstated)
    assert collect_sorted_rows(restate_facts(misstated)) == [
        (2, 20240102, False, False),
        (3, 20240101, True, True),
    ]
    assert restate_facts(misstated).isEmpty()
    assert collect_sorted_rows(misstated.fact.read()) == RESTATED_FACTS
    assert (20240103,) in collect_sorted_rows(misstated.dim_date.read(), "date_sk")
    assert collect_sorted_rows(refresh_risk_scores(misstated)) == collect_sorted_rows(
        risk_scores(misstated.fact.read())
    )


@pytest.mark.parametrize("move", [0, 2, 5])
def test_interrupted_restatement_recovers_without_data_loss_or_duplicates(
    misstated, move
):
    with crash_at_move(move):
        restate_facts(misstated)
    if move:
        with pytest.raises(RuntimeError, match="being rewritten"):
            misstated.fact.read()
    restate_facts(misstated)
    assert collect_sorted_rows(misstated.fact.read()) == RESTATED_FACTS


def test_compaction_preserves_facts_and_rewrites_only_fragmented_partitions(
    spread_spark, tmp_path
):
    warehouse = Warehouse(spread_spark, str(tmp_path / "warehouse"))
    days = ["2024-01-01"] * 20_000 + ["2024-01-02"] * 40 + ["2024-01-03"]
    fact_df = create_df(
        spread_spark, FACT, facts(*[event(INVITE, day) for day in days])
    )
    warehouse.fact.append(fact_df.repartition(20))
    with crash_at_move(2):
        compact_fact(warehouse, target_bytes=50_000)
    assert 20240103 not in compact_fact(warehouse, target_bytes=50_000)
    assert compact_fact(warehouse, target_bytes=50_000) == []

    (_, large_file_count, large_bytes), *small_partitions = collect_sorted_rows(
        get_fact_file_stats(warehouse)
    )
    assert 1 < large_file_count <= large_bytes // 50_000 + 1 and [
        files for _, files, _ in small_partitions
    ] == [1, 1]
    assert (
        len(list((tmp_path / "warehouse" / "fct_agent_events").rglob("*.parquet")))
        == large_file_count + 2
    )
    assert collect_sorted_rows(warehouse.fact.read()) == collect_sorted_rows(fact_df)
    assert build_star(warehouse).total_facts == len(days)


def test_risk_refresh_scans_only_changed_partitions_even_after_failed_quality_gate(
    warehouse, tmp_path
):
    def refresh(feed_name, as_of, *events):
        lines = [
            f"{feed_name}{i},2024-01-{day} 09:00:00,L,C,{event_type}"
            for i, (day, event_type) in enumerate(events)
        ]
        feed = write_csv_feed(tmp_path / f"{feed_name}.csv", *lines)
        return gated_refresh(warehouse, feed, ts(as_of), feed_name=feed_name).published

    assert refresh(
        "first", "2024-02-01", *[(day, INVITE) for day in range(10, 20)], (12, ACCEPT)
    )
    assert not refresh("held", "2023-01-01", (11, ACCEPT), (25, INVITE))
    with patch(
        "reachmark.plans.risk.daily_counts", wraps=daily_counts
    ) as daily_counts_spy:
        assert refresh("late", "2024-02-01", (14, ACCEPT))
    (scanned_df,) = daily_counts_spy.call_args.args
    assert set(collect_sorted_rows(scanned_df, "date_sk")) == {
        (20240111,),
        (20240114,),
        (20240125,),
    }
    assert "PartitionFilters: [date_sk" in physical_plan(scanned_df)
    assert collect_sorted_rows(warehouse.daily_risk.read()) == collect_sorted_rows(
        risk_scores(warehouse.fact.read())
    )


def test_failed_build_leaves_dashboard_unchanged(warehouse, folder, tmp_path):
    def refresh(day):
        feed = write_csv_feed(
            tmp_path / f"{day}.csv", f"e{day},2024-01-{day} 09:00:00,L,C,{INVITE}"
        )
        refresh_dashboard(warehouse, feed, folder)

    refresh(10)
    with crash_at(warehouse.fact):
        refresh(11)
    assert [df.count() for df in read_dashboard(folder)] == [1, 1]
    refresh(12)
    assert [df.count() for df in read_dashboard(folder)] == [3, 3]
