"""Tests for star schema surrogate keys, incremental builds, SCD2 leads and the journey table."""

import random
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from reachmark.functions.events import ACCEPT, INVITE
from reachmark.functions.times import MAX_TIMESTAMP
from reachmark.operators.dimensions import Agent, Members
from reachmark.operators.versions import lookup_as_of
from reachmark.plans.changes import get_star_state
from reachmark.plans.ingest import ingest
from reachmark.plans.leads import JourneyTable, merge_lead_changes, repair_lead_versions
from reachmark.plans.refresh import full_refresh
from reachmark.plans.star import StarBuildResult, build_star, extend_star
from reachmark.queries import star
from reachmark.schemas import DIM_LEAD, FACT, LEAD_CHANGES, STAGING
from reachmark.sources.warehouse import Warehouse, read_table, create_sandbox_warehouse
from tests.building import (
    EXAMPLE_FEED,
    ts,
    write_csv_feed,
    event,
    facts,
    create_df,
    make_current_leads,
)
from tests.comparing import physical_plan, collect_sorted_rows
from tests.crashing import crash_at


def stage_events(warehouse, run_id, *events):
    run_metadata = (run_id, ts(f"2024-02-0{run_id[-1]}"))
    rows = [
        (event_id, ts(time), lead, campaign, INVITE, *run_metadata)
        for event_id, time, lead, campaign in events
    ]
    warehouse.staging.append(create_df(warehouse.spark, STAGING, rows))


@pytest.mark.parametrize("id_buckets", [None, 4])
def test_builds_star_schema_from_example_feed(warehouse, tmp_path, id_buckets):
    warehouse.create_tables(id_buckets)
    ingest(warehouse, write_csv_feed(tmp_path / "feed.csv", *EXAMPLE_FEED))

    assert build_star(warehouse) == StarBuildResult(facts_added=4, total_facts=4)
    assert build_star(warehouse) == StarBuildResult(facts_added=0, total_facts=4)
    assert collect_sorted_rows(warehouse.dim_agent.read()) == [
        (1, "Primary_Agent", "1+ Year", 30, 60)
    ]
    assert collect_sorted_rows(warehouse.dim_campaign.read().drop("campaign_sk")) == [
        ("C1", "C1", "ACTIVE")
    ]
    assert collect_sorted_rows(warehouse.dim_lead.read().drop("lead_sk")) == [
        ("L1", "Unknown", ts("2024-01-01 09:00"), MAX_TIMESTAMP, True),
        ("L2", "Unknown", ts("2024-01-01 11:00"), MAX_TIMESTAMP, True),
    ]
    assert collect_sorted_rows(warehouse.dim_date.read()) == [
        (20240101, date(2024, 1, 1), 2024, 1, 1, "Monday"),
        (20240102, date(2024, 1, 2), 2024, 1, 2, "Tuesday"),
    ]
    assert collect_sorted_rows(
        warehouse.fact.read().where("campaign_sk IS NULL"), "event_id"
    ) == [("b",)]


def test_incremental_build_preserves_rows_without_duplicating_versions(warehouse):
    tables = (warehouse.fact, warehouse.dim_lead, warehouse.dim_campaign)
    stage_events(warehouse, "run-1", ("a", "2024-01-05", "L1", "C1"))
    build_star(warehouse)
    before = [collect_sorted_rows(table.read()) for table in tables]

    # Reuse the run ID to simulate a run that was still writing during the first build.
    stage_events(
        warehouse,
        "run-1",
        ("late", "2024-01-01", "L1", "C1"),
        ("b", "2024-01-06", "L2", "C2"),
    )
    assert build_star(
        warehouse, Agent(2, "second", "<1 Month", 5, 10)
    ) == StarBuildResult(2, 3)
    after = [collect_sorted_rows(table.read()) for table in tables]
    assert [rows[:1] for rows in after] == before
    assert [len(rows) for rows in after] == [3, 2, 2]
    assert collect_sorted_rows(warehouse.fact.read(), "agent_sk") == [(1,), (2,), (2,)]


def test_build_reads_staging_from_earliest_unprocessed_run(warehouse):
    for run_number in (1, 3):
        stage_events(
            warehouse, f"run-{run_number}", (f"e{run_number}", "2024-01-05", "L", "C")
        )
    build_star(warehouse)
    stage_events(warehouse, "run-2", ("e2", "2024-01-05", "L", "C"))
    with patch("reachmark.plans.star.Members", wraps=Members) as members_spy:
        assert [build_star(warehouse).facts_added for _ in range(2)] == [1, 0]
    (call,) = members_spy.call_args_list
    assert collect_sorted_rows(call.args[0], "event_id") == [("e2",), ("e3",)]
    assert "GreaterThanOrEqual(ingested_at" in physical_plan(call.args[0])


@pytest.mark.parametrize("table", ["dim_lead", "fact", "modelled_runs"])
def test_retry_after_crash_matches_clean_build(spark, awkward_dir, table):
    seed_tables = ("stg_events", "fct_agent_events", "dim_lead", "dim_campaign")
    clean, crashed = (
        create_sandbox_warehouse(spark, awkward_dir, *seed_tables) for _ in range(2)
    )
    build_star(clean)
    with crash_at(getattr(crashed, table)):
        build_star(crashed)
    build_star(crashed)
    for name in ("fact", "dim_lead", "dim_campaign", "dim_date", "dim_agent"):
        assert collect_sorted_rows(
            getattr(crashed, name).read()
        ) == collect_sorted_rows(getattr(clean, name).read())


def test_initial_build_maps_surrogate_and_natural_keys_one_to_one(spark, awkward_dir):
    rows = star.star_schema_build(spark, awkward_dir).collect()
    key_columns = {
        "event_sk": "event_id",
        "lead_sk": "lead_id",
        "campaign_sk": "campaign_name",
    }
    for sk_column, id_column in key_columns.items():
        keys, ids = zip(
            *{
                (row[sk_column], row[id_column])
                for row in rows
                if row[id_column] is not None
            }
        )
        assert len(set(keys)) == len(set(ids)) == len(keys) and min(keys) > 0


def test_surrogate_keys_follow_sort_order_across_partitions(spread_spark, awkward_dir):
    star_df = star.star_schema_build(spread_spark, awkward_dir)
    sort_columns_by_key = {
        "event_sk": ["event_timestamp", "event_id"],
        "lead_sk": ["lead_valid_from", "lead_id"],
        "campaign_sk": ["campaign_name"],
    }
    for sk_column, sort_columns in sort_columns_by_key.items():
        keys = [
            key
            for *_, key in collect_sorted_rows(
                star_df.select(*sort_columns, sk_column).dropna().distinct()
            )
        ]
        assert keys == sorted(set(keys))


def test_surrogate_keys_stay_unique_across_builds_merges_streams_and_crashes(
    spread_spark, tmp_path
):
    warehouse = Warehouse(spread_spark, str(tmp_path))
    stage_events(
        warehouse, "run-1", *[(f"a{i}", "2024-01-05", f"L{i}", "C1") for i in range(20)]
    )
    build_star(warehouse)
    changes_df = create_df(
        spread_spark, LEAD_CHANGES, [(1, "L1", "Sales", ts("2024-02-01"))]
    )
    merge_lead_changes(warehouse, changes_df)
    extend_star(
        warehouse,
        create_df(spread_spark, STAGING, [("b0", ts("2024-01-01"), "streamed")]),
    )
    stage_events(
        warehouse, "run-2", *[(f"b{i}", "2024-01-06", f"M{i}", "C2") for i in range(20)]
    )
    with crash_at(warehouse.fact, after_writing=True):
        build_star(warehouse)
    stage_events(warehouse, "run-3", ("c", "2024-01-07", "N", "C3"))

    assert build_star(warehouse) == StarBuildResult(facts_added=1, total_facts=41)
    assert get_star_state(warehouse) == get_star_state(warehouse, measure=True)
    expected_counts = {
        "event_sk": (warehouse.fact, 41),
        "lead_sk": (warehouse.dim_lead, 43),
    }
    for sk_column, (table, expected_count) in expected_counts.items():
        assert (
            table.read().select(sk_column).distinct().count()
            == table.read().count()
            == expected_count
        )


def test_new_surrogate_keys_exceed_orphaned_fact_keys(spark, awkward_dir):
    incremental_df = star.star_schema_incremental(spark, awkward_dir)
    fact_df = read_table(spark, awkward_dir, "fct_agent_events")
    for sk_column in ("lead_sk", "campaign_sk"):
        min_new_key = (
            incremental_df.where(f"stored_{sk_column} IS NULL")
            .agg(F.min(sk_column))
            .first()[0]
        )
        assert min_new_key > fact_df.agg(F.max(sk_column)).first()[0]


def test_merge_lead_changes_preserves_keys_and_is_idempotent(spark, awkward_dir):
    warehouse = create_sandbox_warehouse(spark, awkward_dir, "dim_lead")
    changes_df = read_table(spark, awkward_dir, "lead_changes")
    key_columns = ("lead_sk", "lead_id", "valid_from")
    existing_versions = collect_sorted_rows(warehouse.dim_lead.read(), *key_columns)

    merged_df = merge_lead_changes(warehouse, changes_df)
    versions = collect_sorted_rows(merged_df, *key_columns)
    assert versions[: len(existing_versions)] == existing_versions
    assert len({key for key, *_ in versions}) == len(versions) > len(existing_versions)
    assert collect_sorted_rows(
        merge_lead_changes(warehouse, changes_df)
    ) == collect_sorted_rows(merged_df)


def test_repair_leaves_one_current_version_per_lead(spark, awkward_dir):
    warehouse = create_sandbox_warehouse(spark, awkward_dir, "dim_lead")
    preserved_columns = ("lead_sk", "lead_id", "target_segment", "valid_from")
    before = collect_sorted_rows(warehouse.dim_lead.read(), *preserved_columns)

    assert repair_lead_versions(warehouse).select("fault").distinct().count() == 4
    leads_df = warehouse.dim_lead.read()
    assert collect_sorted_rows(leads_df, *preserved_columns) == before
    current_lead_ids = collect_sorted_rows(leads_df.where("is_current"), "lead_id")
    assert current_lead_ids == collect_sorted_rows(
        leads_df.select("lead_id").distinct()
    )
    assert repair_lead_versions(warehouse).isEmpty()


@pytest.mark.parametrize("short_history", [0, 5, 1000])
def test_both_as_of_lookup_strategies_match_brute_force(spread_spark, short_history):
    rng = random.Random(11)
    base_time = ts("2024-01-01")

    def at_hour(offset):
        return base_time + timedelta(hours=offset)

    version_counts = {"busy": 150, "some": 6, "few": 3, "one": 1}
    starts = [
        (lead, start)
        for lead in version_counts
        for start in rng.sample(range(5, 400), version_counts[lead])
    ]
    versions = [
        (
            key,
            lead,
            None,
            at_hour(start),
            at_hour(start + rng.choice([-2, 0, 1, 1, 2, 3, 9, 40])),
            False,
        )
        for key, (lead, start) in enumerate(starts)
    ]
    events = [
        (lead, at_hour(offset))
        for lead in [*version_counts, "unknown", None]
        for offset in range(450)
    ]

    def get_expected_key(lead, event_time):
        history = sorted(
            (start, end, key)
            for key, version_lead, _, start, end, _ in versions
            if version_lead == lead
        )
        if history and event_time < history[0][0]:
            return history[0][2]
        return next(
            (key for start, end, key in reversed(history) if start <= event_time < end),
            None,
        )

    result_df = lookup_as_of(
        create_df(
            spread_spark, "lead_id string, event_timestamp timestamp_ntz", events
        ),
        create_df(spread_spark, DIM_LEAD, versions),
        row_id="event_timestamp",
        short_history=short_history,
    )
    rows = collect_sorted_rows(
        result_df, "lead_id", "event_timestamp", "version.lead_sk"
    )
    assert len(rows) == len(events)
    assert set(rows) == {
        (*event_row, get_expected_key(*event_row)) for event_row in events
    }


def test_journey_table_does_not_double_count_events(spark, warehouse):
    warehouse.dim_lead.append(create_df(spark, DIM_LEAD, make_current_leads(1)))
    fact_rows = facts(
        event(INVITE, "2024-01-05", event_id="a"), event(ACCEPT, "2024-01-06")
    )
    warehouse.fact.append(create_df(spark, FACT, fact_rows))
    stage_events(
        warehouse,
        "run-1",
        ("a", "2024-01-05", "L1", None),
        ("late", "2024-01-02", "L1", None),
    )
    journeys = JourneyTable(warehouse)

    def collect_journeys():
        return collect_sorted_rows(journeys.read(), "invited_at", "event_count")

    journeys.rebuild()
    assert collect_journeys() == [(ts("2024-01-05"), 2)]
    with patch.object(journeys.rows, "replace", side_effect=OSError), pytest.raises(
        OSError
    ):
        journeys.merge(warehouse.staging.read())
    for _ in range(2):
        journeys.merge(warehouse.staging.read())
        assert collect_journeys() == [(ts("2024-01-02"), 3)]
    build_star(warehouse)
    journeys.rebuild()
    journeys.merge(warehouse.staging.read())
    assert collect_journeys() == [(ts("2024-01-02"), 3)]


def test_journey_merge_includes_events_loaded_into_fact_table_by_refresh(
    warehouse, tmp_path
):
    journeys = JourneyTable(warehouse)
    full_refresh(
        warehouse,
        write_csv_feed(tmp_path / "1.csv", f"a,2024-01-01 09:00:00,L,C,{INVITE}"),
    )
    journeys.rebuild()
    ingest(
        warehouse,
        write_csv_feed(tmp_path / "2.csv", f"b,2024-01-02 09:00:00,L,C,{INVITE}"),
    )
    journeys.merge(warehouse.staging.read())
    full_refresh(
        warehouse,
        write_csv_feed(tmp_path / "3.csv", f"c,2024-01-03 09:00:00,L,C,{ACCEPT}"),
    )
    for _ in range(2):
        journeys.merge(warehouse.staging.read())
        assert collect_sorted_rows(journeys.read(), "accepted_at", "event_count") == [
            (ts("2024-01-03 09:00"), 3)
        ]
