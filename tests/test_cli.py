"""End-to-end CLI tests, from CSV ingestion to reporting."""

import json
import logging

import pyarrow.parquet as pq
import pytest

from reachmark import cli
from reachmark.functions.events import ACCEPT, INVITE
from reachmark.plans.leads import JourneyTable
from reachmark.schemas import CAMPAIGN_COSTS, DIM_LEAD, LEAD_CHANGES
from reachmark.sources.feeds import CsvFeed
from reachmark.sources.tables import SnapshotTable
from tests.building import EXAMPLE_FEED, ts, write_csv_feed, create_df, write_parquet
from tests.comparing import collect_sorted_rows


@pytest.fixture
def command(spark, warehouse):
    def run(name, *args):
        options = cli.build_parser().parse_args(
            [name, warehouse.root.path, *map(str, args)]
        )
        return cli.run(spark, options)

    return run


def test_pipeline_stages_run_individually(spark, command, warehouse, tmp_path):
    source = write_csv_feed(tmp_path / "drop" / "feed.csv", *EXAMPLE_FEED).path
    assert command("init") == command("ingest", source, "--lookback", 1.5) == 0
    assert (
        command("stream", tmp_path / "drop")
        == command("replay")
        == command("compact")
        == 0
    )
    assert command("model") == command("risk") == command("risk", "--by-agent") == 0
    assert (
        command("quality", "--as-of", "2024-01-02T10:30+01:00")
        == cli.QUALITY_FAILED_EXIT_CODE
    )
    assert collect_sorted_rows(warehouse.quality_history.read(), "composite_score") == [
        (87.5,)
    ]
    assert (
        warehouse.daily_risk.read().count() == warehouse.agent_risk.read().count() == 2
    )

    assert command("query", "core_kpis", "--output", tmp_path / "kpis") == 0
    kpis_df = spark.read.parquet(str(tmp_path / "kpis"))
    assert collect_sorted_rows(kpis_df, "total_events", "invites", "leads") == [
        (4, 2, 2)
    ]
    assert (
        command(
            "query", "quality_by_agent", "as_of=2024-01-02", "--output", tmp_path / "q"
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "q")), "score_timeliness"
    ) == [(50.0,)]
    with pytest.raises(SystemExit, match="no setting"):
        command("query", "core_kpis", "as_of=2024-01-02")


def test_commands_update_existing_warehouse(spark, command, warehouse, tmp_path):
    acceptance_drop_lines = [
        f"x{i},2024-01-0{5 + i // 2} 09:00:00,L1,C1,{event_type}"
        for i, event_type in enumerate([INVITE, ACCEPT, INVITE])
    ]
    source = write_csv_feed(
        tmp_path / "feed.csv", *EXAMPLE_FEED, *acceptance_drop_lines
    ).path
    assert (
        command("refresh", source, "--no-gate", "--dashboard", tmp_path / "board") == 0
    )
    assert pq.read_table(tmp_path / "board" / "extract").num_rows == 7

    assert command("throttle") == 0
    assert collect_sorted_rows(warehouse.dim_agent.read(), "daily_invite_limit") == [
        (15,)
    ]

    changes_path = write_parquet(
        tmp_path / "changes", LEAD_CHANGES, [(1, "L2", "Sales", ts("2024-02-01"))]
    )
    assert command("merge-leads", changes_path) == 0
    warehouse.dim_lead.append(
        create_df(spark, DIM_LEAD, [(9, "L2", "Art", ts("2024-03-01"), None, False)])
    )
    assert command("repair-leads") == command("model", "--full") == 0
    lead_versions = collect_sorted_rows(
        warehouse.dim_lead.read().where("lead_id = 'L2'"),
        "target_segment",
        "is_current",
    )
    assert lead_versions == [("Art", True), ("Sales", False), ("Unknown", False)]

    assert command("quarantine") == command("alerts") == command("alerts") == 0
    quarantined_df = spark.read.parquet((warehouse.root / "dq_quarantine").path)
    assert collect_sorted_rows(quarantined_df, "event_id") == [("b",), ("c",)]
    assert collect_sorted_rows(warehouse.alerts.read(), "run_id") == [
        ("dq-20240101",),
        ("dq-20240102",),
    ]

    assert command("journeys") == command("restate") == command("compact") == 0
    assert collect_sorted_rows(
        JourneyTable(warehouse).read(), "lead_id", "event_count"
    ) == [("L1", 6), ("L2", 1)]
    for _ in range(2):
        assert (
            command("export", tmp_path / "csv")
            == command("dashboard", tmp_path / "board")
            == 0
        )
    assert CsvFeed(str(tmp_path / "csv")).scan(spark).count() == 7
    assert pq.read_table(tmp_path / "board" / "daily_risk").num_rows == 4


def test_query_accepts_price_setting_and_overwrites_output(
    spark, command, warehouse, tmp_path
):
    assert (
        command(
            "refresh",
            write_csv_feed(tmp_path / "feed.csv", *EXAMPLE_FEED).path,
            "--no-gate",
        )
        == 0
    )
    warehouse.costs.append(
        create_df(spark, CAMPAIGN_COSTS, [(1, 1, None, 100), (1, 1, None, 100)])
    )
    for price in (1.0, 12.5):
        assert (
            command(
                "query",
                "campaign_roi",
                f"invite_cents={price}",
                "--output",
                tmp_path / "roi",
            )
            == 0
        )
    roi = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "roi")),
        "campaign_id",
        "spend_cents",
        "invite_cents",
    )
    assert roi == [(None, 12.5, 12.5), ("C1", 112.5, 12.5)]


def test_unused_lists_only_superseded_data(spark, command, warehouse, capsys):
    assert (
        command("init")
        == command("risk", "--by-agent")
        == command("risk", "--by-agent")
        == 0
    )
    sink = SnapshotTable(
        warehouse.root / "streams" / "job" / "sink", DIM_LEAD, ["lead_sk"]
    )
    for _ in range(2):
        warehouse.publish("derived", sink.replace(sink.read()))
    assert command("unused") == 0
    unused_folders = [
        warehouse.root / "_replaced",
        warehouse.agent_risk.folder / "v00000001",
        sink.folder / "v00000001",
    ]
    assert capsys.readouterr().out.split() == [folder.path for folder in unused_folders]


def test_command_exits_without_creating_missing_warehouse(command, warehouse):
    with pytest.raises(SystemExit, match="no warehouse"):
        command("risk")
    assert not warehouse.root.exists()


def test_refresh_reports_quality_gate_failure_and_logs_run(
    command, warehouse, tmp_path, caplog
):
    source = write_csv_feed(tmp_path / "feed.csv", *EXAMPLE_FEED).path
    with caplog.at_level(logging.INFO, "reachmark"):
        assert command("refresh", source) == cli.QUALITY_FAILED_EXIT_CODE
    log_entries = [
        json.loads(cli.JsonLogFormatter().format(record)) for record in caplog.records
    ]
    assert [
        (entry["correlation_id"],)
        for entry in log_entries
        if entry.get("rows_read") == 7
    ] == collect_sorted_rows(warehouse.runs.read(), "run_id")
    assert warehouse.daily_risk.read().isEmpty()
    assert command("refresh", source, "--no-gate") == 0
    assert warehouse.daily_risk.read().count() == 2
