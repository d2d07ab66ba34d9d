"""Tests for streaming jobs under crashes, compaction and out-of-order arrival."""

from datetime import date, timedelta

import pytest

from reachmark.functions.events import ACCEPT, INVITE, MESSAGE, REPLY
from reachmark.functions.times import format_time
from reachmark.queries import streams
from reachmark.queries.shared_sql import ACCEPTED
from reachmark.reports.integrity import foreign_key_orphans
from reachmark.reports.loads import run_reconciliation
from reachmark.schemas import DIM_AGENT, EVENT_FEED, FACT
from reachmark.sources.feeds import CsvFeed, ParquetFeed
from reachmark.sources.tables import Table
from reachmark.sources.warehouse import Warehouse, read_table, create_sandbox_warehouse
from reachmark.streaming import accounts, leads, loads, monitors
from reachmark.streaming.job import process_available
from reachmark.streaming.replay import split_into_batches
from reachmark.streaming.sinks import AppendSink, UpsertSink
from tests.building import ts, write_csv_feed, event, facts, create_df
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.crashing import crash_at

DAY = date(2024, 1, 10)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append a batch to the landing directory and process it with the given job."""
    landing_path = str(tmp_path / "landing")

    def deliver_batch(job, batch_df):
        batch_df.write.mode("append").parquet(landing_path)
        process_available(
            spark.readStream.schema(batch_df.schema).parquet(landing_path), job
        )

    return deliver_batch


@pytest.fixture
def replay_with_crash(spark, awkward_dir, deliver, monkeypatch):
    """Replay a table in three batches with compaction, crashing after the second batch's write."""
    monkeypatch.setattr(UpsertSink, "compact_every", 1)

    def replay(job, crash_table, source_name, arrival_col):
        first, second, third = split_into_batches(
            read_table(spark, awkward_dir, source_name), arrival_col, 3
        )
        deliver(job, first)
        with crash_at(crash_table, after_writing=True):
            deliver(job, second)
        deliver(job, third)
        return job.result()

    return replay


def feed(spark, *events):
    """Build an event feed from (lead, type, time) tuples, all with the same delivery date."""
    rows = [
        (
            seq,
            DAY,
            f"{lead_id}-{event_type}-{event_time}",
            ts(event_time),
            lead_id,
            "C",
            event_type,
        )
        for seq, (lead_id, event_type, event_time) in enumerate(events)
    ]
    return create_df(spark, EVENT_FEED, rows)


@pytest.mark.parametrize(
    "job_class, sink, sql",
    [
        (loads.DedupeStream, "events", streams.STREAM_DEDUPE_SQL),
        (monitors.DailyCountsStream, "counts", streams.STREAM_DAILY_COUNTS_SQL),
        (monitors.DeliveryQualityStream, "scores", streams.STREAM_QUALITY_MONITOR_SQL),
        (leads.LeadStateStream, "states", streams.STREAM_LEAD_STATE_SQL),
        (leads.InviteAcceptanceStream, "signals", streams.STREAM_INVITE_ACCEPTANCE_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_feed_job_recovers_from_crash(
    replay_with_crash, folder, awkward_dir, job_class, sink, sql
):
    job = job_class(folder)
    result_df = replay_with_crash(
        job, getattr(job, sink).table, "event_feed", "feed_seq"
    )
    assert_matches_sql(result_df, sql, awkward_dir)


def test_risk_stream_recovers_from_crash(replay_with_crash, folder, awkward_dir):
    job = accounts.RiskStream(folder)
    result_df = replay_with_crash(job, job.counts.table, "fct_agent_events", "event_sk")
    assert_matches_sql(result_df, streams.STREAM_RISK_SCORES_SQL, awkward_dir)


def test_cap_alert_stream_recovers_from_crash(
    spark, replay_with_crash, folder, awkward_dir
):
    dim_agent = create_sandbox_warehouse(spark, awkward_dir, "dim_agent").dim_agent
    job = accounts.CapAlertStream(folder, dim_agent)
    result_df = replay_with_crash(
        job, job.tallies.table, "fct_agent_events", "event_sk"
    )
    assert_matches_sql(result_df, streams.STREAM_CAP_ALERTS_SQL, awkward_dir)


def test_append_sink_completes_partial_batch_without_duplicates(spark, folder):
    sink = AppendSink(folder, DIM_AGENT, ["agent_sk", "agent_name"])
    for batch_id, keys in [(0, [1]), (1, [2]), (1, [2, 3]), (1, [2, 3])]:
        sink.write(create_df(spark, DIM_AGENT, zip(keys)), batch_id)
    assert collect_sorted_rows(sink.read(), "agent_sk") == [(1,), (2,), (3,)]


def test_lead_history_stream_recovers_from_crash(
    replay_with_crash, folder, awkward_dir
):
    job = leads.LeadHistoryStream(folder)
    history_df = replay_with_crash(job, job.history.table, "lead_changes", "change_id")
    formatted_df = history_df.withColumn("valid_to", format_time("valid_to"))
    assert_matches_sql(formatted_df, streams.STREAM_LEAD_HISTORY_SQL, awkward_dir)


def test_retried_batch_is_staged_and_audited_once(
    replay_with_crash, warehouse, awkward_dir
):
    job = loads.IngestStream(warehouse, ParquetFeed("landing"))
    staging_df = replay_with_crash(job, warehouse.staging, "event_feed", "feed_seq")
    assert_matches_sql(staging_df, streams.STREAM_INGEST_SQL, awkward_dir)
    reconciliation_df = run_reconciliation(
        warehouse.runs.read(), staging_df, warehouse.dead_letters.read()
    )
    checks_df = reconciliation_df.selectExpr("status", "audited_inserted = staged_rows")
    assert collect_sorted_rows(checks_df) == [("SUCCESS", True)] * 3


def test_star_stream_preserves_referential_integrity_after_crash(
    spark, replay_with_crash, warehouse, awkward_dir
):
    job = loads.StarStream(warehouse)
    fact_df = replay_with_crash(job, warehouse.fact, "stg_events", "ingested_at")
    staging_df = read_table(spark, awkward_dir, "stg_events")
    assert collect_sorted_rows(fact_df, "event_id") == collect_sorted_rows(
        staging_df, "event_id"
    )
    table_names_by_key = {
        f"{name}_sk": f"dim_{name}" for name in ("lead", "campaign", "agent", "date")
    }
    dimensions = {
        key: warehouse.tables[name].read() for key, name in table_names_by_key.items()
    }
    assert (
        foreign_key_orphans(fact_df, dimensions)
        .where("key_value IS NOT NULL")
        .isEmpty()
    )
    for key, dim_df in dimensions.items():
        assert dim_df.count() == dim_df.select(key).distinct().count()


def test_csv_files_load_on_arrival_regardless_of_event_time(spark, warehouse, tmp_path):
    source = CsvFeed(str(tmp_path / "drop"))
    job = loads.IngestStream(warehouse, source)
    write_csv_feed(
        tmp_path / "drop" / "1.csv", "a,2024-01-05 00:00:00,first,,", 'made-up,"cut off'
    )
    process_available(source.stream(spark), job)
    lines = ("a,2024-01-01 00:00:00,again,,", "b,1960-01-01 00:00:00,old,,")
    write_csv_feed(tmp_path / "drop" / "2.csv", *lines)
    process_available(source.stream(spark), job)
    assert collect_sorted_rows(job.result(), "event_id", "lead_id") == [
        ("a", "first"),
        ("b", "old"),
    ]
    assert collect_sorted_rows(warehouse.dead_letters.read(), "reason") == [
        ("Malformed row",)
    ]


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_staged_rows_are_independent_of_backlog_size(spark, tmp_path, files_per_batch):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    source = CsvFeed(str(tmp_path / "drop"))
    job = loads.IngestStream(Warehouse(session, str(tmp_path / "warehouse")), source)
    for file_number, file_name in enumerate(["a b.csv", "a!.csv", "é.csv"], start=1):
        # Later lines and later files have earlier timestamps, and each file spans several splits.
        lines = [
            f"id-{n % (file_number * 50)},{3000 - file_number * 300 - n}-01-01 00:00:00,{n},{file_name},"
            for n in range(300)
        ]
        write_csv_feed(tmp_path / "drop" / file_name, *lines)
        if file_number % files_per_batch == 0:
            process_available(source.stream(session), job)
    first_occurrences = [
        (str(n), ["a b.csv", "a!.csv", "é.csv"][n // 50]) for n in range(150)
    ]
    assert collect_sorted_rows(job.result(), "lead_id", "campaign_id") == sorted(
        first_occurrences
    )


def test_late_rows_stream_recovers_from_crash(replay_with_crash, folder, awkward_dir):
    job = monitors.LateRowsStream(folder)
    late_df = replay_with_crash(job, Table, "event_feed", "feed_seq")
    late_predicate = f"{ACCEPTED} AND delivery_date - event_timestamp::DATE > 4"
    assert_matches_sql(
        late_df, f"SELECT feed_seq FROM event_feed WHERE {late_predicate}", awkward_dir
    )


def test_unanswered_messages_stream_recovers_from_crash(
    replay_with_crash, folder, awkward_dir
):
    job = leads.UnansweredMessagesStream(folder, streams.FINAL_CLOCK)
    cases_df = replay_with_crash(job, Table, "event_feed", "feed_seq")
    assert_matches_sql(cases_df, streams.STREAM_UNANSWERED_MESSAGES_SQL, awkward_dir)


def test_rows_delayed_over_four_days_are_recorded_as_late(spark, folder, deliver):
    job = monitors.LateRowsStream(folder)
    deliver(
        job,
        feed(
            spark, ("kept", INVITE, "2024-01-06"), ("late", INVITE, "2024-01-05 23:59")
        ),
    )
    assert collect_sorted_rows(job.result(), "lead_id") == [("late",)]


def test_quality_alert_is_retracted_when_rest_of_delivery_is_valid(
    spark, folder, deliver
):
    job = monitors.DeliveryQualityStream(folder)
    deliver(job, feed(spark, ("L", "BOGUS", "2024-01-10")))
    assert collect_sorted_rows(job.alerts.read(), "alert_type", "run_id", "score") == [
        ("DQ_BREACH", "dq-2024-01-10", 80.0)
    ]
    deliver(job, feed(spark, *[(f"L{i}", INVITE, "2024-01-10") for i in range(3)]))
    assert collect_sorted_rows(job.result(), "composite_score", "status") == [
        (95.0, "PASS")
    ]
    assert job.alerts.read().isEmpty()


def test_late_reply_closes_case_and_new_message_reopens_it(spark, folder, deliver):
    job = leads.UnansweredMessagesStream(folder)
    steps = [
        (MESSAGE, "2024-01-01", 1),
        (REPLY, "2024-01-01", 0),
        (MESSAGE, "2024-01-02", 1),
    ]
    for event_type, event_time, expected_open_cases in steps:
        deliver(job, feed(spark, ("L", event_type, event_time)))
        assert job.result().count() == expected_open_cases


def test_late_arriving_earlier_acceptance_updates_match(spark, folder, deliver):
    job = leads.InviteAcceptanceStream(folder)
    deliver(job, feed(spark, ("L", ACCEPT, "2024-01-08 23:00")))
    deliver(job, feed(spark, ("L", INVITE, "2024-01-01 23:00")))
    assert collect_sorted_rows(job.result(), "wait_seconds") == [
        (timedelta(days=7).total_seconds(),)
    ]
    deliver(job, feed(spark, ("L", ACCEPT, "2024-01-01 23:00")))
    assert collect_sorted_rows(job.result(), "wait_seconds") == [(0.0,)]


def test_cap_alert_fires_once_when_limit_changes_intraday(
    spark, warehouse, folder, deliver
):
    job = accounts.CapAlertStream(folder, warehouse.dim_agent)
    invites = facts(*[event(INVITE, "2024-01-01")] * 9)
    for limit, batch in [(5, invites[:3]), (1, invites[3:5]), (6, invites[5:])]:
        warehouse.dim_agent.replace(
            create_df(spark, DIM_AGENT, [(1, None, None, limit, None)])
        )
        deliver(job, create_df(spark, FACT, batch))
    assert collect_sorted_rows(job.result(), "daily_limit", "event_id") == [
        (1, invites[3]["event_id"])
    ]
