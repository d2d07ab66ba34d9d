"""Test ingestion row counts, watermarks, dead letters and crash recovery at each write.

The malformed lines and payloads are synthetic test data.
"""

import json
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from reachmark.functions.times import EPOCH
from reachmark.plans.ingest import DEFAULT_FEED, ingest, replay_dead_letters
from reachmark.queries import loads
from reachmark.schemas import DEAD_LETTERS, EVENT, EVENT_FEED, EVENT_FIELDS
from reachmark.sources.exports import export_sorted_csv
from reachmark.sources.feeds import CsvFeed, ParquetFeed, land_lines
from reachmark.sources.scratch import new_scratch_folder
from reachmark.sources.warehouse import read_table
from tests.building import EXAMPLE_FEED, ts, write_csv_feed, create_df, write_parquet
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.crashing import MESSAGE, crash_at

EXPECTED_STAGED_ROWS = [
    ("a", ts("2024-01-01 09:00"), "L1", "C1", "INVITE_SENT"),
    ("b", ts("2024-01-01 11:00"), "L2", None, "INVITE_SENT"),
    ("c", ts("2024-01-02 09:00"), "L1", "C1", "BOGUS"),
    ("d", ts("2024-01-02 10:00"), "L1", "C1", None),
]
# The duplicate of event "a" advances the watermark; the later rejected row does not.
CURSOR = ts("2024-01-03 09:00")


def counts(run):
    return run.rows_read, run.rows_inserted, run.rows_rejected, run.rows_duplicate


def test_reingesting_same_file_adds_no_duplicates(warehouse, tmp_path):
    feed = write_csv_feed(tmp_path / "feed.csv", *EXAMPLE_FEED)
    first_run = ingest(warehouse, feed)
    second_run = ingest(warehouse, feed)

    assert (counts(first_run), counts(second_run)) == ((7, 4, 2, 1), (1, 0, 1, 0))
    load_metadata = (first_run.run_id, first_run.start_time)
    assert collect_sorted_rows(warehouse.staging.read()) == [
        (*event, *load_metadata) for event in EXPECTED_STAGED_ROWS
    ]
    assert warehouse.cursors.watermark(DEFAULT_FEED) == CURSOR
    dead_letters = collect_sorted_rows(
        warehouse.dead_letters.read(), "run_id", "reason"
    )
    assert dead_letters == [(first_run.run_id, "Missing lead_id")] * 2
    audit_df = warehouse.runs.read().where("end_time >= start_time")
    assert collect_sorted_rows(
        audit_df, "rows_read", "rows_inserted", "rows_rejected", "status"
    ) == [
        (1, 0, 1, "SUCCESS"),
        (7, 4, 2, "SUCCESS"),
    ]
    assert warehouse.runs.changes().where("status = 'RUNNING'").count() == 2
    assert warehouse.alerts.read().isEmpty()


@pytest.mark.parametrize("after_writing", [False, True])
@pytest.mark.parametrize("table", ["staging", "dead_letters", "cursors"])
def test_rerun_recovers_from_crashed_load(warehouse, tmp_path, table, after_writing):
    feed = write_csv_feed(tmp_path / "feed.csv", *EXAMPLE_FEED)
    with crash_at(getattr(warehouse, table), after_writing):
        ingest(warehouse, feed)
    ingest(warehouse, feed)

    assert (
        collect_sorted_rows(warehouse.staging.read(), *EVENT_FIELDS)
        == EXPECTED_STAGED_ROWS
    )
    assert warehouse.dead_letters.read().count() == 2
    assert warehouse.cursors.watermark(DEFAULT_FEED) == CURSOR
    (failed_run,) = warehouse.runs.read().where("status = 'FAILED'").collect()
    assert (
        MESSAGE in failed_run.error_msg
        and failed_run.rows_read == failed_run.rows_inserted == 0
    )
    assert collect_sorted_rows(warehouse.alerts.read()) == [
        (
            "PIPELINE_CRASH",
            failed_run.run_id,
            failed_run.error_msg,
            failed_run.end_time,
            None,
        )
    ]


def test_incremental_loads_match_full_load(spark, warehouse, awkward_dir):
    feed = land_lines(read_table(spark, awkward_dir, "landing_lines"))
    first_batch_df = feed.scan(spark).where(
        "reason IS NULL AND event_timestamp <= '2024-02-15'"
    )
    first_batch_folder = new_scratch_folder(spark, "first-part")
    export_sorted_csv(first_batch_df, first_batch_folder)
    runs = [
        ingest(warehouse, CsvFeed(first_batch_folder.path)),
        ingest(warehouse, feed),
    ]
    assert all(run.rows_inserted > 50 for run in runs) and runs[0].rows_rejected == 0
    assert_matches_sql(
        warehouse.staging.read(), loads.INGEST_CSV_FILES_SQL, awkward_dir
    )


@pytest.mark.parametrize("quoted_breaks", [False, True])
def test_columns_are_resolved_by_header_name_per_file(
    warehouse, tmp_path, quoted_breaks
):
    timestamp = "2024-01-01 09:00:00"
    files = {
        "swapped": [
            "event_id,event_timestamp,campaign_id,lead_id,event_type",
            f"a,{timestamp},C,L,T",
        ],
        "wider": [
            '\ufeffnote,"lead_id",event_id,event_timestamp',
            f'"x,""y""","L,""1""",b,{timestamp}',
            "c,d",
        ],
        "no lead": ["event_timestamp,event_id", f"{timestamp},e"],
        "usual": [",".join(EVENT_FIELDS), f"f,{timestamp},L,NA,"],
        "bare": [f"g,{timestamp},L,C,T"],
    }
    (source_dir := tmp_path / "drop").mkdir()
    for name, lines in files.items():
        (source_dir / name).write_text("\r\n".join(lines), encoding="utf-8", newline="")
    run = ingest(warehouse, CsvFeed(str(source_dir), quoted_breaks=quoted_breaks))

    assert counts(run) == (6, 4, 2, 0)
    assert collect_sorted_rows(
        warehouse.staging.read(), "event_id", *EVENT_FIELDS[2:]
    ) == [
        ("a", "L", "C", "T"),
        ("b", 'L,"1"', None, None),
        ("f", "L", None, None),
        ("g", "L", "C", "T"),
    ]
    reasons = collect_sorted_rows(warehouse.dead_letters.read(), "reason")
    assert reasons == [("Malformed row",), ("Missing lead_id",)]


def test_csv_round_trip_preserves_line_breaks(spark, warehouse, folder):
    events = [("a", ts("2024-01-01"), "two\nlines", 'said "hi",\r\n\r\nthen left', "T")]
    export_sorted_csv(create_df(spark, EVENT, events), folder)
    ingest(warehouse, CsvFeed(folder.path, quoted_breaks=True))
    assert collect_sorted_rows(warehouse.staging.read(), *EVENT_FIELDS) == events


def test_missing_source_raises_and_records_failed_run(warehouse, tmp_path):
    with pytest.raises(AnalysisException):
        ingest(warehouse, CsvFeed(str(tmp_path / "nowhere")))
    assert collect_sorted_rows(warehouse.runs.changes(), "status") == [
        ("FAILED",),
        ("RUNNING",),
    ]


def test_load_with_only_rejected_rows_succeeds_without_advancing_watermark(
    warehouse, tmp_path
):
    run = ingest(
        warehouse,
        write_csv_feed(tmp_path / "feed.csv", "a,2024-01-01 09:00:00,,,", "cut,off"),
    )
    assert (run.status, counts(run)) == ("SUCCESS", (2, 0, 2, 0))
    assert warehouse.cursors.read().isEmpty()


def test_late_events_require_lookback_and_leave_watermark_unchanged(
    warehouse, tmp_path
):
    ingest(
        warehouse, write_csv_feed(tmp_path / "first.csv", "a,2024-01-05 00:00:00,L,,")
    )
    late_feed = write_csv_feed(
        tmp_path / "late.csv",
        "at-the-cursor,2024-01-05 00:00:00,L,,",
        "inside,2024-01-04 00:00:00.000001,L,,",
        "at-the-edge,2024-01-04 00:00:00,L,,",
    )
    assert ingest(warehouse, late_feed).rows_read == 0
    assert counts(ingest(warehouse, late_feed, lookback=timedelta(days=1))) == (
        2,
        2,
        0,
        0,
    )
    assert warehouse.cursors.watermark(DEFAULT_FEED) == ts("2024-01-05")


def test_feeds_share_staging_with_separate_watermarks(warehouse, tmp_path):
    feed_date = ts("2024-01-09").date()
    rows = [
        (9, feed_date, "a", ts("2024-01-01"), "fed later"),
        (2, feed_date, "a", ts("2024-01-08"), "L"),
    ]
    ingest(
        warehouse,
        ParquetFeed(write_parquet(tmp_path / "a.parquet", EVENT_FEED, rows)),
        "one",
    )
    assert warehouse.cursors.watermark("other") == EPOCH
    ingest(
        warehouse,
        write_csv_feed(tmp_path / "feed.csv", "a,2024-01-02 00:00:00,M,,"),
        "other",
    )

    assert collect_sorted_rows(warehouse.staging.read(), "event_id", "lead_id") == [
        ("a", "L")
    ]
    watermarks = collect_sorted_rows(
        warehouse.cursors.read(), "feed_name", "last_watermark"
    )
    assert watermarks == [("one", ts("2024-01-08")), ("other", ts("2024-01-02"))]


def test_corrected_dead_letters_are_replayed_once_and_retained(spark, warehouse):
    def make_dead_letter(dlq_id, created_at, lead_id):
        payload = {
            "event_id": "a",
            "event_timestamp": "1960-01-01 00:00:00",
            "lead_id": lead_id,
        }
        return dlq_id, "old-run", json.dumps(payload), "Missing lead_id", ts(created_at)

    dead_letters = [
        make_dead_letter("1", "2024-01-01", float("nan")),
        make_dead_letter("2", "2024-01-03", "mended later"),
        make_dead_letter("3", "2024-01-02", "mended first"),
    ]
    warehouse.dead_letters.append(create_df(spark, DEAD_LETTERS, dead_letters))

    assert collect_sorted_rows(replay_dead_letters(warehouse), "dlq_id", "lead_id") == [
        ("3", "mended first")
    ]
    assert replay_dead_letters(warehouse).isEmpty()
    assert warehouse.staging.read().where("run_id != 'old-run'").count() == 1
    assert collect_sorted_rows(warehouse.dead_letters.read()) == dead_letters
    assert warehouse.cursors.read().isEmpty()


def test_dead_letters_preserve_source_row_and_have_deterministic_ids(
    spark, awkward_dir
):
    dead_letters = loads.feed_dead_letters(spark, awkward_dir).collect()
    for row in dead_letters:
        payload = json.loads(row.payload)
        payload["event_timestamp"] = payload["event_timestamp"] and ts(
            payload["event_timestamp"]
        )
        assert payload == {name: row[name] for name in EVENT_FIELDS}
    assert len({row.dlq_id for row in dead_letters}) == len(dead_letters) > 50
    assert set(loads.feed_dead_letters(spark, awkward_dir).collect()) == set(
        dead_letters
    )
