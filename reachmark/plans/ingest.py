"""Incrementally load the feed into staging.

Data is written before the watermark advances, and staging and dead-letter inserts are idempotent.
If a load fails at any point, the next one recovers by reprocessing the same rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reachmark.functions.times import timestamp_literal
from reachmark.operators.keyed import dedupe_first
from reachmark.operators.validation import (
    build_dead_letters,
    ingest_stats,
    extract_replayable_events,
    split_accepted_rejected,
    aggregate_outcomes,
)
from reachmark.plans.audit import Run, audited_run
from reachmark.schemas import EVENT_FIELDS
from reachmark.session import run_concurrently, meanwhile
from reachmark.sources.feeds import Feed, ParquetFeed
from reachmark.sources.scratch import materialize
from reachmark.sources.warehouse import Warehouse

DEFAULT_FEED = "event_ingestion"
REPLAY_FEED = "dead_letter_replay"


def ingest(
    warehouse: Warehouse,
    feed: Feed,
    feed_name: str = DEFAULT_FEED,
    lookback: timedelta = timedelta(0),
) -> Run:
    """Load rows newer than the feed's watermark in a single audited run.

    Late-arriving events with a timestamp at or before the watermark are skipped. Set ``lookback``
    to start reading earlier and pick them up; the overlap does not create duplicates in staging.
    """
    warehouse.create_tables()
    # Bucket staging even in a seeded warehouse, so the next build can join it to the fact table
    # without a shuffle.
    warehouse.staging.bucket_if_new()
    with audited_run(warehouse, feed_name) as run:
        watermark = warehouse.cursors.watermark(feed_name)
        batch = feed.read(warehouse.spark, watermark, lookback)
        max_event_time = load_batch(warehouse, batch, feed.precedence, run)
        warehouse.cursors.advance_watermark(feed_name, watermark, max_event_time)
    return run


def load_batch(
    warehouse: Warehouse, batch: DataFrame, precedence: Sequence[str], run: Run
) -> datetime | None:
    """Stage a classified batch's new events, dead-letter its rejects and set counts on ``run``.

    The batch is read twice. Returns the max event timestamp of accepted rows, including duplicates.
    """

    def collect_stats_and_store_rejects() -> Row:
        outcomes = materialize(aggregate_outcomes(batch))
        _, rejected = split_accepted_rejected(outcomes)
        write_rejects = partial(store_rejects, warehouse, rejected, run)
        return run_concurrently(
            warehouse.spark, ingest_stats(outcomes).first, write_rejects
        )[0]

    accepted, _ = split_accepted_rejected(batch)
    required_cols = dict.fromkeys([*EVENT_FIELDS, *precedence])
    deduped = _with_audit_columns(
        dedupe_first(accepted.select(*required_cols), ["event_id"], precedence), run
    )
    with meanwhile(warehouse.spark, collect_stats_and_store_rejects) as stats_future:
        rows_inserted = warehouse.staging.insert_if_absent(
            deduped, lambda: stats_future.result().rows_read
        )
    run.rows_inserted, (run.rows_read, run.rows_rejected, max_event_time) = (
        rows_inserted,
        stats_future.result(),
    )
    return max_event_time


def store_rejects(warehouse: Warehouse, rejected: DataFrame, run: Run) -> int:
    """Insert rejected rows not yet in the dead-letter table and return the number inserted."""
    dead_letters = build_dead_letters(
        rejected, run.feed_name, run.run_id, run.start_time
    )
    return warehouse.dead_letters.insert_if_absent(dead_letters)


def _with_audit_columns(events: DataFrame, run: Run) -> DataFrame:
    return events.withColumns(
        {"run_id": F.lit(run.run_id), "ingested_at": timestamp_literal(run.start_time)}
    )


def read_staged_rows(warehouse: Warehouse, run: Run) -> DataFrame:
    """Return the staging rows written by ``run``."""
    return warehouse.staging.read().where(F.col("run_id") == run.run_id)


def backfill_by_month(
    warehouse: Warehouse, feed: ParquetFeed, feed_name: str = DEFAULT_FEED
) -> Iterator[tuple[date, Run]]:
    """Backfill a feed with one run per delivery month, yielding each month and its run."""
    for month_end in feed.delivery_month_ends(warehouse.spark):
        bounded_feed = replace(feed, delivered_until=month_end)
        yield month_end.replace(day=1), ingest(warehouse, bounded_feed, feed_name)


def replay_dead_letters(warehouse: Warehouse) -> DataFrame:
    """Replay corrected dead letters into staging in a separate audited run.

    Dead letters and watermarks are not modified. Returns the new staging rows with their ``dlq_id``.
    """
    warehouse.create_tables()
    with audited_run(warehouse, REPLAY_FEED) as run:
        replayable = materialize(
            extract_replayable_events(warehouse.dead_letters.read())
        )
        run.rows_read = replayable.count()
        run.rows_inserted = warehouse.staging.insert_if_absent(
            _with_audit_columns(replayable, run)
        )
    return read_staged_rows(warehouse, run).join(
        replayable.select("event_id", "dlq_id"), "event_id"
    )
