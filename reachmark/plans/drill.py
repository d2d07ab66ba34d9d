"""Recovery drill that injects load failures and reports how subsequent loads recover."""

from collections.abc import Iterator
from contextlib import suppress
from dataclasses import replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from reachmark.plans.ingest import ingest
from reachmark.sources.cursors import CursorTable
from reachmark.sources.feeds import Feed
from reachmark.sources.scratch import new_scratch_folder
from reachmark.sources.warehouse import Warehouse


class InjectedFailure(RuntimeError):
    """Raised by the recovery drill to simulate a load failure."""


class _FailingCursors(CursorTable):
    def advance_watermark(
        self, feed_name: str, watermark: datetime, max_event_time: datetime | None
    ) -> None:
        raise InjectedFailure("stopped after the data was written, before the cursor")


def run_recovery_drill(spark: SparkSession, feed: Feed) -> Iterator[Row]:
    """Load the feed into a scratch warehouse four times, yielding the stored state after each.

    The first load fails on a missing source, the second fails after writing data but before
    advancing the watermark, and the last two succeed. Each load reopens the warehouse, so only
    persisted state carries over.
    """
    warehouse_path = new_scratch_folder(spark, "drill").path

    missing_feed = replace(feed, path=new_scratch_folder(spark, "no-source").path)
    with suppress(AnalysisException):
        ingest(Warehouse(spark, warehouse_path), missing_feed)
    yield _read_stored_state(Warehouse(spark, warehouse_path))

    failing_warehouse = Warehouse(spark, warehouse_path)
    failing_warehouse.cursors = _FailingCursors(failing_warehouse.cursors.folder)
    with suppress(InjectedFailure):
        ingest(failing_warehouse, feed)
    yield _read_stored_state(Warehouse(spark, warehouse_path))

    for _ in range(2):
        ingest(Warehouse(spark, warehouse_path), feed)
        yield _read_stored_state(Warehouse(spark, warehouse_path))


def _read_stored_state(warehouse: Warehouse) -> Row:
    """Return the latest audit record with table row counts and the stored watermark."""
    tables = {
        "staged_rows": warehouse.staging,
        "dead_letter_rows": warehouse.dead_letters,
        "alerts": warehouse.alerts,
    }
    row_counts = {
        name: table.read().agg(F.count("*")).scalar() for name, table in tables.items()
    }
    watermark = warehouse.cursors.changes().agg(F.max("last_watermark")).scalar()
    latest_run = warehouse.runs.read().orderBy(F.desc("start_time")).limit(1)
    return latest_run.withColumns({**row_counts, "stored_cursor": watermark}).first()
