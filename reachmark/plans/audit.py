"""Audit trail for load runs."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from reachmark.functions.times import utc_now
from reachmark.operators.alerts import crash_alerts
from reachmark.schemas import LOAD_RUNS
from reachmark.sources.literals import create_literal_df
from reachmark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass
class Run:
    """Audit record for a single load run."""

    feed_name: str
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    start_time: datetime = field(default_factory=utc_now)
    end_time: datetime | None = None
    rows_read: int = 0
    rows_inserted: int = 0
    rows_rejected: int = 0
    status: str = "RUNNING"
    error_msg: str | None = None

    @property
    def rows_duplicate(self) -> int:
        """Number of accepted rows skipped because of a duplicate event ID."""
        return self.rows_read - self.rows_inserted - self.rows_rejected


@contextmanager
def audited_run(
    warehouse: Warehouse, feed_name: str, run_id: str | None = None
) -> Iterator[Run]:
    """Record a run as RUNNING, yield it for the caller to set row counts, then record SUCCESS.

    On an exception, record the run as FAILED with the error message and zero counts, write a crash
    alert, and re-raise so that downstream stages do not start.
    """
    run = Run(feed_name) if run_id is None else Run(feed_name, run_id)
    _record_run(warehouse, run)
    try:
        yield run
    except Exception as error:
        failed_run = Run(
            feed_name, run.run_id, run.start_time, utc_now(), status="FAILED"
        )
        failed_run.error_msg = f"{type(error).__name__}: {error}"
        warehouse.alerts.insert_if_absent(
            crash_alerts(_record_run(warehouse, failed_run))
        )
        raise
    run.end_time, run.status = utc_now(), "SUCCESS"
    _record_run(warehouse, run)


def _record_run(warehouse: Warehouse, run: Run) -> DataFrame:
    audit_row = create_literal_df(warehouse.spark, LOAD_RUNS, asdict(run))
    warehouse.runs.append(audit_row)
    level = logging.ERROR if run.error_msg else logging.INFO
    detail_fields = ("rows_read", "rows_inserted", "rows_rejected", "error_msg")
    context = {
        "correlation_id": run.run_id,
        "details": {key: getattr(run, key) for key in detail_fields},
    }
    log.log(level, "Load of %s: %s", run.feed_name, run.status, extra=context)
    return audit_row
