"""End-to-end refresh from feed to risk table. A failed stage raises, so no later stage runs."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row

from reachmark.operators.quality import PASS
from reachmark.plans.audit import Run
from reachmark.plans.ingest import DEFAULT_FEED, ingest
from reachmark.plans.quality import check_quality
from reachmark.plans.risk import refresh_risk_scores
from reachmark.plans.star import build_star
from reachmark.sources.feeds import Feed
from reachmark.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """Result of a gated refresh. ``quality`` is ``None`` if the fact table was empty."""

    load: Run
    quality: Row | None
    published: bool


def full_refresh(
    warehouse: Warehouse,
    feed: Feed,
    feed_name: str = DEFAULT_FEED,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Ingest the feed, update the star schema, publish risk scores and return the risk table."""
    ingest(warehouse, feed, feed_name, lookback)
    build_star(warehouse)
    return refresh_risk_scores(warehouse)


def gated_refresh(
    warehouse: Warehouse,
    feed: Feed,
    as_of: datetime,
    feed_name: str = DEFAULT_FEED,
    lookback: timedelta = timedelta(0),
) -> RefreshResult:
    """Run the refresh, publishing risk scores only if the fact table passes the quality check.

    Intended as the scheduler entry point. On FAIL, an alert is written and the risk table keeps
    the scores from the last passing run.
    """
    load_run = ingest(warehouse, feed, feed_name, lookback)
    build_star(warehouse)
    quality = check_quality(warehouse, as_of, rounded=True)
    passed = quality is not None and quality.status == PASS
    if passed:
        refresh_risk_scores(warehouse)
    return RefreshResult(load_run, quality, passed)
