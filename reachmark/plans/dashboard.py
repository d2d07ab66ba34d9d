"""Publish the dashboard's two source tables as plain Parquet folders at fixed paths."""

from datetime import timedelta

from pyspark.sql import DataFrame

from reachmark.plans.ingest import DEFAULT_FEED, ingest
from reachmark.plans.risk import refresh_risk_scores
from reachmark.plans.star import build_star
from reachmark.reports.kpis import wide_events
from reachmark.sources.feeds import Feed
from reachmark.sources.folders import Folder
from reachmark.sources.publishing import make_parquet_writer, publish_folders
from reachmark.sources.warehouse import Warehouse

EXTRACT, RISK = "extract", "daily_risk"


def publish_dashboard(warehouse: Warehouse, folder: Folder) -> None:
    """Overwrite ``extract`` (the denormalized facts) and ``daily_risk`` in ``folder``.

    Neither is replaced until both have been written.
    """
    risk = refresh_risk_scores(warehouse)
    star_tables = (
        warehouse.fact,
        warehouse.dim_lead,
        warehouse.dim_campaign,
        warehouse.dim_agent,
    )
    extract = wide_events(*(table.read() for table in star_tables))
    outputs = {EXTRACT: extract, RISK: risk}
    publish_folders(
        {folder / name: make_parquet_writer(df) for name, df in outputs.items()}
    )


def read_dashboard(folder: Folder) -> tuple[DataFrame, DataFrame]:
    """Read the currently published extract and risk table from ``folder``."""
    read_parquet = folder.spark.read.parquet
    return read_parquet((folder / EXTRACT).path), read_parquet((folder / RISK).path)


def refresh_dashboard(
    warehouse: Warehouse,
    feed: Feed,
    folder: Folder,
    feed_name: str = DEFAULT_FEED,
    lookback: timedelta = timedelta(0),
) -> None:
    """Ingest the feed, update the star schema and publish the dashboard tables.

    On failure, the previously published tables remain in place.
    """
    ingest(warehouse, feed, feed_name, lookback)
    build_star(warehouse)
    publish_dashboard(warehouse, folder)
