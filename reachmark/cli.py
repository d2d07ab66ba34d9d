"""The command line. A scheduler calls ``refresh``; the other commands run one stage or report."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import SparkSession

from reachmark.functions.times import as_utc, utc_now
from reachmark.operators.quality import FAIL
from reachmark.plans.dashboard import publish_dashboard
from reachmark.plans.ingest import DEFAULT_FEED, ingest, replay_dead_letters
from reachmark.plans.leads import JourneyTable, merge_lead_changes, repair_lead_versions
from reachmark.plans.quality import check_quality, collect_alerts, quarantine_facts
from reachmark.plans.refresh import full_refresh, gated_refresh
from reachmark.plans.risk import (
    publish_agent_risk_scores,
    refresh_risk_scores,
    throttle_agents,
)
from reachmark.plans.star import build_star
from reachmark.plans.upkeep import TARGET_FILE_BYTES, compact_fact, restate_facts
from reachmark.queries.catalog import QUERIES, Query
from reachmark.schemas import LEAD_CHANGES
from reachmark.session import build_session
from reachmark.sources.editions import find_unused_folders
from reachmark.sources.exports import export_sorted_csv
from reachmark.sources.feeds import CsvFeed, Feed, ParquetFeed
from reachmark.sources.folders import Folder
from reachmark.sources.publishing import publish_parquet
from reachmark.sources.warehouse import Warehouse
from reachmark.streaming.loads import IngestStream

# The exit status when the facts fail the quality check. Errors give 1, and wrong usage 2.
QUALITY_FAILED_EXIT_CODE = 3

_FEED_FACTORIES = {
    "csv": CsvFeed,
    "multiline-csv": partial(CsvFeed, quoted_breaks=True),
    "parquet": ParquetFeed,
}

Options = argparse.Namespace


class JsonLogFormatter(logging.Formatter):
    """One JSON object per log record, with the id of the run that it belongs to."""

    def format(self, record: logging.LogRecord) -> str:
        return json.dumps(
            {
                "timestamp": datetime.fromtimestamp(
                    record.created, timezone.utc
                ).isoformat(),
                "level": record.levelname,
                "correlation_id": getattr(record, "correlation_id", None),
                "message": record.getMessage(),
                **getattr(record, "details", {}),
            }
        )


def _create_feed(options: Options) -> Feed:
    return _FEED_FACTORIES[options.format](options.source)


def _init(warehouse: Warehouse, options: Options) -> None:
    """Create the warehouse's tables, if they are missing."""
    warehouse.create_tables(options.id_buckets)


def _ingest(warehouse: Warehouse, options: Options) -> None:
    """Load the feed's new events into staging."""
    ingest(warehouse, _create_feed(options), options.feed_name, options.lookback)


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Load each file that arrives in the source folder, late events included."""
    feed = _create_feed(options)
    job = IngestStream(warehouse, feed, options.feed_name)
    job.start(feed.stream(warehouse.spark), options.every).awaitTermination()


def _replay(warehouse: Warehouse, options: Options) -> None:
    """Stage the events of dead letters that have been mended."""
    replay_dead_letters(warehouse)


def _model(warehouse: Warehouse, options: Options) -> None:
    """Extend the star schema with newly staged events."""
    build_star(warehouse, measure=options.full)


def _restate(warehouse: Warehouse, options: Options) -> None:
    """Mend the facts that disagree with staging."""
    restate_facts(warehouse)


def _merge_leads(warehouse: Warehouse, options: Options) -> None:
    """Apply a Parquet table of segment changes to the lead dimension."""
    changes = warehouse.spark.read.schema(LEAD_CHANGES).parquet(options.changes)
    merge_lead_changes(warehouse, changes)


def _repair_leads(warehouse: Warehouse, options: Options) -> None:
    """Close the gaps and overlaps in the leads' histories."""
    repair_lead_versions(warehouse)


def _journeys(warehouse: Warehouse, options: Options) -> None:
    """Bring the table of each lead's milestone times up to date."""
    journeys = JourneyTable(warehouse)
    if options.full:
        journeys.rebuild()
    journeys.merge(warehouse.staging.read())


def _quality(warehouse: Warehouse, options: Options) -> int | None:
    """Score the quality of the fact table."""
    result = check_quality(warehouse, options.as_of or utc_now())
    return QUALITY_FAILED_EXIT_CODE if result and result.status == FAIL else None


def _quarantine(warehouse: Warehouse, options: Options) -> None:
    """Copy the facts that fail a quality check to the quarantine table."""
    quarantine_facts(warehouse, options.as_of or utc_now())


def _alerts(warehouse: Warehouse, options: Options) -> None:
    """Raise the missing alerts for crashed loads and for days of poor quality."""
    collect_alerts(warehouse, options.as_of or utc_now())


def _risk(warehouse: Warehouse, options: Options) -> None:
    """Publish the daily risk scores."""
    if options.by_agent:
        publish_agent_risk_scores(warehouse)
    else:
        refresh_risk_scores(warehouse, recount=options.full)


def _throttle(warehouse: Warehouse, options: Options) -> None:
    """Lower each account's limits to those that its latest day with invites calls for."""
    throttle_agents(warehouse, int(f"{options.as_of or utc_now():%Y%m%d}"))


def _dashboard(warehouse: Warehouse, options: Options) -> None:
    """Publish the event extract and the risk table at fixed paths in a folder."""
    publish_dashboard(warehouse, Folder(warehouse.spark, options.folder))


def _export(warehouse: Warehouse, options: Options) -> None:
    """Replace a folder's export with the staged events, as CSV files in time order."""
    export_sorted_csv(warehouse.staging.read(), Folder(warehouse.spark, options.folder))


def _refresh(warehouse: Warehouse, options: Options) -> int | None:
    """Load, model and check, and publish risk scores and any dashboard if the check passes."""
    load = {"feed_name": options.feed_name, "lookback": options.lookback}
    if options.no_gate:
        full_refresh(warehouse, _create_feed(options), **load)
    else:
        done = gated_refresh(
            warehouse, _create_feed(options), options.as_of or utc_now(), **load
        )
        if not done.published:
            return QUALITY_FAILED_EXIT_CODE if done.quality else None
    if options.folder:
        _dashboard(warehouse, options)
    return None


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Merge the small files that every load adds to the fact and to the logs."""
    compact_fact(warehouse, options.file_bytes)
    for table in (warehouse.runs, warehouse.cursors, warehouse.star_changes):
        table.compact()


def _unused(warehouse: Warehouse, options: Options) -> None:
    """List the earlier contents of replaced tables, which no job reads any more."""
    for folder in find_unused_folders(warehouse.root):
        print(folder.path)


def _query(warehouse: Warehouse, options: Options) -> None:
    """Run a named query on a warehouse or a folder of NAME.parquet datasets, changing neither."""
    query = QUERIES[options.name]
    settings = dict(_parse_query_param(query, text) for text in options.settings)
    result = query(warehouse.spark, warehouse.root.path, **settings)
    if options.output:
        publish_parquet(result, Folder(warehouse.spark, options.output))
    else:
        result.show(options.rows, truncate=False)


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _parse_query_param(query: Query, text: str) -> tuple[str, object]:
    """``NAME=VALUE`` as an argument of the query, read by the type of that parameter."""
    readers = {
        datetime: _time,
        date: date.fromisoformat,
        timedelta: _hours,
        int: int,
        float: float,
    }
    types = {
        name: kind for name, kind in query.__annotations__.items() if kind in readers
    }
    name, _, value = text.partition("=")
    if name not in types:
        raise SystemExit(f"{query.__name__} has no setting {name}, only: {list(types)}")
    return name, readers[types[name]](value)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="reachmark", description=__doc__)
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def command(action: Callable) -> argparse.ArgumentParser:
        name = action.__name__.removeprefix("_").replace("_", "-")
        summary = action.__doc__
        added = commands.add_parser(name, help=summary, description=summary)
        added.add_argument("warehouse", help="the warehouse's root folder")
        added.set_defaults(action=action)
        return added

    refresh = command(_refresh)
    load = command(_ingest)
    stream = command(_stream)
    model = command(_model)
    risk = command(_risk)
    query = command(_query)
    init = command(_init)
    for plain in (_replay, _restate, _repair_leads, _unused):
        command(plain)

    for reading in (load, stream, refresh):
        reading.add_argument("source", help="the feed's file or folder")
        reading.add_argument("--format", choices=_FEED_FACTORIES, default="csv")
        reading.add_argument(
            "--feed-name", default=DEFAULT_FEED, help="each feed has its cursor"
        )
    for loading in (load, refresh):
        loading.add_argument(
            "--lookback",
            type=_hours,
            default="0",
            metavar="HOURS",
            help="read behind the cursor",
        )
    for checking in (
        refresh,
        *map(command, (_quality, _quarantine, _alerts, _throttle)),
    ):
        checking.add_argument(
            "--as-of", type=_time, metavar="TIME", help="default: now, in UTC"
        )
    for incremental in (model, risk, command(_journeys)):
        incremental.add_argument(
            "--full", action="store_true", help="start from the whole tables"
        )
    for publishing in map(command, (_dashboard, _export)):
        publishing.add_argument("folder", help="new, or written by this command before")
    command(_merge_leads).add_argument("changes", help="a Parquet file or folder")
    command(_compact).add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, metavar="N"
    )
    init.add_argument(
        "--id-buckets", type=int, metavar="N", help="the buckets of staging"
    )
    refresh.add_argument(
        "--dashboard", dest="folder", help="also publish to this folder"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    risk.add_argument("--by-agent", action="store_true", help="one series per account")
    refresh.add_argument(
        "--no-gate", action="store_true", help="publish without a quality check"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="such as as_of=2024-06-01"
    )
    query.add_argument(
        "--output", metavar="FOLDER", help="publish all rows as Parquet there"
    )
    query.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    return parser


def run(spark: SparkSession, options: Options) -> int:
    """Carry out a parsed command and return its exit status."""
    warehouse = Warehouse(spark, options.warehouse)
    if (
        options.action not in (_init, _ingest, _stream, _refresh)
        and not warehouse.root.exists()
    ):
        raise SystemExit(f"There is no warehouse at {options.warehouse}")
    return options.action(warehouse, options) or 0


def main(arguments: Sequence[str] | None = None) -> int:
    """Parse the arguments, start a session, and run the command with JSON logs on stderr."""
    options = build_parser().parse_args(arguments)
    handler = logging.StreamHandler()
    handler.setFormatter(JsonLogFormatter())
    logger = logging.getLogger(__package__)
    logger.addHandler(handler)
    logger.setLevel(logging.INFO)
    with build_session() as spark:
        return run(spark, options)
