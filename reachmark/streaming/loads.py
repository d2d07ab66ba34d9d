"""Streaming jobs for staging ingestion, star schema loading and event deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.functions.times import to_day
from reachmark.functions.values import is_present
from reachmark.operators.keyed import lookup, prefilter_by_keys
from reachmark.plans.audit import audited_run
from reachmark.plans.ingest import load_batch, read_staged_rows
from reachmark.plans.star import extend_star
from reachmark.schemas import EVENT, EVENT_FIELDS
from reachmark.sources.feeds import Feed
from reachmark.sources.folders import Folder
from reachmark.sources.warehouse import Warehouse
from reachmark.streaming.job import StreamJob, collect_distinct_days
from reachmark.streaming.sinks import WeeklyTable


class IngestStream(StreamJob):
    """Load feed rows into staging as they arrive, with one audited run per micro-batch.

    The checkpoint replaces the timestamp cursor, so late events are also loaded. The first row to
    arrive for each event ID is kept, both within and across batches. Use the feed's ``stream`` as
    the source.
    """

    def __init__(
        self, warehouse: Warehouse, feed: Feed, feed_name: str = "event_stream"
    ) -> None:
        super().__init__(warehouse.root / "streams" / "ingest" / feed_name)
        self.warehouse = warehouse
        self.feed = feed
        self.feed_name = feed_name
        warehouse.create_tables()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        query_id = self.warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        run_id = f"{query_id or self.feed_name}-{batch_id}"
        attempts_df = self.warehouse.runs.changes().where(F.col("run_id") == run_id)
        prior_statuses = {
            status for (status,) in attempts_df.select("status").collect()
        }
        if "SUCCESS" in prior_statuses:
            return
        with audited_run(self.warehouse, self.feed_name, run_id) as run:
            load_batch(self.warehouse, self.feed.arrived(batch_df), ["arrival"], run)
            if prior_statuses:
                run.rows_inserted = read_staged_rows(self.warehouse, run).count()

    def result(self) -> DataFrame:
        return self.warehouse.staging.read()


class StarStream(StreamJob):
    """Load each micro-batch of staged events into the star schema."""

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.root / "streams" / "star")
        self.warehouse = warehouse
        warehouse.create_tables()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        extend_star(self.warehouse, batch_df)

    def result(self) -> DataFrame:
        return self.warehouse.fact.read()


class DedupeStream(StreamJob):
    """Deduplicate events, regardless of how late a duplicate arrives.

    ``dropDuplicates`` would need unbounded state. Duplicates share the original event's timestamp,
    so it is enough to anti-join each batch against the existing output for the same days.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.events = WeeklyTable(folder / "events", EVENT)

    def plan(self, source_df: DataFrame) -> DataFrame:
        valid_df = source_df.where(
            is_present("event_id") & F.col("event_timestamp").isNotNull()
        )
        return valid_df.select(*EVENT_FIELDS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.events.read(
            collect_distinct_days(batch_df, to_day("event_timestamp"))
        )
        candidates_df = prefilter_by_keys(existing_df, batch_df, EVENT_FIELDS)
        self.events.append(
            lookup(batch_df.distinct(), candidates_df, EVENT_FIELDS, "left_anti")
        )

    def result(self) -> DataFrame:
        return self.events.read()
