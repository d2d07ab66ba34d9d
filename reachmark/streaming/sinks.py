"""Tables maintained by streaming jobs. Sink writes are idempotent per batch."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachmark.functions.times import is_on_days, week_start
from reachmark.operators.keyed import lookup
from reachmark.schemas import BOOLEAN, DATE, LONG, schema
from reachmark.sources.folders import Folder
from reachmark.sources.tables import Table, UpsertTable


class AppendSink:
    """Append-only sink with one partition per batch."""

    def __init__(
        self, folder: Folder, row_schema: StructType, key: Sequence[str]
    ) -> None:
        self.table = Table(folder, row_schema, key)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append the batch's rows, skipping any already written by an earlier attempt."""
        existing = self.written_by(batch_id)
        self._partition(batch_id).append(
            lookup(df, existing, self.table.key, "left_anti")
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        return self._partition(batch_id).read()

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self.table.read().drop("batch_id")

    def _partition(self, batch_id: int) -> Table:
        return replace(self.table, folder=self.table.folder / f"batch_id={batch_id}")


class WeeklyTable:
    """Events partitioned by week, so a batch can prune partitions outside its own dates."""

    def __init__(self, folder: Folder, row_schema: StructType) -> None:
        self.table = Table(
            folder, schema(row_schema, week=DATE), key=(), partition_by=["week"]
        )

    def append(self, events: DataFrame) -> None:
        """Append the events to their weekly partitions."""
        with_week = events.withColumn("week", week_start("event_timestamp"))
        self.table.append(with_week.hint("rebalance", "week"))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the events on the given days, or all events if ``days`` is None."""
        events = self.table.read()
        if days is not None:
            weeks = {day - timedelta(days=day.weekday()) for day in days}
            events = events.where(
                is_on_days("week", weeks) & is_on_days("event_timestamp", days)
            )
        return events.drop("week")


class UpsertSink:
    """Sink that keeps the latest batch's row for each key, unless that batch deleted the key."""

    # Reads merge every change since the last compaction, so compact regularly to bound that cost.
    compact_every = 25

    def __init__(
        self, folder: Folder, row_schema: StructType, key: Sequence[str]
    ) -> None:
        log_schema = schema(row_schema, batch_id=LONG, withdrawn=BOOLEAN)
        self.table = UpsertTable(
            folder, log_schema, key, rank="2 * batch_id + int(NOT withdrawn)"
        )

    def write(
        self, df: DataFrame, batch_id: int, withdraw: Column | bool = False
    ) -> None:
        """Upsert the rows, deleting the keys of those where ``withdraw`` is true.

        If a batch both upserts and deletes a key, the upsert takes precedence.
        """
        if batch_id and batch_id % self.compact_every == 0:
            self.table.replace(
                self.table.read(F.col("batch_id") < batch_id).where("NOT withdrawn")
            )
        metadata_cols = {"batch_id": F.lit(batch_id), "withdrawn": F.lit(withdraw)}
        self.table.append(df.withColumns(metadata_cols))

    def versions(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return current rows with the ``batch_id`` that wrote them; see ``UpsertTable.read``."""
        return self.table.read(where, among).where("NOT withdrawn").drop("withdrawn")

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        return self.versions(F.col("batch_id") == batch_id).drop("batch_id")

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self.versions().drop("batch_id")
