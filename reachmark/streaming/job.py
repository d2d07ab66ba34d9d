"""Base class and helpers for starting streaming jobs and processing available data."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reachmark.functions.values import ColumnOrName
from reachmark.sources.folders import Folder

# These jobs accept arbitrarily late data and never evict state, so it is stored on disk rather
# than on the heap. Explicit session settings take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint in a single folder."""

    output_mode = "append"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def plan(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""
        return source_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the plan's output. A batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, source_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job.

        The query polls for new rows every ``trigger_interval``, such as ``"1 minute"``. Without an
        interval, it processes all available data and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.plan(source_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(self.apply)
        )
        with _QUERY_START_LOCK, _use_state_store_defaults(source_df.sparkSession):
            return writer.start()


def process_available(source_df: DataFrame, *jobs: StreamJob) -> None:
    """Run the jobs concurrently until they have processed all available data."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(source_df))
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def collect_distinct_days(batch_df: DataFrame, day_col: ColumnOrName) -> list:
    """Collect the batch's distinct days for file pruning. Dates are few enough to collect."""
    return [value for (value,) in batch_df.select(day_col).distinct().collect()]


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily, since a query copies the session config on start."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
