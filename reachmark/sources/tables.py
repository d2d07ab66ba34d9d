"""Parquet tables with a declared schema and key. Each table supports one writer at a time.

Parquet has no key constraints or row-level updates, so each write pattern is explicit:

* ``Table`` is append-only; ``insert_if_absent`` is an anti-join followed by an append.
* ``BucketableTable`` can be bucketed so that this anti-join does not shuffle the stored rows.
* ``PartitionedTable`` supports overwriting individual partitions.
* ``SnapshotTable`` also supports safely overwriting the whole table.
* ``UpsertTable`` appends changed rows and merges them on read, so write cost scales with the size
  of the change rather than the size of the table.
"""

import hashlib
import secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachmark.operators.keyed import (
    RowBound,
    anti_join_stored,
    dedupe_last,
    semi_join_batch,
    replace_by_key,
)
from reachmark.sources.editions import get_current_version, publish_version
from reachmark.sources.folders import Folder
from reachmark.sources.literals import create_empty_df
from reachmark.sources.publishing import (
    PENDING,
    REPLACED,
    generate_unique_name,
    get_parquet_codec,
)


def _unique_attempt_option() -> tuple[str, str]:
    """Return the option name and value that give a write its own temporary directory.

    By default, all writes to a folder stage their files in ``_temporary/0``, and a commit publishes
    everything in it, including files left behind by a killed job.
    """
    return "mapreduce.job.application.attempt.id", str(secrets.randbits(31))


@dataclass
class Table:
    """An append-only table.

    ``seed`` holds the table's initial rows, which are read in place rather than copied.
    """

    folder: Folder
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    seed: DataFrame | None = None

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.folder.create()

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        location = self._location()
        if location.is_empty():
            return (
                create_empty_df(location.spark, self.schema)
                if self.seed is None
                else self.seed
            )
        df = self._scan(location)
        return df if self.seed is None else df.unionByName(self.seed)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written.

        Each task writes one file per table partition that it holds, so ``df`` should be clustered
        by the partition columns.
        """
        return self._write(df, self._location().path)

    def insert_if_absent(self, df: DataFrame, max_rows: RowBound | None = None) -> int:
        """Insert the rows whose key is not in the table and return the number inserted.

        ``df`` must be unique by key. Pass the upper bound ``max_rows`` to avoid counting it.
        """
        return self.append(anti_join_stored(self.read(), df, self.key, max_rows))

    def _location(self) -> Folder:
        return self.folder

    def _scan(self, location: Folder) -> DataFrame:
        df = location.spark.read.schema(self.schema).parquet(location.path)
        return df.to(self.schema) if self.partition_by else df

    def _write(self, df: DataFrame, path: str) -> int:
        # Count in the write stage, where Spark records each partition's metrics exactly once.
        observation = Observation()
        output_df = self._arrange(df.selectExpr(*self.schema.names).to(self.schema))
        self._save(output_df.observe(observation, F.expr("count(1) AS rows")), path)
        return observation.get["rows"]

    def _arrange(self, df: DataFrame) -> DataFrame:
        return df

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.write.option(*_unique_attempt_option())
        codec = get_parquet_codec(df.sparkSession)
        writer.parquet(path, "append", list(self.partition_by) or None, codec)


@dataclass
class BucketableTable(Table):
    """A ``Table`` that can be bucketed by its key. Bucketing must be enabled while it is empty.

    Checking for existing keys then shuffles only the new rows, regardless of table size. Each write
    produces one file per bucket and partition, so bucketing suits large loads. The bucket count is
    stored in a marker file because the catalog may not outlive the session.
    """

    _MARKER = "_BUCKETS_"

    def use_buckets(self, num_buckets: int) -> None:
        """Enable bucketing with the given number of buckets."""
        if self._buckets() != num_buckets:
            if not self.folder.is_empty():
                raise ValueError(f"{self.folder.path} already has another layout")
            self.folder.touch(f"{self._MARKER}{num_buckets}")

    def bucket_if_new(self) -> None:
        """Enable bucketing, with one bucket per shuffle partition, if the folder is empty."""
        if self.folder.is_empty():
            self.use_buckets(
                int(self.folder.spark.conf.get("spark.sql.shuffle.partitions"))
            )

    def _buckets(self) -> int | None:
        markers = self.folder.names(f"{self._MARKER}*")
        return int(markers[0].removeprefix(self._MARKER)) if markers else None

    def _registered(self, num_buckets: int) -> str:
        """Register the table and return its name. Spark reads bucket specs from the catalog."""
        table_name = (
            f"reachmark_{hashlib.sha256(self.folder.path.encode()).hexdigest()[:24]}"
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.folder.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.schema.toDDL()}) USING parquet {partition_clause} "
            f"CLUSTERED BY ({', '.join(self.key)}) INTO {num_buckets} BUCKETS LOCATION :location",
            {"location": self.folder.uri()},
        )
        return table_name

    def _scan(self, location: Folder) -> DataFrame:
        if (num_buckets := self._buckets()) is None:
            return super()._scan(location)
        table_name = self._registered(num_buckets)
        catalog = location.spark.catalog
        if self.partition_by:
            catalog.recoverPartitions(table_name)
        catalog.refreshTable(table_name)
        return location.spark.table(table_name).select(self.schema.names)

    def _arrange(self, df: DataFrame) -> DataFrame:
        num_buckets = self._buckets()
        return df if num_buckets is None else df.repartition(num_buckets, *self.key)

    def _save(self, df: DataFrame, path: str) -> None:
        if (num_buckets := self._buckets()) is None:
            super()._save(df, path)
        else:
            table_name = self._registered(num_buckets)
            spark = df.sparkSession
            option, value = _unique_attempt_option()
            options = (
                f"'{option}' = '{value}', 'compression' = '{get_parquet_codec(spark)}'"
            )
            spark.sql(f"ALTER TABLE {table_name} SET SERDEPROPERTIES ({options})")
            spark.catalog.refreshTable(table_name)
            df.select(spark.table(table_name).columns).write.insertInto(table_name)


@dataclass
class PartitionedTable(Table):
    """A table partitioned by one integer column, with support for partition overwrites.

    New partitions are written to a pending folder and swapped in, and the old ones are archived
    under ``_replaced``. If the swap is interrupted, reads fail until ``create`` completes it.
    """

    _SWAPPING = "_swapping"

    def create(self) -> None:
        super().create()
        self._finish_swap()

    def read(self) -> DataFrame:
        if (self.folder / self._SWAPPING).exists():
            raise RuntimeError(
                f"{self.folder.path} is being rewritten; if that stopped, run init"
            )
        return super().read()

    def replace_partitions(
        self, df: DataFrame, partition_values: Sequence[int]
    ) -> None:
        """Overwrite the given partitions with ``df``, which may be derived from this table."""
        (partition_col,) = self.partition_by
        pending_folder = (
            self.folder.parent / PENDING / self.folder.name / generate_unique_name()
        )
        self._write(df, pending_folder.path)
        for value in partition_values:
            (pending_folder / f"{partition_col}={value}").create()
        pending_folder.move_to(self.folder / self._SWAPPING)
        self._finish_swap()
        if self.seed is not None:
            self.seed = self.seed.where(~F.col(partition_col).isin(partition_values))

    def _finish_swap(self) -> None:
        swap_folder = self.folder / self._SWAPPING
        if swap_folder.exists():
            archive_folder = (
                self.folder.parent
                / REPLACED
                / self.folder.name
                / generate_unique_name()
            )
            for partition in swap_folder.names("*=*"):
                if (self.folder / partition).exists():
                    (self.folder / partition).move_to(archive_folder / partition)
                (swap_folder / partition).move_to(self.folder / partition)
            swap_folder.move_to(archive_folder / self._SWAPPING)


@dataclass
class SnapshotTable(Table):
    """A table that can be fully overwritten, even with data derived from itself."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage."""
        publish_version(self.folder, lambda path: self._write(df, path))
        self.seed = None
        return self.read()

    def replace_by_key(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` by key and return the full updated table."""
        return self.replace(replace_by_key(self.read(), df, self.key))

    def _location(self) -> Folder:
        return get_current_version(self.folder)


@dataclass(kw_only=True)
class UpsertTable(SnapshotTable):
    """A merge-on-read table that resolves each key to its highest-ranked row.

    ``rank`` is a SQL expression evaluated per row. Appends are idempotent.
    """

    rank: str

    def changes(self) -> DataFrame:
        """Return all stored rows, including those superseded since the last compaction."""
        return super().read()

    def read(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row for each key.

        ``where`` and ``among`` (a DataFrame of key columns) filter the changes before
        deduplication, so a job that needs only a few keys does not aggregate the whole table.
        """
        changes_df = self.changes()
        if where is not None:
            changes_df = changes_df.where(where)
        if among is not None:
            changes_df = semi_join_batch(changes_df, among, among.columns)
        return dedupe_last(changes_df, self.key, [F.expr(self.rank)])

    def compact(self) -> None:
        """Rewrite the table without its superseded rows."""
        self.replace(self.read())
