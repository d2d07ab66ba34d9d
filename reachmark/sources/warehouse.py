"""The warehouse tables that jobs maintain under a single root folder."""

from pyspark.sql import DataFrame, SparkSession

from reachmark import schemas
from reachmark.sources.cursors import CursorTable
from reachmark.sources.folders import Folder
from reachmark.sources.literals import create_empty_df
from reachmark.sources.publishing import publish_parquet
from reachmark.sources.scratch import new_scratch_folder
from reachmark.sources.tables import (
    BucketableTable,
    PartitionedTable,
    SnapshotTable,
    Table,
    UpsertTable,
)

# A terminal status supersedes RUNNING, and a successful retry supersedes an earlier failure.
_RUN_STATUS_RANK = "CASE status WHEN 'RUNNING' THEN 0 WHEN 'SUCCESS' THEN 2 ELSE 1 END"

_INPUT_SCHEMAS = {
    "event_feed": schemas.EVENT_FEED,
    "landing_lines": schemas.LANDING_LINES,
    "lead_changes": schemas.LEAD_CHANGES,
}
# Not every team maintains these tables, so they are read as empty when missing.
_OPTIONAL_TABLES = ("campaign_costs", "agent_restrictions")


class Warehouse:
    """The core tables at a location. Jobs may store their own tables alongside them."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.root = root = Folder(spark, location)

        self.staging = BucketableTable(
            root / "stg_events", schemas.STAGING, ["event_id"]
        )
        self.dead_letters = Table(
            root / "dead_letters", schemas.DEAD_LETTERS, ["dlq_id"]
        )
        self.alerts = Table(root / "alerts", schemas.ALERTS, ["alert_type", "run_id"])
        self.runs = UpsertTable(
            root / "load_runs", schemas.LOAD_RUNS, ["run_id"], rank=_RUN_STATUS_RANK
        )
        self.cursors = CursorTable(root / "load_cursors")

        self.dim_date = Table(root / "dim_date", schemas.DIM_DATE, ["date_sk"])
        self.dim_agent = SnapshotTable(
            root / "dim_agent", schemas.DIM_AGENT, ["agent_sk"]
        )
        self.dim_campaign = Table(
            root / "dim_campaign", schemas.DIM_CAMPAIGN, ["campaign_id"]
        )
        self.dim_lead = SnapshotTable(root / "dim_lead", schemas.DIM_LEAD, ["lead_sk"])
        self.fact = PartitionedTable(
            root / "fct_agent_events",
            schemas.FACT,
            ["event_id"],
            partition_by=["date_sk"],
        )
        self.modelled_runs = Table(
            root / "modelled_runs", schemas.MODELLED_RUNS, ["run_id", "staged_rows"]
        )
        self.star_changes = UpsertTable(
            root / "star_changes", schemas.STAR_CHANGES, ["change_no"], rank="finished"
        )

        self.costs = Table(root / "campaign_costs", schemas.CAMPAIGN_COSTS, ["cost_id"])
        self.restrictions = Table(
            root / "agent_restrictions", schemas.AGENT_RESTRICTIONS, ["restriction_id"]
        )

        self.quality_history = Table(
            root / "dq_results_history", schemas.QUALITY_HISTORY, ["dq_run_id"]
        )
        self.daily_counts = SnapshotTable(
            root / "daily_counts", schemas.DAILY_COUNTS, ["date_sk"]
        )
        self.daily_risk = SnapshotTable(
            root / "fct_daily_risk_scores", schemas.DAILY_RISK, ["date_sk"]
        )
        self.agent_risk = SnapshotTable(
            root / "fct_agent_risk_scores", schemas.AGENT_RISK, ["agent_sk", "date_sk"]
        )

    @property
    def tables(self) -> dict[str, Table]:
        """The core tables, keyed by folder name."""
        tables = [value for value in vars(self).values() if isinstance(value, Table)]
        return {table.folder.path.rpartition("/")[2]: table for table in tables}

    def create_tables(self, num_buckets: int | None = None) -> None:
        """Create any tables that do not exist yet.

        A new staging table is bucketed by event ID so that loads do not shuffle the stored IDs.
        ``num_buckets`` defaults to the session's number of shuffle partitions.
        """
        existing_names = self.root.names()
        for name, table in self.tables.items():
            if name not in existing_names or table is self.fact:
                table.create()
        if num_buckets:
            self.staging.use_buckets(num_buckets)
        elif self.staging.seed is None:
            self.staging.bucket_if_new()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named derived table with ``df`` and return the stored data."""
        return publish_parquet(df, self.root / name)


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet dataset in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, a warehouse or a folder of ``NAME.parquet`` datasets."""
    table = Warehouse(spark, data_dir).tables.get(name)
    if table is not None and table.folder.exists():
        return table.read()
    schema = _INPUT_SCHEMAS[name] if table is None else table.schema
    dataset = Folder(spark, dataset_path(data_dir, name))
    if name in _OPTIONAL_TABLES and not dataset.exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(dataset.path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch space."""
    return Warehouse(spark, new_scratch_folder(spark, "warehouse").path)


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, *names: str
) -> Warehouse:
    """Create a warehouse in scratch space, seeded with the named tables from ``data_dir``.

    Jobs run against it normally, and ``data_dir`` is neither copied nor modified.
    """
    warehouse = create_empty_warehouse(spark)
    for name in names:
        warehouse.tables[name].seed = read_table(spark, data_dir, name)
    return warehouse
