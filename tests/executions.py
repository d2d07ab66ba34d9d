"""Capture every plan a job executes, including writes and checkpoints, from Spark's event log.

Event logging can only be enabled for a whole session, so the jobs run in a subprocess. Its session
is configured to force large-table query plans on small test data.
"""

import json
import subprocess
import sys
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

from reachmark.operators.keyed import NARROW_FROM_SETTING
from reachmark.operators.skew import SALT_THRESHOLD_SETTING
from reachmark.plans.ingest import backfill_by_month
from reachmark.plans.risk import refresh_risk_scores
from reachmark.plans.star import build_star
from reachmark.queries.catalog import QUERIES
from reachmark.sources.feeds import ParquetFeed
from reachmark.sources.warehouse import dataset_path, create_empty_warehouse

LOGGED_QUERIES = (
    "ingest_incremental",
    "star_schema_build",
    "star_schema_incremental",
    "lead_funnel",
    "dashboard_extract",
    "fact_restatement",
)


def plan_nodes_by_job(data_dir: str, log_dir: Path) -> dict[str, list[dict]]:
    """Run the jobs and return the nodes of their initial plans, keyed by job description.

    Adaptive execution can only drop or reuse scans and exchanges, so their counts are upper bounds.
    """
    command = [sys.executable, "-m", __name__, data_dir, str(log_dir)]
    subprocess.run(command, check=True, cwd=Path(__file__).parent.parent, timeout=900)
    (log_file,), nodes = log_dir.glob("local-*"), defaultdict(list)
    for event in map(json.loads, log_file.read_text().splitlines()):
        if event["Event"].endswith("SQLExecutionStart"):
            nodes[event["description"]] += _nodes(event["sparkPlanInfo"])
    return nodes


def _nodes(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _nodes(child)


def _run_jobs(spark: SparkSession, data_dir: str) -> None:
    set_description = spark.sparkContext.setJobDescription
    for name in LOGGED_QUERIES:
        set_description(name)
        QUERIES[name](spark, data_dir).write.format("noop").mode("append").save()

    warehouse = create_empty_warehouse(spark)
    loads = backfill_by_month(
        warehouse, ParquetFeed(dataset_path(data_dir, "event_feed"))
    )
    for run_label in ("first", "later"):
        warehouse.cursors.replace(warehouse.cursors.read().limit(0))
        set_description(f"{run_label} load")
        next(loads)
        set_description(f"{run_label} build")
        build_star(warehouse)
        set_description(f"{run_label} scoring")
        refresh_risk_scores(warehouse)


def _build_event_log_session(log_dir: str) -> SparkSession:
    settings = {
        "spark.ui.enabled": "false",
        "spark.log.level": "OFF",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.checkpoint.dir": f"{log_dir}/scratch",
        "spark.sql.warehouse.dir": f"{log_dir}/catalog",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        NARROW_FROM_SETTING: "1",
        SALT_THRESHOLD_SETTING: "1",
    }
    return SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()


if __name__ == "__main__":
    with _build_event_log_session(sys.argv[2]) as session:
        _run_jobs(session, sys.argv[1])
