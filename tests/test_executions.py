"""Test scan and shuffle counts across all plans executed by each write job."""

import re

import pytest

from tests.executions import plan_nodes_by_job

FACT_TABLE = "fct_agent_events"


@pytest.fixture(scope="module")
def nodes(sample_dir, tmp_path_factory) -> dict[str, list[dict]]:
    return plan_nodes_by_job(sample_dir, tmp_path_factory.mktemp("events"))


def find_table_scans(nodes: list[dict], table: str) -> list[dict]:
    node_metadata = (node["metadata"] for node in nodes)
    return [
        scan
        for scan in node_metadata
        if re.search(rf"/{table}\b", scan.get("Location", ""))
    ]


@pytest.mark.parametrize(
    "job, table, most",
    [
        ("ingest_incremental", "event_feed", 2),
        ("later load", "event_feed", 2),
        ("later load", "stg_events", 1),
        ("star_schema_build", "stg_events", 3),
        ("star_schema_incremental", "stg_events", 3),
        ("later build", "stg_events", 3),
        ("lead_funnel", FACT_TABLE, 2),
        ("dashboard_extract", FACT_TABLE, 2),
        ("fact_restatement", "stg_events", 1),
    ],
)
def test_table_scan_count_is_within_limit(nodes, job, table, most):
    assert 0 < len(find_table_scans(nodes[job], table)) <= most


@pytest.mark.parametrize(
    "job, column", [("later build", "event_id"), ("later scoring", "event_type")]
)
def test_incremental_refresh_prunes_columns_and_partitions(nodes, job, column):
    (scan,) = find_table_scans(nodes[job], FACT_TABLE)
    assert (
        scan["ReadSchema"] == f"struct<{column}:string>"
        and "date_sk" in scan["PartitionFilters"]
    )


def test_incremental_load_uses_bucketed_scan_for_existing_ids(nodes):
    assert [
        scan["Bucketed"] for scan in find_table_scans(nodes["later load"], "stg_events")
    ] == ["true"]


def test_funnel_shuffle_count_is_within_limit(nodes):
    assert sum(node["nodeName"] == "Exchange" for node in nodes["lead_funnel"]) <= 10


def test_jobs_avoid_cartesian_nested_loop_and_python_operators(nodes):
    node_names = {
        node["nodeName"] for job_nodes in nodes.values() for node in job_nodes
    }
    assert not [
        name
        for name in node_names
        if re.search("Cartesian|NestedLoop|Python|Arrow", name)
    ]
