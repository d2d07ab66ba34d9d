"""Tests for shuffle volume and output compression during a refresh."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmark import schemas
from reachmark.functions.times import MAX_TIMESTAMP
from reachmark.operators.dimensions import Members
from reachmark.operators.keyed import anti_join_stored
from reachmark.plans.changes import get_star_state
from reachmark.plans.dashboard import refresh_dashboard
from reachmark.plans.ingest import ingest
from reachmark.plans.star import add_members, extend_star, with_stored_keys
from reachmark.reports.kpis import wide_events
from reachmark.sources.folders import Folder
from reachmark.sources.publishing import publish_parquet
from reachmark.sources.warehouse import Warehouse, read_tables, create_sandbox_warehouse
from tests.building import (
    EXAMPLE_FEED,
    ts,
    write_csv_feed,
    event,
    facts,
    create_df,
    make_current_leads,
    write_tables,
)

DAY = ts("2024-01-01")


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the physical plan."""
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    shuffles = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            shuffles.append(set(node.schema().fieldNames()))
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return shuffles


def read_parquet_codecs(folder: Path) -> set[str]:
    footers = [pq.read_metadata(file) for file in folder.rglob("part-*.parquet")]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def create_events_df(spark: SparkSession, lead_ids: list[str | None]) -> DataFrame:
    rows = [
        (f"e{i:03d}", DAY, lead_id, "C1", "INVITE_SENT")
        for i, lead_id in enumerate(lead_ids)
    ]
    return create_df(spark, schemas.EVENT, rows)


def test_facts_are_shuffled_once_without_dimension_attributes(spread_spark, tmp_path):
    fact_rows = facts(event("INVITE_SENT", DAY))
    data_dir = write_tables(
        tmp_path, fct_agent_events=fact_rows, dim_lead=make_current_leads(1)
    )
    table_names = "fct_agent_events", "dim_lead", "dim_campaign", "dim_agent"
    shuffles = get_shuffle_columns(
        wide_events(*read_tables(spread_spark, data_dir, *table_names))
    )
    (shuffled_columns,) = [columns for columns in shuffles if "event_id" in columns]
    assert shuffled_columns == set(schemas.FACT.names)


def test_anti_join_does_not_shuffle_rows_appended_to_seeded_staging(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = create_sandbox_warehouse(
        session, write_tables(tmp_path), "stg_events", "fct_agent_events"
    )
    ingest(warehouse, write_csv_feed(tmp_path / "feed.csv", *EXAMPLE_FEED))
    new_events_df = anti_join_stored(
        warehouse.fact.read(), warehouse.staging.read(), ["event_id"]
    )
    # On the staging side, only the seed data is shuffled.
    assert (
        sum("lead_id" in columns for columns in get_shuffle_columns(new_events_df)) == 1
    )
    assert sorted(row.event_id for row in new_events_df.collect()) == [*"abcd"]


def test_lead_key_lookup_does_not_shuffle_lead_id(spread_spark, tmp_path):
    warehouse = Warehouse(spread_spark, str(tmp_path))
    events_df = create_events_df(spread_spark, [*"ab"])
    members = Members(events_df)
    leads = add_members(warehouse, members, get_star_state(warehouse))
    keys_df = with_stored_keys(warehouse, events_df, members, leads).select(
        "event_id", "lead_sk"
    )
    shuffles = get_shuffle_columns(keys_df)
    assert shuffles and not any("lead_id" in columns for columns in shuffles)


@pytest.mark.parametrize("collide", [False, True])
def test_lead_key_lookup_handles_hash_collisions(
    spread_spark, tmp_path, monkeypatch, collide
):
    if collide:
        monkeypatch.setattr(F, "xxhash64", lambda column: F.length(column).cast("long"))
    warehouse = Warehouse(spread_spark, str(tmp_path))
    duplicate_lead = (3, "L2", None, DAY, MAX_TIMESTAMP, True)
    expired_lead = (4, "L4", None, DAY, DAY, False)
    existing_df = create_df(
        spread_spark,
        schemas.DIM_LEAD,
        [*make_current_leads(1, 2), duplicate_lead, expired_lead],
    )
    warehouse.dim_lead.append(existing_df)
    extend_star(
        warehouse,
        create_events_df(spread_spark, ["L2", "L4", None, "L9", *["L1"] * 50]),
    )
    (new_lead,) = warehouse.dim_lead.read().where("lead_sk > 4").collect()
    lead_keys = [
        fact.lead_sk for fact in warehouse.fact.read().sort("event_id").collect()
    ]
    assert new_lead.lead_id == "L9" and lead_keys == [
        2,
        None,
        None,
        new_lead.lead_sk,
        *[1] * 50,
    ]


def test_tables_and_published_output_use_zstd_compression(warehouse, tmp_path):
    feed = write_csv_feed(tmp_path / "feed.csv", *EXAMPLE_FEED)
    refresh_dashboard(
        warehouse, feed, Folder(warehouse.spark, str(tmp_path / "dashboard"))
    )
    assert (
        read_parquet_codecs(tmp_path / "warehouse")
        == read_parquet_codecs(tmp_path / "dashboard")
        == {"ZSTD"}
    )


def test_publish_respects_session_compression_codec(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    publish_parquet(session.range(3), Folder(session, str(tmp_path / "rows")))
    assert read_parquet_codecs(tmp_path) == {"SNAPPY"}
