"""Test physical plans for column pruning, predicate pushdown, shuffles and skew handling."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.functions.events import EVENT_TYPES
from reachmark.operators import keyed
from reachmark.operators.dimensions import with_dimension_keys
from reachmark.operators.risk import risk_scores
from reachmark.operators.skew import HotKeys, find_hot_keys
from reachmark.operators.versions import lookup_as_of
from reachmark.reports import accounts, funnels, lifecycle
from reachmark.schemas import DIM_CAMPAIGN, STAGING
from reachmark.sources.feeds import ParquetFeed
from reachmark.sources.literals import create_empty_df
from reachmark.sources.scratch import materialize
from reachmark.sources.warehouse import Warehouse, dataset_path, read_table
from tests.building import ts, write_csv_feed, create_df
from tests.comparing import physical_plan, collect_sorted_rows


def final_plan(df: DataFrame) -> str:
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def test_risk_model_prunes_columns_and_aggregates_before_window(spark, sample_dir):
    plan = physical_plan(risk_scores(read_table(spark, sample_dir, "fct_agent_events")))
    assert "ReadSchema: struct<date_sk:int,event_type:string>" in plan
    assert plan.index("Window") < plan.index("partial_count")
    assert plan.count("Exchange") == 2


def test_watermark_filter_is_pushed_down_to_scan(spark, sample_dir):
    batch_df = ParquetFeed(dataset_path(sample_dir, "event_feed")).read(
        spark, ts("2024-04-01")
    )
    assert "Or(IsNull(event_timestamp),GreaterThan(event_timestamp" in physical_plan(
        batch_df
    )


def test_filters_do_not_duplicate_csv_parsing(spark, tmp_path):
    df = (
        write_csv_feed(tmp_path / "feed.csv")
        .scan(spark)
        .where("reason IS NULL AND lead_id != 'x'")
    )
    assert physical_plan(df).count("RLIKE(line_text") == 1


@pytest.mark.parametrize("broadcast_keys", [keyed.MAX_BROADCAST_KEYS, 0])
def test_anti_join_does_not_shuffle_existing_ids(
    spread_spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", broadcast_keys)
    warehouse = Warehouse(spread_spark, str(tmp_path))
    warehouse.create_tables()
    batch_df = create_df(spread_spark, STAGING, [(f"id-{i}",) for i in range(50)])
    warehouse.staging.append(batch_df)
    plan = final_plan(
        keyed.anti_join_stored(warehouse.staging.read(), batch_df, ["event_id"])
    )
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1


@pytest.fixture(scope="module")
def hot_tables(spark):
    """Return fact and lead DataFrames where one lead has a third of the fact rows.

    Automatic broadcast joins are disabled so that only AQE can handle the skew.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    fact_df = session.range(120_000, numPartitions=8).selectExpr(
        "id AS event_sk",
        "hex(id) AS event_id",
        "nullif(IF(id % 3 = 0, 0, id % 9001), 1) AS lead_sk",
        "id % 7 AS campaign_sk",
        "id % 11 AS agent_sk",
        f"array{EVENT_TYPES}[int(id % 5)] AS event_type",
        "timestamp_micros(shiftright(xxhash64(id), 24))::TIMESTAMP_NTZ AS event_timestamp",
    )
    leads_df = session.range(9001).selectExpr(
        "id AS lead_sk",
        "nullif(hex(id), '') AS lead_id",
        "'Unknown' AS target_segment",
        "TIMESTAMP_NTZ '1970-01-01' AS valid_from",
        "TIMESTAMP_NTZ '9999-01-01' AS valid_to",
        "true AS is_current",
    )
    return fact_df, leads_df


@pytest.mark.parametrize("report", [funnels.lead_funnel, funnels.invite_cohorts])
def test_all_joins_on_hot_lead_use_skew_join(hot_tables, report, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 0)
    joins = re.findall(r"SortMergeJoin\S*", final_plan(report(*hot_tables)))
    assert joins and set(joins) == {"SortMergeJoin(skew=true)"}


def test_repeat_invites_aggregates_before_join(hot_tables):
    """Only the last of the three joins processes unaggregated fact rows."""
    plan = final_plan(lifecycle.repeat_invites(*hot_tables))
    assert re.search(r"keys=\[lead_sk#\d+L\], functions=\[partial_count", plan)
    assert re.findall(r"SortMergeJoin\S*", plan)[0] == "SortMergeJoin(skew=true)"


def test_invite_bursts_uses_skew_join_for_hot_agent(hot_tables):
    fact_df = hot_tables[0].withColumns(
        {"agent_sk": F.lit(1), "event_type": F.lit(EVENT_TYPES[0])}
    )
    agents_df = fact_df.sparkSession.range(500).selectExpr(
        "id AS agent_sk", "30 AS daily_invite_limit"
    )
    bursts_df = accounts.invite_bursts(
        materialize(fact_df), materialize(agents_df), timedelta(days=30)
    )
    assert re.findall(r"SortMergeJoin\S*", final_plan(bursts_df)) == [
        "SortMergeJoin(skew=true)"
    ]


def test_lookups_on_hot_lead_use_skew_join(hot_tables):
    fact_df, leads_df = hot_tables
    events_df = fact_df.selectExpr(
        "event_id",
        "event_type",
        "event_timestamp",
        "hex(lead_sk) AS lead_id",
        "'' AS campaign_id",
    )
    campaigns_df = create_empty_df(fact_df.sparkSession, DIM_CAMPAIGN)
    resolved_df = with_dimension_keys(
        events_df, leads_df, campaigns_df, HotKeys("lead_id", {})
    )
    for df in (lookup_as_of(events_df, leads_df), resolved_df):
        assert "SortMergeJoin(skew=true)" in final_plan(df.agg(F.max(F.xxhash64("*"))))


@pytest.mark.parametrize("hot_value", ["7", "NULL"])
def test_salting_reduces_join_skew_and_preserves_rows(spread_spark, hot_value):
    df = spread_spark.range(60_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_value}, id) AS key"
    )
    lookup_df = spread_spark.range(0, 60_000, 7).selectExpr("id AS key", "-id AS value")
    hot_keys = find_hot_keys(df, "key")
    salted_df = hot_keys.lookup(df, lookup_df, "id")
    unsalted_df = keyed.lookup(df, lookup_df, ["key"])

    def get_max_partition_size(joined_df: DataFrame) -> int:
        return max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )

    assert len(hot_keys.pieces) == 1 and collect_sorted_rows(
        salted_df
    ) == collect_sorted_rows(unsalted_df)
    assert (
        get_max_partition_size(salted_df) < 16_000
        and get_max_partition_size(unsalted_df) > 26_000
    )


def test_hot_key_is_detected_after_selective_filter(spread_spark):
    df = (
        spread_spark.range(10**8)
        .where("id % 9973 = 0")
        .selectExpr("IF(id % 3 = 0, 7, id) AS key")
    )
    assert list(find_hot_keys(df, "key").pieces) == [7]
