"""Tests comparing sketch estimates with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from reachmark.operators import sketches as operators
from reachmark.queries import sketches
from tests.comparing import connect_duckdb


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return {row[:-1]: row[-1] for row in connection.sql(sql).fetchall()}


def assert_counts_are_close(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )


def test_approx_reach_per_period_is_within_tolerance(spark, data_dir):
    exact_counts = query_exact_values(
        data_dir,
        """
        SELECT campaign_id, grain, period_start, count(DISTINCT lead_id) FROM (
            SELECT *, event_timestamp::DATE AS day, unnest(['DAY', 'MONTH', 'ALL']) AS grain,
                unnest([day, date_trunc('month', day)::DATE, NULL]) AS period_start
            FROM event_feed WHERE lead_id <> '' AND event_timestamp IS NOT NULL
        ) GROUP BY ALL
        """,
    )
    rows = sketches.approx_lead_reach(spark, data_dir).collect()
    assert_counts_are_close({row[:3]: row.approx_leads for row in rows}, exact_counts)


def test_approx_cardinality_per_field_is_within_tolerance(spark, data_dir):
    exact_counts = {}
    for field in operators.TEXT_FIELDS:
        columns = f"delivery_date, '{field}', count(DISTINCT nullif({field}, ''))"
        exact_counts |= query_exact_values(
            data_dir, f"SELECT {columns} FROM event_feed GROUP BY 1"
        )
    rows = sketches.approx_feed_profile(spark, data_dir).collect()
    assert_counts_are_close(
        {row[:2]: row.approx_distinct for row in rows}, exact_counts
    )


def test_approx_lag_percentiles_are_within_rank_tolerance(spark, data_dir):
    lag_expr = "(epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1000000"
    lags_by_day = query_exact_values(
        data_dir,
        f"SELECT ingested_at::DATE, list({lag_expr}) FROM stg_events GROUP BY 1",
    )
    for row in sketches.approx_ingest_lag(spark, data_dir).collect():
        lags = sorted(lags_by_day[row[:1]])
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile / 100 - 0.002) * len(lags)), 1)
            max_rank = min(
                math.ceil((percentile / 100 + 0.002) * len(lags)) + 1, len(lags)
            )
            assert (
                lags[min_rank - 1]
                <= row[f"p{percentile}_seconds"]
                <= lags[max_rank - 1]
            )


def test_frequent_keys_include_heavy_hitters_and_exclude_rare_keys(spark, data_dir):
    exact_counts = {}
    for field in operators.KEY_FIELDS:
        exact_counts |= query_exact_values(
            data_dir, f"SELECT '{field}', {field}, count(*) FROM event_feed GROUP BY 2"
        )
    error_bound = sum(exact_counts.values()) / len(operators.KEY_FIELDS) / 1000
    estimates = {
        row[:2]: row[2]
        for row in sketches.approx_frequent_keys(spark, data_dir).collect()
    }
    assert estimates.keys() >= {
        key
        for key, count in exact_counts.items()
        if key[1] and count >= 2 * error_bound
    }
    for key, estimate in estimates.items():
        assert (
            key[1]
            and exact_counts[key] >= error_bound
            and abs(estimate - exact_counts[key]) <= error_bound
        )


def test_two_stage_merge_retains_heavy_hitter_among_rare_keys(spark, monkeypatch):
    monkeypatch.setattr(operators, "_MERGE_FAN_IN", 2)
    id_expr = F.expr("IF(id % 499 = 0, 'often', IF(id % 1009 = 1, 'less', hex(id)))")
    feed_df = spark.range(600_000, numPartitions=8).select(id_expr.alias("event_id"))
    ((_, value, estimate),) = operators.frequent_keys(feed_df, ["event_id"]).collect()
    assert value == "often" and abs(estimate - 600_000 / 499) < 600


def test_staged_bloom_filter_has_no_false_negatives(spark, data_dir):
    staged_ids = {
        key
        for (key,) in query_exact_values(data_dir, "SELECT event_id, 1 FROM stg_events")
    }
    results = {
        row[1:] for row in sketches.approx_staged_filter(spark, data_dir).collect()
    }
    assert len(results) == len(dict(results))
    assert {might_contain for key, might_contain in results if key in staged_ids} == {
        True
    }
    false_positive_flags = [
        might_contain for key, might_contain in results if key not in staged_ids
    ]
    assert sum(false_positive_flags) <= len(false_positive_flags) / 100 + 5


def test_bloom_filter_uses_one_word_per_four_ids(spark):
    ids_df = spark.range(100_000).select(F.col("id").cast("string").alias("event_id"))
    assert operators.build_bloom_filter(ids_df).count() <= 25_001
