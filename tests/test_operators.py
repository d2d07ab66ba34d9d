"""Test the keyed, ordered and graph operators against simple reference implementations."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reachmark.operators import keyed, ordered
from reachmark.operators.graph import connected_components
from tests.building import create_df
from tests.comparing import collect_sorted_rows


def test_lookup_uses_null_safe_equality(spark):
    df = create_df(spark, "key string", [("a",), ("",), (None,), ("b",)])
    lookup_df = create_df(spark, "key string, value int", [("a", 1), (None, 2)])
    expected = [(None, 2), ("", None), ("a", 1), ("b", None)]
    assert collect_sorted_rows(keyed.lookup(df, lookup_df, ["key"])) == expected


def test_dedupe_keeps_whole_rows_with_nulls_first(spark):
    df = create_df(
        spark, "rank int, key int, tag string", [(2, 1, "x"), (None, 1), (3, 1)]
    )
    assert collect_sorted_rows(keyed.dedupe_first(df, ["key"], ["rank"])) == [
        (None, 1, None)
    ]
    assert collect_sorted_rows(keyed.dedupe_last(df, ["key"], ["rank"])) == [
        (3, 1, None)
    ]


def test_upsert_updates_only_source_columns_and_replace_overwrites_rows(spark):
    target_df = create_df(
        spark, "key int, name string, cap int", [(1, "a", 10), (2, "b", 20)]
    )
    updates_df = create_df(spark, "key int, cap int", [(2, None), (3, 30)])
    expected_upserted = [(1, "a", 10), (2, "b", None), (3, None, 30)]
    assert (
        collect_sorted_rows(keyed.upsert_columns(target_df, updates_df, ["key"]))
        == expected_upserted
    )
    replacement_df = updates_df.withColumn("name", F.lit(None).cast("string"))
    expected_replaced = [(1, "a", 10), (2, None, None), (3, None, 30)]
    assert (
        collect_sorted_rows(keyed.replace_by_key(target_df, replacement_df, ["key"]))
        == expected_replaced
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_consecutive_from_offset(spread_spark, partitions):
    df = spread_spark.range(5000).repartition(partitions)
    offset = 2**40
    result_df = ordered.with_surrogate_keys(df, "sk", [F.desc("id")], offset)
    assert list(map(tuple, result_df.collect())) == [
        (offset + i, 5000 - i) for i in range(1, 5001)
    ]


@pytest.mark.parametrize("most_keys, is_filtered", [(10, True), (9, False)])
def test_prefilter_applies_only_within_broadcast_limit(
    spread_spark, monkeypatch, most_keys, is_filtered
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", most_keys)
    existing_df = spread_spark.range(1000)
    batch_df = spread_spark.range(995, 1005)
    assert keyed.prefilter_by_keys(existing_df, batch_df, ["id"]).count() == (
        5 if is_filtered else 1000
    )
    assert collect_sorted_rows(
        keyed.anti_join_stored(existing_df, batch_df, ["id"])
    ) == list(zip(range(1000, 1005)))


@pytest.fixture(scope="module")
def skewed(spread_spark):
    """Return a DataFrame with two hot keys (one null), each spanning several range partitions."""
    rng = random.Random(3)
    rows = [
        (rng.choice([None, None, 7, 7, 7, i % 40]), i, rng.choice([None, i % 11 - 5]))
        for i in range(600)
    ]
    return create_df(spread_spark, "key int, place int, value int", rows)


@pytest.mark.parametrize("direction", [F.asc, F.desc])
@pytest.mark.parametrize(
    "operator, function",
    [
        (ordered.with_previous, F.lag),
        (ordered.with_next, F.lead),
        (ordered.with_running_total, F.sum),
        (ordered.with_running_max, F.max),
        (ordered.with_running_min, F.min),
    ],
)
def test_range_partitioned_windows_match_native_windows(
    skewed, operator, function, direction
):
    window_expr = function("value").over(
        Window.partitionBy("key").orderBy(direction("place"))
    )
    actual_df = operator(skewed, "result", "value", ["key"], [direction("place")])
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        skewed.withColumn("result", window_expr)
    )


def test_row_numbers_are_global_without_partition_key(skewed):
    numbered_df = ordered.with_row_number(skewed, "number", [], ["place"])
    assert collect_sorted_rows(numbered_df, "place", "number") == [
        (i, i + 1) for i in range(600)
    ]


def test_hot_key_spans_multiple_range_partitions(skewed):
    sizes_df = (
        ordered.with_range_slice(skewed, ["key"], ["place"])
        .groupBy("key", ordered.SLICE)
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < skewed.where("key = 7").count() / 2


def test_connected_components_handles_chains_stars_cycles_and_isolated_nodes(spark):
    nodes = random.Random(5).sample(range(-1000, 1000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:697]
    isolated = nodes[697:]
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[0]) for leaf in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
        *zip(isolated, isolated),
    ]
    components_df = connected_components(
        create_df(spark, "source long, target long", edges)
    )
    components = dict(
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(components.values()) == sorted(
        map(sorted, [chain, star, cycle, *zip(isolated)])
    )
    assert all(component_id in members for component_id, members in components.items())
