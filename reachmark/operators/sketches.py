"""Bounded-size sketches that approximate metrics too expensive to compute exactly."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.times import to_day, month_start, seconds_between
from reachmark.functions.values import is_present, null_if_empty
from reachmark.operators.skew import find_hot_keys

TEXT_FIELDS = ("event_id", "lead_id", "campaign_id", "event_type")
KEY_FIELDS = ("event_id", "lead_id", "campaign_id")

# 2 ** 14 HyperLogLog registers: at most 16 kB per sketch and a standard error of 0.8%.
_HLL_BITS = 14

# The relative rank error of a quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# At this capacity, the count error of a frequent-item sketch is below 0.03% of all rows.
_ITEMS_TRACKED = 10_000
_MERGE_FAN_IN = 512

# Blocked Bloom filter: six bits per id in one 64-bit word give a 0.4% false positive rate.
_IDS_PER_WORD = 4
_BITS_PER_ID = 6


def reach_sketches(feed: DataFrame) -> DataFrame:
    """Compute the exact ``feed_rows`` and a HyperLogLog ``lead_sketch`` per campaign and day."""
    return (
        feed.where(is_present("lead_id") & F.col("event_timestamp").isNotNull())
        .groupBy("campaign_id", to_day("event_timestamp").alias("event_date"))
        .agg(
            F.count("*").alias("feed_rows"),
            F.hll_sketch_agg("lead_id", _HLL_BITS).alias("lead_sketch"),
        )
    )


def lead_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct leads per campaign at DAY, MONTH and ALL grain from ``reach_sketches``."""
    periods = F.create_map(
        *(F.lit("DAY"), F.col("event_date")),
        *(F.lit("MONTH"), month_start("event_date")),
        *(F.lit("ALL"), F.lit(None)),
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("campaign_id", "grain", "period_start")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("lead_sketch")).alias("approx_leads"),
        )
    )


def feed_profile(feed: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Profile text fields per delivery: null/empty counts, max length and estimated cardinality."""

    def profile_field(field: str) -> Column:
        cardinality = F.hll_sketch_estimate(
            F.hll_sketch_agg(null_if_empty(field), _HLL_BITS)
        )
        return F.struct(
            F.lit(field).alias("field_name"),
            F.count("*").alias("feed_rows"),
            F.count_if(F.col(field).isNull()).alias("null_rows"),
            F.count_if(F.col(field) == "").alias("empty_rows"),
            F.max(F.length(field)).alias("max_length"),
            cardinality.alias("approx_distinct"),
        )

    profiles = feed.groupBy("delivery_date").agg(
        F.array(*map(profile_field, fields)).alias("profiles")
    )
    return profiles.select("delivery_date", F.inline("profiles"))


def ingest_lag(
    staging: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Summarize lag in seconds per ingest date: exact min/max and approximate percentiles."""
    lags = staging.select(
        to_day("ingested_at").alias("ingest_date"),
        seconds_between("event_timestamp", "ingested_at").alias("lag"),
    )
    fractions = [percentile / 100 for percentile in percentiles]
    daily_stats = lags.groupBy("ingest_date").agg(
        F.count("*").alias("staged_rows"),
        F.min("lag").alias("min_seconds"),
        F.max("lag").alias("max_seconds"),
        F.percentile_approx("lag", fractions, _QUANTILE_ACCURACY).alias("quantiles"),
    )
    return daily_stats.withColumns(
        {
            f"p{percentile}_seconds": F.col("quantiles")[i]
            for i, percentile in enumerate(percentiles)
        }
    ).drop("quantiles")


def frequent_keys(
    feed: DataFrame, fields: Sequence[str] = KEY_FIELDS, min_support: float = 0.0015
) -> DataFrame:
    """Return each field's values whose estimated fraction of feed rows is at least ``min_support``.

    Only sketches are shuffled. They are merged in two stages, so that no task receives a sketch
    from every partition of a very large feed.
    """
    values = feed.unpivot([], list(fields), "field_name", "field_value")
    partial_sketches = (
        values.withColumn(
            "merge_group", F.floor(F.spark_partition_id() / _MERGE_FAN_IN)
        )
        .groupBy("field_name", "merge_group")
        .agg(
            F.count("*").alias("feed_rows"),
            F.expr(f"approx_top_k_accumulate(field_value, {_ITEMS_TRACKED})").alias(
                "sketch"
            ),
        )
    )
    merged = partial_sketches.groupBy("field_name").agg(
        F.sum("feed_rows").alias("feed_rows"),
        F.expr(f"approx_top_k_combine(sketch, {_ITEMS_TRACKED})").alias("sketch"),
    )
    top_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {_ITEMS_TRACKED})"))
    return (
        merged.select(
            "field_name", "feed_rows", top_items.alias("field_value", "approx_rows")
        )
        .where(
            is_present("field_value")
            & (F.col("approx_rows") >= min_support * F.col("feed_rows"))
        )
        .drop("feed_rows")
    )


def _bloom_word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64("event_id"), F.lit(num_words))


def _bloom_bit_mask() -> Column:
    id_hash = F.xxhash64(F.lit("bits"), "event_id")
    positions = [
        F.shiftright(id_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_ID)
    ]
    one = F.lit(1).cast("long")
    bits = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def build_bloom_filter(events: DataFrame) -> DataFrame:
    """Build a Bloom filter of event ids, stored as a table of its non-zero 64-bit words.

    The columns are ``word_no``, ``bits`` and the filter's size in ``words``. As a table, the filter
    can exceed a single machine's memory and can be probed with a regular join.
    """
    num_words = events.count() // _IDS_PER_WORD + 1
    return events.groupBy(_bloom_word_index(num_words).alias("word_no")).agg(
        F.bit_or(_bloom_bit_mask()).alias("bits"),
        F.lit(num_words).cast("long").alias("words"),
    )


def probe_bloom_filter(
    events: DataFrame, bloom_filter: DataFrame, row_id: str = "feed_seq"
) -> DataFrame:
    """Add ``maybe_staged``: true for every id in the Bloom filter, with rare false positives."""
    (num_words,) = bloom_filter.select("words").first() or (1,)
    probes = events.withColumn("word_no", _bloom_word_index(num_words))
    joined = find_hot_keys(probes, "word_no").lookup(probes, bloom_filter, row_id)
    mask = _bloom_bit_mask()
    return joined.select(
        *events.columns,
        F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_staged"),
    )
