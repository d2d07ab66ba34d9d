"""Hot key detection and salting for event-level joins.

Adaptive query execution (AQE) splits a join partition only when its compressed size is large, and a
hot key's rows compress very well. Hot keys found by sampling are therefore salted explicitly, and
AQE handles any skew the sample misses. Sampling never affects query results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmark.operators.keyed import estimate_size_bytes, lookup

# Session config: table size, in bytes, above which a table is sampled for hot keys.
SALT_THRESHOLD_SETTING = "spark.reachmark.saltFromBytes"
_DEFAULT_SALT_THRESHOLD_BYTES = 8 * 2**20

MAX_HOT_KEYS = 32

_SAMPLE_BYTES = 2**20
_MIN_SAMPLE_SIZE = 2000
_MIN_KEY_OCCURRENCES = 20
# Hot key threshold and salt bucket size, as fractions of the average partition size.
_HOT_KEY_SIZE_RATIO = 1 / 4
_SALT_BUCKET_SIZE_RATIO = 1 / 32


@dataclass(frozen=True)
class HotKeys:
    """The hot values of column ``key``. ``pieces`` maps each one to its number of salt buckets."""

    key: str
    pieces: dict[object, int]

    @classmethod
    def among(
        cls,
        spark: SparkSession,
        key: str,
        top_counts: Sequence[tuple],
        sample_size: int,
    ) -> "HotKeys":
        """Select hot keys from the top ``(value, count)`` pairs of ``sample_size`` sampled rows."""
        avg_partition_size = sample_size / int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        threshold = max(_HOT_KEY_SIZE_RATIO * avg_partition_size, _MIN_KEY_OCCURRENCES)
        bucket_size = _SALT_BUCKET_SIZE_RATIO * avg_partition_size
        return cls(
            key,
            {
                value: math.ceil(count / bucket_size)
                for value, count in top_counts
                if count > threshold
            },
        )

    def lookup(
        self,
        rows: DataFrame,
        table: DataFrame,
        salt_by: str,
        how: str = "left",
        extra_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``lookup``, salting hot keys by the hash of the high-cardinality column ``salt_by``.

        Only the lookup table's rows for hot keys are replicated, once per salt bucket.
        """
        keys = [self.key, *extra_keys]
        if not self.pieces:
            return lookup(rows, table, keys, how)
        num_buckets = self._pieces_of_row()
        rows = rows.withColumn("_salt", F.pmod(F.hash(salt_by), num_buckets))
        table = table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return lookup(rows, table, [*keys, "_salt"], how).drop("_salt")

    def _pieces_of_row(self) -> Column:
        bucket_counts = [
            F.when(F.col(self.key).eqNullSafe(value), n)
            for value, n in self.pieces.items()
        ]
        return F.coalesce(*bucket_counts, F.lit(1))


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Detect hot values of ``key`` by sampling ``rows``, which should be cheap to scan."""
    return find_hot_keys_by_column(rows, [key])[0]


def find_hot_keys_by_column(
    rows: DataFrame,
    keys: Sequence[str],
    enrich_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> list[HotKeys]:
    """Detect hot keys in several columns from a single sample. See ``find_hot_keys``.

    If a key column comes from another table, pass ``enrich_fn`` to join it to the sample.
    """
    conf = rows.sparkSession.conf
    size_bytes = estimate_size_bytes(rows)
    if size_bytes <= int(
        conf.get(SALT_THRESHOLD_SETTING, str(_DEFAULT_SALT_THRESHOLD_BYTES))
    ):
        return [HotKeys(key, {}) for key in keys]
    top_k_exprs = [f"approx_top_k({key}, {MAX_HOT_KEYS})" for key in keys]
    fraction = _SAMPLE_BYTES / size_bytes
    while True:
        sample = rows.sample(min(1.0, fraction), seed=0)
        sample_size, *top_counts = (
            (enrich_fn(sample) if enrich_fn else sample)
            .selectExpr("count(*)", *top_k_exprs)
            .first()
        )
        if sample_size >= _MIN_SAMPLE_SIZE or fraction >= 1:
            break
        # The size estimate ignores filters, so the sample may be too small. Retry with more rows.
        fraction *= 4 * _MIN_SAMPLE_SIZE / (sample_size + 1)
    return [
        HotKeys.among(rows.sparkSession, *key_and_counts, sample_size)
        for key_and_counts in zip(keys, top_counts)
    ]
