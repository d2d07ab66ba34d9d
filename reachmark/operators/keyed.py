"""Skew-tolerant joins, deduplication and upserts by key."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.functions.values import ColumnOrName
from reachmark.sources.scratch import materialize

# Session config: minimum size of the stored keys, in bytes, for ``prefilter_by_keys`` to apply.
NARROW_FROM_SETTING = "spark.reachmark.narrowFromBytes"
_NARROW_FROM_DEFAULT = 256 * 2**20
MAX_BROADCAST_KEYS = 4_000_000
MAX_BROADCAST_ROWS = 500_000

# A lazily evaluated upper bound on a batch's row count.
RowBound = Callable[[], int]


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and nothing downstream relies on the join's partitioning. An aggregation on the
    same key before or after the join would prevent that. A null-safe join hashes its keys
    differently from an aggregation, so it always gets its own shuffles and stays splittable.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count ``rows`` and add a broadcast hint if small. Input should be narrow and materialized."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without triggering a Spark job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def prefilter_by_keys(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    row_bound: RowBound | None = None,
) -> DataFrame:
    """Return a superset of the stored rows whose key appears in the batch.

    Avoids shuffling a large history table to join it with a small batch. If the batch has few
    enough keys, they are broadcast as 8-byte hashes to filter the scan; otherwise this is a no-op.
    The batch is counted unless ``row_bound`` supplies an upper bound on its row count.
    """
    use_prefilter = _should_prefilter(stored, batch, keys, row_bound)
    return _semi_join_on_key_hash(stored, batch, keys) if use_prefilter else stored


def _should_prefilter(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], row_bound: RowBound | None
) -> bool:
    min_bytes = int(
        stored.sparkSession.conf.get(NARROW_FROM_SETTING, str(_NARROW_FROM_DEFAULT))
    )
    if estimate_size_bytes(stored.select(*keys)) < min_bytes:
        return False
    return (row_bound or batch.count)() <= MAX_BROADCAST_KEYS


def _semi_join_on_key_hash(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    hashes = batch.select(F.xxhash64(*keys).alias("_hash"))
    return stored.join(
        F.broadcast(hashes), F.xxhash64(*keys) == F.col("_hash"), "left_semi"
    )


def semi_join_batch(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the stored rows whose key appears in the batch."""
    return lookup(
        prefilter_by_keys(stored, batch, keys),
        batch.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def anti_join_stored(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    row_bound: RowBound | None = None,
) -> DataFrame:
    """Return batch rows whose key is not stored. See ``prefilter_by_keys`` for ``row_bound``."""
    if _should_prefilter(stored, batch, keys, row_bound):
        batch = materialize(batch)
        stored = _semi_join_on_key_hash(stored, batch, keys)
    return batch.join(stored, list(keys), "left_anti")


def _dedupe_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    payload = F.struct(*[name for name in rows.columns if name not in keys])
    deduped = rows.groupBy(*keys).agg(
        agg_fn(payload, F.struct(*order_by)).alias("_row")
    )
    return deduped.selectExpr(
        *[name if name in keys else f"_row.{name}" for name in rows.columns]
    )


def dedupe_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending order (nulls first).

    Partial aggregation means each task shuffles one row per key, however many duplicates it holds.
    """
    return _dedupe_by_key(rows, keys, order_by, F.min_by)


def dedupe_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate like ``dedupe_first``, but keep the last row for each key."""
    return _dedupe_by_key(rows, keys, order_by, F.max_by)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_counts(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum count columns across DataFrames into one row per key. Missing counts default to 0."""
    unioned = union_by_name(*dfs)
    count_cols = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *[F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols]
    )


def replace_by_key(
    target: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``rows`` into ``target``, replacing the entire row where the key matches."""
    unioned = union_by_name(
        target.withColumn("_is_new", F.lit(False)),
        rows.select(target.columns).withColumn("_is_new", F.lit(True)),
    )
    return dedupe_last(unioned, keys, ["_is_new"]).drop("_is_new")


def upsert_columns(
    target: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the columns of ``rows`` into ``target`` by key. Nulls overwrite existing values.

    Other target columns are unchanged for existing keys and null for inserted keys.
    """
    update_cols = [name for name in rows.columns if name not in keys]
    merged = target.join(
        rows.select(*keys, F.struct(*update_cols).alias("_new")), list(keys), "full"
    )
    update = F.col("_new")
    return merged.withColumns(
        {
            name: F.when(update.isNotNull(), update[name]).otherwise(F.col(name))
            for name in update_cols
        }
    ).select(target.columns)
