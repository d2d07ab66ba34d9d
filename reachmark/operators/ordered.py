"""Skew-tolerant window functions for keys that may be too large for one task.

A regular window sends all of a key's rows to one task. Here the rows are first range-partitioned by
key and sort order into *slices* of roughly equal size, so a hot key spans many slices. The window
runs within each slice, and only one or two rows per slice are combined across slice boundaries.
Results are exact regardless of how rows are distributed over keys and time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmark.functions.values import ColumnOrName, column
from reachmark.operators.keyed import lookup
from reachmark.sources.scratch import materialize

SLICE = "_slice"

# ``monotonically_increasing_id`` stores the row index within a partition in its low 33 bits.
_ROWS_PER_PARTITION = 2**33

Keys = Sequence[str]
Order = Sequence[ColumnOrName]


def with_range_slice(rows: DataFrame, keys: Keys, order_by: Order) -> DataFrame:
    """Range-partition the rows and add the partition id as column ``SLICE``.

    Range boundaries are resampled on every evaluation, so materialize the result before using it
    more than once in a plan.
    """
    return rows.repartitionByRange(*keys, *order_by).withColumn(
        SLICE, F.spark_partition_id()
    )


def with_previous(
    rows: DataFrame, name: str, value: ColumnOrName, keys: Keys, order_by: Order
) -> DataFrame:
    """Add the previous row's ``value`` per key (``lag``); null for the first row."""
    return _with_adjacent_value(rows, name, value, keys, order_by, F.lag)


def with_next(
    rows: DataFrame, name: str, value: ColumnOrName, keys: Keys, order_by: Order
) -> DataFrame:
    """Add the next row's ``value`` per key (``lead``); null for the last row."""
    return _with_adjacent_value(rows, name, value, keys, order_by, F.lead)


def with_running_total(
    rows: DataFrame, name: str, value: ColumnOrName, keys: Keys, order_by: Order
) -> DataFrame:
    """Add the running sum of ``value`` per key, including the current row."""

    def add_ignoring_nulls(prefix_sum: Column, local_sum: Column) -> Column:
        return F.coalesce(prefix_sum + local_sum, prefix_sum, local_sum)

    return _with_running_aggregate(
        rows, name, value, keys, order_by, F.sum, add_ignoring_nulls
    )


def with_running_max(
    rows: DataFrame, name: str, value: ColumnOrName, keys: Keys, order_by: Order
) -> DataFrame:
    """Add the running maximum of ``value`` per key, including the current row."""
    return _with_running_aggregate(rows, name, value, keys, order_by, F.max, F.greatest)


def with_running_min(
    rows: DataFrame, name: str, value: ColumnOrName, keys: Keys, order_by: Order
) -> DataFrame:
    """Add the running minimum of ``value`` per key, including the current row."""
    return _with_running_aggregate(rows, name, value, keys, order_by, F.min, F.least)


def with_row_number(
    rows: DataFrame, name: str, keys: Keys, order_by: Order
) -> DataFrame:
    """Add a 64-bit row number per key, starting at 1."""
    return with_running_total(rows, name, F.lit(1), keys, order_by)


def with_surrogate_keys(
    rows: DataFrame, name: str, order_by: Order, offset: int
) -> DataFrame:
    """Sort the rows and assign consecutive surrogate keys starting at ``offset + 1``."""
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return with_input_row_number(sorted_rows, name, F.spark_partition_id(), offset)


def with_sparse_surrogate_keys(
    rows: DataFrame, name: str, order_by: Order, offset: int, max_rows: int
) -> DataFrame:
    """Assign keys like ``with_surrogate_keys``, but with gaps and without a checkpoint.

    Each task reserves ``max_rows`` keys, which must be at least the total row count. ``order_by``
    must define a total order, so that a retried task assigns the same keys.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    key = F.spark_partition_id().cast("long") * max_rows + row_index + offset + 1
    return sorted_rows.select(key.alias(name), *rows.columns)


def with_input_row_number(
    rows: DataFrame, name: str, part: Column, offset: int = 0
) -> DataFrame:
    """Number the rows in input order starting at ``offset + 1``, without shuffling them.

    ``part`` identifies a partition or file that a single task reads in full. Parts are numbered in
    ascending order, and only one offset per part is broadcast.
    """
    indexed = materialize(
        rows.withColumns({"_part": part, "_place": F.monotonically_increasing_id()})
    )
    last_number = offset + F.sum(F.count("*")).over(Window.orderBy("_part"))
    part_offsets = indexed.groupBy("_part").agg(
        (last_number - F.max("_place")).alias("_offset")
    )
    return indexed.join(F.broadcast(part_offsets), "_part").select(
        (F.col("_place") + F.col("_offset")).alias(name), *rows.columns
    )


def _with_adjacent_value(
    rows: DataFrame,
    name: str,
    value: ColumnOrName,
    keys: Keys,
    order_by: Order,
    offset_fn: Callable[[Column], Column],
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped_value = F.struct(column(value).alias("value"))
    indexed = with_range_slice(rows, keys, order_by).withColumns(
        {
            "_place": F.row_number().over(slice_window),
            "_is_last": F.lead(F.lit(0)).over(slice_window).isNull(),
            "_inside": offset_fn(wrapped_value).over(slice_window),
        }
    )
    # The boundary rows of a key's slices share a window partition; interior rows stay per slice.
    interior_slice = F.when((F.col("_place") > 1) & ~F.col("_is_last"), F.col(SLICE))
    boundary_window = Window.partitionBy(*keys, interior_slice).orderBy(SLICE, "_place")
    adjacent_value = F.coalesce(
        "_inside", offset_fn(wrapped_value).over(boundary_window)
    )["value"]
    return indexed.withColumn(name, adjacent_value).drop(
        SLICE, "_place", "_is_last", "_inside"
    )


def _with_running_aggregate(
    rows: DataFrame,
    name: str,
    value: ColumnOrName,
    keys: Keys,
    order_by: Order,
    agg_fn: Callable[[ColumnOrName], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    rows = materialize(with_range_slice(rows, keys, order_by))
    # Only a slice's first key can span earlier slices, so at most one row per slice is broadcast.
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        rows.groupBy(*keys, SLICE)
        .agg(agg_fn(value).alias("_whole"))
        .select(*keys, SLICE, agg_fn("_whole").over(prefix_window).alias("_carried"))
        .where("_carried IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_aggregates = rows.withColumn("_inside", agg_fn(value).over(running_window))
    return (
        lookup(local_aggregates, F.broadcast(prefix_aggregates), [*keys, SLICE])
        .withColumn(name, combine_fn(F.col("_carried"), F.col("_inside")))
        .drop(SLICE, "_carried", "_inside")
    )
