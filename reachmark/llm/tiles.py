"""Pairwise comparison within buckets using bounded-size tiles, and clustering of the matches.

Every item has one primary (``home``) bucket and probes others. Each bucket compares all its rows
with its home rows. A bucket too large for one task is split into a grid of tiles, each pairing a
slice of its rows with a slice of its home rows, so no pair is missed regardless of skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.llm.arrays import changes, run_offsets, segment_sums
from reachmark.llm.corpus import Batches
from reachmark.operators.keyed import lookup
from reachmark.sources.scratch import materialize

_TILE_KEY = ["bucket", "tile"]
# Broadcast the grid sizes of up to this many oversized buckets to avoid shuffling the members.
_BUCKET_COUNT_THRESHOLD = 1_000_000


def partition_into_tiles(members: DataFrame, side: int) -> DataFrame:
    """Partition rows with ``bucket``, ``node`` and ``home`` into tiles of about ``side`` squared.

    Within a tile, each query row (``asks``) is to be compared with each candidate row
    (``answers``). Candidates sort first. ``members`` is scanned twice.
    """
    grid_sizes = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / side).alias("_rows"),
        F.greatest(F.ceil(F.count_if("home") / side), F.lit(1)).alias("_columns"),
    )
    oversized_buckets = materialize(grid_sizes.where("_rows > 1"))
    if oversized_buckets.count() <= _BUCKET_COUNT_THRESHOLD:
        oversized_buckets = F.broadcast(oversized_buckets)
    with_grid = members.join(oversized_buckets, "bucket", "left")
    n_rows, n_columns = (F.coalesce(name, F.lit(1)) for name in ("_rows", "_columns"))
    row = F.pmod(F.xxhash64("node"), n_rows)
    column = F.pmod(F.xxhash64("node", F.lit(1)), n_columns)

    row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    column_tiles = F.sequence(column, column + (n_rows - 1) * n_columns, n_columns)
    tiles = F.when(F.col("home") & (n_rows > 1), F.array_union(row_tiles, column_tiles))
    return (
        with_grid.withColumn("tile", F.explode(tiles.otherwise(row_tiles)))
        .select(
            *members.drop("home").columns,
            "tile",
            (F.floor(F.col("tile") / n_columns) == row).alias("asks"),
            (F.col("home") & (F.col("tile") % n_columns == column)).alias("answers"),
        )
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, F.desc("answers"))
    )


def iter_complete_tiles(
    batches: Batches,
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield batches of complete tiles as (rows, tile offsets, candidate count per tile)."""

    def index_tiles(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        offsets = run_offsets(changes(*(rows[name].to_numpy() for name in _TILE_KEY)))
        return rows, offsets, segment_sums(rows["answers"].to_numpy(), offsets)

    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows, offsets, _ = index_tiles(pa.Table.from_batches([*buffered, batch]))
        buffered = rows[offsets[-2] :].to_batches()
        if offsets[-2]:
            yield index_tiles(rows[: offsets[-2]])
    if buffered:
        yield index_tiles(pa.Table.from_batches(buffered))


class UnionFind:
    """Tracks connected nodes within a task, so that it emits one edge per node, not per pair."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes, self._number = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def connect(self, left_idx: np.ndarray, right_idx: np.ndarray) -> None:
        """Union pairs of nodes, given as indices into the array passed to the constructor."""
        left = self._number[left_idx]
        right = self._number[right_idx]
        while (is_disjoint := self._root[left] != self._root[right]).any():
            left = self._root[left[is_disjoint]]
            right = self._root[right[is_disjoint]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each non-root node and its root, the smallest node in its component."""
        leaves = np.flatnonzero(self._root != np.arange(len(self._root)))
        return self._nodes[leaves], self._nodes[self._root[leaves]]


def with_component_min(
    df: DataFrame, components: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Add the minimum ``value`` over the rows whose ``node`` is in the same connected component.

    A node missing from ``components`` is treated as a singleton. ``df`` is scanned twice.
    """
    with_component = lookup(df, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )
    component_min = with_component.groupBy("component").agg(
        F.min(value).alias(output_col)
    )
    return lookup(with_component, component_min, ["component"]).drop("component")
