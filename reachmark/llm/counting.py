"""Count hashed keys across the corpus and return the totals to the documents that contain them.

Emitting one row per n-gram would shuffle many times the corpus size. Instead, documents are
partitioned once into *blocks* of a few megabytes. Each block counts its keys locally and sends them
in packed messages (the ``parcel`` column) to the *shards* that own them. Each shard sums the counts
and responds in request order. No counts are broadcast.

With many blocks, messages would shrink to single keys, and every block would send a hot key to the
same shard. Each sender's fan-out is therefore bounded, and counts are summed in levels, as in a
tree aggregate: each level merges more blocks over a narrower key range.

Block contents depend only on the input rows, never on their order or partitioning, so a retried
task sends the same requests.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachmark.llm.arrays import factorize, lengths_to_offsets
from reachmark.llm.corpus import Columns, make_batch_builder, select_id_and_text
from reachmark.llm.texts import Texts
from reachmark.operators.keyed import union_by_name
from reachmark.sources.scratch import materialize

# With 4 MB blocks, one level handles 4 GB of text, two handle 4 TB and three handle 4 PB.
FAN_OUT = 1024

_PARCELS = "sender int, receiver int, n_keys int, parcel binary"
_ORDER = [("doc_id", "ascending"), ("text", "ascending")]

# A function that processes one block or shard and yields its output in one or more batches.
Task = Callable[..., Iterable[Columns]]


class DocumentBlock:
    """The documents in one block, sorted by ascending id (nulls last) and then by text.

    ``marked`` flags the documents whose id was marked. ``totals`` holds one matrix per earlier
    count, with a column for each key in this block and a row for each counter.
    """

    def __init__(self, block_id: int, rows: pa.Table) -> None:
        is_marker = rows["text"].is_null()
        docs = rows.filter(pc.invert(is_marker)).sort_by(_ORDER)
        marked_ids = rows["doc_id"].filter(is_marker).combine_chunks()
        self.number = block_id
        self.totals: list[np.ndarray] = []
        self.doc_ids = docs["doc_id"].combine_chunks()
        self.texts = Texts.of(docs["text"])
        self.marked = pc.is_in(self.doc_ids, marked_ids, skip_nulls=True).to_numpy(
            zero_copy_only=False
        )


@dataclass(frozen=True)
class KeyTotals:
    """The result of one corpus-wide count, with ``tallies`` counters per key."""

    parcels: DataFrame
    tallies: int


class BlockedCorpus:
    """A corpus partitioned into blocks. All uses within a query share one shuffle of the text.

    Rows are hash-partitioned by id. An id is skewed (``crowded``) if it has multiple rows that
    together exceed the block size; those rows are range-partitioned into overflow blocks. All null
    ids are treated as a single id.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int, marked: DataFrame | None = None
    ) -> None:
        rows = select_id_and_text(docs)
        is_skewed = (F.sum(_row_bytes()) > block_bytes) & (F.count("*") > 1)
        id_sizes = rows.groupBy("doc_id").agg(
            F.sum(_row_bytes()).alias("n"), is_skewed.alias("crowded")
        )
        skewed_id = F.when(F.col("crowded"), F.col("doc_id")).alias("crowded_id")
        sizes = materialize(
            id_sizes.groupBy("crowded", skewed_id).agg(F.sum("n").alias("n"))
        )
        bytes_by_skew = dict(sizes.groupBy("crowded").sum("n").collect())
        self._count = max(1, math.ceil(bytes_by_skew.get(False, 0) / block_bytes))
        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(self._count)).cast("int")

        markers = (
            []
            if marked is None
            else [marked.select(F.col("doc_id").cast("long")).dropna()]
        )
        overflow = []
        if True in bytes_by_skew:
            skewed_ids = F.broadcast(sizes.where("crowded").select("crowded_id"))
            join_cond = F.col("doc_id").eqNullSafe(F.col("crowded_id"))
            runs = _assign_ordered_blocks(
                rows.join(skewed_ids, join_cond, "left_semi"), block_bytes, self._count
            )
            rows = rows.join(skewed_ids, join_cond, "left_anti")
            self._count += math.ceil(bytes_by_skew[True] / block_bytes)
            texts = F.explode(F.array_repeat("text", F.col("copies"))).alias("text")
            assignments = runs.select("doc_id", "receiver").distinct()
            overflow = [runs.select("doc_id", texts, "receiver")]
            overflow += [
                assignments.join(marked_ids, "doc_id", "left_semi")
                for marked_ids in markers
            ]
        self._rows = union_by_name(
            union_by_name(rows, *markers).withColumn("receiver", block_id), *overflow
        )

    def map(
        self, task: Task, schema: str, given: Sequence[KeyTotals] = ()
    ) -> DataFrame:
        """Apply ``task`` to each block, with the ``given`` totals loaded into ``block.totals``."""
        counters_per_key = [totals.tallies for totals in given]

        def run_with_totals(
            block: DocumentBlock, messages: pa.Table
        ) -> Iterable[Columns]:
            for i, n_counters in enumerate(counters_per_key):
                count_messages = messages.filter(pc.equal(messages["count_no"], i))
                block.totals.append(
                    _unpack_messages(count_messages.sort_by("sender"), n_counters)
                )
            return task(block)

        if not given:
            return self.deliver(task, schema)
        responses = (
            totals.parcels.withColumn("count_no", F.lit(i))
            for i, totals in enumerate(given)
        )
        return self.deliver(run_with_totals, schema, union_by_name(*responses))

    def deliver(
        self, task: Task, schema: str, messages: DataFrame | None = None
    ) -> DataFrame:
        """Apply ``task`` to each block and any ``messages`` whose ``receiver`` is that block."""

        def process_block(
            block_id: int, rows: pa.Table, *received: pa.Table
        ) -> Iterable[Columns]:
            block = DocumentBlock(block_id, rows)
            return task(block, *received) if len(block.texts) else ()

        return _apply_by_receiver(process_block, schema, self._rows, messages)

    def count(
        self,
        count_keys: Callable[[DocumentBlock], tuple[np.ndarray, np.ndarray]],
        tallies: int,
        given: Sequence[KeyTotals] = (),
    ) -> KeyTotals:
        """Sum the per-block counts from ``count_keys`` across the corpus.

        ``count_keys`` must return the block's distinct, uniformly distributed, unsigned 64-bit keys
        in ascending order, and a matrix of their counts with ``tallies`` rows.
        """
        n_levels = next(depth for depth in count(1) if FAN_OUT**depth >= self._count)
        first_level = _ShardLevel(
            0, n_levels, math.ceil(self._count ** (1 / n_levels)), tallies
        )
        requests = self.map(
            lambda block: first_level.ask(block.number, *count_keys(block)),
            _PARCELS,
            given,
        )
        return KeyTotals(first_level.answers(requests), tallies)


@dataclass(frozen=True)
class _ShardLevel:
    """One level of the aggregation tree. A shard id has one base-``fan_out`` digit per level.

    A key is routed to the sender's id with this level's digit replaced by the key's digit.
    """

    number: int
    levels: int
    fan_out: int
    tallies: int

    def ask(
        self, sender: int, keys: np.ndarray, counts: np.ndarray
    ) -> Iterable[Columns]:
        """Yield the request messages for this level's shards. Keys are delta-encoded."""
        place_value = self.fan_out**self.number
        digits = ((keys >> 32) * (place_value * self.fan_out) >> 32).astype(
            np.int64
        ) % self.fan_out
        digits, starts, n_keys = np.unique(
            digits, return_index=True, return_counts=True
        )
        deltas = np.diff(keys, prepend=keys[:1])
        deltas[starts] = keys[starts]
        receivers = (
            sender + (digits - sender // place_value % self.fan_out) * place_value
        )
        yield _pack_messages(
            sender, receivers, n_keys, np.vstack([deltas.view(np.int64), counts])
        )

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one response of corpus-wide totals per request, addressed to its sender."""
        if self.number + 1 == self.levels:
            return _apply_by_receiver(self._answer, _PARCELS, requests)
        parent = _ShardLevel(self.number + 1, self.levels, self.fan_out, self.tallies)
        forwarded = _apply_by_receiver(
            lambda shard, received: parent.ask(shard, *self._merged(received)[:2]),
            _PARCELS,
            requests,
        )
        return _apply_by_receiver(
            self._answer, _PARCELS, requests, parent.answers(forwarded)
        )

    def _merged(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct keys, their summed counts, and each entry's index into those keys."""
        (deltas, *counts), n_keys = (
            _unpack_messages(requests, 1 + self.tallies),
            requests["n_keys"].to_numpy(),
        )
        prefix_sums = np.cumsum(deltas)
        keys = prefix_sums - np.repeat(
            (prefix_sums - deltas)[lengths_to_offsets(n_keys)[:-1]], n_keys
        )
        distinct, key_indices = factorize(keys.view(np.uint64))
        return (
            distinct,
            np.array([np.bincount(key_indices, row) for row in counts], np.int64),
            key_indices,
        )

    def _answer(
        self, shard: int, requests: pa.Table, parent_responses: pa.Table | None = None
    ) -> Iterable[Columns]:
        _, totals, key_indices = self._merged(requests)
        if parent_responses is not None:
            totals = _unpack_messages(parent_responses.sort_by("sender"), self.tallies)
        senders, n_keys = (requests[name].to_numpy() for name in ("sender", "n_keys"))
        yield _pack_messages(shard, senders, n_keys, totals.take(key_indices, axis=1))


def _row_bytes() -> Column:
    return F.octet_length("text").cast("long") + 16


def _assign_ordered_blocks(
    rows: DataFrame, block_bytes: int, first_block: int
) -> DataFrame:
    """Fill blocks in id and text order, returning each distinct row's ``copies`` per ``receiver``.

    For two rows with the same id, the one whose text sorts first is never in a later block.
    """
    partitioned = (
        rows.groupBy("doc_id", "text").count().repartitionByRange("doc_id", "text")
    )
    distinct = materialize(partitioned.withColumn("part", F.spark_partition_id()))
    run_bytes = _row_bytes() * F.col("count")
    partition_bytes = dict(distinct.groupBy("part").agg(F.sum(run_bytes)).collect())
    offsets = lengths_to_offsets(
        [partition_bytes.get(i, 0) for i in range(max(partition_bytes) + 1)]
    ).tolist()
    cumulative_bytes = F.sum(run_bytes).over(
        Window.partitionBy("part").orderBy("doc_id", "text")
    )
    with_start = distinct.withColumn(
        "start", F.lit(offsets)[F.col("part")] + cumulative_bytes - run_bytes
    )

    def count_copies_before(block: Column) -> Column:
        capacity = F.ceil((block * block_bytes - F.col("start")) / _row_bytes())
        return F.least(F.greatest(capacity, F.lit(0)), F.col("count"))

    block_bounds = (
        F.floor(offset / block_bytes)
        for offset in (F.col("start"), F.col("start") + run_bytes)
    )
    block = F.col("block")
    runs = with_start.withColumn("block", F.explode(F.sequence(*block_bounds))).select(
        "doc_id",
        "text",
        (block + first_block).cast("int").alias("receiver"),
        (count_copies_before(block + 1) - count_copies_before(block))
        .cast("int")
        .alias("copies"),
    )
    n_blocks = math.ceil(offsets[-1] / block_bytes)
    return materialize(runs.where("copies > 0").repartition(n_blocks, "receiver"))


def _apply_by_receiver(
    task: Task, schema: str, rows: DataFrame, messages: DataFrame | None = None
) -> DataFrame:
    """Call ``task`` with each ``receiver``, its rows and, if given, its cogrouped ``messages``."""
    build_table = make_batch_builder(schema)
    empty_columns = [[]] * len(StructType.fromDDL(schema))

    def process_group(key: tuple, *tables: pa.Table) -> pa.Table:
        return pa.concat_tables(
            map(build_table, [empty_columns, *task(key[0].as_py(), *tables)])
        )

    # Fresh attribute ids avoid ambiguous columns when the messages are derived from the same rows.
    groups = rows.toDF(*rows.columns).groupBy("receiver")
    if messages is None:
        return groups.applyInArrow(lambda key, group: process_group(key, group), schema)
    cogrouped = groups.cogroup(messages.groupBy("receiver"))
    return cogrouped.applyInArrow(
        lambda key, group, received: process_group(key, group, received), schema
    )


def _pack_messages(
    sender: int, receivers: np.ndarray, n_keys: np.ndarray, matrix: np.ndarray
) -> Columns:
    """Split an integer matrix by column into one byte-shuffled, compressed message per receiver."""
    codec = pa.Codec("zstd", 1)
    offsets = lengths_to_offsets(n_keys).tolist()
    byte_planes = (
        matrix.astype("<i8", copy=False).view(np.uint8).reshape(*matrix.shape, 8)
    )
    payloads = [
        codec.compress(
            byte_planes[:, start:end].transpose(0, 2, 1).tobytes(), asbytes=True
        )
        for start, end in zip(offsets, offsets[1:])
    ]
    return np.full(len(receivers), sender), receivers, n_keys, payloads


def _unpack_messages(messages: pa.Table, n_rows: int) -> np.ndarray:
    """Decompress the messages and concatenate their columns into a single matrix."""
    codec = pa.Codec("zstd")
    offsets = lengths_to_offsets(messages["n_keys"].to_numpy()).tolist()
    matrix = np.empty((n_rows, offsets[-1]), "<i8")
    byte_planes = (
        matrix.view(np.uint8).reshape(n_rows, offsets[-1], 8).transpose(0, 2, 1)
    )
    for payload, start, end in zip(
        Texts.of(messages["parcel"]).to_list(), offsets, offsets[1:]
    ):
        decompressed = codec.decompress(payload, n_rows * 8 * (end - start))
        byte_planes[:, :, start:end] = np.frombuffer(decompressed, np.uint8).reshape(
            n_rows, 8, -1
        )
    return matrix
