"""Scan documents in size-bounded batches and join metadata to them without shuffling all text."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachmark.llm.texts import Texts, slices_by_size
from reachmark.operators.keyed import lookup
from reachmark.sources.scratch import materialize

# Composite key that identifies a document even when ids are null or duplicated.
KEY = ["doc_id", "text_hash"]

_BATCH_BYTES = 2 * 2**20
_ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# ``split_by_bloom_filter`` broadcasts its filter in 128-byte pages, capped at 64 MB in total.
_PAGE_WORDS = 16
_IDS_PER_PAGE = 24
_MOST_PAGES = 2**19

Columns = Sequence[np.ndarray | pa.Array | pa.ChunkedArray | list]
Batches = Iterator[pa.RecordBatch]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def select_key_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the ``KEY`` columns, ``text`` and any extra column expressions."""
    return docs.select(*_key_columns(), text_or_empty(), *extra_cols)


def make_batch_builder(schema: str) -> Callable[[Columns], pa.Table]:
    """Return a serializable function that builds an Arrow table with ``schema`` from columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema).toNullable())
    return lambda columns: pa.Table.from_arrays(list(columns), schema=arrow_schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session sets a limit."""
    if spark.conf.get(_ARROW_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BYTES_SETTING, str(2 * _BATCH_BYTES))


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in schema order."""
    limit_arrow_batch_size(rows.sparkSession)
    build_table = make_batch_builder(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield from build_table(columns).to_batches()
        # Python workers are reused across tasks and would otherwise hold on to their peak memory.
        for pool in pa.default_memory_pool(), pa.system_memory_pool():
            pool.release_unused()

    return rows.mapInArrow(process_partition, StructType.fromDDL(schema).toNullable())


def split_batches_by_size(batches: Batches, column: str = "text") -> Batches:
    """Split batches so that each holds about 2 MB of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (
            batch[row_slice] for row_slice in slices_by_size(sizes, _BATCH_BYTES)
        )


def map_texts(
    rows: DataFrame,
    func: Callable[[Texts], Columns],
    schema: str,
    keep: Sequence[str],
    column: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns plus the columns that ``func`` computes from each row's text."""

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches, column):
            yield [*(batch[name] for name in keep), *func(Texts.of(batch[column]))]

    passthrough_fields = [
        f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in keep
    ]
    projected = rows.select(*(f"`{name}`" for name in dict.fromkeys([*keep, column])))
    return map_batches(
        projected, process_batches, ", ".join([*passthrough_fields, schema])
    )


def split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches for ``ids`` on ``doc_id``.

    Only the possible matches need to be shuffled for a join with ``ids``. Note that ``ids`` is
    scanned twice. The Bloom filter's size is capped, so with billions of ids it saturates and
    passes every row, which affects performance but not correctness.
    """
    n_pages = min(ids.count() // _IDS_PER_PAGE + 1, _MOST_PAGES)
    id_hash = F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed))

    def hash_to_index(shift: int, size: int) -> Column:
        return F.pmod(F.shiftright(id_hash, shift), F.lit(size)).cast("int")

    page = hash_to_index(24, n_pages)
    word = hash_to_index(18, _PAGE_WORDS)
    one = F.lit(1).cast("long")
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, hash_to_index(shift, 64))
        for shift in (0, 6, 12)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    words = [F.bit_or(F.when(word == i, mask)) for i in range(_PAGE_WORDS)]
    bloom = materialize(
        ids.groupBy(page.alias("_page")).agg(F.array(*words).alias("_bits"))
    )
    probed = docs.join(F.broadcast(bloom), page == F.col("_page"), "left")
    may_match = F.get("_bits", word).bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(may_match).select(docs.columns), probed.where(
        ~may_match
    ).select(docs.columns)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return exactly the documents whose ``doc_id`` is in ``ids``. Null ids never match.

    The Bloom filter's false positives are found using ids alone and used to build a second filter.
    Only the few documents that pass both filters are shuffled for an exact check.
    """
    candidates, _ = split_by_bloom_filter(docs, ids)
    false_positives = materialize(
        candidates.select("doc_id").join(ids, "doc_id", "left_anti")
    )
    unconfirmed, confirmed = split_by_bloom_filter(candidates, false_positives, seed=1)
    return confirmed.unionByName(unconfirmed.join(ids, "doc_id", "left_semi"))


def hash_sample(rows: DataFrame, limit: int, hash_col: Column) -> DataFrame:
    """Materialize up to ``limit`` rows with the smallest values of the 64-bit ``hash_col``.

    Rows far above the expected cutoff are filtered out first; otherwise every task would send
    ``limit`` rows.
    """
    fraction = (2 * limit + 100) / max(rows.count(), 1)
    candidates = rows.where(hash_col <= (fraction - 0.5) * 2.0**64)
    return materialize(candidates.orderBy(hash_col, *rows.columns).limit(limit))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Hash-sample up to ``limit`` label rows that have a matching document and attach its
    ``text``. If several texts share an id, the first in sort order is used."""
    docs = select_id_and_text(docs)
    matched_labels = materialize(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled = hash_sample(matched_labels, limit, F.xxhash64("doc_id"))
    texts = (
        split_by_bloom_filter(docs, sampled)[0]
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
    )
    return texts.join(F.broadcast(sampled), "doc_id")


def _pack_rows_with_key(docs: DataFrame) -> DataFrame:
    return docs.select(*_key_columns(), F.struct("*").alias("row"))


def drop_rejected(
    docs: DataFrame, decisions: DataFrame, once: bool = False
) -> DataFrame:
    """Drop documents whose ``KEY`` has any decision where ``kept`` is false, keeping all columns.

    If ``once`` is set, also deduplicate rows with the same id and text.
    """
    per_key = decisions.groupBy(*KEY).agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = materialize(
        per_key.where(~F.col("kept") | (F.lit(once) & (F.col("rows") > 1)))
    )
    candidates, unaffected = split_by_bloom_filter(
        _pack_rows_with_key(docs), affected_keys
    )
    retained = lookup(candidates, affected_keys.where(~F.col("kept")), KEY, "left_anti")
    if once:
        retained = retained.groupBy(*KEY).agg(
            F.min_by("row", F.to_json("row")).alias("row")
        )
    return retained.unionByName(unaffected).select("row.*")


def replicate_rows(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each document by the ``copies`` count for its ``KEY``, keeping all columns."""
    per_key = copy_counts.groupBy(*KEY).agg(F.max("copies").alias("copies"))
    affected_keys = materialize(per_key.where("copies != 1"))
    candidates, unaffected = split_by_bloom_filter(
        _pack_rows_with_key(docs), affected_keys
    )
    repeat_expr = F.explode(
        F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)).cast("int"))
    )
    repeated = lookup(candidates, affected_keys, KEY).select("row", repeat_expr)
    return repeated.select("row").union(unaffected.select("row")).select("row.*")
