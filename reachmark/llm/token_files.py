"""Write a corpus as entropy-coded token files in document order, and read them back.

A folder holds two Parquet tables, so Spark's commit protocol and file splitting apply on any store:

* ``frequencies``: the global token frequency table used to encode every block;
* ``blocks``: one row per ``rans`` block of about a million tokens, with the ids and lengths of the
  whole documents it contains, its file number and its token offset within that file.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachmark.llm.arrays import flatten_list_array, lengths_to_offsets
from reachmark.llm.corpus import (
    Batches,
    Columns,
    split_batches_by_size,
    select_id_and_text,
    map_batches,
    map_texts,
)
from reachmark.llm.rans import FrequencyTable, decode_block, encode_block
from reachmark.llm.texts import Texts
from reachmark.llm.tokenizing import TOKEN_DTYPE, BatchTokenizer
from reachmark.sources.folders import Folder
from reachmark.sources.scratch import new_scratch_folder

_FREQUENCIES_SCHEMA = "frequencies array<int>"
_BLOCKS_SCHEMA = (
    "file_no int, offset long, n_tokens long, "
    "doc_ids array<long>, lengths array<long>, block binary"
)
# Blocks are already compressed, and small row groups keep reader and writer memory usage low.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 * 2**20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 2**20,
) -> None:
    """Write each row's token ids, then ``end_id``, to a new folder in ascending ``doc_id`` order.

    An empty text produces only ``end_id``. Rows with a null ``doc_id`` sort last, and ties are
    broken by a hash of the tokens.
    """
    spark = docs.sparkSession
    tokenizer = BatchTokenizer(tokenizer_path)
    vocab_size = max(tokenizer.vocabulary_size, end_id + 1)
    narrow = np.min_scalar_type(vocab_size).newbyteorder("<")

    # Stage the token ids: counting and encoding both read them, and tokenization is expensive.
    staging_path = new_scratch_folder(spark, "tokens").path
    tokenize = partial(_tokenize, tokenizer, end_id, narrow)
    tokens = map_texts(
        select_id_and_text(docs), tokenize, "ids binary", keep=["doc_id"]
    )
    tokens = tokens.withColumn("tie", F.xxhash64("ids"))
    tokens.write.option("parquet.block.size", 8 * 2**20).parquet(
        staging_path, compression="zstd"
    )
    tokens = spark.read.schema(tokens.schema).parquet(staging_path)

    table = FrequencyTable.fitted(_count_token_ids(tokens, narrow, vocab_size))
    frequencies = pa.table({"frequencies": [table.frequencies.astype(np.int32)]})
    spark.createDataFrame(frequencies, _FREQUENCIES_SCHEMA).write.parquet(
        (folder / "frequencies").path
    )

    sort_keys = F.asc_nulls_last("doc_id"), "tie"
    sorted_tokens = tokens.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    with_file_no = sorted_tokens.select(
        "doc_id", "ids", F.spark_partition_id().alias("file_no")
    )
    blocks = map_batches(
        with_file_no,
        partial(_write_blocks, table, narrow, block_tokens),
        _BLOCKS_SCHEMA,
    )
    blocks.write.options(**_PARQUET_OPTIONS).parquet((folder / "blocks").path)


def read_token_files(folder: Folder) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset), ``n_tokens``,
    the packed ``token_ids`` and their ``ids_crc32``. A corrupt block fails the job."""
    reader = folder.spark.read
    (frequencies,) = (
        reader.schema(_FREQUENCIES_SCHEMA)
        .parquet((folder / "frequencies").path)
        .first()
    )
    blocks = reader.schema(_BLOCKS_SCHEMA).parquet((folder / "blocks").path)
    file_tokens = F.sum("n_tokens")
    preceding_tokens = F.sum(file_tokens).over(Window.orderBy("file_no")) - file_tokens
    # The single-partition window and the broadcast handle only one row per file.
    file_offsets = blocks.groupBy("file_no").agg(preceding_tokens.alias("before"))
    blocks_with_start = blocks.join(F.broadcast(file_offsets), "file_no").selectExpr(
        "before + offset AS start", "doc_ids", "lengths", "block"
    )
    return map_batches(
        blocks_with_start,
        partial(_read_blocks, FrequencyTable(np.array(frequencies))),
        "doc_id long, start long, n_tokens long, token_ids binary, ids_crc32 long",
    )


def _tokenize(
    tokenizer: BatchTokenizer, end_id: int, narrow: np.dtype, texts: Texts
) -> Columns:
    packed = tokenizer.encode(texts).by_text()
    offsets = packed.offsets // TOKEN_DTYPE.itemsize
    ids = np.insert(packed.data.view(TOKEN_DTYPE).astype(narrow), offsets[1:], end_id)
    offsets = (offsets + np.arange(len(offsets))) * narrow.itemsize
    return [Texts(ids.view(np.uint8), offsets).to_arrow()]


def _count_token_ids(
    tokens: DataFrame, narrow: np.dtype, vocab_size: int
) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches_by_size(batches, "ids"):
            counts += np.bincount(
                Texts.of(batch["ids"]).data.view(narrow), minlength=vocab_size
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        tokens.select("ids"), count_partition, "id long, n long"
    )
    totals = dict(partial_counts.groupBy("id").agg(F.sum("n")).collect())
    return np.array([totals.get(token, 0) for token in range(vocab_size)])


def _split_into_blocks(batches: Batches, block_bytes: int) -> Iterator[pa.Table]:
    """Group rows into blocks in order, ending each after the row that reaches ``block_bytes``."""
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets, start = Texts.of(batch["ids"]).offsets, 0
        while (
            stop := np.searchsorted(offsets, offsets[start] + remaining_bytes)
        ) < len(offsets):
            yield pa.Table.from_batches([*buffered, batch[start:stop]])
            buffered = []
            remaining_bytes = block_bytes
            start = stop
        buffered.append(batch[start:])
        remaining_bytes -= offsets[-1] - offsets[start]
    if remaining_bytes < block_bytes:
        yield pa.Table.from_batches(buffered)


def _write_blocks(
    table: FrequencyTable, narrow: np.dtype, block_tokens: int, batches: Batches
) -> Iterator[Columns]:
    offset = 0
    for rows in _split_into_blocks(batches, block_tokens * narrow.itemsize):
        packed = Texts.of(rows["ids"])
        ids = packed.data.view(narrow)
        lengths = packed.lengths // narrow.itemsize
        location = rows["file_no"][0].as_py(), offset, len(ids)
        row = *location, rows["doc_id"].to_pylist(), lengths, encode_block(ids, table)
        yield [[value] for value in row]
        offset += len(ids)


def _read_blocks(table: FrequencyTable, batches: Batches) -> Iterator[Columns]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        ids = decode_block(row["block"][0].as_py(), table)
        lengths, _ = flatten_list_array(row["lengths"])
        offsets = lengths_to_offsets(lengths)
        packed = Texts(ids.view(np.uint8), offsets * TOKEN_DTYPE.itemsize)
        yield (
            row["doc_ids"].flatten(),
            row["start"][0].as_py() + offsets[:-1],
            lengths,
            packed.to_arrow(),
            [zlib.crc32(document) for document in packed.to_list()],
        )
