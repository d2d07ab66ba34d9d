"""Round-trip tests for rANS blocks and token file directories."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from reachmark.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from reachmark.llm.token_files import read_token_files, write_token_files
from reachmark.llm.tokenizing import TOKEN_DTYPE
from reachmark.sources.folders import Folder
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    tokenizer_file,
)


def make_skewed_ids(count: int) -> tuple[np.ndarray, FrequencyTable]:
    ids = np.random.default_rng(count).zipf(1.3, count) % 70_000
    return ids, FrequencyTable.fitted(np.bincount(ids))


@pytest.mark.parametrize(
    "count", [1, 2, 255, 256, 257, 5000, 2**18, 2**18 + 1, 700_001]
)
def test_block_round_trip_preserves_ids(count):
    ids, table = make_skewed_ids(count)
    assert np.array_equal(decode_block(encode_block(ids, table), table), ids)


def test_single_symbol_input_encodes_to_minimal_block():
    ids = np.full(1000, 2)
    table = FrequencyTable.fitted(np.array([0, 0, 1000]))
    block = encode_block(ids, table)
    assert len(block) < 100 and np.array_equal(decode_block(block, table), ids)


def test_block_size_is_near_entropy_and_segments_decode_independently():
    ids, table = make_skewed_ids(10**6)
    block = encode_block(ids, table)
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    assert 8 * len(block) / len(ids) < 1.07 * -(probabilities @ np.log2(probabilities))
    segments = [
        decode_block(block, table, slice(index, index + 1)) for index in range(4)
    ]
    assert np.array_equal(np.concatenate(segments), ids)


def test_rejects_corrupt_blocks_and_mismatched_frequency_tables():
    ids, table = make_skewed_ids(5000)
    block = encode_block(ids, table)
    # Deliberately corrupted inputs: a flipped bit, a truncated block and an empty block.
    for corrupt_block in (
        block[:900] + bytes([block[900] ^ 1]) + block[901:],
        block[:-9],
        b"",
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block, table)
    with pytest.raises(CorruptBlockError):
        decode_block(block, make_skewed_ids(4000)[1])
    with pytest.raises(ValueError, match="no share"):
        encode_block(np.array([0]), FrequencyTable.fitted(np.array([0, 5])))


@pytest.mark.parametrize("block_tokens", [700, 2**20])
def test_token_files_contain_all_documents_in_id_order(
    spread_spark, tmp_path, block_tokens
):
    documents = make_edge_case_documents()
    tokenizer_path = tokenizer_file("byte_bpe_50k")
    folder = Folder(spread_spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    write_token_files(
        create_documents_df(spread_spark, documents[::-1]),
        folder,
        tokenizer_path,
        2,
        block_tokens,
    )

    rows = read_token_files(folder).orderBy("start").collect()
    assert Counter((row.doc_id, row.token_ids) for row in rows) == Counter(
        (
            doc_id,
            np.array([*tokenizer.encode(text or "").ids, 2], TOKEN_DTYPE).tobytes(),
        )
        for doc_id, text in documents
    )
    sorted_ids = sorted(
        (doc_id for doc_id, _ in documents), key=lambda x: (x is None, x or 0)
    )
    assert [row.doc_id for row in rows] == sorted_ids
    lengths = [len(row.token_ids) // 4 for row in rows]
    assert [(row.start, row.n_tokens) for row in rows] == [
        *zip(np.cumsum([0, *lengths]), lengths)
    ]
    assert all(row.ids_crc32 == zlib.crc32(row.token_ids) for row in rows)

    files = sorted(Path(tmp_path, "blocks").glob("*.parquet"))
    stored_ids = [
        ids for file in files for ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert len(files) > 1 and sum(stored_ids, []) == sorted_ids


def test_empty_input_writes_readable_folder(spark, folder):
    write_token_files(
        create_documents_df(spark, []), folder, tokenizer_file("byte_bpe_50k"), 2
    )
    assert read_token_files(folder).collect() == []
