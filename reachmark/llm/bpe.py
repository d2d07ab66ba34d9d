"""BPE encoding and decoding, reusing encodings of content-defined chunks across documents.

1. Split each text into chunks with a rolling hash, so identical passages produce identical chunks
   regardless of position. Only the chunk digests are shuffled to find duplicates.
2. Encode each duplicated chunk once for the whole corpus and join it to the documents that contain
   it. Unique chunks are encoded locally in their document's partition.
3. Re-encode the text around each chunk boundary, since a boundary may split a word. The window
   expands until the tokens at both ends match those from the per-chunk encoding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.llm.arrays import (
    sliding_int64_view,
    merge_intervals,
    lengths_to_offsets,
    owners,
    concat_ranges,
    hash_int64,
    segment_sums,
)
from reachmark.llm.corpus import (
    Batches,
    Columns,
    split_batches_by_size,
    select_id_and_text,
    map_batches,
    map_texts,
    split_by_bloom_filter,
)
from reachmark.llm.texts import CONTINUATION_BYTES, Texts
from reachmark.llm.tokenizing import (
    TOKEN_DTYPE,
    BatchTokenizer,
    EncodedTexts,
    split_pieces,
)
from reachmark.operators.keyed import lookup, union_by_name
from reachmark.sources.scratch import materialize

_WINDOW_BATCH_SIZE = 2**15
_SIZE_DTYPE = np.dtype("<u4")
_ENCODED_SCHEMA = (
    "doc_id long, n_tokens long, token_ids binary, n_chunks long, n_reused long"
)
_DECODED_SCHEMA = "decoded string"


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 1024,
    decode: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` per row, matching unchunked encoding.

    Token IDs are packed as little-endian unsigned 32-bit integers; empty text has no tokens.
    ``n_chunks`` counts the text's chunks of about ``chunk_bytes`` each, and ``n_reused`` counts
    those with a precomputed encoding. Rows with a null ID do not reuse chunks. ``decode`` adds the
    ``decode_documents`` output column in the same pass, avoiding a second Python worker per task.
    """
    tokenizer = BatchTokenizer(tokenizer_path)
    docs_df = select_id_and_text(docs_df)
    docs_with_id_df = docs_df.where(F.col("doc_id").isNotNull())
    digests_df = map_batches(
        docs_with_id_df,
        partial(_list_chunks, chunk_bytes),
        "doc_id long, digest binary",
    )
    chunk_refs_df = materialize(digests_df)
    chunk_counts_df = chunk_refs_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("uses")
    )
    shared_chunks_df = materialize(chunk_counts_df.where("uses > 1").drop("uses"))
    shared_refs_df = materialize(
        lookup(
            chunk_refs_df, shared_chunks_df.select("digest"), ["digest"], "left_semi"
        ).distinct()
    )

    encoded_chunks_df = _encode_shared_chunks(
        docs_with_id_df, shared_chunks_df, tokenizer, chunk_bytes
    )
    encodings_by_doc_df = (
        lookup(shared_refs_df, encoded_chunks_df, ["digest"], "inner")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(*encoded_chunks_df.columns)).alias("ready"))
    )
    candidates_df, unmatched_df = split_by_bloom_filter(docs_df, shared_refs_df)
    return map_batches(
        union_by_name(
            candidates_df.join(encodings_by_doc_df, "doc_id", "left"), unmatched_df
        ),
        partial(_assemble_documents, tokenizer, chunk_bytes, decode),
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}" if decode else _ENCODED_SCHEMA,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null decodes to an empty string."""
    tokenizer = BatchTokenizer(tokenizer_path)
    passthrough_cols = encoded_df.drop("decoded").columns
    return map_texts(
        encoded_df,
        lambda ids: [tokenizer.decode(ids)],
        _DECODED_SCHEMA,
        passthrough_cols,
        "token_ids",
    )


def split_chunks(texts: Texts, chunk_bytes: int) -> tuple[Texts, np.ndarray]:
    """Return the content-defined chunks and the offsets that group them by text.

    A chunk starts at a character where the hash of an eight-byte sliding window is at most a
    threshold. Boundaries too close to the previous candidate are skipped, which avoids tiny chunks
    in repetitive text such as a single repeated word.
    """
    window_batches = np.array_split(
        sliding_int64_view(texts.data), len(texts.data) // _WINDOW_BATCH_SIZE + 1
    )
    hash_threshold = (2**64 - 1) // chunk_bytes
    candidates = np.flatnonzero(
        np.concatenate(
            [hash_int64(batch) <= hash_threshold for batch in window_batches]
        )
    )
    text_ends = texts.offsets[np.searchsorted(texts.offsets, candidates, "right")]
    candidates = candidates[
        (candidates + 8 <= text_ends) & ~texts.marks(CONTINUATION_BYTES)[candidates]
    ]
    boundaries = np.union1d(candidates, texts.offsets)
    boundaries = np.union1d(
        boundaries[1:][np.diff(boundaries) > chunk_bytes // 8], texts.offsets
    )
    return Texts(texts.data, boundaries), np.searchsorted(boundaries, texts.offsets)


def _hash_chunks(chunks: Texts) -> list[bytes]:
    return [xxhash.xxh3_128_digest(chunk) for chunk in chunks.to_list()]


def _list_chunks(chunk_bytes: int, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches):
        chunks, offsets = split_chunks(Texts.of(batch["text"]), chunk_bytes)
        yield batch["doc_id"].take(owners(offsets)), _hash_chunks(chunks)


def _encode_chunks(
    tokenizer: BatchTokenizer, chunks: Texts
) -> tuple[list[bytes], list[bytes]]:
    """Return each chunk's packed token IDs and the encoded byte length of each of its pieces."""
    encoded = tokenizer.encode(chunks)
    sizes = encoded.ids.lengths.astype(_SIZE_DTYPE).view(np.uint8)
    return (
        encoded.by_text().to_list(),
        Texts(sizes, encoded.offsets * _SIZE_DTYPE.itemsize).to_list(),
    )


def _encode_shared_chunks(
    docs_df: DataFrame,
    shared_chunks_df: DataFrame,
    tokenizer: BatchTokenizer,
    chunk_bytes: int,
) -> DataFrame:
    """Encode each shared chunk once, using the lowest-ID document that contains it."""

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_size(batches):
            chunks, _ = split_chunks(Texts.of(batch["text"]), chunk_bytes)
            assigned_digests = set(batch["owed"].flatten().to_pylist())
            index_by_digest = {
                digest: i
                for i, digest in enumerate(_hash_chunks(chunks))
                if digest in assigned_digests
            }
            assigned_chunks = chunks.take(
                np.fromiter(index_by_digest.values(), np.int64)
            )
            yield list(index_by_digest), *_encode_chunks(tokenizer, assigned_chunks)

    assignments_df = shared_chunks_df.groupBy("doc_id").agg(
        F.collect_list("digest").alias("owed")
    )
    source_docs_df = split_by_bloom_filter(docs_df, shared_chunks_df)[0].join(
        assignments_df, "doc_id"
    )
    return map_batches(
        source_docs_df, encode_partition, "digest binary, ids binary, sizes binary"
    )


def _assemble_documents(
    tokenizer: BatchTokenizer, chunk_bytes: int, decode: bool, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches):
        chunks, chunk_offsets = split_chunks(Texts.of(batch["text"]), chunk_bytes)
        digests = _hash_chunks(chunks)
        shared_encodings = batch["ready"].flatten()
        shared_digests, ids, sizes = (
            Texts.of(field).to_list() for field in shared_encodings.flatten()
        )
        encoding_cache = dict(zip(shared_digests, zip(ids, sizes)))
        is_reused = np.array([digest in encoding_cache for digest in digests], bool)
        uncached_indices = np.flatnonzero(~is_reused)
        new_encodings = zip(*_encode_chunks(tokenizer, chunks.take(uncached_indices)))
        encoding_cache.update(
            zip([digests[i] for i in uncached_indices], new_encodings)
        )

        packed_ids = np.frombuffer(
            b"".join(encoding_cache[digest][0] for digest in digests), np.uint8
        )
        piece_sizes = np.frombuffer(
            b"".join(encoding_cache[digest][1] for digest in digests), _SIZE_DTYPE
        )
        pieces, piece_offsets = split_pieces(chunks)
        chunked_encoding = EncodedTexts(
            pieces,
            Texts(packed_ids, lengths_to_offsets(piece_sizes)),
            piece_offsets[chunk_offsets],
        )
        token_ids = _repair_chunk_boundaries(
            tokenizer,
            chunked_encoding,
            np.setdiff1d(piece_offsets, chunked_encoding.offsets),
        )
        yield (
            batch["doc_id"],
            token_ids.lengths // TOKEN_DTYPE.itemsize,
            token_ids.to_arrow(),
            np.diff(chunk_offsets),
            segment_sums(is_reused, chunk_offsets),
            *([tokenizer.decode(token_ids)] if decode else []),
        )


def _repair_chunk_boundaries(
    tokenizer: BatchTokenizer, encoded: EncodedTexts, boundaries: np.ndarray
) -> Texts:
    """Re-encode windows around chunk boundaries and return each text's packed token IDs.

    ``boundaries`` holds the piece indices where chunks meet. Overlapping windows are merged, so a
    window never ends at another boundary. A window has converged when, at each end, the piece
    encodes to its original token IDs or the window has reached that end of the text.
    """
    text_indices = np.searchsorted(encoded.offsets, boundaries, "right") - 1
    radius = np.ones(len(boundaries), np.int64)
    original_ids = encoded.ids
    sizes = encoded.ids.lengths
    while True:
        starts, ends = merge_intervals(
            np.maximum(boundaries - radius, encoded.offsets[text_indices]),
            np.minimum(boundaries + radius, encoded.offsets[text_indices + 1]),
            touching=False,
        )
        windows = encoded.pieces.spans(
            encoded.pieces.offsets[starts], encoded.pieces.offsets[ends]
        )
        reencoded = tokenizer.encode(windows).by_text()
        reencoded_ids = reencoded.to_list()
        prefix_matches = list(
            map(bytes.startswith, reencoded_ids, original_ids.take(starts).to_list())
        )
        suffix_matches = list(
            map(bytes.endswith, reencoded_ids, original_ids.take(ends - 1).to_list())
        )
        converged = np.isin(starts, encoded.offsets) | np.array(prefix_matches, bool)
        converged &= np.isin(ends, encoded.offsets) | np.array(suffix_matches, bool)
        if converged.all():
            break
        radius[~converged[np.searchsorted(starts, boundaries, "right") - 1]] *= 2

    unchanged_spans = original_ids.spans(
        original_ids.offsets[np.append(0, ends)],
        original_ids.offsets[np.append(starts, len(original_ids))],
    )
    spliced = b"".join(
        part
        for pair in zip(unchanged_spans.to_list(), [*reencoded_ids, b""])
        for part in pair
    )
    sizes[concat_ranges(starts, ends - starts)] = 0
    sizes[starts] = reencoded.lengths
    return Texts(
        np.frombuffer(spliced, np.uint8), lengths_to_offsets(sizes)[encoded.offsets]
    )
