"""Exact substring deduplication (Lee et al., ACL 2022): remove long substrings seen earlier.

Equal substrings are adjacent in a suffix array. A global suffix array would shuffle the corpus
many times, so the array is partitioned into buckets that keep equal substrings together:

1. The *anchor* (minimizer) of a ``min_bytes`` substring is its short window with the lowest hash.
   Consecutive substrings usually share an anchor, and together they form its *context*.
2. Anchors are counted across the corpus. A substring with a unique anchor cannot be a duplicate,
   so only the other contexts are shuffled, by anchor. Hot anchors are salted over several buckets.
3. Each bucket sorts the suffixes of its distinct contexts (``deep_shallow``). Among suffixes that
   share a ``min_bytes`` prefix, all but the earliest are duplicates, as is any repeated context.
4. The first occurrences from salted buckets are shuffled by substring hash and compared again.
5. The duplicate ranges are routed back to their documents, where they are merged and removed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.llm.arrays import (
    to_list_array,
    combine_hashes,
    changes,
    to_contiguous_array,
    sliding_int64_view,
    merge_intervals,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_offsets,
    hash_int64,
    segment_sums,
)
from reachmark.llm.corpus import Batches, Columns, map_batches
from reachmark.llm.counting import DocumentBlock, BlockedCorpus
from reachmark.llm.deep_shallow import sort_suffixes
from reachmark.llm.texts import Texts, slices_by_size

_POSITION_BITS = 16
_ANCHOR_STRIDE = 2**14
_HASH_MULTIPLIER = np.uint64(0x2545F4914F6CDD1D)
_SUFFIX_BATCH_SIZE = 2**17

# A row holds either a context or a ``parcel`` of packed duplicate ranges for a block. A context
# covers ``n_strings`` consecutive substrings from ``start``; ``split`` marks a salted anchor.
_ROW_FIELDS = {
    "bucket": "long",
    "block": "int",
    "doc_id": "long",
    "start": "long",
    "n_strings": "long",
    "lead": "int",
    "split": "boolean",
    "context": "binary",
    "parcel": "binary",
}
_ROWS = ", ".join(map(" ".join, _ROW_FIELDS.items()))
_OCCURRENCE_ORDER = ["doc_id", "block", "start"]
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, "
    "removed array<struct<start: long, end: long>>, kept_bytes binary"
)


@dataclass(frozen=True)
class _Settings:
    min_bytes: int
    bucket_contexts: int

    @property
    def anchor_bytes(self) -> int:
        return next((size for size in (32, 16) if 3 * size <= self.min_bytes), 8)


class _Contexts(NamedTuple):
    """Runs of substrings in a block; ``leads`` is each anchor's byte offset within its run."""

    keys: np.ndarray
    starts: np.ndarray
    n_strings: np.ndarray
    leads: np.ndarray

    def where(self, mask: np.ndarray) -> "_Contexts":
        return _Contexts(*(column[mask] for column in self))


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    bucket_contexts: int = 30_000,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start offset; substrings never span documents.
    Null ids sort last and rows that share an id are ordered by text, so a duplicate row is treated
    like any other copy. Returns ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed``
    byte ranges, and ``kept_bytes``, which may contain partial characters.
    ``bucket_contexts`` and ``block_bytes`` bound a task's memory and never change the result.
    """
    if not 8 <= min_bytes <= _ANCHOR_STRIDE:
        raise ValueError(f"min_bytes must be from 8 to {_ANCHOR_STRIDE}")
    settings = _Settings(min_bytes, bucket_contexts)
    blocks = BlockedCorpus(docs, block_bytes)
    anchor_counts = blocks.count(partial(_count_anchors, settings), tallies=1)
    rows = blocks.map(partial(_emit_contexts, settings), _ROWS, given=[anchor_counts])
    for _ in ("by anchor", "by whole string"):
        earliest_first = map(F.asc_nulls_last, _OCCURRENCE_ORDER)
        buckets = rows.repartition("bucket").sortWithinPartitions(
            "bucket", *earliest_first
        )
        rows = map_batches(buckets, partial(_find_repeats, settings), _ROWS)
    duplicates = rows.select(F.col("block").alias("receiver"), "parcel")
    return blocks.deliver(
        partial(_remove_repeated_spans, settings), _RESULT_SCHEMA, duplicates
    )


def _find_anchor_runs(
    settings: _Settings, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor offsets of each run of substrings that share an anchor."""
    window_size = settings.min_bytes - settings.anchor_bytes + 1
    positions = np.arange(2 * _ANCHOR_STRIDE, dtype=np.uint64)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for offset in range(0, len(data) - settings.min_bytes + 1, _ANCHOR_STRIDE):
        hashes = sliding_int64_view(
            data[offset : offset + _ANCHOR_STRIDE + settings.min_bytes - 1]
        )
        hashes, width = hashes * _HASH_MULTIPLIER, 8
        while width < settings.anchor_bytes:
            hashes = ((hashes[:-width] >> 29) + hashes[width:]) * _HASH_MULTIPLIER
            width *= 2
        # Pack the position into the low bits so that hash ties resolve to the leftmost anchor.
        minima = hashes >> _POSITION_BITS << _POSITION_BITS | positions[: len(hashes)]
        width = 1
        while step := min(width, window_size - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        run_starts = np.flatnonzero(changes(minima))
        starts.append(offset + run_starts)
        anchors.append(
            offset + (minima[run_starts] % 2**_POSITION_BITS).astype(np.int64)
        )
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    return starts[changes(anchors)], anchors[changes(anchors)]


def _extract_contexts(settings: _Settings, texts: Texts) -> _Contexts:
    run_starts, anchors = _find_anchor_runs(settings, texts.data)
    stops = np.maximum(texts.offsets[1:] - settings.min_bytes + 1, texts.offsets[:-1])
    bounds = np.unique(np.concatenate([run_starts, texts.offsets, stops]))
    fits_in_text = (
        bounds[:-1] < stops[np.searchsorted(texts.offsets, bounds[:-1], "right") - 1]
    )
    starts = bounds[:-1][fits_in_text]
    n_strings = np.diff(bounds)[fits_in_text]
    anchors = anchors[np.searchsorted(run_starts, starts, "right") - 1]
    keys = np.zeros(len(starts), np.uint64)
    words = sliding_int64_view(texts.data)
    for offset in range(0, settings.anchor_bytes, 8):
        keys = combine_hashes(keys, words[anchors + offset])
    return _Contexts(keys, starts, n_strings, anchors - starts)


def _count_anchors(
    settings: _Settings, block: DocumentBlock
) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(_extract_contexts(settings, block.texts).keys, return_counts=True)


def _build_rows(**columns: Sequence) -> Columns:
    """Return the columns in ``_ROW_FIELDS`` order, filling missing ones with nulls."""
    return [columns.get(name, pa.nulls(len(columns["bucket"]))) for name in _ROW_FIELDS]


def _emit_contexts(settings: _Settings, block: DocumentBlock) -> Iterator[Columns]:
    """Yield the block's local duplicates, then its distinct contexts with non-unique anchors."""
    contexts = _extract_contexts(settings, block.texts)
    data = block.texts.data.tobytes()
    anchor_counts = block.totals[0][0][np.unique(contexts.keys, return_inverse=True)[1]]
    contexts = contexts.where(anchor_counts > 1)
    anchor_counts = anchor_counts[anchor_counts > 1]
    ends = contexts.starts + contexts.n_strings + settings.min_bytes - 1
    first_idx_by_context: dict[bytes, int] = {}
    for i, (start, end) in enumerate(zip(contexts.starts.data, ends.data)):
        first_idx_by_context.setdefault(data[start:end], i)
    is_new = np.zeros(len(ends), bool)
    is_new[list(first_idx_by_context.values())] = True

    distinct = contexts.where(is_new)
    duplicates = contexts.where(~is_new)
    starts, stops = merge_intervals(
        duplicates.starts, duplicates.starts + duplicates.n_strings
    )
    yield _pack_repeats(np.full(len(starts), block.number), starts, stops - starts)
    n_salts = ((anchor_counts[is_new] - 1) // settings.bucket_contexts + 1).astype(
        np.uint64
    )
    salt = (
        combine_hashes(distinct.starts.astype(np.uint64), np.uint64(block.number))
        % n_salts
    )
    yield _build_rows(
        bucket=combine_hashes(distinct.keys, salt).view(np.int64),
        block=np.full(len(salt), block.number),
        doc_id=block.doc_ids.take(
            np.searchsorted(block.texts.offsets, distinct.starts, "right") - 1
        ),
        start=distinct.starts,
        n_strings=distinct.n_strings,
        lead=distinct.leads,
        split=n_salts > 1,
        context=list(first_idx_by_context),
    )


def _find_repeats(settings: _Settings, batches: Batches) -> Iterator[Columns]:
    """Find duplicates in rows sorted by bucket, then by occurrence order.

    The last bucket may continue in the next batch, so its distinct contexts are buffered.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch["parcel"].is_valid()).columns
        contexts = batch.filter(batch["context"].is_valid())
        rows = pa.Table.from_batches([*buffered, contexts]).combine_chunks()
        context_ids = pc.dictionary_encode(
            to_contiguous_array(rows["context"])
        ).indices.to_numpy()
        bucket = np.cumsum(changes(rows["bucket"].to_numpy()))
        is_new = np.zeros(len(rows), bool)
        is_new[np.unique(bucket << 32 | context_ids, return_index=True)[1]] = True
        duplicates, rows = rows.filter(~is_new), rows.filter(is_new)
        yield _pack_repeats(
            *(duplicates[name].to_numpy() for name in ("block", "start", "n_strings"))
        )

        last_bucket_start = np.flatnonzero(changes(bucket[is_new])).max(initial=0)
        buffered = rows[last_bucket_start:].to_batches()
        yield from _deduplicate_buckets(settings, rows[:last_bucket_start])
    if buffered:
        yield from _deduplicate_buckets(settings, pa.Table.from_batches(buffered))


def _deduplicate_buckets(settings: _Settings, rows: pa.Table) -> Iterator[Columns]:
    """Yield each complete bucket's duplicates and, if salted, its other substrings as contexts."""
    is_first = changes(rows["bucket"].to_numpy())
    rows = rows.filter(~(is_first & np.roll(is_first, -1)) | rows["split"].to_numpy())
    offsets = run_offsets(changes(rows["bucket"].to_numpy()))
    for part in slices_by_size(
        segment_sums(rows["n_strings"].to_numpy(), offsets), _SUFFIX_BATCH_SIZE
    ):
        chunk = rows[offsets[part.start] : offsets[part.stop]]
        contents = Texts.of(chunk["context"])
        block = chunk["block"].to_numpy()
        byte_to_row = owners(contents.offsets)
        shift = chunk["start"].to_numpy() - contents.offsets[:-1]
        suffixes, is_earliest = _build_suffix_array(settings, chunk, contents)

        duplicates = np.sort(suffixes[~is_earliest])
        runs = run_offsets(changes(duplicates - np.arange(len(duplicates))))
        row_idx = byte_to_row[duplicates[runs[:-1]]]
        yield _pack_repeats(
            block[row_idx], shift[row_idx] + duplicates[runs[:-1]], np.diff(runs)
        )

        unresolved = suffixes[
            is_earliest & chunk["split"].to_numpy()[byte_to_row[suffixes]]
        ]
        data, row_idx = contents.data.tobytes(), byte_to_row[unresolved]
        for i in range(0, len(row_idx), _SUFFIX_BATCH_SIZE):
            starts, idx = (
                unresolved[i : i + _SUFFIX_BATCH_SIZE],
                row_idx[i : i + _SUFFIX_BATCH_SIZE],
            )
            strings = [
                data[start : start + settings.min_bytes] for start in starts.tolist()
            ]
            yield _strings_to_context_rows(
                strings, chunk["doc_id"].take(idx), block[idx], shift[idx] + starts
            )


def _build_suffix_array(
    settings: _Settings, rows: pa.Table, contents: Texts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes as offsets into ``contents``, and a first-occurrence mask."""
    counts = rows["n_strings"].to_numpy()
    suffixes = concat_ranges(contents.offsets[:-1], counts)
    # Substrings can be equal only if their anchors are at the same relative offset.
    anchors = contents.offsets[:-1] + rows["lead"].to_numpy()
    bucket = np.cumsum(changes(rows["bucket"].to_numpy()))
    groups = np.repeat(bucket * settings.min_bytes + anchors, counts) - suffixes
    order = np.argsort(groups, kind="stable")
    return sort_suffixes(
        contents.data, suffixes[order], changes(groups[order]), settings.min_bytes
    )


def _strings_to_context_rows(
    strings: list[bytes],
    doc_ids: pa.ChunkedArray,
    blocks: np.ndarray,
    starts: np.ndarray,
) -> Columns:
    return _build_rows(
        bucket=np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64).view(
            np.int64
        ),
        block=blocks,
        doc_id=doc_ids,
        start=starts,
        n_strings=np.ones_like(starts),
        lead=np.zeros_like(starts),
        split=np.zeros(len(starts), bool),
        context=strings,
    )


def _pack_repeats(
    blocks: np.ndarray, starts: np.ndarray, n_strings: np.ndarray
) -> Columns:
    """Pack runs of duplicate substrings as (start, length) pairs, with one row per block."""
    order = np.argsort(blocks, kind="stable")
    offsets = run_offsets(changes(blocks[order]))
    pairs = np.column_stack([starts, n_strings])[order].astype("<u4")
    packed = Texts(pairs.ravel().view(np.uint8), offsets * 2 * pairs.itemsize)
    target_blocks = blocks[order[offsets[:-1]]]
    shuffle_keys = combine_hashes(
        hash_int64(target_blocks), pairs[offsets[:-1], 0]
    ).view(np.int64)
    return _build_rows(
        bucket=shuffle_keys, block=target_blocks, parcel=packed.to_arrow()
    )


def _remove_repeated_spans(
    settings: _Settings, block: DocumentBlock, parcels: pa.Table
) -> Iterator[Columns]:
    texts = block.texts
    starts, counts = (
        Texts.of(parcels["parcel"]).data.view("<u4").astype(np.int64).reshape(-1, 2).T
    )
    # Shift each text's ranges by its index so that ranges in adjacent texts are not merged.
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    starts, ends = merge_intervals(
        starts + text_idx, starts + text_idx + counts + settings.min_bytes - 1
    )
    range_offsets = np.searchsorted(starts, texts.offsets + np.arange(len(texts) + 1))
    text_idx = owners(range_offsets)
    starts, ends = starts - text_idx, ends - text_idx

    n_removed = segment_sums(ends - starts, range_offsets)
    kept_spans = texts.spans(np.append(0, ends), np.append(starts, len(texts.data)))
    deduplicated = Texts(kept_spans.data, lengths_to_offsets(texts.lengths - n_removed))
    relative_ranges = [starts - texts.offsets[text_idx], ends - texts.offsets[text_idx]]
    removed = to_list_array(
        pa.StructArray.from_arrays(relative_ranges, ["start", "end"]), range_offsets
    )
    yield block.doc_ids, texts.lengths, n_removed, removed, deduplicated.to_arrow()
