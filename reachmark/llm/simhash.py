"""SimHash near-duplicate detection (Charikar 2002) using anchor points (Afrati et al., ICDT 2014).

The *anchors* are the codewords of a covering code: every bit string is assigned a *home* anchor
within the covering radius ``r``. Two strings at Hamming distance at most ``t`` both lie within
``r + t`` of the first one's home anchor, so replicating each string to every anchor within that
radius puts every matching pair in a common bucket.

The code is a Hamming code, of radius 1. Over all 64 bits, 130,000 of its anchors lie within 1 + 4
bits of a fingerprint. To limit replication, the fingerprint is split into segments with a code
each, and the allowed distance is divided so that a matching pair is within the threshold of at
least one segment. Three segments need 39 replicas per fingerprint and compare one pair in 20,000.
Two need 270 replicas and compare one pair in 600,000, which is cheaper above about two billion
documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, combinations, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmark.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from reachmark.llm.corpus import (
    KEY,
    Batches,
    Columns,
    drop_rejected,
    select_key_and_text,
    map_batches,
    map_texts,
)
from reachmark.llm.texts import Texts, Words, slices_by_size
from reachmark.llm.tiles import (
    UnionFind,
    partition_into_tiles,
    iter_complete_tiles,
    with_component_min,
)
from reachmark.operators.graph import connected_components
from reachmark.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16
_PAIR_BATCH_SIZE = 2**20
# Shuffling and sorting a row takes about as long as comparing this many pairs.
_REPLICA_COST_IN_PAIRS = 400
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def find_simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int | None = None,
    tile_side: int = 1024,
) -> DataFrame:
    """Return each row's ``KEY``, ``fingerprint`` (as a signed long), ``component_id`` and ``kept``.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the
    smallest id in a row's connected component, and is null only if all its ids are null. Texts
    without words have fingerprint 0. One key per component is ``kept``: the smallest id, with ties
    broken by the smallest text hash. ``segments`` (by default the cheaper of two and three) and
    ``tile_side`` affect only performance, not the result.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    fingerprints_df = materialize(
        map_texts(select_key_and_text(docs), fingerprint_fn, "node long", KEY)
    )
    distinct_df = materialize(fingerprints_df.select("node").distinct())
    segments = segments or min(
        2, 3, key=partial(_estimate_cost, distinct_df.count(), max_distance)
    )
    bucketed_df = _replicate_to_buckets(distinct_df, max_distance, segments)
    edges_df = map_batches(
        partition_into_tiles(bucketed_df, tile_side),
        partial(_compare_fingerprints, max_distance),
        "source long, target long",
    )
    components_df = materialize(connected_components(materialize(edges_df.distinct())))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *KEY)
    return with_component_min(fingerprints_df, components_df, sort_key, "first").select(
        *KEY,
        F.col("node").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        sort_key.eqNullSafe(F.col("first")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **kwargs: int) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_simhash_duplicates`` component."""
    return drop_rejected(docs, find_simhash_duplicates(docs, **kwargs), once=True)


def _compute_fingerprints(shingle_words: int, texts: Texts) -> Columns:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes.

    A text shorter than ``shingle_words`` words is treated as a single shingle.
    """
    words = Words(texts.lowered())
    tokens = words.texts.spans(words.starts, words.ends)
    space = pa.scalar(b" ", pa.large_binary())
    joined = pc.binary_join(to_list_array(tokens.to_arrow(), [0, len(tokens)]), space)[
        0
    ].as_py()
    word_starts = tokens.offsets + np.arange(len(tokens) + 1)

    width = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - width + 1, 0)
    first_word = concat_ranges(words.offsets[:-1], n_shingles)
    text_idx = owners(lengths_to_offsets(n_shingles))
    starts = word_starts[first_word]
    ends = word_starts[first_word + width[text_idx]] - 1
    hashes = np.empty(len(first_word), "<u8")
    for batch_start in range(0, len(first_word), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            joined[a:b] for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )

    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


@dataclass(frozen=True)
class _Segment:
    """A bit range of the fingerprint. Pairs within ``threshold`` on it must share a bucket.

    Bit ``i`` uses column ``i + 1`` of the parity-check matrix, so a syndrome identifies the bit to
    flip. Bits beyond the largest Hamming code that fits reuse its columns, which keeps the radius
    at 1. At threshold 0 the best code is the trivial one, where every string is an anchor.
    """

    number: int
    shift: int
    width: int
    threshold: int

    @property
    def _check_bits(self) -> int:
        return int(math.log2(self.width + 1)) if self.threshold else 0

    @property
    def anchors(self) -> int:
        """The number of codewords."""
        return 2 ** (self.width - self._check_bits)

    @property
    def reach(self) -> int:
        """The search radius: the covering radius plus the threshold."""
        return min(self._check_bits, 1) + self.threshold

    @property
    def copies(self) -> float:
        """The replication factor: the mean number of anchors within the search radius."""
        return (
            sum(math.comb(self.width, n) for n in range(self.reach + 1))
            / 2**self._check_bits
        )

    def _column(self, bit: int) -> int:
        return (bit + 1) % 2**self._check_bits

    def located(self, fingerprint: Column) -> Column:
        """Return a struct of the segment index, its fingerprint bits and their syndrome."""
        bits = F.shiftrightunsigned(
            F.shiftleft(fingerprint, self.shift), _FINGERPRINT_BITS - self.width
        )
        parities = []
        for check_bit in range(self._check_bits):
            mask = sum(
                1 << bit
                for bit in range(self.width)
                if self._column(bit) >> check_bit & 1
            )
            parities.append(
                F.bit_count(bits.bitwiseAND(_to_signed_long(mask))) % 2 * 2**check_bit
            )
        syndrome = reduce(add, parities, F.lit(0))
        return F.struct(
            F.lit(self.number).alias("segment"),
            bits.alias("bits"),
            syndrome.alias("syndrome"),
        )

    def moves(self) -> Iterator[dict]:
        """Yield, per syndrome, the XOR masks from a string to the anchors in its search radius."""
        seen_syndromes = set()
        for distance in range(self.reach + 1):
            for bits in combinations(range(self.width), distance):
                syndrome = reduce(xor, map(self._column, bits), 0)
                mask = _to_signed_long(sum(1 << bit for bit in bits))
                is_home = syndrome not in seen_syndromes
                yield {
                    "segment": self.number,
                    "syndrome": syndrome,
                    "flips": mask,
                    "home": is_home,
                }
                seen_syndromes.add(syndrome)


def _to_signed_long(bits: int) -> int:
    return bits - (bits >> (_FINGERPRINT_BITS - 1) << _FINGERPRINT_BITS)


def _build_segments(max_distance: int, n_segments: int) -> list[_Segment]:
    """Build segments such that any pair within ``max_distance`` meets at least one threshold.

    A segment with a higher threshold needs more bits to be equally selective.
    """
    n_segments = min(n_segments, max_distance + 1)
    thresholds = [(max_distance - i) // n_segments for i in range(n_segments)]
    cumulative_weights = list(
        accumulate((threshold + 2 for threshold in thresholds), initial=0)
    )
    offsets = [
        _FINGERPRINT_BITS * weight // cumulative_weights[-1]
        for weight in cumulative_weights
    ]
    return [
        _Segment(i, offsets[i], offsets[i + 1] - offsets[i], threshold)
        for i, threshold in enumerate(thresholds)
    ]


def _estimate_cost(fingerprints: int, max_distance: int, segments: int) -> float:
    """Estimate the cost per fingerprint, in comparisons, assuming a uniform distribution."""
    specs = _build_segments(max_distance, segments)
    return sum(
        spec.copies * (_REPLICA_COST_IN_PAIRS + fingerprints / spec.anchors)
        for spec in specs
    )


def _replicate_to_buckets(
    fingerprints: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Replicate each fingerprint to every anchor within the covering radius plus the threshold."""
    specs = _build_segments(max_distance, segments)
    # Safe to broadcast: the table's size depends only on the covering code, not on the data.
    masks_table = pa.Table.from_pylist([row for spec in specs for row in spec.moves()])
    masks_df = F.broadcast(fingerprints.sparkSession.createDataFrame(masks_table))
    segment_columns = F.inline(
        F.array(*(spec.located(F.col("node")) for spec in specs))
    )
    anchor_hash = F.xxhash64("segment", F.col("bits").bitwiseXOR(F.col("flips")))
    return (
        fingerprints.select("node", segment_columns)
        .join(masks_df, ["segment", "syndrome"])
        .select(anchor_hash.alias("bucket"), "node", "home")
    )


def _compare_fingerprints(max_distance: int, batches: Batches) -> Iterator[Columns]:
    for rows, offsets, n_candidates in iter_complete_tiles(batches):
        nodes = rows["node"].to_numpy()
        bits = nodes.view(np.uint64)
        union_find = UnionFind(nodes)
        query_idx = np.flatnonzero(rows["asks"].to_numpy())
        tiles = owners(offsets)[query_idx]
        for chunk in slices_by_size(n_candidates[tiles], _PAIR_BATCH_SIZE):
            counts = n_candidates[tiles[chunk]]
            left = np.repeat(query_idx[chunk], counts)
            right = concat_ranges(offsets[tiles[chunk]], counts)
            is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
            union_find.connect(left[is_match], right[is_match])
        yield union_find.links()
