"""NumPy helpers for ragged arrays: variable-length segments stored as flat values and offsets."""

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the elements of each segment. Empty segments sum to 0."""
    totals = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and each row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a boolean mask of run starts to offsets, including the final end offset."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, touching: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping half-open intervals. If ``touching``, merge adjacent ones too."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= max_ends[:-1] + touching
    return starts[is_group_start], max_ends[run_offsets(is_group_start)[1:] - 1]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unique values and inverse indices like ``np.unique``, sorting only distinct values."""
    encoded = pa.array(values).dictionary_encode()
    distinct, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, rank.astype(np.int32)[encoded.indices.to_numpy()]


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def combine_hashes(prefix_hash: np.ndarray, element_hash: np.ndarray) -> np.ndarray:
    """Compute a sequence's hash from the hashes of its prefix and its last element."""
    return hash_int64(prefix_hash * _GOLDEN_GAMMA + element_hash)


def sliding_int64_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """View each complete eight-byte sliding window as an integer, with a one-byte stride."""
    return np.ndarray(max(len(data) - 7, 0), dtype, data, strides=1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow record batch or table column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list column into elements and offsets. Lists must be non-null."""
    lists = to_contiguous_array(column)
    elements = lists.flatten().to_numpy(zero_copy_only=False)
    return elements, lengths_to_offsets(lists.value_lengths().to_numpy())
