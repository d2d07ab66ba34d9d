"""Text batches stored as one contiguous UTF-8 byte array, for vectorized word operations."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from reachmark.llm.arrays import (
    combine_hashes,
    to_contiguous_array,
    owners,
    segment_sums,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class Texts:
    """Concatenated byte strings, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data = data
        self.offsets = offsets

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        values = to_contiguous_array(column.cast(pa.large_binary())).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_list(self) -> list[bytes]:
        """Return the texts as a list of ``bytes``."""
        return self.to_arrow().to_numpy(zero_copy_only=False).tolist()

    def take(self, indices: np.ndarray) -> "Texts":
        """Return the texts at ``indices``, in that order."""
        return Texts.of(self.to_arrow().take(indices))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract byte ranges as separate texts. The ranges must be sorted and non-overlapping."""
        bounds = np.append(np.column_stack([starts, ends]), len(self.data))
        return Texts(self.data, bounds).take(np.arange(0, 2 * len(starts), 2))

    def translated(self, table: bytes) -> "Texts":
        """Map each byte through ``table``, as ``bytes.translate`` does."""
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return self.translated(bytes(range(256)).lower())

    def marks(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the data bytes that are in ``byte_set``."""
        return self.translated(
            bytes(value in byte_set for value in range(256))
        ).data.view(bool)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return segment_sums(self.marks(byte_set), self.offsets)


class Words:
    """The words of each text, defined as maximal runs of bytes not in ``separators``.

    ``starts`` and ``ends`` are byte offsets into the data; ``offsets`` groups the words by text.
    """

    def __init__(self, texts: Texts, separators: bytes = WHITESPACE) -> None:
        self.texts = texts
        in_word = ~texts.marks(separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[texts.offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return owners(self.offsets)

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        return self.texts.spans(self.starts, self.ends).to_arrow().dictionary_encode()

    @property
    def distinct(self) -> Texts:
        """The distinct words in the batch."""
        return Texts.of(self._dictionary.dictionary)

    @property
    def ids(self) -> np.ndarray:
        """The index of each word in ``distinct``."""
        return self._dictionary.indices.to_numpy()

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """The 64-bit hash of each word in ``distinct``, stable across batches."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct.to_list()), np.uint64
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word."""
        return self.distinct_hashes[self.ids]

    def windows(self, n: int) -> np.ndarray:
        """Return the starting word index of every ``n``-word window that lies within one text."""
        end_text_idx = self.owners[n - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_idx)] == end_text_idx)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of each word n-gram."""
        starts, hashes = self.windows(n), self.hashes
        for step in range(1, n):
            hashes = combine_hashes(hashes[:-1], self.hashes[step:])
        return starts, hashes[starts]


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices that exceed ``target_size`` by at most their last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    _, starts = np.unique(offsets // target_size, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(sizes)])
