"""Static range asymmetric numeral system (rANS) codec for token ids (Duda 2013; Giesen 2014).

A block's ids are assigned round-robin to up to 1,024 interleaved coders that share one word stream.
At fixed intervals a checkpoint stores every coder's state and the stream offset, so segments can be
decoded in parallel or individually. The block layout is little-endian:

* the header: ``RANS``, the checksum of the frequency table, and the numbers of ids, coders,
  segments and steps per segment;
* per segment, each coder's 64-bit state, the starting word offset, and the CRC-32 of the ids;
* the 32-bit words, followed by the CRC-32 of all preceding bytes.
"""

import math
import struct
import zlib
from functools import cached_property

import numpy as np

from reachmark.llm.arrays import lengths_to_offsets
from reachmark.llm.tokenizing import TOKEN_DTYPE

_SCALE_BITS = 20
_STATE_LOWER_BOUND = 2**31
_MAGIC = b"RANS"
_HEADER_FORMAT = "<4s5I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAX_CODERS = 1024
_SEGMENT_STEPS = 256


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Token id frequencies, normalised to sum to ``2**20``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        self.checksum = zlib.crc32(frequencies.astype("<u4"))

    @classmethod
    def fitted(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table by scaling ``counts``. Every observed id gets a frequency of at least 1."""
        seen = counts > 0
        free_slots = 2**_SCALE_BITS - seen.sum()
        if free_slots < 0:
            raise ValueError(f"More than {2**_SCALE_BITS} different token ids")
        frequencies = seen + (counts / max(counts.sum(), 1) * free_slots).astype(
            np.int64
        )
        frequencies[counts.argmax()] += 2**_SCALE_BITS - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        """Lookup table from each slot in the coding range to its token id."""
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))


def _checkpoint_dtype(n_coders: int) -> np.dtype:
    return np.dtype(
        [("states", "<u8", (n_coders,)), ("word", "<u4"), ("checksum", "<u4")]
    )


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode one or more token ids as a block. Each must have a non-zero frequency in ``table``."""
    n_coders = min(_MAX_CODERS, math.ceil(len(ids) / _SEGMENT_STEPS))
    n_segments = math.ceil(len(ids) / (n_coders * _SEGMENT_STEPS))
    n_steps = math.ceil(len(ids) / (n_coders * n_segments))
    padded_ids = np.full(
        (n_segments, n_steps, n_coders), table.frequencies.argmax(), TOKEN_DTYPE
    )
    padded_ids.reshape(-1)[: len(ids)] = ids

    checkpoints = np.zeros(n_segments, _checkpoint_dtype(n_coders))
    states = np.full(n_coders, _STATE_LOWER_BOUND, np.uint64)
    words = []
    for segment in reversed(range(n_segments)):
        frequencies = table.frequencies[padded_ids[segment]]
        starts = table.starts[padded_ids[segment]]
        if not frequencies.all():
            raise ValueError("A token id has no share in the frequency table")
        for frequency, start in zip(frequencies[::-1], starts[::-1]):
            renorm_idx = np.flatnonzero(states >> (63 - _SCALE_BITS) >= frequency)
            words.append(states[renorm_idx].astype("<u4"))
            states[renorm_idx] >>= 32
            states += states // frequency * (2**_SCALE_BITS - frequency) + start
        checkpoints[segment] = (states, 0, zlib.crc32(padded_ids[segment]))
    words.reverse()
    checkpoints["word"] = lengths_to_offsets([len(step_words) for step_words in words])[
        :-1:n_steps
    ]

    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, table.checksum, len(ids), n_coders, n_segments, n_steps
    )
    body = b"".join([header, checkpoints.tobytes(), *words])
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(
    block: bytes, table: FrequencyTable, segments: slice = slice(None)
) -> np.ndarray:
    """Decode the token ids of a whole block or of a contiguous range of its segments."""
    body = memoryview(block)[:-4]
    if len(body) < _HEADER_BYTES or zlib.crc32(body) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError("The block does not match its checksum")
    magic, table_checksum, n_ids, n_coders, n_segments, n_steps = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptBlockError("The block was not written with this frequency table")
    all_checkpoints = np.frombuffer(
        body, _checkpoint_dtype(n_coders), n_segments, _HEADER_BYTES
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + all_checkpoints.nbytes)

    checkpoints = all_checkpoints[segments]
    states = checkpoints["states"].flatten()
    word_offsets = checkpoints["word"].astype(np.int64)
    segment_offsets = np.arange(len(checkpoints) + 1) * n_coders
    padded_ids = np.empty((len(checkpoints), n_steps, n_coders), TOKEN_DTYPE)
    for step in range(n_steps):
        slots = states & (2**_SCALE_BITS - 1)
        ids = table.id_of_slot[slots.view(np.int64)].astype(np.int64)
        padded_ids[:, step] = ids.reshape(-1, n_coders)
        states = (
            table.frequencies[ids] * (states >> _SCALE_BITS) + slots - table.starts[ids]
        )
        renorm_idx = np.flatnonzero(states < _STATE_LOWER_BOUND)
        renorm_offsets = np.searchsorted(renorm_idx, segment_offsets)
        word_idx = (word_offsets - renorm_offsets[:-1])[
            renorm_idx // n_coders
        ] + np.arange(len(renorm_idx))
        states[renorm_idx] = states[renorm_idx] << 32 | words[word_idx]
        word_offsets += renorm_offsets[1:] - renorm_offsets[:-1]

    if [zlib.crc32(segment) for segment in padded_ids] != checkpoints[
        "checksum"
    ].tolist():
        raise CorruptBlockError("The decoded ids do not match their checksum")
    n_skipped = range(n_segments)[segments].start * n_steps * n_coders
    return padded_ids.reshape(-1)[: n_ids - n_skipped]
