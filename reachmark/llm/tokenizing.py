"""Batch tokenization with a ``tokenizers`` BPE model, encoding each distinct word only once.

Text is pre-tokenized into *pieces* at boundaries that word-based BPE tokens never cross: where
whitespace follows non-whitespace, and where punctuation follows a letter. The library encodes only
the pieces missing from the task's cache; the rest are resolved with array lookups.

Most uncached pieces are plain words, which a byte-level pre-tokenizer would not split further. They
are passed directly to the BPE model in batches, as pre-tokenization costs more than merging.
"""

import codecs
import os
import re
import string
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from reachmark.llm.texts import WHITESPACE, Texts

# Token ids are stored as little-endian unsigned 32-bit integers, packed into a binary value.
TOKEN_DTYPE = np.dtype("<u4")

_PUNCTUATION = b".,;:!?#$%&*"
_CONTROL_OR_SPACE = bytes(range(0x21))
# UTF-8 lead bytes of the two-byte and three-byte Unicode whitespace characters.
_SPACE_LEAD_BYTES = {2: b"\xc2", 3: b"\xe1\xe2\xe3"}
_PIECE_CACHE_SIZE = 500_000
_PIECES_PER_CALL = 1000
_WORDS_PER_RUN = 50
_PROBE_TEXT = "It's  one test, isn't it?\n\n 12.5%   café!! \t ΟΔΟΣ. x"

# Letter ranges are explicit because regex engines support different Unicode versions.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁḀ-ỹぁ-んァ-ヺ一-龥가-힣]*$"
# Byte-level BPE maps printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)
# This byte never occurs in valid UTF-8, so a model learns no merges across it.
_SEPARATOR_BYTE = 0xFF


class EncodedTexts(NamedTuple):
    """An encoded batch: its ``pieces``, their packed ``ids``, and per-text piece ``offsets``."""

    pieces: Texts
    ids: Texts
    offsets: np.ndarray

    def by_text(self) -> Texts:
        """Return the packed token ids grouped by input text."""
        return Texts(self.ids.data, self.ids.offsets[self.offsets])


def split_pieces(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split texts into pieces, returning the pieces and the per-text offsets into them."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = (
        texts.marks(WHITESPACE)[1:] & ~texts.marks(_CONTROL_OR_SPACE)[:-1]
    )
    for width, lead_bytes in _SPACE_LEAD_BYTES.items():
        is_boundary[width:-1] &= ~texts.marks(lead_bytes)[:-width]
    is_boundary[1:-1] |= (
        texts.marks(_PUNCTUATION)[1:] & texts.marks(string.ascii_letters.encode())[:-1]
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Texts(texts.data, boundaries), np.searchsorted(boundaries, texts.offsets)


def _split_on_end_id(ids: np.ndarray, end_id: int) -> pa.Array:
    """Split ``ids`` into packed sequences at each ``end_id``, dropping the terminators."""
    end_positions = np.flatnonzero(ids == end_id)
    offsets = (
        np.append(0, end_positions - np.arange(len(end_positions)))
        * TOKEN_DTYPE.itemsize
    )
    return Texts(ids[ids != end_id].view(np.uint8), offsets).to_arrow()


def _fence_id(tokenizer: Tokenizer) -> int | None:
    """Return the id of ``_SEPARATOR_BYTE`` if plain words joined by it can skip pre-tokenization."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    separator = _BYTE_TO_UNICODE[_SEPARATOR_BYTE]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    supports_fast_path = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.continuing_subword_prefix
            or model.end_of_word_suffix
            or model.ignore_merges
        )
        and not any(
            re.match(_PLAIN_WORD_PATTERN, token.content) for token in added_tokens
        )
        and all(model.token_to_id(char) is not None for char in _BYTE_TO_UNICODE)
        and [token for token in tokenizer.get_vocab() if separator in token]
        == [separator]
    )
    return model.token_to_id(separator) if supports_fast_path else None


class BatchTokenizer:
    """A tokenizer loaded from a JSON file that never adds special tokens, truncates or pads.

    Only the calling process reads the file. Models whose tokens span pieces are rejected.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._known_pieces = self._known_ids = pa.array([], pa.large_binary())
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._fence_id = _fence_id(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        piecewise_ids = self.encode(Texts.of(pa.array([probe]))).ids.data.view(
            TOKEN_DTYPE
        )
        if (
            piecewise_ids.tolist()
            != self._tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(f"The tokens of {path} reach across words")

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, so the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the library's word cache: it outlives its tokenizer and would grow with every task.
        tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def _spellings(self) -> pa.Array:
        tokens = map(self._tokenizer.id_to_token, range(self.vocabulary_size))
        return pa.array(tokens, pa.large_string())

    def encode(self, texts: Texts) -> EncodedTexts:
        """Encode a batch of texts, producing the same token ids as the underlying tokenizer."""
        pieces, offsets = split_pieces(texts)
        dict_encoded = pieces.to_arrow().dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        if len(self._known_pieces) > _PIECE_CACHE_SIZE:
            # Keep the oldest cache entries, which tend to be the most frequent pieces.
            retained = slice(_PIECE_CACHE_SIZE // 2)
            self._known_pieces, self._known_ids = (
                self._known_pieces[retained],
                self._known_ids[retained],
            )

        matches = pc.index_in(self._known_pieces, distinct_pieces)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_pieces = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_pieces) + np.arange(
            len(new_pieces)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_new(new_pieces)]
        )
        self._known_pieces = pa.concat_arrays([self._known_pieces, new_pieces])
        ids = self._known_ids.take(cache_indices).take(dict_encoded.indices)
        return EncodedTexts(pieces, Texts.of(ids), offsets)

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        """Encode uncached pieces to packed ids, using the fast path for plain words if supported."""
        is_plain = np.zeros(len(pieces), bool)
        if self._fence_id is not None:
            matches = pc.match_substring_regex(
                pieces.view(pa.large_string()), _PLAIN_WORD_PATTERN
            )
            is_plain = matches.to_numpy(zero_copy_only=False)
        ids = [pa.array([], pa.large_binary())]
        for encode, mask in (self._encode_words, is_plain), (
            self._encode_each,
            ~is_plain,
        ):
            subset = pieces.filter(mask)
            starts = range(0, len(subset), _PIECES_PER_CALL)
            ids += [
                encode(subset[start : start + _PIECES_PER_CALL]) for start in starts
            ]
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays(ids).take(indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words to packed ids with the BPE model, skipping pre-tokenization."""
        texts = Texts.of(words)
        delimited = np.insert(texts.data, texts.offsets[1:], _SEPARATOR_BYTE)
        mapped_text, _ = codecs.charmap_decode(delimited, "strict", _BYTE_TO_UNICODE)
        starts = (texts.offsets[:-1] + np.arange(len(texts)))[::_WORDS_PER_RUN].tolist()
        chunks = [
            mapped_text[start:end] for start, end in zip(starts, [*starts[1:], None])
        ]
        encodings = Tokenizer(self._tokenizer.model).encode_batch_fast(
            chunks, add_special_tokens=False
        )
        return _split_on_end_id(
            np.concatenate([np.array(enc.ids, TOKEN_DTYPE) for enc in encodings]),
            self._fence_id,
        )

    @cached_property
    def _separator(self) -> tuple[int, bytes] | None:
        """The id and bytes of an added token that splits text without affecting adjacent tokens."""
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            if not (
                token.lstrip or token.rstrip or token.single_word or token.normalized
            ):
                return token_id, token.content.encode()
        return None

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces to packed ids, joining them into one text for speed where possible."""

        def encode_batch(texts: list[bytes]) -> list[np.ndarray]:
            inputs = [text.decode(errors="replace") for text in texts]
            encodings = self._tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            )
            return [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]

        texts = Texts.of(pieces).to_list()
        if self._separator:
            separator_id, separator_bytes = self._separator
            (ids,) = encode_batch([separator_bytes.join([*texts, b""])])
            if len(ids_by_piece := _split_on_end_id(ids, separator_id)) == len(texts):
                return ids_by_piece
        return pa.array(
            [ids.tobytes() for ids in encode_batch(texts)], pa.large_binary()
        )

    def decode(self, packed_ids: Texts) -> pa.Array:
        """Decode each sequence of packed token ids to text, keeping special tokens."""
        ids = packed_ids.data.view(TOKEN_DTYPE)
        offsets = packed_ids.offsets // TOKEN_DTYPE.itemsize
        if self._tokenizer.decoder is None:
            tokens = pa.LargeListArray.from_arrays(offsets, self._spellings.take(ids))
            return pc.binary_join(tokens, pa.scalar(" ", pa.large_string()))
        sequences = [sequence.tolist() for sequence in np.split(ids, offsets[1:-1])]
        return pa.array(
            self._tokenizer.decode_batch(sequences, skip_special_tokens=False)
        )
