"""Detect and mask PII using regex patterns, plus a semi-Markov CRF for what the patterns miss.

The CRF scores whole candidate spans by shape, length, boundary words and context, and predicts
boundaries and entity types jointly. It adds names, addresses, birth dates, identity and account
numbers, secrets, national phone numbers and obfuscated emails. Texts are never truncated. A span is
pruned only if the CRF's weights prove that it cannot be part of an optimal labelling.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.llm.arrays import combine_hashes, lengths_to_offsets, owners, hash_int64
from reachmark.llm.corpus import (
    hash_sample,
    select_id_and_text,
    limit_arrow_batch_size,
    map_texts,
)
from reachmark.llm.pii_examples import generate_synthetic_examples
from reachmark.llm.pii_patterns import (
    PII_KINDS,
    Span,
    is_card_number,
    find_pattern_spans,
)
from reachmark.llm.semi_crf import FEATURE_SLOTS, SemiMarkovCrf, valid_span_mask

_MAX_TOKENS = 10
_CONTEXT_TOKENS = 3
_TOKEN_BATCH_SIZE = 1536
_SNIPPET_CHARACTERS = 300
_MAX_CACHED_CHARACTERS = 64

_TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof")
# Every PII pattern match contains at least one of these characters.
_PREFILTER_PATTERN = "[0-9@]"
_TOKEN_PATTERN = re.compile(r"(\w+(?:[.@+/:%-]\w+)*+|\S)")
# (character class, symbol) pairs used to build word-shape features.
_SHAPE_CLASSES = (("[0-9]", "9"), ("[A-ZÀ-Þ]", "A"), (r"[^\W9A_]", "a"))
_SPECIAL_SHAPES = {"at": "at", "dot": "dot", **dict.fromkeys(_TITLES, "a title")}
_HEX_PATTERN = re.compile("(?=.*[0-9])(?=.*[a-f])[0-9a-f:]{8,}")
# Odd hash multipliers: two per span position (with or without a preceding gap) and one per feature.
_BY_PLACE, _BY_FEATURE = np.split(
    hash_int64(np.arange(64)) | np.uint64(1), [2 * _MAX_TOKENS]
)
_SLOT_SHIFT = 65 - FEATURE_SLOTS.bit_length()

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)


@dataclass(frozen=True)
class PiiTagger:
    """Detects PII using regex patterns and a fitted CRF."""

    crf: SemiMarkovCrf

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's pattern and CRF spans, sorted by kind and start offset.

        CRF spans that are fully covered by pattern matches are dropped.
        """
        strings = [text or "" for text in texts.to_pylist()]
        results: list[list[Span]] = [[] for _ in strings]
        for i, span in self._tag(_Tokens(strings)):
            results[i].append(span)
        candidate_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        )
        for i in candidate_indices.to_pylist():
            matches, covered = find_pattern_spans(strings[i]), np.zeros(
                len(strings[i]), bool
            )
            for span in matches:
                covered[span.start : span.end] = True
            results[i] = matches + [
                x for x in results[i] if not covered[x.start : x.end].all()
            ]
        return [
            sorted(spans, key=lambda x: (PII_KINDS.index(x.kind), x.start))
            for spans in results
        ]

    @cached_property
    def _ceilings(self) -> np.ndarray:
        return self.crf.ceilings()

    def _hopeful(self, tokens: "_Tokens", valid_mask: np.ndarray) -> np.ndarray:
        """Return the start token indices of spans whose score upper bound exceeds ``crf.floor``."""
        is_candidate = np.zeros(len(valid_mask), bool)
        for batch in _batch_tokens(np.arange(len(valid_mask))):
            bounds = sum(self._ceilings.take(slots) for slots in tokens.slots(batch))
            is_candidate[batch] = ((bounds > self.crf.floor) & valid_mask[batch].T).any(
                axis=0
            )
        return np.flatnonzero(is_candidate)

    def _tag(self, tokens: "_Tokens") -> Iterator[tuple[int, Span]]:
        valid_mask = valid_span_mask(tokens.offsets, _MAX_TOKENS)
        candidates = []
        for batch in _batch_tokens(self._hopeful(tokens, valid_mask)):
            scores = self.crf.scores(tokens.features(batch), valid_mask[batch])
            candidates += self.crf.candidates(scores, first_tokens=batch)
        for text_idx, segments in groupby(
            candidates, lambda segment: tokens.owners[segment.start]
        ):
            for end, start, kind, _ in self.crf.best_labelling(segments):
                char_range = int(tokens.starts[start]), int(tokens.ends[end - 1])
                yield text_idx, Span(PII_KINDS[kind], *char_range)


def fit_tagger(
    docs: DataFrame,
    max_snippets: int = 2000,
    examples: int = 8000,
    epochs: int = 2,
    seed: int = 0,
) -> PiiTagger:
    """Train a tagger on ``examples`` synthetic texts built from up to ``max_snippets`` snippets."""
    snippet_start = F.greatest(
        (F.length("text") - _SNIPPET_CHARACTERS) / 2, F.lit(1)
    ).cast("int")
    snippet = F.substring("text", snippet_start, _SNIPPET_CHARACTERS)
    snippets = select_id_and_text(docs).withColumn("text", snippet)
    sampled = hash_sample(snippets, max_snippets, F.xxhash64(F.lit(seed), "doc_id"))
    snippet_texts = sorted(row.text for row in sampled.collect())
    training_data = generate_synthetic_examples(snippet_texts, examples, seed)

    tokens = _Tokens([text for text, _ in training_data])
    labels = np.full((len(tokens.starts), _MAX_TOKENS), -1, np.int8)
    for (_, spans), low, high in zip(training_data, tokens.offsets, tokens.offsets[1:]):
        for span in spans:
            first_token = np.searchsorted(tokens.ends[low:high], span.start, "right")
            length = np.searchsorted(tokens.starts[low:high], span.end) - first_token
            if length <= _MAX_TOKENS:
                labels[low + first_token, length - 1] = PII_KINDS.index(span.kind)
    return PiiTagger(
        SemiMarkovCrf.fitted(
            tokens.features, tokens.offsets, labels, len(PII_KINDS), epochs
        )
    )


def detect_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` in code points. Empty texts have no spans."""
    return map_texts(
        select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text")),
        lambda texts: [tagger.spans(texts.to_arrow().cast(pa.large_string()))],
        _SPANS_SCHEMA,
        keep=["doc_id"],
    )


def mask_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged, a null text stays null, and other columns are unchanged.
    """

    @F.arrow_udf("string")
    def mask_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), tagger.spans(texts)), texts.type
        )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(
        "text", mask_texts(F.make_valid_utf8(F.col("text").cast("string")))
    )


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else text


def _batch_tokens(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[i : i + _TOKEN_BATCH_SIZE]
        for i in range(0, len(indices), _TOKEN_BATCH_SIZE)
    )


@lru_cache(2**14)
def _shape_character(character: str) -> str:
    symbols = (
        symbol for pattern, symbol in _SHAPE_CLASSES if re.match(pattern, character)
    )
    return next(symbols, character)


@lru_cache(2**14)
def _word_shapes(signs: str) -> tuple[str, str]:
    return re.sub(r"([^9])\1+", r"\1\1", signs), re.sub(r"(.)\1+", r"\1", signs)


def _traits(token: str) -> tuple[int, ...]:
    """Return hashes of a token's lowercase form, fine and coarse shapes, plus its digit count."""
    shape = "".join(map(_shape_character, token))
    fine, coarse = (
        _word_shapes
        if len(shape) <= _MAX_CACHED_CHARACTERS
        else _word_shapes.__wrapped__
    )(shape)
    if (
        _HEX_PATTERN.fullmatch(token)
        or len(coarse) > 2
        and "9" in coarse
        and coarse.isalnum()
    ):
        coarse = "mixed " + "".join(sorted(set(shape)))
        fine = f"{coarse} {len(token) // 4}"
    elif coarse == "9" and is_card_number(token):
        fine = coarse = "card"
    elif token in _SPECIAL_SHAPES:
        token = fine = coarse = _SPECIAL_SHAPES[token]
    # Long tokens are effectively unique, but the prefix may identify the issuer of an API key.
    word = token.lower() if len(token) < 16 else token[:4]
    return *map(
        xxhash.xxh3_64_intdigest, map(str.encode, (word, fine, coarse))
    ), shape.count("9")


class _Tokens:
    """A tokenized batch of texts. ``owners`` maps each token to the index of its text."""

    def __init__(self, texts: Sequence[str]) -> None:
        # The empty string has ID 0 and is the padding token for positions outside a text.
        words, lengths, counts = [""], [], []
        for text in texts:
            # The result alternates between gaps and tokens, starting and ending with a gap.
            parts = _TOKEN_PATTERN.split(text)
            words += parts[1::2]
            lengths += map(len, parts[:-1])
            counts.append(len(parts) // 2)
        self.offsets = lengths_to_offsets(np.array(counts, np.int64))
        self.owners = owners(self.offsets)
        boundaries = lengths_to_offsets(np.fromiter(lengths, np.int64, len(lengths)))
        text_starts = boundaries[2 * self.offsets[self.owners]]
        self.starts = boundaries[1::2] - text_starts
        self.ends = boundaries[2::2] - text_starts
        self._glued = self.starts == np.roll(self.ends, 1)
        self._glued &= self.owners == np.roll(self.owners, 1)
        encoded = pa.array(words, pa.large_string()).dictionary_encode()
        self._number = encoded.indices.to_numpy()[1:]
        features = map(_traits, encoded.dictionary.to_numpy(zero_copy_only=False))
        self._traits = (
            np.fromiter(chain.from_iterable(features), np.uint64)
            .reshape(-1, 4)
            .T.copy()
        )

    def features(self, first_tokens: np.ndarray) -> np.ndarray:
        """Return the hashed feature indices of the spans that start at ``first_tokens``."""
        return np.stack(np.broadcast_arrays(*self.slots(first_tokens))).T.astype(
            np.int32
        )

    def slots(self, first_tokens: np.ndarray) -> list[np.ndarray]:
        """Return each feature's hashed indices, broadcastable to (span length, first token)."""
        window = first_tokens + np.arange(-_CONTEXT_TOKENS, _MAX_TOKENS + 1)[:, None]
        indices = np.clip(window, 0, len(self.owners) - 1)
        text_idx = self.owners[first_tokens]
        in_text = (self.offsets[text_idx] <= window) & (
            window < self.offsets[text_idx + 1]
        )
        word, fine, coarse, digits = self._traits.take(
            self._number[indices] * in_text, axis=1
        )
        no_gap = self._glued[indices] & in_text

        first = slice(_CONTEXT_TOKENS, _CONTEXT_TOKENS + 1)
        last = slice(_CONTEXT_TOKENS, -1)
        following = slice(_CONTEXT_TOKENS + 1, None)
        prev3, prev2, prev1 = (slice(i, i + 1) for i in range(_CONTEXT_TOKENS))
        length = np.arange(_MAX_TOKENS, dtype=np.uint64)[:, None]
        position_multipliers = np.where(
            no_gap[last] & (length > 0), *_BY_PLACE.reshape(2, -1, 1)
        )
        span_fine = np.cumsum(fine[last] * position_multipliers, axis=0)
        span_coarse = np.cumsum(coarse[last] * position_multipliers, axis=0)
        log_chars = (
            np.log2(np.abs(self.ends[indices[last]] - self.starts[first_tokens]) + 1)
            * 2
        )
        prev_bigram = combine_hashes(word[prev2], word[prev1])
        # The sum of two independent hashes serves as a hash of the pair.
        features = (
            # Span-level features.
            np.zeros_like(length),
            length,
            span_fine,
            span_coarse,
            np.cumsum(digits[last], axis=0),
            log_chars.astype(np.uint64),
            # Boundary word features.
            word[first] + length,
            word[last] + span_coarse,
            word[first],
            word[last],
            # Left and right context features.
            word[prev1],
            word[prev1] + span_coarse,
            prev_bigram,
            prev_bigram + span_coarse,
            combine_hashes(combine_hashes(word[prev3], coarse[prev2]), coarse[prev1]),
            combine_hashes(coarse[prev1] + no_gap[first], coarse[first]),
            (coarse[last] + no_gap[following]) * _BY_PLACE[0] + coarse[following],
        )
        hashes = (
            (value + factor) * factor for value, factor in zip(features, _BY_FEATURE)
        )
        return [(value >> _SLOT_SHIFT).view(np.int64) for value in hashes]
