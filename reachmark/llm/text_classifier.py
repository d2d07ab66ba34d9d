"""Logistic regression text classifiers based on shape features and selected terms.

A *term* is a word or a word prefix; prefixes let the forms of a rare word share one feature.
The vocabulary (``cues``) holds the terms most strongly associated with a label (``flaws``). Words
are binary features. Prefixes, which harmless words may share, are weighted by term frequency.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.llm.arrays import (
    to_list_array,
    changes,
    sliding_int64_view,
    flatten_list_array,
    matrix_to_list_array,
    factorize,
    owners,
    segment_sums,
)
from reachmark.llm.corpus import (
    Batches,
    Columns,
    split_batches_by_size,
    map_batches,
    map_texts,
)
from reachmark.llm.quality_rules import count_repeated_words
from reachmark.llm.texts import WHITESPACE, Texts, Words
from reachmark.operators.keyed import dedupe_first
from reachmark.sources.scratch import materialize

# Character classes whose relative frequencies are used as shape features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"!?",
    b"#*$%&@^~",
    b"|<>{}[]\\/_=+",
)
# The other three are the intercept and the ratios of adjacent duplicate words and repeated words.
_NUM_SHAPE_FEATURES = len(_CHARACTER_CLASSES) + 3
_SEPARATORS = WHITESPACE + string.punctuation.encode()
_STEM_BYTES = (5, 7)
# Chi-squared threshold for selecting a term; about one term in ten million reaches it by chance.
_MIN_TERM_SCORE = 28.0
_L2_PENALTY = 0.01
_NEWTON_STEPS = 50
_ROW_BATCH_SIZE = 1024


class _Features(NamedTuple):
    """Dense ``shape`` rows, intercept first, and CSR term indices (``cues``) and ``strengths``."""

    shape: np.ndarray
    cues: np.ndarray
    strengths: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextClassifier:
    """Multi-label classifier with shared features and one weight column per label in ``flaws``.

    ``base_rates`` holds the positive rate of each label in the training examples.
    """

    flaws: tuple[str, ...]
    cues: np.ndarray
    weights: np.ndarray
    base_rates: tuple[float, ...]

    def log_odds(self, texts: Texts) -> list[np.ndarray]:
        """Return the predicted log odds of each text, as one array per label."""
        shape, term_ids, values, offsets = _extract_features(self.cues, texts)
        return [
            (shape * weights[:_NUM_SHAPE_FEATURES]).sum(axis=1)
            + segment_sums(values * weights[_NUM_SHAPE_FEATURES + term_ids], offsets)
            for weights in self.weights.T
        ]


def fit_text_classifier(
    examples: DataFrame, flaws: Sequence[str], max_terms: int
) -> TextClassifier:
    """Fit on a bounded DataFrame of ``doc_id``, ``text`` and boolean labels, null if unlabeled.

    Near duplicates are dropped first; otherwise every rare word of a heavily duplicated text would
    be selected as a feature. A label with no positive or no negative examples is never predicted.
    """
    with_signatures = map_texts(
        examples, _minhash_signatures, "signature long", examples.columns
    )
    examples = materialize(
        dedupe_first(with_signatures, ["signature", *flaws], ["doc_id"])
    )
    vocabulary = _select_terms(examples, flaws, max_terms)

    def featurize(texts: Texts) -> Columns:
        shape, term_ids, values, offsets = _extract_features(vocabulary, texts)
        return (
            matrix_to_list_array(shape),
            to_list_array(term_ids, offsets),
            to_list_array(values, offsets),
        )

    schema = "shape array<double>, cues array<long>, strengths array<double>"
    rows = (
        map_texts(examples, featurize, schema, ["doc_id", *flaws])
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.zeros((len(rows), _NUM_SHAPE_FEATURES + len(vocabulary)), np.float32)
    features[:, :_NUM_SHAPE_FEATURES] = flatten_list_array(rows["shape"])[0].reshape(
        -1, _NUM_SHAPE_FEATURES
    )
    term_ids, offsets = flatten_list_array(rows["cues"])
    features[owners(offsets), _NUM_SHAPE_FEATURES + term_ids] = flatten_list_array(
        rows["strengths"]
    )[0]

    weights, base_rates = [], []
    for label in flaws:
        is_labeled = rows[label].is_valid().to_numpy()
        is_positive = rows[label].fill_null(False).to_numpy()
        weights.append(_fit_logistic(features, is_positive, is_labeled))
        base_rates.append(float((is_positive.sum() + 1) / (is_labeled.sum() + 2)))
    return TextClassifier(
        tuple(flaws), vocabulary, np.column_stack(weights), tuple(base_rates)
    )


def _minhash_signatures(texts: Texts) -> Columns:
    """Return each text's word 5-gram MinHash, or the sum of its word hashes if it is too short."""
    words = Words(texts)
    ngram_starts, hashes = words.ngrams(5)
    signatures = segment_sums(words.hashes.view(np.int64), words.offsets)
    starts = np.flatnonzero(changes(words.owners[ngram_starts]))
    signatures[words.owners[ngram_starts[starts]]] = np.minimum.reduceat(
        hashes.view(np.int64), starts
    )
    return [signatures]


def _term_keys(words: Words) -> np.ndarray:
    """Return a column of keys per distinct word: its hash and its prefixes packed as integers."""
    distinct = words.distinct
    prefixes = sliding_int64_view(np.pad(distinct.data, (0, 8)))[distinct.offsets[:-1]]
    bits = (
        8 * np.minimum(distinct.lengths, size).astype(np.uint64) for size in _STEM_BYTES
    )
    return np.array(
        [words.distinct_hashes, *(prefixes & (1 << width) - 1 for width in bits)]
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of 32-bit integers."""
    pairs = np.sort(first << 32 | second, axis=None)
    pairs = pairs[changes(pairs)]
    return pairs >> 32, pairs & (2**32 - 1)


def _extract_features(vocabulary: np.ndarray, texts: Texts) -> _Features:
    words = Words(texts.lowered(), _SEPARATORS)
    # Smoothing constants in the denominators keep the ratios of very short texts near zero.
    char_ratios = [
        texts.count(chars) / (texts.lengths + 40) for chars in _CHARACTER_CLASSES
    ]
    adjacent_repeats = segment_sums(~changes(words.ids, words.owners), words.offsets)
    repeat_ratios = [
        count / (words.counts + 8)
        for count in (adjacent_repeats, count_repeated_words(words))
    ]
    shape = np.column_stack(
        [np.ones(len(texts)), *(10 * ratio for ratio in char_ratios), *repeat_ratios]
    )

    terms = _term_keys(words)
    in_vocabulary = np.isin(terms, vocabulary)
    matched_words = np.flatnonzero(in_vocabulary.any(axis=0)[words.ids])
    term_type, match_idx = np.nonzero(in_vocabulary[:, words.ids[matched_words]])
    term_ids = np.searchsorted(
        vocabulary, terms[term_type, words.ids[matched_words[match_idx]]]
    )
    pairs = words.owners[matched_words[match_idx]] << 32 | term_ids
    _, first, counts = np.unique(pairs, return_index=True, return_counts=True)
    text_idx = pairs[first] >> 32
    values = np.where(
        term_type[first] == 0,
        1,
        np.log1p(counts * 200 / (words.counts[text_idx] + 200)),
    )
    offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    return _Features(shape, term_ids[first], values, offsets)


def _count_terms(flaws: Sequence[str], batches: Batches) -> Iterator[Columns]:
    """Count the positive and negative examples that contain each term, per label."""
    for batch in split_batches_by_size(batches):
        words = Words(Texts.of(batch["text"]).lowered(), _SEPARATORS)
        keys, codes = factorize(_term_keys(words).ravel())
        text_idx, word_ids = _distinct_pairs(words.owners, words.ids)
        text_idx, term_ids = _distinct_pairs(
            text_idx, codes.reshape(1 + len(_STEM_BYTES), -1)[:, word_ids]
        )
        labels = [
            batch[name].cast("int8").fill_null(-1).to_numpy()[text_idx]
            for name in flaws
        ]
        terms_by_class = [
            term_ids[label == value] for label in labels for value in (1, 0)
        ]
        yield keys.view(np.int64), *(
            np.bincount(ids, minlength=len(keys)) for ids in terms_by_class
        )


def _select_terms(
    examples: DataFrame, flaws: Sequence[str], max_terms: int
) -> np.ndarray:
    """Return the sorted keys of each label's top positively associated terms by chi-squared."""
    names = [f"{prefix}_{label}" for label in flaws for prefix in ("with", "without")]
    schema = ", ".join(f"{name} long" for name in ["term", *names])
    counts = map_batches(examples, partial(_count_terms, flaws), schema)
    counts = materialize(
        counts.groupBy("term").agg(*(F.sum(name).alias(name) for name in names))
    )
    vocabulary = []
    for label in flaws:
        n_pos, n_neg = examples.agg(
            F.count_if(label), F.count_if(~F.col(label))
        ).first()
        pos_freq, neg_freq = (
            F.col(f"{prefix}_{label}").cast("double") for prefix in ("with", "without")
        )
        association = pos_freq * n_neg - neg_freq * n_pos
        doc_freq = pos_freq + neg_freq
        denominator = doc_freq * (n_pos + n_neg - doc_freq) * n_pos * n_neg
        chi2 = F.try_divide((n_pos + n_neg) * association**2, denominator)
        significant = counts.where((association > 0) & (chi2 >= _MIN_TERM_SCORE))
        vocabulary += [
            row.term for row in significant.orderBy(chi2.desc(), "term").take(max_terms)
        ]
    return np.unique(np.array(vocabulary, np.int64).view(np.uint64))


def _fit_logistic(
    features: np.ndarray, is_positive: np.ndarray, is_labeled: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression on the labeled rows using Newton's method with step halving."""
    weights = np.zeros(features.shape[1])
    if is_positive[is_labeled].all() or not is_positive.any():
        return np.append(-30.0, weights[1:])

    def margins(weights: np.ndarray) -> np.ndarray:
        return (features @ weights.astype(np.float32)).astype(np.float64)

    def loss(weights: np.ndarray) -> float:
        signed_margins = np.where(is_positive, -1, 1) * margins(weights)
        return (
            np.logaddexp(0, signed_margins[is_labeled]).sum()
            + _L2_PENALTY / 2 * weights @ weights
        )

    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -margins(weights)))
        prev_loss = loss(weights)
        gradient = (is_labeled * (probs - is_positive)).astype(
            np.float32
        ) @ features + _L2_PENALTY * weights
        std = np.sqrt(is_labeled * probs * (1 - probs))
        hessian = _L2_PENALTY * np.eye(len(weights))
        for i in range(0, len(features), _ROW_BATCH_SIZE):
            scaled = (
                features[i : i + _ROW_BATCH_SIZE] * std[i : i + _ROW_BATCH_SIZE, None]
            )
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights -= step
        if prev_loss - loss(weights) < 1e-3 * prev_loss:
            break
    return weights
