"""Rule-based quality filtering using text metrics and a likelihood ratio of hashed n-grams.

Two multinomials are estimated over the same hash buckets, one from the trusted documents and one
from the whole corpus (as in Xie et al., NeurIPS 2023). A document's score is the mean log ratio of
its n-grams: near 0 for text similar to the trusted set, and strongly negative for text found only
in the raw corpus.
"""

import string
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmark.llm.arrays import changes, hash_int64, segment_sums
from reachmark.llm.corpus import (
    KEY,
    Batches,
    Columns,
    split_batches_by_size,
    select_id_and_text,
    select_key_and_text,
    map_batches,
    map_texts,
    filter_by_ids,
)
from reachmark.llm.texts import CONTINUATION_BYTES, WHITESPACE, Texts, Words
from reachmark.session import run_concurrently

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_PUNCTUATION = string.punctuation.encode()
_NON_PUNCTUATION = bytes(range(256)).translate(None, _PUNCTUATION)
# Additive smoothing for every bucket of both multinomials, to limit the effect of rare n-grams.
_PSEUDO_COUNT = 5


def apply_quality_rules(
    docs: DataFrame,
    trusted_ids: DataFrame,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_log_ratio: float = -0.5,
    n_buckets: int = 2**18,
) -> DataFrame:
    """Return each row's ``KEY``, ``METRIC_COLUMNS``, ``log_ratio``, ``base_failed`` and ``kept``.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their characters, ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
    repeated 5-grams. ``base_failed`` flags texts with too few words (including empty texts) or too
    much repetition. Other rows are kept if they score at least ``min_log_ratio``, in nats per
    n-gram. ``trusted_ids`` lists each target document's ``doc_id``; if empty, every log ratio is 0.
    """
    texts = select_id_and_text(docs)
    target_counts, raw_counts = run_concurrently(
        docs.sparkSession,
        lambda: _count_ngrams(filter_by_ids(texts, trusted_ids), n_buckets),
        lambda: _count_ngrams(texts, n_buckets),
    )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log(target_counts + _PSEUDO_COUNT) - np.log(
        expected_counts + _PSEUDO_COUNT
    )

    schema = ", ".join(
        [*(f"{name} long" for name in METRIC_COLUMNS), "log_ratio double"]
    )
    metrics = map_texts(
        select_key_and_text(docs), partial(_compute_metrics, log_ratios), schema, KEY
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < min_words) | is_repetitive
    is_accepted = ~base_failed & (F.col("log_ratio") >= min_log_ratio)
    return metrics.withColumns({"base_failed": base_failed, "kept": is_accepted})


def _ngram_buckets(
    texts: Texts, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hash bucket IDs and per-text offsets for unigrams, bigrams and punctuation runs."""
    words = Words(texts, WHITESPACE + _PUNCTUATION)
    punctuation = Words(texts, _NON_PUNCTUATION)
    for tokens, n in (words, 1), (words, 2), (punctuation, 1):
        starts, hashes = tokens.ngrams(n)
        yield (hashes % n_buckets).view(np.int64), np.searchsorted(
            starts, tokens.offsets
        )


def _count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in split_batches_by_size(batches):
            for bucket_ids, _ in _ngram_buckets(Texts.of(batch["text"]), n_buckets):
                counts += np.bincount(bucket_ids, minlength=n_buckets)
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        docs.select("text"), count_partition, "bucket int, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compute_metrics(log_ratios: np.ndarray, texts: Texts) -> Columns:
    words = Words(texts)
    log_ratio_sums = np.zeros(len(texts))
    n_ngrams = np.zeros(len(texts))
    for bucket_ids, offsets in _ngram_buckets(texts, len(log_ratios)):
        log_ratio_sums += segment_sums(log_ratios[bucket_ids], offsets)
        n_ngrams += np.diff(offsets)
    return (
        words.counts,
        texts.lengths - texts.count(WHITESPACE + CONTINUATION_BYTES),
        texts.count(_SYMBOLS),
        _count_duplicate_lines(words),
        count_repeated_words(words),
        log_ratio_sums / np.maximum(n_ngrams, 1),
    )


def _count_duplicate_lines(words: Words) -> np.ndarray:
    lines = Words(words.texts, b"\n")
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_keys = np.sort((lines.owners << 32 | lines.ids)[has_words])
    return np.bincount(line_keys[~changes(line_keys)] >> 32, minlength=len(words.texts))


def count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a 5-gram repeated within that text."""
    starts, hashes = words.ngrams(_REPEAT_WINDOW)
    hashes = hashes + hash_int64(words.owners[starts])
    # Hashes only select candidate n-grams; comparing word IDs rules out hash collisions.
    order = np.argsort(hashes)
    starts = starts[order[_is_duplicate(changes(hashes[order]))]]
    columns = [
        words.owners[starts],
        *(words.ids[starts + i] for i in range(_REPEAT_WINDOW)),
    ]
    order = np.lexsort(columns)
    starts = starts[
        order[_is_duplicate(changes(*(column[order] for column in columns)))]
    ]
    covered = np.zeros(len(words.starts), bool)
    for i in range(_REPEAT_WINDOW):
        covered[starts + i] = True
    return segment_sums(covered, words.offsets)


def _is_duplicate(is_first: np.ndarray) -> np.ndarray:
    return ~(is_first & np.roll(is_first, -1))
