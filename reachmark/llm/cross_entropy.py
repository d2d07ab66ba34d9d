"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

Two word n-gram models are trained: a *target* model on the trusted documents and a *background*
model on all documents. Both use the same order, smoothing and vocabulary. The vocabulary consists
of the words that reach a minimum count in the target; all other words map to a single unknown
token. Neither model is pruned or sampled; both exist only as distributed counts (see ``counting``).

Each order is interpolated with the next lower order using a Dirichlet prior. The prior weight is
proportional to the model's token count, so the larger model is not favoured by size alone. Tokens
are scored with leave-one-out counts, so a document gains little from being in the training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from reachmark.llm.arrays import (
    combine_hashes,
    factorize,
    owners,
    hash_int64,
    segment_sums,
)
from reachmark.llm.corpus import Columns
from reachmark.llm.counting import DocumentBlock, BlockedCorpus
from reachmark.llm.texts import Words

# Reserved keys for the unknown token, the end-of-document token and the total token count.
_SPECIAL_KEYS = _UNKNOWN, _END, _ANY = hash_int64(np.arange(3))
_NUM_MODELS = 2

_SCORES = (
    "doc_id long, n_tokens long, n_unknown long, in_target boolean, "
    "target_loss double, background_loss double, score double"
)


@dataclass(frozen=True)
class _Settings:
    order: int
    min_count: int
    prior_weight: float


def cross_entropy_difference(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 2,
    min_count: int = 2,
    prior_weight: float = 1000.0,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return each row's losses in bits per token and their difference as ``score``.

    Lower scores are closer to the target, whose ``doc_id`` values are listed in ``trusted_ids``.
    Text is tokenized on whitespace, preserving case and punctuation. An end-of-document token is
    appended, so empty texts are scored too. Duplicate rows are counted each time they occur. If
    there is no trusted text, all words are unknown. ``prior_weight`` is the number of times a
    context must occur in the target to carry the same weight as the next lower order.
    """
    settings = _Settings(order, min_count, prior_weight)
    blocks = BlockedCorpus(docs, block_bytes, marked=trusted_ids)
    word_counts = blocks.count(_count_words, _NUM_MODELS)
    ngram_counts = blocks.count(
        partial(_count_ngrams, settings), _NUM_MODELS, given=[word_counts]
    )
    return blocks.map(
        partial(_score_block, settings), _SCORES, given=[word_counts, ngram_counts]
    )


def _count_target_and_total(
    key_indices: np.ndarray, in_target: np.ndarray, n_keys: int
) -> np.ndarray:
    """Count each key's occurrences in the target columns of ``key_indices`` and in all columns."""
    indices_by_model = key_indices[..., in_target], key_indices
    return np.array(
        [np.bincount(indices.ravel(), minlength=n_keys) for indices in indices_by_model]
    )


def _count_words(block: DocumentBlock) -> tuple[np.ndarray, np.ndarray]:
    words = Words(block.texts)
    keys, rank = np.unique(words.distinct_hashes, return_inverse=True)
    return keys, _count_target_and_total(
        rank[words.ids], block.marked[words.owners], len(keys)
    )


class _Tokens:
    """A block's tokens, encoded with the shared vocabulary.

    ``unigrams`` holds token ids: the block's distinct words come first, then the unknown and end
    tokens. ``keys`` holds the keys still to be counted. ``special`` gives the special keys' indices
    in ``keys``. ``ngrams`` has one row per higher order, giving the index in ``keys`` of the n-gram
    that ends at each token.
    """

    def __init__(self, settings: _Settings, block: DocumentBlock) -> None:
        words, (target_counts, _) = Words(block.texts), block.totals[0]
        hashes, rank = np.unique(words.distinct_hashes, return_inverse=True)
        rank[target_counts[rank] < settings.min_count] = len(hashes)
        self.unigrams = np.insert(rank[words.ids], words.offsets[1:], len(hashes) + 1)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.n_unknown = segment_sums(self.unigrams == len(hashes), self.offsets)
        self.in_target = block.marked[owners(self.offsets)]

        ngrams = [np.append(hashes, [_UNKNOWN, _END])[self.unigrams]]
        for n in range(1, settings.order):
            context_hashes = np.roll(ngrams[-1], 1)
            context_hashes[self.offsets[:-1]] = n
            ngrams.append(combine_hashes(context_hashes, ngrams[0]))
        self.keys, key_indices = factorize(np.concatenate([_SPECIAL_KEYS, *ngrams[1:]]))
        self.special, ngram_indices = np.split(key_indices, [len(_SPECIAL_KEYS)])
        self.ngrams = ngram_indices.reshape(-1, len(self.unigrams))


def _count_ngrams(
    settings: _Settings, block: DocumentBlock
) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens(settings, block)
    counts = _count_target_and_total(tokens.ngrams, tokens.in_target, len(tokens.keys))
    per_doc = np.array(
        [tokens.n_unknown, np.ones_like(tokens.n_unknown), np.diff(tokens.offsets)]
    )
    counts[:, tokens.special] = per_doc[:, block.marked].sum(axis=1), per_doc.sum(
        axis=1
    )
    return tokens.keys, counts


def _mean_loss(
    tokens: _Tokens,
    word_counts: np.ndarray,
    ngram_counts: np.ndarray,
    in_model: np.ndarray,
    prior_weight: float,
) -> np.ndarray:
    """Return each document's mean loss. ``in_model`` flags the tokens included in the counts."""
    n_unknown, n_ends, n_tokens = ngram_counts[tokens.special]
    counts = np.append(word_counts, [n_unknown, n_ends])[tokens.unigrams]
    # Only the unknown and end tokens can have zero counts, so one pseudocount for each is enough.
    probs = np.maximum(counts - in_model, 1) / (n_tokens - in_model + 2)
    for key_indices in tokens.ngrams:
        # A first token's context is the document start, which occurs as often as the end token.
        context_counts = np.roll(counts, 1)
        counts = ngram_counts[key_indices]
        context_counts[tokens.offsets[:-1]] = n_ends
        probs = (counts - in_model + prior_weight * probs) / (
            context_counts - in_model + prior_weight
        )
    return segment_sums(-np.log2(probs), tokens.offsets) / np.diff(tokens.offsets)


def _score_block(settings: _Settings, block: DocumentBlock) -> Iterator[Columns]:
    tokens = _Tokens(settings, block)
    target_counts, background_counts = zip(*block.totals)
    target_size, background_size = block.totals[1][:, tokens.special[-1]]
    target_loss = _mean_loss(
        tokens, *target_counts, tokens.in_target, settings.prior_weight
    )
    weight = settings.prior_weight * background_size / max(target_size, 1)
    background_loss = _mean_loss(
        tokens, *background_counts, np.ones_like(tokens.in_target), weight
    )
    token_counts = np.diff(tokens.offsets), tokens.n_unknown
    yield block.doc_ids, *token_counts, block.marked, target_loss, background_loss, target_loss - background_loss
