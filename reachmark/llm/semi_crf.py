"""A semi-Markov conditional random field (Sarawagi and Cohen, NIPS 2004) over hashed features.

A labelling segments a token sequence into entities of bounded length and single outside (O) tokens.
An entity's score is the sum of its span-level feature weights for its type, plus a transition
weight if it directly follows another entity. Outside tokens score 0, without loss of generality.

Features are arrays of row indices into the weights, indexed by (start token, length - 1, feature).
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reachmark.llm.arrays import lengths_to_offsets, owners, concat_ranges

FEATURE_SLOTS = 2**18

_IMPOSSIBLE_SCORE = -1e4
_SEQUENCE_BATCH_SIZE = 50
_LEARNING_RATE = 0.4


class Segment(NamedTuple):
    """An entity covering the token range ``[start, end)``."""

    end: int
    start: int
    kind: int
    score: float


def valid_span_mask(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Return a (start token, length - 1) mask of the spans that stay within their sequence."""
    remaining_tokens = offsets[1:][owners(offsets)] - np.arange(offsets[-1])
    return np.arange(max_length) < remaining_tokens[:, None]


@dataclass
class SemiMarkovCrf:
    """A CRF with ``weights`` per feature slot and type, and ``transitions`` between types."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fitted(
        cls,
        feature_fn: Callable[[np.ndarray], np.ndarray],
        offsets: np.ndarray,
        labels: np.ndarray,
        n_kinds: int,
        epochs: int,
    ) -> "SemiMarkovCrf":
        """Fit a model by maximising the conditional likelihood with AdaGrad.

        ``feature_fn`` returns the features of the spans starting at the given tokens. ``labels``
        holds the gold entity type at each (start token, length - 1), or -1 if there is no entity.
        """
        model = cls(
            np.zeros((FEATURE_SLOTS, n_kinds), np.float32), np.zeros((n_kinds, n_kinds))
        )
        weight_accum = np.ones_like(model.weights)
        transition_accum = np.ones_like(model.transitions)
        rng = np.random.default_rng(0)
        lengths = np.diff(offsets)
        order = np.concatenate([rng.permutation(len(lengths)) for _ in range(epochs)])
        for batch_start in range(0, len(order), _SEQUENCE_BATCH_SIZE):
            batch = order[batch_start : batch_start + _SEQUENCE_BATCH_SIZE]
            token_idx = concat_ranges(offsets[batch], lengths[batch])
            slots, weight_grad, transition_grad = model._gradient(
                feature_fn(token_idx),
                lengths_to_offsets(lengths[batch]),
                labels[token_idx],
            )
            weight_accum[slots] += weight_grad**2
            model.weights[slots] -= (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_accum[slots])
            )
            transition_accum += transition_grad**2
            model.transitions -= (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_accum)
            )
        return model

    def scores(self, features: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
        """Score each span for each entity type."""
        total = sum(self.weights[slots] for slots in np.moveaxis(features, 2, 0))
        return np.where(valid_mask[..., None], total, _IMPOSSIBLE_SCORE)

    def marginals(
        self, scores: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute (span, type) marginals and expected transition counts by forward-backward."""
        n_tokens, max_length, n_kinds = scores.shape
        seq_idx = owners(offsets)
        positions = np.arange(n_tokens) - offsets[seq_idx]
        max_seq_len = np.diff(offsets).max()
        # Shorter sequences are padded with outside tokens. State 0 at a boundary is "outside".
        potentials = np.zeros((max_seq_len, len(offsets) - 1, max_length, n_kinds))
        potentials[positions, seq_idx] = np.exp(scores.astype(np.float64))
        exp_transitions = np.pad(
            np.exp(self.transitions), ((1, 0), (1, 0)), constant_values=1
        )

        alpha = np.zeros((max_seq_len + max_length, len(offsets) - 1, 1 + n_kinds))
        alpha[0, :, 0] = 1
        for t in range(max_seq_len):
            incoming = alpha[t] @ exp_transitions
            alpha[t + 1, :, 0] = incoming[:, 0]
            alpha[t + 1 : t + 1 + max_length, :, 1:] += incoming[:, 1:] * potentials[
                t
            ].swapaxes(0, 1)
        beta = np.zeros_like(alpha)
        beta[max_seq_len] = 1 / alpha[max_seq_len].sum(axis=1, keepdims=True)
        span_probs = np.zeros_like(potentials)
        transition_counts = np.zeros((n_kinds, n_kinds))
        for t in reversed(range(max_seq_len)):
            outgoing = potentials[t] * beta[t + 1 : t + 1 + max_length, :, 1:].swapaxes(
                0, 1
            )
            beta[t] = (
                np.column_stack([beta[t + 1, :, 0], outgoing.sum(axis=1)])
                @ exp_transitions.T
            )
            span_probs[t] = (alpha[t] @ exp_transitions)[:, None, 1:] * outgoing
            transition_counts += (
                alpha[t, :, 1:].T @ outgoing.sum(axis=1) * exp_transitions[1:, 1:]
            )
        return span_probs[positions, seq_idx], transition_counts

    def _gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active slots, and expected minus observed counts per slot and transition."""
        scores = self.scores(features, valid_span_mask(offsets, features.shape[1]))
        score_grad, transition_grad = self.marginals(scores, offsets)
        start, length_idx = np.nonzero(labels >= 0)
        kind = labels[start, length_idx]
        score_grad[start, length_idx, kind] -= 1
        adjacent = (start[1:] == (start + length_idx + 1)[:-1]) & ~np.isin(
            start[1:], offsets
        )
        np.subtract.at(transition_grad, (kind[:-1][adjacent], kind[1:][adjacent]), 1)

        active_mask = np.abs(score_grad).max(axis=2) > 1e-4
        slots, inverse = np.unique(features[active_mask].ravel(), return_inverse=True)
        feature_grad = np.repeat(score_grad[active_mask], features.shape[2], axis=0)
        weight_grad = np.column_stack(
            [np.bincount(inverse, column, len(slots)) for column in feature_grad.T]
        )
        return slots, weight_grad, transition_grad

    @property
    def floor(self) -> float:
        """Score at or below which an entity can be pruned, even given the best transitions."""
        return -2 * max(self.transitions.max(), 0)

    def ceilings(self) -> np.ndarray:
        """Return each slot's maximum weight. A span's sum is an upper bound on its ``scores``."""
        return self.weights.max(axis=1)

    def candidates(
        self, scores: np.ndarray, first_tokens: np.ndarray | None = None
    ) -> list[Segment]:
        """Return the segments scoring above ``floor``. The rest cannot improve a labelling."""
        row_idx, length_idx, kind = np.nonzero(scores > self.floor)
        start = row_idx if first_tokens is None else first_tokens[row_idx]
        columns = start + length_idx + 1, start, kind, scores[row_idx, length_idx, kind]
        return list(map(Segment, *(column.tolist() for column in columns)))

    def best_labelling(self, candidates: Iterable[Segment]) -> list[Segment]:
        """Return the entities in one sequence's highest-scoring labelling, by Viterbi decoding."""
        segments = sorted(candidates)
        ends = [segment.end for segment in segments]
        # Best (score, backpointer) ending at each segment, and over each prefix of the segments.
        best_ending_at, prefix_best = [], [(0.0, -1)]
        for i, segment in enumerate(segments):
            adjacent_lo, adjacent_hi = (
                bisect_left(ends, segment.start + delta) for delta in (0, 1)
            )
            adjacent_paths = (
                (
                    best_ending_at[j][0]
                    + self.transitions[segments[j].kind, segment.kind],
                    j,
                )
                for j in range(adjacent_lo, adjacent_hi)
            )
            score, backpointer = max([prefix_best[adjacent_lo], *adjacent_paths])
            best_ending_at.append((score + segment.score, backpointer))
            prefix_best.append(max(prefix_best[-1], (best_ending_at[-1][0], i)))
        path, (_, i) = [], prefix_best[-1]
        while i >= 0:
            path.append(segments[i])
            _, i = best_ending_at[i]
        return path[::-1]
