"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of many suffix groups at once.

Multikey quicksort sorts the suffixes to a shallow depth, which distinguishes most of them. Groups
that remain tied share long prefixes that quicksort would compare repeatedly, so each is sorted with
a blind trie, which skips directly to the positions where its suffixes differ.

A symbol is eight bytes read as a big-endian integer. Each step is vectorized across all unsorted
groups.
"""

import math

import numpy as np

from reachmark.llm.arrays import changes, sliding_int64_view, owners, run_offsets

_SYMBOL_BYTES = 8
_SHALLOW_SYMBOLS = 3


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, is_first: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes within each group by their first ``depth`` bytes.

    ``suffixes`` are offsets into ``data``, and each suffix must be at least ``depth`` bytes long.
    ``is_first`` flags the start of each group. Returns the suffix array and a mask flagging the
    start of each run of equal prefixes. The sort is stable, so each run keeps its input order.
    """
    sorter = _SuffixSorter(data, suffixes, is_first, depth)
    sorter.multikey_quicksort()
    sorter.blind_tries()
    return sorter.suffixes, sorter.is_first[:-1]


class _SuffixSorter:
    """A partially sorted suffix array, split by ``is_first`` into ordered runs of tied suffixes."""

    def __init__(
        self, data: np.ndarray, suffixes: np.ndarray, is_first: np.ndarray, depth: int
    ) -> None:
        if depth < _SYMBOL_BYTES:
            raise ValueError(f"Suffixes are sorted by at least {_SYMBOL_BYTES} bytes")
        self.suffixes = suffixes.copy()
        self.is_first = np.append(is_first, True)
        self._symbols = sliding_int64_view(data, ">u8").astype(np.uint64)
        # The last symbol overlaps the previous one so that it ends exactly at ``depth``.
        n_symbols = math.ceil(depth / _SYMBOL_BYTES)
        self._offsets = np.minimum(
            np.arange(n_symbols) * _SYMBOL_BYTES, depth - _SYMBOL_BYTES
        )
        self._shallow = min(_SHALLOW_SYMBOLS, n_symbols)

    def _tied(self, indices: np.ndarray) -> np.ndarray:
        """Return whether each index belongs to a run of more than one suffix."""
        return ~(self.is_first[indices] & self.is_first[indices + 1])

    def multikey_quicksort(self) -> None:
        """Three-way partition each run on a symbol, advancing to the next symbol on equality."""
        indices = np.flatnonzero(self._tied(np.arange(len(self.suffixes))))
        level = np.zeros(len(indices), np.int8)
        while len(indices):
            offsets = run_offsets(self.is_first[indices])
            suffixes = self.suffixes[indices]
            run_ids = owners(offsets)
            symbols = self._symbols[suffixes + self._offsets[level]]
            first = symbols[offsets[:-1]]
            last = symbols[offsets[1:] - 1]
            middle = symbols[(offsets[:-1] + offsets[1:]) // 2]
            pivots = np.clip(middle, np.minimum(first, last), np.maximum(first, last))[
                run_ids
            ]

            partition_ids = 3 * run_ids + (symbols >= pivots) + (symbols > pivots)
            order = np.argsort(partition_ids, kind="stable")
            self.suffixes[indices], self.is_first[indices] = suffixes[order], changes(
                partition_ids[order]
            )
            level += (symbols == pivots)[order]
            is_active = self._tied(indices) & (level < self._shallow)
            indices = indices[is_active]
            level = level[is_active]

    def blind_tries(self) -> None:
        """Sort each tied run by building a blind trie level by level and listing its leaves.

        A node stores only its *skip*, the index of the first symbol at which its suffixes differ,
        and has one child per value of that symbol. A node whose suffixes are all equal is a leaf.
        """
        indices = np.flatnonzero(self._tied(np.arange(len(self.suffixes))))
        for level in range(self._shallow, len(self._offsets)):
            skips = self._skips(indices, level)
            indices = indices[skips < len(self._offsets)]
            skips = skips[skips < len(self._offsets)]
            if not len(indices):
                break
            suffixes = self.suffixes[indices]
            node_ids = np.cumsum(self.is_first[indices])
            branch_symbols = self._symbols[suffixes + self._offsets[skips]]
            order = np.lexsort((branch_symbols, node_ids))
            self.suffixes[indices] = suffixes[order]
            self.is_first[indices] = changes(node_ids, branch_symbols[order])

    def _skips(self, indices: np.ndarray, min_skip: int) -> np.ndarray:
        """Return the skip of the node containing each index, given the lower bound ``min_skip``."""
        offsets = run_offsets(self.is_first[indices])
        suffixes = self.suffixes[indices]
        node_ids = owners(offsets)
        non_first = np.flatnonzero(~self.is_first[indices])
        current = suffixes[non_first]
        previous = suffixes[non_first - 1]
        skips = np.full(len(offsets) - 1, len(self._offsets))
        for level in reversed(range(min_skip, len(self._offsets))):
            symbols = self._symbols[self._offsets[level] :]
            skips[node_ids[non_first[symbols[current] != symbols[previous]]]] = level
        return skips[node_ids]
