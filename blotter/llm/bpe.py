"""Byte-pair merging of many short texts at once, with ragged numpy arrays.

The symbols of all texts lie in one array. In every step each text finds its
pair of neighbours with the lowest rank, and all texts apply theirs at once; a
text without a mergeable pair leaves. The number of steps is that of the text
needing most, not the number of texts.
"""

from __future__ import annotations

import numpy as np

NONE = np.int64(2**31 - 1)


class Merges:
    """The merge table: which neighbouring symbols join, in which order, into what.

    ``left``, ``right``, ``rank`` and ``result`` have one entry per mergeable
    pair of symbols below ``n_symbols``; negative symbols never merge.
    """

    def __init__(self, left, right, rank, result, n_symbols: int):
        left, right = np.asarray(left, np.int64), np.asarray(right, np.int64)
        rank, result = np.asarray(rank, np.int64), np.asarray(result, np.int32)
        self.n = n_symbols
        # open addressing by a multiplicative hash: one probe for most pairs
        self.bits = max(4, int(np.ceil(np.log2(len(left) * 4 + 1))))
        size = 1 << self.bits
        self.keys = np.full(size, -1, np.int64)
        self.ranks = np.full(size, NONE, np.int64)
        self.results = np.zeros(size, np.int32)
        key = left * n_symbols + right
        slot, todo = self._slot(key), np.arange(len(key))
        self.probes = 1
        while len(todo):
            free = todo[self.keys[slot[todo]] == -1]
            self.keys[slot[free]] = key[free]
            todo = todo[self.keys[slot[todo]] != key[todo]]
            slot[todo] = (slot[todo] + 1) & (size - 1)
            self.probes += len(todo) > 0
        self.ranks[slot], self.results[slot] = rank, result
        # A merge may be applied to all its places in a text at once only if no
        # pair with the new symbol comes before the merge itself.
        first = np.full(n_symbols, NONE, np.int64)
        np.minimum.at(first, left, rank)
        np.minimum.at(first, right, rank)
        self.together = np.zeros(size, bool)
        self.together[slot] = first[result] > rank

    def _slot(self, key: np.ndarray) -> np.ndarray:
        hashed = key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashed >> np.uint64(64 - self.bits)).astype(np.int64)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The slot of each pair, or of an empty slot."""
        key = left.astype(np.int64) * self.n + right
        key[(left < 0) | (right < 0)] = -2
        slot = self._slot(key)
        for _ in range(self.probes - 1):
            other = np.flatnonzero((self.keys[slot] != key) & (self.keys[slot] != -1))
            if not len(other):
                break
            slot[other] = (slot[other] + 1) & (len(self.keys) - 1)
        lost = self.keys[slot] != key
        slot[lost] = self._empty()
        return slot

    def _empty(self) -> int:
        if not hasattr(self, "_free"):
            self._free = int(np.flatnonzero(self.keys == -1)[0])
        return self._free

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each text's symbols as far as they go.

        ``lengths`` (none 0) cuts ``symbols`` into texts. Returns the surviving
        symbols and the texts' new lengths, in the same order.
        """
        symbols = np.array(symbols, np.int32)
        text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        kept_symbols, kept_text = [], []
        slot = np.full(len(symbols), self._empty())
        changed = np.arange(len(symbols))
        while len(symbols):
            # only pairs with a symbol that the last step made are looked up
            pair = changed[(changed >= 0) & (changed < len(symbols) - 1)]
            pair = pair[text[pair] == text[pair + 1]]
            slot[pair] = self._find(symbols[pair], symbols[pair + 1])
            rank = self.ranks[slot]
            new_text = np.empty(len(text), bool)
            new_text[0], new_text[1:] = True, text[1:] != text[:-1]
            begin = np.flatnonzero(new_text)
            length = np.diff(begin, append=len(text))
            best = np.repeat(np.minimum.reduceat(rank, begin), length)
            alive = best < NONE
            if not alive.all():
                kept_symbols.append(symbols[~alive])
                kept_text.append(text[~alive])
                if not alive.any():
                    break
            here = np.flatnonzero(alive & (rank == best))
            # Of neighbouring places only every other one is free; of a merge
            # that could be overtaken, only the first place counts.
            first = np.r_[True, text[here[1:]] != text[here[:-1]]]
            new_run = first | np.r_[True, np.diff(here) > 1]
            run_start = np.maximum.accumulate(np.where(new_run, here, 0))
            here = here[((here - run_start) % 2 == 0) & (self.together[slot[here]] | first)]
            symbols[here] = self.results[slot[here]]
            slot[here] = self._empty()
            alive[here + 1] = False
            moved = np.zeros(len(symbols), bool)
            moved[here] = True
            changed = np.flatnonzero(moved[alive])
            changed = np.concatenate([changed, changed - 1])
            symbols, text, slot = symbols[alive], text[alive], slot[alive]
        symbols = np.concatenate(kept_symbols) if kept_symbols else symbols
        text = np.concatenate(kept_text) if kept_text else text
        order = np.argsort(text, kind="stable")
        return symbols[order], np.bincount(text, minlength=len(lengths))
