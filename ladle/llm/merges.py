"""Byte-pair merges of many words at once in flat numpy arrays."""

from __future__ import annotations

import numpy as np

_NEVER = np.iinfo(np.int32).max


class MergeTable:
    """The pairs of symbols a BPE vocabulary merges, with what they become and how early.

    ``pairs`` holds (left id, right id, resulting id, rank), a lower rank merging first. Ranks are equal only
    for pairs with the same result.
    """

    def __init__(self, pairs: list[tuple[int, int, int, int]], size: int):
        table = np.array(sorted(pairs), np.int64).reshape(-1, 4)
        self.size = size
        self.keys = table[:, 0] * size + table[:, 1]
        self.made, self.ranks = table[:, 2].astype(np.int32), table[:, 3].astype(np.int32)
        # Pieces with which a pair merges earlier than the piece itself was made: no merges may run ahead there.
        own = np.full(size, -1, np.int64)
        own[table[:, 2]] = table[:, 3]
        self.hasty = np.zeros(size, bool)
        for side in (0, 1):
            self.hasty[table[table[:, 3] < own[table[:, side]], side]] = True

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (a very large one if they don't merge) and result of each pair of symbols."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], np.int32(_NEVER)), self.made[at]

    def merge(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words that lie end to end in ``ids``; returns the ids left, and how many each word has.

        In each round every word merges its best pair, all its places from left to right at once, and words
        without a pair leave the arrays. Where a merge makes a pair that comes before the current one, the
        places after it wait for the next round, so the outcome is that of one merge at a time.
        """
        word = np.repeat(np.arange(len(sizes)), sizes)
        if not len(ids):
            return ids.astype(np.int32), np.zeros(len(sizes), np.int64)
        ids = ids.astype(np.int32)
        rank, made = np.full(len(ids), _NEVER, np.int32), np.zeros(len(ids), np.int32)
        rank[:-1], made[:-1] = self.look_up(ids[:-1], ids[1:])
        rank[:-1][word[1:] != word[:-1]] = _NEVER
        done_ids, done_words = [], []
        while len(ids):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best, now = np.minimum.reduceat(rank, first), np.diff(np.append(first, len(ids)))
            going = best != _NEVER
            if not going.all():
                stay = np.repeat(going, now)
                done_ids.append(ids[~stay])
                done_words.append(word[~stay])
                ids, word, rank, made = ids[stay], word[stay], rank[stay], made[stay]
                best, now = best[going], now[going]
                if not len(ids):
                    break
            at = self._places(np.flatnonzero(rank == np.repeat(best, now)), ids, word, rank, made)
            ids[at] = made[at]
            rank[at], made[at] = rank[at + 1], made[at + 1]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            at = at - np.arange(len(at))
            ids, word, rank, made = ids[stay], word[stay], rank[stay], made[stay]
            left = np.concatenate([at, at[at > 0] - 1])  # only the pairs beside a merge have changed
            left = left[left + 1 < len(ids)]
            left = left[word[left] == word[left + 1]]
            rank[left], made[left] = self.look_up(ids[left], ids[left + 1])
        out, word = np.concatenate(done_ids), np.concatenate(done_words)
        return out[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    def _places(self, at, ids, word, rank, made) -> np.ndarray:
        """Of the places of each word's best pair, those that may merge in one round."""
        if len(at) > 1 and (np.diff(at) == 1).any():  # in a run such as a-a-a-a every other pair merges
            begins = np.concatenate([[True], (np.diff(at) != 1) | (word[at[1:]] != word[at[:-1]])])
            run = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        if self.hasty[made[at]].any():
            new, end = made[at], len(ids) - 1
            sooner = np.minimum.reduce([
                self.look_up(ids[np.maximum(at - 1, 0)], new)[0], self.look_up(new, ids[np.minimum(at + 2, end)])[0],
                self.look_up(new, new)[0]]) < rank[at]
            before = np.cumsum(sooner) - sooner
            first = np.concatenate([[True], word[at[1:]] != word[at[:-1]]])
            at = at[before == np.maximum.accumulate(np.where(first, before, 0))]
        return at
