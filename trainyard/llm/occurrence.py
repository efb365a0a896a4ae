"""T-occurrence search over one bounded block of sets.

Given queries and an index of sets, find all pairs whose overlap reaches the size that the
similarity threshold asks for. A query's inverted lists are divided as in DivideSkip: the
short ones are merged and counted, and only sets seen often enough there are looked up, by
binary search, in the few long ones.
"""

from __future__ import annotations

from math import log2

import numpy as np


#: Looking one set up in a list costs about as much as merging so many list entries.
PROBE_COST = 16


class SetIndex:
    """Inverted lists over the sets of one block; each set is a sorted array of hashes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        values = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(values, kind="stable")  # lists stay sorted by owner
        self.owners = owners[order]
        self.values, self.starts = np.unique(values[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(values))

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Positions of the sets with 100 * intersection >= percent * union."""
        n = len(query)
        if not n or not len(self.values):
            return np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.values, query), len(self.values) - 1)
        at = at[self.values[at] == query]
        needed = -(-percent * n // 100)  # whatever the partner's size
        if len(at) < needed:
            return np.zeros(0, np.int64)
        lengths = self.ends[at] - self.starts[at]
        order = np.argsort(lengths, kind="stable")
        at, lengths = at[order], lengths[order]
        # At least the shortest len(at) - needed + 1 lists are merged. A longer list is left for
        # binary search when it is much longer than all sets that those can bring up.
        must = len(at) - needed + 1
        n_long = min(needed - 1, int((lengths > PROBE_COST * lengths[:must].sum()).sum()))
        n_short = len(at) - n_long
        merged = self._merge(at[:n_short], lengths[:n_short])
        if 8 * len(merged) > len(self.sizes):
            counts = np.bincount(merged, minlength=len(self.sizes))
            found = np.flatnonzero(counts >= needed - n_long)
            counts = counts[found]
        else:
            found, counts = np.unique(merged, return_counts=True)
            found, counts = found[counts >= needed - n_long], counts[counts >= needed - n_long]
        for k in range(n_short, len(at)):
            if not len(found):
                break
            row = self.owners[self.starts[at[k]]:self.ends[at[k]]]
            spot = np.minimum(np.searchsorted(row, found), len(row) - 1)
            counts = counts + (row[spot] == found)
            keep = counts + len(at) - 1 - k >= needed  # what the remaining lists can add
            found, counts = found[keep], counts[keep]
        return found[(100 + percent) * counts >= percent * (n + self.sizes[found])]

    def _merge(self, lists: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The entries of several inverted lists."""
        offsets = np.repeat(self.starts[lists] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        return self.owners[offsets + np.arange(len(offsets))]
