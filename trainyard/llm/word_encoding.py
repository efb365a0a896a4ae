"""Token ids of whole text columns, with each distinct word encoded once.

Many tokenizers never join characters across the start of white space. Their ids for a text
are then those of its parts, each one white space and the word after it. Some also keep ASCII
letters apart from ASCII punctuation, and do not tell A-Z from a-z. A worker process keeps the
ids of parts it has seen, so repeated words cost a lookup.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from trainyard.llm.hashing import LOWER, Sums, text_slices

#: Parts kept by a worker process; when there are more, it starts anew with those in use.
MOST_PARTS = 1_500_000

#: 1 for ASCII letters, 2 for ASCII punctuation, 0 for all else.
_KINDS = np.array([1 if chr(c).isalpha() else 2 if chr(c) in string.punctuation else 0 for c in range(128)] + [0] * 128, dtype=np.uint8)

#: Gets the texts of parts, gives the ids of each.
Encode = Callable[[list[str]], list[list[int]]]


class PartEncoder:
    """Encodes texts part by part with ``encode``; ``space`` marks the bytes that start a part."""

    def __init__(self, encode: Encode, space: np.ndarray, lead: bytes = b"", plain: bool = False, whole: Sequence[str] = ()):
        """``lead`` is put before every text that is not empty.

        ``plain``: letters and punctuation are apart, and case does not matter. Slices with one
        of the strings in ``whole``, which the tokenizer treats as one, are cut at white space only.
        """
        self.encode, self.space, self.lead = encode, space, np.frombuffer(lead, np.uint8)
        self.plain, self.whole = plain, [w.encode() for w in whole]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0
        self.place = np.zeros(0, np.int64)
        self.texts = np.zeros(1 << 16, np.uint8)
        self.held = 0

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        ids = self.encode(texts)
        size = np.array([len(x) for x in ids], dtype=np.int64)
        total = int(size.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + total] = np.fromiter((i for x in ids for i in x), np.uint32, total)
        first = self.used + np.cumsum(size) - size
        self.used += total
        letters = [t.encode() for t in texts]
        length = np.array([len(t) for t in letters], dtype=np.int64)
        total = int(length.sum())
        while self.held + total > len(self.texts):
            self.texts = np.concatenate([self.texts, np.zeros_like(self.texts)])
        self.texts[self.held:self.held + total] = np.frombuffer(b"".join(letters), np.uint8)
        place = self.held + np.cumsum(length) - length
        self.held += total
        where = np.searchsorted(self.keys, keys)
        self.keys, self.first, self.size, self.place = (
            np.insert(a, where, b) for a, b in ((self.keys, keys), (self.first, first), (self.size, size), (self.place, place)))

    def _as_known(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, place: np.ndarray, fold: bool) -> bool:
        """Whether every part has the text that its hash was learnt with."""
        kept = self.texts[np.minimum(np.arange(len(data)) + np.repeat(place - start, end - start), len(self.texts) - 1)]
        return bool(((kept == data) if not fold else (LOWER[kept] == LOWER[data])).all())

    def __call__(self, texts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(first row, number of ids of each text, ids) for slices of a text column."""
        for row, data, offsets in text_slices(texts):
            n = np.diff(offsets)
            if len(self.lead):
                data = np.insert(data, np.repeat(offsets[:-1][n > 0], len(self.lead)), np.tile(self.lead, int((n > 0).sum())))
                offsets = np.concatenate([[0], np.cumsum(n + (n > 0) * len(self.lead))])
            space = self.space[data]
            begins = space.copy()
            begins[1:] &= ~space[:-1]
            begins[offsets[:-1][n > 0]] = True
            plain = self.plain and not any(w in data.tobytes() for w in self.whole)
            if plain:
                # An apostrophe stays with the letters after it: both may make one token.
                kind = _KINDS[data]
                begins[1:] |= (kind[:-1] != kind[1:]) & (kind[:-1] > 0) & (kind[1:] > 0) & (data[:-1] != 0x27)
            start = np.flatnonzero(begins)
            end = np.append(start[1:], len(data))[:len(start)]
            key = Sums(data, fold=plain).hash(start, end, int(plain))
            distinct, where, back = np.unique(key, return_index=True, return_inverse=True)
            if len(self.keys) > MOST_PARTS:
                self._forget()
            at = np.searchsorted(self.keys, distinct)
            new = np.ones(len(distinct), dtype=bool)
            inside = at < len(self.keys)
            new[inside] = self.keys[at[inside]] != distinct[inside]
            if new.any():
                raw = data.tobytes()
                self._learn(distinct[new], [raw[start[i]:end[i]].decode() for i in where[new]])
                at = np.searchsorted(self.keys, distinct)
            if self._as_known(data, start, end, self.place[at][back], plain):
                first, size = self.first[at][back], self.size[at][back]
                ends = np.cumsum(size)
                ids = self.ids[np.repeat(first - (ends - size), size) + np.arange(int(ends[-1]) if len(ends) else 0)]
            else:  # two different parts have one hash
                raw = data.tobytes()
                coded = self.encode([raw[a:b].decode() for a, b in zip(start, end, strict=True)])
                ends = np.cumsum([len(x) for x in coded])
                ids = np.fromiter((i for x in coded for i in x), np.uint32, int(ends[-1]))
            bounds = np.concatenate([[0], ends])[np.searchsorted(start, offsets)]
            yield row, np.diff(bounds), ids
