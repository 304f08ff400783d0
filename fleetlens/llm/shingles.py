"""Distinct word shingles of whole texts, as 63-bit hashes.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return, with A-Z in lower case.  A text with fewer words than
a shingle has its whole sequence as one; a text without words has none.

The hashes depend on a secret key, drawn anew for each run, so nobody can write
texts whose different shingles get the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from .keyed_hash import KeyedHash

WORDS = 5


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes the words of many texts and combines neighbours for all at once."""

    def __init__(self, words: int = WORDS, key: bytes = bytes(16), at_once: int = 1 << 21):
        self.words, self.at_once, self.hash = words, at_once, KeyedHash(key)
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self.blank = np.isin(np.arange(256), [32, *range(9, 14)])
        self.step = self.hash(np.arange(words, dtype=np.uint8), np.arange(words), np.arange(words) + 1) | np.uint64(1)

    def _hashes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word, and where the words of each text begin."""
        data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        inside = np.concatenate([[False], ~self.blank[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        begin, end = edges[::2], edges[1::2]
        bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        return self.hash(self.lower[data], begin, end), np.searchsorted(begin, bounds)

    def _sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        words, bounds = self._hashes(texts)
        n = max(0, len(words) - self.words + 1)
        rows = np.zeros(n, np.uint64)
        for k, step in enumerate(self.step):
            rows += words[k:k + n] * step
        rows = _mix(rows) >> np.uint64(1)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= self.words:
                yield np.unique(rows[a:b - self.words + 1])
            elif b > a:
                whole = (words[a:b] * self.step[:b - a]).sum(dtype=np.uint64, keepdims=True)
                yield _mix(whole + np.uint64(b - a)) >> np.uint64(1)
            else:
                yield np.zeros(0, np.uint64)

    def __call__(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The sorted shingles of each text, in order."""
        group, fill = [], 0
        for t in texts:
            data = (t or "").encode()
            if group and fill + len(data) > self.at_once:
                yield from self._sets(group)
                group, fill = [], 0
            group.append(data)
            fill += len(data)
        if group:
            yield from self._sets(group)
