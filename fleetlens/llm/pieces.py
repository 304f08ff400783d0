"""Whole batches of text split into the pieces of byte-level BPE and encoded.

``PATTERN`` says how a text is split before encoding.  Here the split is
computed for all characters of a batch at once, and each distinct piece is
encoded once; its ids are then copied to every place where it occurs.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

import numpy as np
import regex

from .keyed_hash import KeyedHash

#: The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER, LETTER, NUMBER, SPACE = range(4)
#: Longer pieces are encoded each time they occur, so that the memo stays small.
LONGEST = 256


def character_classes() -> np.ndarray:
    """The class of every code point, by the same library that reads ``PATTERN``."""
    every = "".join(map(chr, [*range(0xD800), *[0] * 0x800, *range(0xE000, 0x110000)]))
    out = np.zeros(len(every), np.uint8)
    for kind, name in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(name, every):
            out[m.start():m.end()] = kind
    return out


def piece_starts(chars: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pieces begin.  ``chars``: code points of all texts in a row;
    ``first``: marks the first character of each text."""
    kind = classes[chars]
    cut = first.copy()
    cut[1:] |= kind[1:] != kind[:-1]
    after = np.flatnonzero(cut & (kind != SPACE) & ~first)
    after = after[kind[after - 1] == SPACE]  # words with white space before: its last character stands apart
    cut[after - 1] = True
    cut[after[chars[after - 1] == 32]] = False  # or belongs to the word, if it is a blank
    quote = np.flatnonzero(cut & (chars == 39))
    n = len(chars)
    at = lambda i, k: np.where((i + k < n) & ~first[np.minimum(i + k, n - 1)], chars[np.minimum(i + k, n - 1)], 0)
    one, two = at(quote, 1), at(quote, 2)
    short = np.isin(one, [ord(c) for c in "stmd"])
    long = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    for chosen, size in ((quote[short], 2), (quote[long], 3)):
        cut[chosen + 1] = False
        end = chosen + size
        cut[end[end < n]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes texts; ``encode`` gives the ids of each of a list of pieces.

    Known pieces are found by a hash with a secret key, so no text can be written
    that takes the ids of another.  The memo is emptied when it holds ``most``
    pieces or 16 ids for each, so memory stays bounded whatever the corpus."""

    def __init__(self, encode: Callable[[list[str]], list], most: int = 1_000_000):
        self.encode, self.most, self.classes = encode, most, character_classes()
        self.hashes = {kind: KeyedHash(secrets.token_bytes(16)) for kind in (np.uint16, np.uint32)}
        self.forget()

    def forget(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.encode(pieces)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        total = int(sizes.sum())
        if self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool[:self.used], np.zeros(max(total, len(self.pool)), np.uint32)])
        self.pool[self.used:self.used + total] = np.fromiter((i for ids in found for i in ids), np.uint32, total)
        starts = self.used + np.cumsum(sizes) - sizes
        self.used += total
        return starts, sizes

    def _pieces(self, chars: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[str]:
        return [chars[i:j].tobytes().decode("utf-32-le") for i, j in zip(begin.tolist(), end.tolist(), strict=True)]

    def _hash(self, chars: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hashes of pieces.  Characters of two bytes at most, the usual case, take half the time."""
        kind = np.uint16 if chars.max() < 1 << 16 else np.uint32
        width = np.dtype(kind).itemsize
        return self.hashes[kind](chars.astype(kind).view(np.uint8), width * begin, width * end)

    def _places(self, chars: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in the pool the ids of each piece lie, and how many."""
        keys, at, back = np.unique(self._hash(chars, begin, end), return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = place < len(self.keys)
        known[inside] = self.keys[place[inside]] == keys[inside]
        new = np.flatnonzero(~known)
        if len(new):
            b, e = begin[at[new]], end[at[new]]
            starts, sizes = self._learn(self._pieces(chars, b, e))
            merged = np.concatenate([self.keys, keys[new]])
            order = np.argsort(merged, kind="stable")
            self.keys = merged[order]
            self.starts, self.sizes = (np.concatenate(x)[order] for x in ((self.starts, starts), (self.sizes, sizes)))
            place = np.searchsorted(self.keys, keys)
        return self.starts[place][back], self.sizes[place][back]

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins (with the end)."""
        if len(self.keys) > self.most or self.used > 16 * self.most:
            self.forget()
        data = [(t or "").encode("utf-32-le") for t in texts]
        bounds = np.concatenate([[0], np.cumsum([len(d) // 4 for d in data])]).astype(np.int64)
        chars = np.frombuffer(b"".join(data), np.uint32)
        if not len(chars):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        first = np.zeros(len(chars), bool)
        first[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        begin = piece_starts(chars, first, self.classes)
        end = np.append(begin[1:], len(chars))
        starts, sizes = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
        long = end - begin > LONGEST
        if not long.all():
            starts[~long], sizes[~long] = self._places(chars, begin[~long], end[~long])
        if long.any():
            starts[long], sizes[long] = self._learn(self._pieces(chars, begin[long], end[long]))
        ends = np.cumsum(sizes)
        ids = self.pool[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[np.searchsorted(begin, bounds)]

    def by_size(self, texts: list[str | None], most_chars: int = 1 << 19):
        """Like a call, for groups of texts of bounded size (a longer text is a
        group alone): the place of the first text, its group's ids and bounds."""
        at, fill = 0, 0
        for i, t in enumerate(texts):
            size = len(t or "")
            if fill and fill + size > most_chars:
                yield at, *self(texts[at:i])
                at, fill = i, 0
            fill += size
        if at < len(texts):
            yield at, *self(texts[at:])
