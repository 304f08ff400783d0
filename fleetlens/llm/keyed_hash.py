"""SipHash-1-3 of many byte strings at once.

With a secret key nobody can write texts whose hashes collide, as is easy with the
usual polynomial ones.  The strings lie in one array; each step of the hash runs over
all of them that still have bytes left.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

START = np.frombuffer(b"uespemosmodnarodarenegylsetybdet", "<u8")
#: Longer strings are hashed one by one.
LONG = 512
#: So many strings at once keep all arrays in the processor's cache.
AT_ONCE = 1 << 14


def _turn(x: np.ndarray, bits: int) -> None:
    high = x >> np.uint64(64 - bits)
    x <<= np.uint64(bits)
    x |= high


def _round(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> None:
    for x, y, turn, swap in ((a, b, 13, True), (c, d, 16, False), (a, d, 21, False), (c, b, 17, True)):
        x += y
        _turn(y, turn)
        y ^= x
        if swap:
            _turn(x, 32)


class KeyedHash:
    def __init__(self, key: bytes):
        self.key = key
        self.start = START ^ np.tile(np.frombuffer(key, "<u8", 2), 2)

    def __call__(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hashes of ``data[begin:end]`` for each pair of places in an array of bytes."""
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        parts = [self._some(padded, begin[i:i + AT_ONCE], end[i:i + AT_ONCE]) for i in range(0, len(begin), AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros(0, np.uint64)

    def _some(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        size = end - begin
        long = np.flatnonzero(size > LONG)
        size = np.minimum(size, LONG)
        words = size >> 3
        order = np.argsort((LONG // 8 - words).astype(np.uint8), kind="stable")
        at, size, words = begin[order], size[order], words[order]
        load = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))  # eight bytes from any place on
        state = [np.full(len(at), s) for s in self.start]
        having = len(at) - np.cumsum(np.bincount(words, minlength=1))  # strings with more than so many whole words
        for k in range(int(words[0]) if len(words) else 0):
            part, word = [x[:having[k]] for x in state], load[at[:having[k]] + 8 * k]
            part[3] ^= word
            _round(*part)
            part[0] ^= word
        kept = np.array([(1 << 8 * k) - 1 for k in range(8)], np.uint64)
        word = load[at + 8 * words] & kept[size & 7] | size.astype(np.uint64) << np.uint64(56)
        state[3] ^= word
        _round(*state)
        state[0] ^= word
        state[2] ^= np.uint64(0xFF)
        for _ in range(3):
            _round(*state)
        out = np.empty(len(at), np.uint64)
        out[order] = state[0] ^ state[1] ^ state[2] ^ state[3]
        for i in long.tolist():
            out[i] = int.from_bytes(blake2b(data[begin[i]:end[i]].tobytes(), digest_size=8, key=self.key).digest(), "little")
        return out
