"""Words of texts as arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash

# Words that a table keeps before it starts afresh: some 15 MB for each Python worker.
KEPT_WORDS = 100_000


class HashedWords(dict):
    """Remembers the hash of each word it has seen; ``form`` may change a word before it is hashed."""

    def __init__(self, form: Callable[[bytes], bytes] | None = None):
        super().__init__()
        self.form = form

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = xxhash.xxh3_64_intdigest(self.form(word) if self.form else word)
        self[word] = value
        return value

    def hashes(self, words: list[bytes]) -> np.ndarray:
        """Hash of each word, in order. ``bytes.split()`` cuts a text into words at ASCII white space."""
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words, from the words' hashes."""
    if len(hashes) < n:
        return hashes[:0]
    out = hashes[:len(hashes) - n + 1].copy()
    for i in range(1, n):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
        out += hashes[i:len(hashes) - n + 1 + i]
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))
