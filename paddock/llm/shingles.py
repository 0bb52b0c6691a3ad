"""Word shingles and MinHash signatures of texts, as numpy arrays.

Words are separated by white space. A shingle is a run of ``width`` words, held as a
64-bit hash; a text with fewer words than that has one shingle of all its words, and a
text without words has none.
"""

from __future__ import annotations

import numpy as np
import xxhash

WORD_CACHE_SIZE = 100_000
BLOCK = 8192  # shingles hashed at once, which bounds memory on very long texts


class WordHashes(dict):
    """Word to 64-bit hash, computed on first use; emptied when full."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode())
        return value


_hashes = WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Hashes of the text's shingles in text order, repeats included."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    out = np.zeros(count, np.uint64)
    for i in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]
    return mix(out)


def hash_functions(count: int, seed: int) -> np.ndarray:
    """Odd multipliers, one per MinHash function, as a column."""
    values = mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
                 + np.uint64(seed))
    return (values | np.uint64(1))[:, None]


def minhash(shingles: np.ndarray, functions: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the shingles (at least one)."""
    out = np.full(len(functions), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), BLOCK):
        np.minimum(out, (functions * shingles[start:start + BLOCK]).min(axis=1), out=out)
    return out
