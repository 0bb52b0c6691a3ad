"""Finding short texts inside long ones: MinHash over windows, then exact containment.

The short texts (patterns) are partitioned by size into powers of two. For each size
class, a long text is cut into overlapping windows a little longer than the class, so
any passage of that size lies whole inside one window. A window that holds a pattern
then has a Jaccard similarity with it that has a known lower bound, and the number of
MinHash bands per class is chosen so that such a pair shares a band with probability
``COLLISION`` at least. Every pattern that shares a band with a window is checked on the
exact sets: the share of its shingles that occur anywhere in the long text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np

from paddock.llm.shingles import hash_functions, shingle_hashes

COLLISION = 0.99
BLOCK_SHINGLES = 16_384  # searched at once
MAX = np.iinfo(np.uint64).max
STRIDES = 4  # windows start every quarter of the class size


class SizeClass:
    """Patterns of more than ``size / 2`` and up to ``size`` shingles, by band value."""

    def __init__(self, size: int, patterns: dict[int, np.ndarray], threshold: float, seed: int):
        self.stride = max(1, size // STRIDES)
        self.strides_per_window = -(-(size + self.stride - 1) // self.stride)
        self.length = self.stride * self.strides_per_window
        self.functions = hash_functions(self.bands(patterns.values(), threshold), seed)
        self.patterns: dict[int, list[int]] = {}
        for name, shingles in patterns.items():
            for value in (self.functions * shingles).min(axis=1):
                self.patterns.setdefault(int(value), []).append(name)
        values = np.fromiter(self.patterns, np.uint64, len(self.patterns))
        self.bits = max(16, len(values).bit_length() + 6)
        self.known = np.zeros(1 << self.bits, bool)  # most windows match nothing: one look-up each
        self.known[self._slot(values)] = True

    def bands(self, patterns, threshold: float) -> int:
        """Bands that the least similar window and pattern need to share one."""
        least = 1.0
        for shingles in patterns:
            shared = math.ceil(threshold * len(shingles))
            least = min(least, shared / (self.length + len(shingles) - shared))
        return 1 if least >= 1 else math.ceil(math.log(1 - COLLISION) / math.log(1 - least))

    def _slot(self, values: np.ndarray) -> np.ndarray:
        # Minima are small numbers, so the low bits carry the difference.
        return (values & np.uint64((1 << self.bits) - 1)).astype(np.int64)

    def candidates(self, shingles: np.ndarray) -> list[tuple[int, int]]:
        """(first shingle of the window, pattern) for each band that a window shares."""
        padded = np.full(-(-len(shingles) // self.stride) * self.stride, MAX, np.uint64)
        padded[:len(shingles)] = shingles
        values = self.functions * padded
        values[:, len(shingles):] = MAX
        step = 1
        while step < self.stride:  # minima of whole strides, by halves
            values = np.minimum(values[:, ::2], values[:, 1::2])
            step *= 2
        width = min(self.strides_per_window, values.shape[1])
        windows = values[:, :values.shape[1] - width + 1].copy()
        for i in range(1, width):
            np.minimum(windows, values[:, i:i + windows.shape[1]], out=windows)
        function, window = np.nonzero(self.known[self._slot(windows)])
        return [(int(start) * self.stride, name)
                for start, value in zip(window, windows[function, window].tolist())
                for name in self.patterns.get(value, ())]


class PassageIndex:
    """Search for patterns in texts of any length.

    ``patterns`` maps a number to a text. Patterns of fewer than ``width`` words are left
    out: they have no full shingle, so sharing one says nothing.
    """

    def __init__(self, patterns: dict[int, str], width: int, threshold: float):
        self.width, self.threshold = width, threshold
        self.shingles = {name: np.unique(shingle_hashes(text, width))
                         for name, text in patterns.items() if len(text.split()) >= width}
        by_size: dict[int, dict[int, np.ndarray]] = {}
        for name, shingles in self.shingles.items():
            by_size.setdefault(1 << (len(shingles) - 1).bit_length(), {})[name] = shingles
        self.classes = [SizeClass(size, members, threshold, seed=size) for size, members in by_size.items()]

    def search(self, texts: Iterable[str]) -> Iterator[tuple[int, int, np.ndarray]]:
        """(text, pattern, shared shingles) where a text holds enough of a pattern.

        Texts are numbered from 0. Short ones are joined and searched together; a window
        that reaches over a border only adds candidates.
        """
        group, first, total = [], 0, 0
        for text in texts:
            group.append(shingle_hashes(text, self.width))
            total += len(group[-1])
            if total >= BLOCK_SHINGLES:
                yield from self._search_group(group, first)
                first, group, total = first + len(group), [], 0
        if total:
            yield from self._search_group(group, first)

    def _search_group(self, group: list[np.ndarray], first: int) -> Iterator[tuple[int, int, np.ndarray]]:
        ends = np.cumsum([len(shingles) for shingles in group])
        shingles = np.concatenate(group)
        found: set[tuple[int, int]] = set()
        for size_class in self.classes:
            for start in range(0, len(shingles), BLOCK_SHINGLES):
                block = shingles[start:start + BLOCK_SHINGLES + size_class.length]
                for at, name in set(size_class.candidates(block)):
                    low = np.searchsorted(ends, start + at, "right")
                    high = np.searchsorted(ends, start + at + size_class.length, "left")
                    found.update((text, name) for text in range(low, min(high + 1, len(group))))
        whole, text = None, None
        for at, name in sorted(found):
            if at != text:
                text, whole = at, np.unique(group[at])
            if not len(whole):
                continue
            pattern = self.shingles[name]
            near = np.minimum(np.searchsorted(whole, pattern), len(whole) - 1)
            shared = pattern[whole[near] == pattern]
            if len(shared) >= self.threshold * len(pattern):
                yield first + text, name, shared

    def share(self, name: int, shared: np.ndarray) -> float:
        return len(shared) / len(self.shingles[name])
