"""Word shingles of whole texts as 64-bit fingerprints, computed on Arrow text buffers.

Words are runs of bytes other than space, tab and the other ASCII white space (9 to 13),
with A-Z lower-cased. The words of many texts are hashed in one pass over their joined
UTF-8 bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are processed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 3


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that every bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) of consecutive rows of a string array; null is empty.

    ``offsets`` has one entry more than the slice has rows and starts at 0.
    """
    texts = texts.cast(pa.large_binary())
    n = len(texts)
    if n == 0:
        return
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class WordHasher:
    """Hashes every word of a slice of texts; keeps its tables for the next slice."""

    def __init__(self, seed: int = 1):
        table = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
        self.space = np.zeros(256, dtype=bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        table[self.space] = 0
        self.table = table
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            for name, base in (("powers", _BASE), ("inverses", _inverse(_BASE))):
                steps = np.full(n, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes in text order, and each text's first word (one entry more than texts)."""
        if len(data) == 0:
            return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
        self._grow(len(data) + 1)
        word = ~self.space[data]
        starts = word.copy()
        starts[1:] &= ~word[:-1]
        cuts = offsets[:-1][np.diff(offsets) > 0]
        starts[cuts] = word[cuts]
        ends = word.copy()
        ends[:-1] &= ~word[1:]
        ends[cuts[1:] - 1] = word[cuts[1:] - 1]
        first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.table[data] * self.powers[: len(data)], out=sums[1:])
        hashes = mix((sums[last] - sums[first]) * self.inverses[first])
        return hashes, np.searchsorted(first, offsets)


def shingle_sets(hashes: np.ndarray, first_word: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` consecutive words per text, sorted, and each text's first.

    A text of fewer words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    counts = np.diff(first_word)
    n = len(counts)
    if len(hashes) == 0:
        return np.empty(0, np.uint64), np.zeros(n + 1, np.int64)
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        rolled = mix(rolled + padded[k : k + len(hashes)] + np.uint64(k + 1))
    owner = np.repeat(np.arange(n), counts)
    place = np.arange(len(hashes)) - first_word[:-1][owner]
    keep = place <= (counts - width)[owner]
    rolled, owner = rolled[keep], owner[keep]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(width - 1):
            has = counts[short] > k
            value = padded[np.minimum(first_word[:-1][short] + k, len(hashes) - 1)]
            whole = np.where(has, mix(whole + value + np.uint64(k + 101)), whole)
        rolled, owner = np.concatenate([rolled, whole]), np.concatenate([owner, short])
    order = np.argsort(rolled, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    rolled, owner = rolled[order], owner[order]
    fresh = np.ones(len(rolled), dtype=bool)
    fresh[1:] = (rolled[1:] != rolled[:-1]) | (owner[1:] != owner[:-1])
    rolled, owner = rolled[fresh], owner[fresh]
    return rolled, np.searchsorted(owner, np.arange(n + 1))
