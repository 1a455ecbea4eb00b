"""Merging sorted runs of byte strings without comparing the same prefix twice.

A run is front-coded: each string is the length of the prefix it shares with the string
before it, and the rest. The merge is a tournament in which every waiting string remembers
how much it shares with the string that beat it (Bingmann, Eberle and Sanders, 2017): of two
strings, the one that shares more with the last output comes first, and characters are
compared only when both share the same, from there on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def shared_prefixes(strings: Sequence[bytes], width: int) -> np.ndarray:
    """How many bytes each string shares with the one before it; ``width`` is the longest length."""
    n = len(strings)
    sizes = np.fromiter(map(len, strings), dtype=np.int64, count=n)
    shared = np.zeros(n, dtype=np.int64)
    for start in range(0, n - 1, 8192):
        part = strings[start : start + 8193]
        padded = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in part), dtype=np.uint8).reshape(len(part), width)
        differ = padded[1:] != padded[:-1]
        first = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
        own = sizes[start : start + len(part)]
        shared[start + 1 : start + len(part)] = np.minimum(first, np.minimum(own[1:], own[:-1]))
    return shared


def _compare(a: bytes, b: bytes, known: int) -> tuple[bool, int]:
    """Whether ``a`` sorts before or equal to ``b``, and their shared prefix, given ``known`` of it."""
    size = min(len(a), len(b)) - known
    difference = int.from_bytes(a[known : known + size]) ^ int.from_bytes(b[known : known + size])
    if not difference:
        return len(a) <= len(b), known + size
    shared = known + size - (difference.bit_length() + 7) // 8
    return a[shared] < b[shared], shared


def merge_front_coded(runs: Sequence[tuple[Sequence[int], Sequence[bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge runs of (shared lengths, rests) into sorted order.

    Yields the run's number, the prefix shared with the string yielded before, and the
    string. Strings of one run come out in the run's order.
    """
    size = 1
    while size < len(runs):
        size *= 2
    position = [0] * size
    # The next string of each run, and what it shares with the last string it lost to.
    heads: list[bytes | None] = [None] * size
    shared = [0] * size

    def advance(run: int) -> None:
        lengths, rests = runs[run]
        i = position[run]
        if i == len(rests):
            heads[run] = None
            return
        previous = heads[run]
        heads[run] = previous[: lengths[i]] + rests[i] if previous else rests[i]
        shared[run] = lengths[i]
        position[run] = i + 1

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs' heads; the loser remembers what it shares."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        first, common = _compare(heads[a], heads[b], shared[a])
        winner, loser = (a, b) if first else (b, a)
        shared[loser] = common
        return winner, loser

    for run in range(len(runs)):
        advance(run)
    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while heads[best] is not None:
        yield best, shared[best], heads[best]
        advance(best)
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
