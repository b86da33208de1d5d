"""Suffix arrays by induced sorting, with queues that move to disk when a text is large.

A suffix is of type S if it is smaller than the one after it, else of type L; an S suffix after an L
suffix is leftmost (LMS). Once the LMS suffixes are in order, the order of all others follows:
reading sorted suffixes from the smallest up, the suffix that begins one byte earlier joins the
end of the queue of its first byte. One such priority queue per pass carries the suffixes; it is
monotone, so a queue is a plain list of runs, and a run is read once. Each step handles
all suffixes of a queue at once with numpy.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Texts above this many bytes keep their queues and tables in temporary files.
IN_MEMORY = 64 << 20


class _Store:
    """Keeps arrays in memory, or in a temporary file that vanishes with the process."""

    def __init__(self, size: int):
        self.file = tempfile.TemporaryFile(prefix="suffix-queues-") if size > IN_MEMORY else None
        self.at = 0

    def keep(self, values: np.ndarray) -> np.ndarray:
        if self.file is None or values.nbytes < 1 << 16:
            return values
        self.file.seek(self.at)
        self.file.write(values.tobytes())
        kept = np.memmap(self.file, values.dtype, "r", self.at, values.shape)
        self.at += -(-values.nbytes // 4096) * 4096
        return kept


class _Queues:
    """A queue of suffixes for each first byte."""

    def __init__(self, store: _Store):
        self.runs: list[list[np.ndarray]] = [[] for _ in range(256)]
        self.store = store

    def put(self, first: np.ndarray, suffixes: np.ndarray) -> None:
        order = np.argsort(first, kind="stable")
        suffixes = suffixes[order]
        sizes = np.bincount(first, minlength=256)
        ends = np.cumsum(sizes)
        for byte in np.flatnonzero(sizes):
            self.runs[byte].append(self.store.keep(suffixes[ends[byte] - sizes[byte]: ends[byte]]))

    def take(self, byte: int) -> np.ndarray:
        runs, self.runs[byte] = self.runs[byte], []
        return np.concatenate(runs) if runs else np.zeros(0, np.int64)


def _induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, store: _Store) -> list[np.ndarray]:
    """Sorted suffixes as runs, from LMS suffixes sorted by at least their first byte."""
    borders = np.searchsorted(text[seeds], np.arange(257)) if len(seeds) else np.zeros(257, int)

    def sweep(byte: int, queues: _Queues, wanted: bool) -> list[np.ndarray]:
        """Empty a byte's queue, feeding those of other bytes and its own as it goes."""
        done, now = [], queues.take(byte)
        while len(now):
            done.append(now)
            before = now[now > 0] - 1
            before = before[small[before] == wanted]
            first = text[before]
            queues.put(first[first != byte], before[first != byte])
            now = before[first == byte]
        return done

    up, large = _Queues(store), []
    up.put(text[-1:], np.array([len(text) - 1]))
    for byte in range(256):
        done = sweep(byte, up, False)
        large.append(store.keep(np.concatenate(done)) if done else np.zeros(0, np.int64))
        own = seeds[borders[byte]: borders[byte + 1]]
        before = own[own > 0] - 1
        up.put(text[before], before)
    down, result = _Queues(store), []
    for byte in range(255, -1, -1):
        done = sweep(byte, down, True)
        before = large[byte][::-1]
        before = before[before > 0] - 1
        before = before[small[before]]
        down.put(text[before], before)
        if done:
            result.append(store.keep(np.concatenate(done)[::-1]))
        result.append(large[byte])
    return result[::-1]


def _by_doubling(names: np.ndarray, rounds: int) -> np.ndarray:
    """Order of the suffixes of a string of names by their first ``2 ** rounds`` names."""
    rank = names.astype(np.int64)
    for step in range(rounds):
        after = np.zeros(len(rank), np.int64)
        if 1 << step < len(rank):
            after[: len(rank) - (1 << step)] = rank[1 << step:] + 1
        pair = rank * (len(rank) + 2) + after
        order = np.argsort(pair)
        pair = pair[order]
        fresh = np.concatenate(([0], np.cumsum(pair[1:] != pair[:-1])))
        rank = np.empty(len(rank), np.int64)
        rank[order] = fresh
        if fresh[-1] == len(rank) - 1:
            break
    return np.argsort(rank)


def suffix_runs(text: np.ndarray, depth: int) -> list[np.ndarray]:
    """Start positions of all suffixes in the order of their first ``depth`` bytes, as runs.

    Suffixes that agree on so many bytes are neighbours, in any order."""
    if not len(text):
        return []
    store = _Store(len(text))
    step = np.sign(np.diff(text.astype(np.int16), append=-1)).astype(np.int8)
    index = np.where(step != 0, np.arange(len(text)), len(text))
    small = step[np.minimum.accumulate(index[::-1])[::-1]] > 0  # equal bytes take the type of what follows them
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(leftmost) > 1:
        # Name each LMS substring by its rank: sort them by inducing from unsorted ones, then compare neighbours.
        is_leftmost = np.zeros(len(text) + 1, bool)
        is_leftmost[leftmost] = True
        rough = leftmost[np.argsort(text[leftmost], kind="stable")]
        ordered = np.concatenate([run[is_leftmost[run]] for run in _induce(text, small, rough, store)])
        length = np.diff(leftmost, append=len(text) - 1) + 1
        size = np.zeros(len(text) + 1, np.int64)
        size[leftmost] = length
        own = size[ordered]
        differs = np.ones(len(ordered), bool)
        same = np.flatnonzero(own[1:] == own[:-1]) + 1
        for i in range(int(min(length.max(), depth + 1))):
            same = same[i < own[same]]
            if not len(same):
                break
            equal = text[ordered[same] + i] == text[ordered[same - 1] + i]
            differs[same[equal & (i == np.minimum(own[same], depth + 1) - 1)]] = False
            same = same[equal]
        name = np.zeros(len(text), np.int64)
        name[ordered] = np.cumsum(differs)
        leftmost = leftmost[_by_doubling(name[leftmost], max(1, int(np.ceil(np.log2(depth)))))]
    return _induce(text, small, leftmost, store)
