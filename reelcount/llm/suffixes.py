"""Two-stage suffix sorting with numpy.

Only suffixes that are smaller than their successor are sorted directly.  All
others follow by induction: going through the sorted order from the smallest
suffix, the suffix that starts one byte earlier takes the next place in the
bucket of its first byte.  Buckets are scanned in whole runs instead of one
suffix at a time.
"""

from __future__ import annotations

import numpy as np

from reelcount.llm.words import mix

_BASE = 0x9FB21C651E98DF25


class PrefixHash:
    """64-bit hashes of any substrings of a byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        up = np.full(n, _BASE, np.uint64)
        down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        self.down = np.multiply.accumulate(down)
        self.sums = np.zeros(n, np.uint64)
        codes = mix(np.arange(1, 257, dtype=np.uint64))
        np.cumsum(codes[data] * np.multiply.accumulate(up)[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all windows of ``size`` bytes."""
        n = max(len(self.sums) - size, 0)
        return mix((self.sums[size:] - self.sums[:n]) * self.down[:n]) if n else self.sums[:0]


def _sort_directly(text: np.ndarray, starts: np.ndarray, hashes: PrefixHash,
                   depth: int) -> np.ndarray:
    """The suffixes in order of their first ``depth`` bytes."""
    padded = np.concatenate([text, np.zeros(40, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (len(text) + 32, 8), (1, 1))
    keys = [np.ascontiguousarray(words[starts + 8 * k]).view(">u8").ravel().astype(np.uint64)
            for k in range(4)]
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    starts = starts[order]
    same = np.ones(max(len(starts) - 1, 0), dtype=bool)
    for k in keys:
        same &= k[1:] == k[:-1]
    if not same.any():
        return starts
    # Equal in 32 bytes: most are equal all the way, so only distinct strings are compared.
    group = np.concatenate([[0], np.cumsum(~same)])
    tied = np.zeros(len(starts), dtype=bool)
    tied[1:] |= same
    tied[:-1] |= same
    at = np.flatnonzero(tied)
    whole = hashes(starts[at], np.minimum(starts[at] + depth, len(text)))
    _, one, which = np.unique(whole, return_index=True, return_inverse=True)
    data = text.tobytes()
    strings = [data[s:s + depth] for s in starts[at[one]].tolist()]
    rank = np.empty(len(one), np.int64)
    rank[sorted(range(len(one)), key=strings.__getitem__)] = np.arange(len(one))
    starts[at] = starts[at[np.lexsort((rank[which], group[at]))]]
    return starts


def suffix_order(text: np.ndarray, depth: int, hashes: PrefixHash | None = None) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` bytes."""
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    hashes = hashes or PrefixHash(text)
    # A suffix is smaller than its successor if the first change of byte goes up.
    change = np.flatnonzero(text[1:] != text[:-1])
    up = np.zeros(n, dtype=bool)
    if len(change):
        rises = text[change + 1] > text[change]
        nearest = np.searchsorted(change, np.arange(change[-1] + 1))
        up[:change[-1] + 1] = rises[nearest]
    direct = _sort_directly(text, np.flatnonzero(up), hashes, depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    # The last suffix is larger than the empty one after it and leads its bucket.
    waiting[text[-1]].append(np.array([n - 1]))
    out = []

    def induce(wave: np.ndarray) -> None:
        before = wave[wave > 0] - 1
        before = before[~up[before]]
        if len(before):
            first = text[before]
            order = np.argsort(first, kind="stable")
            before, first = before[order], first[order]
            cut = np.flatnonzero(first[1:] != first[:-1]) + 1
            for part in np.split(before, cut):
                waiting[text[part[0]]].append(part)

    for byte in range(256):
        queue, done = waiting[byte], 0
        while done < len(queue):
            wave = np.concatenate(queue[done:])
            done = len(queue)
            out.append(wave)
            induce(wave)
        own = direct[bounds[byte]:bounds[byte + 1]]
        if len(own):
            out.append(own)
            induce(own)
    return np.concatenate(out)
