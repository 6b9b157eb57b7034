"""Word hashing over Arrow text columns, vectorised with numpy.

A word is a run of bytes other than space and the control characters 0x09 to
0x0D.  Texts are hashed straight from the Arrow buffers: one pass of table
look-ups and running sums per slice of text instead of one Python object per
word.  Temporary arrays are bounded by the slice, not by the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters and digits, for words without punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Words are hashed in runs of about this many bytes, which keeps tables in cache.
_RUN = 1 << 18
_SEED = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_SEED))
    if lower:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


_CODES = {False: _byte_codes(False), True: _byte_codes(True)}
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if "up" not in _POWERS or len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 2 * _RUN), base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows (NULL: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset: column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at - at[0]


def slices(offsets: np.ndarray, most: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text each, one row at least."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in the bytes; words end where their row ends.

    ``between`` says for each byte value whether it separates words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    solid = ~between[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[edges] = solid[edges]
    edges = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[edges] = solid[edges]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               lower: bool = False) -> np.ndarray:
    """64-bit hashes of the (ordered, disjoint) byte spans; ``lower`` folds A-Z."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _RUN)))
        low, high = starts[i], ends[j - 1]
        up, down = _powers(int(high - low))
        sums = np.empty(high - low + 1, np.uint64)
        sums[0] = 0
        np.cumsum(_CODES[lower][data[low:high]] * up, out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out)


def hashed_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
                 between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the position of each row's first word (plus the end)."""
    starts, ends = word_spans(data, offsets, between)
    return hash_spans(data, starts, ends, lower), np.searchsorted(starts, offsets)


def joined_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """What ``window_hashes`` gives for two words, from their hashes."""
    return mix(first * np.uint64(_BASE) + second)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per window of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = words[:n].copy()
    for k in range(1, size):
        h *= np.uint64(_BASE)
        h += words[k: k + n]
    return mix(h)
