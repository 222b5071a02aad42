"""Words of many texts as 64-bit hashes, computed with array operations.

A block holds the UTF-8 bytes of consecutive texts.  ``words`` finds every word
(a run of bytes other than space and the control characters 9 to 13) and hashes
it with A-Z in lower case; ``shingles`` hashes runs of words.  Work per byte is a
few vector operations, so texts never pass through a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[LOWER]
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def blocks(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of texts of about ``most_bytes``; a null counts as empty.

    A longer text forms a block of its own and is never cut.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        yield row, stop, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def polynomial_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range, the case of A-Z ignored; equal for equal content anywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    n = len(data)
    forward, back = _power_tables(n)
    total = np.empty(n + 1, np.uint64)
    total[0] = 0
    np.cumsum(_VALUE[data] * forward[:n], out=total[1:])
    return mix((total[ends] - total[starts]) * back[starts])


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start byte, end byte) of each word, and for each text the range of its words as offsets.

    ``between`` tells for each byte value whether it separates words.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64)
    space = np.ones(n + 1, bool)
    np.take(between, data, out=space[:n])
    before = np.empty(n, bool)
    before[0] = True
    before[1:] = space[:n - 1]
    cuts = offsets[:-1][offsets[:-1] < n]
    before[cuts] = True
    after = space[1:].copy()
    after[cuts[cuts > 0] - 1] = True
    inside = ~space[:n]
    starts = np.flatnonzero(inside & before)
    ends = np.flatnonzero(inside & after) + 1
    return polynomial_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, ranges: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    count = max(0, len(hashes) - width + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(width):
        runs += hashes[i:i + count] * np.uint64((2 * i + 1) * _BASE % (1 << 64))
    runs = mix(runs)
    out = []
    for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
        if b - a >= width:
            own = np.sort(runs[a:b - width + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            out.append(own[keep])
        elif b > a:
            odd = (2 * np.arange(b - a, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE)
            out.append(mix(np.array([(hashes[a:b] * odd).sum() + np.uint64(b - a)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
