"""Vectorised hashing of words, word shingles and byte windows of many texts at once.

Texts are laid end to end in one byte array.  A prefix sum of ``code * BASE**i``
modulo 2**64 gives the hash of any byte range in constant time, so every word or
window of a batch costs a few array operations and no Python loop per item.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from barwise.llm.arrow import WorkerCache

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_tables = WorkerCache()

# Bytes of text hashed in one go: the arrays of one step stay near 10 MB each.
STEP_BYTES = 1 << 20


def powers(base: int, size: int) -> np.ndarray:
    """``base**0 .. base**(size-1)`` modulo 2**64, kept and grown between calls."""
    table = _tables.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, STEP_BYTES * 2), base, np.uint64)
        table[0] = 1
        _tables[base] = table = np.multiply.accumulate(table)
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def running_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums of 64-bit codes, one longer than the array."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(_BASE, len(codes)), out=sums[1:])
    return sums


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of a byte array, one longer than the array."""
    return running_sums(_CODES[data])


def lower_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return _LOWER[data]


def spaces(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return _SPACE[data]


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where words start: runs without ASCII white space; each Han or kana character starts one too."""
    gap = _SPACE[data]
    return np.flatnonzero(~gap & (np.concatenate(([True], gap[:-1])) | (data >= 0xE3) & (data <= 0xE9)))


def word_codes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each word without the white space after it; ``data`` ends with white space."""
    gaps = np.flatnonzero(_SPACE[data])
    ends = np.minimum(np.append(starts[1:], len(data)), gaps[np.searchsorted(gaps, starts)])
    return range_hashes(prefix_hashes(data), starts, ends)


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[start, end)``; equal bytes give equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])


def window_hashes(sums: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width``-byte window, by start."""
    count = max(0, len(sums) - width)
    return mix((sums[width:] - sums[:count]) * powers(_INVERSE, count)) if count else np.zeros(0, np.uint64)


def batches(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    """Split a list of texts into runs of about ``STEP_BYTES``; a longer text is a run of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or b"") > STEP_BYTES:
            yield first, i
            first, size = i, 0
        size += len(text or b"") + 1
    if first < len(texts):
        yield first, len(texts)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Running minimum or maximum over every ``width`` neighbours, in linear time."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    rows = np.concatenate((values, np.full(-len(values) % width, values[-1], values.dtype))).reshape(-1, width)
    forward = pick.accumulate(rows, axis=1).ravel()
    backward = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(backward[:count], forward[width - 1:width - 1 + count])


def shingle_sets(texts: list[bytes | None], width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's ``width``-word shingles.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with fewer
    words than ``width``, but at least one, has its whole word sequence as its
    only shingle; a null or blank text has an empty set.
    """
    for first, last in batches(texts):
        part = [t or b"" for t in texts[first:last]]
        data = _LOWER[np.frombuffer(b"\n".join(part) + b"\n", np.uint8)]
        gap = _SPACE[data]
        edge = np.flatnonzero(np.diff(np.concatenate(([True], gap))))
        start, end = edge[::2], edge[1::2]
        words = range_hashes(prefix_hashes(data), start, end)
        ends = np.cumsum([len(t) + 1 for t in part])
        bounds = np.concatenate(([0], np.searchsorted(start, ends)))
        joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            joined = (joined + words[k:k + len(joined)]) * np.uint64(_BASE)
        joined = mix(joined)
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                yield np.unique(joined[a:b - width + 1])
            elif b > a:
                short = np.array([b - a], np.uint64)
                for i in range(a, b):
                    short = (short + words[i:i + 1]) * np.uint64(_INVERSE)
                yield mix(short)
            else:
                yield np.zeros(0, np.uint64)
