"""Trailing statistics of one series, for tables that hold many of them.

A window frame goes through all of its rows again for every bar and copies them for
every length.  Where the history of a ticker lies in a task anyway, each statistic is a
few NumPy operations over it.  The full-window rule follows :mod:`barwise.functions.windows`,
whose frames give the same values.
"""

from __future__ import annotations

import sys

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from barwise.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])


def _moments(frames: np.ndarray, power: int) -> tuple[np.ndarray, np.ndarray]:
    """Central moments 2 and ``power`` of each frame, as sums; frames of equal values give exactly 0."""
    moved = frames - frames[:, :1]
    moved -= moved.mean(axis=1, keepdims=True)
    squares = moved * moved
    return squares.sum(axis=1), (squares * (moved if power == 3 else squares)).sum(axis=1)


def _std(frames: np.ndarray, less: int = 1) -> np.ndarray:
    moved = frames - frames[:, :1]
    return moved.std(axis=1, ddof=less)


def _skew(frames: np.ndarray) -> np.ndarray:
    n, (m2, m3) = frames.shape[1], _moments(frames, 3)
    return np.sqrt(n) * m3 / np.sqrt(m2 ** 3) * ((n * (n - 1)) ** 0.5 / (n - 2))


def _kurt(frames: np.ndarray) -> np.ndarray:
    n, (m2, m4) = frames.shape[1], _moments(frames, 4)
    return ((n + 1) * (n * m4 / (m2 * m2) - 3) + 6) * ((n - 1) / ((n - 2) * (n - 3)))


def _slope(frames: np.ndarray) -> np.ndarray:
    """Regression slope over the row number."""
    at = np.arange(frames.shape[1]) - (frames.shape[1] - 1) / 2
    return (frames - frames[:, :1]) @ at / (at @ at)


def _halves(frames: np.ndarray) -> np.ndarray:
    """Correlation of the later half of each frame with the earlier one."""
    half = frames.shape[1] // 2
    x, y = (side - side[:, :1] for side in (frames[:, -half:], frames[:, :half]))
    x, y = x - x.mean(axis=1, keepdims=True), y - y.mean(axis=1, keepdims=True)
    return (x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1)))


STATISTICS = {
    "mean": lambda frames: frames.mean(axis=1), "sum": lambda frames: frames.sum(axis=1),
    "min": lambda frames: frames.min(axis=1), "max": lambda frames: frames.max(axis=1),
    "std": _std, "pop_std": lambda frames: _std(frames, 0), "skew": _skew, "kurt": _kurt, "slope": _slope, "halves": _halves,
    "mad": lambda frames: np.abs(frames - frames.mean(axis=1, keepdims=True)).mean(axis=1),
}


def trailing(values: np.ndarray, statistic: str, n: int) -> np.ndarray:
    """A statistic of each value and the ``n - 1`` before it; NaN until there are ``n`` or where one is missing."""
    out = np.full(len(values), np.nan)
    if len(values) >= n:
        with np.errstate(all="ignore"):
            out[n - 1:] = STATISTICS[statistic](sliding_window_view(values, n))
    return out
