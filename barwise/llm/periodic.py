"""Stretches of text in which a sequence of words repeats over and over.

A run with period ``q`` is found from two neighbouring points of a grid of
width ``q``: counting the equal words ahead of both points and behind them gives
the whole run.  Over all periods the grids have about ``n ln n`` points, and few
of them hold equal words.

Long shared stretches are not compared word by word.  A difference cover picks
4 of every 13 places so that any two places reach a picked pair by the same short
step.  Only suffixes at picked places are sorted; the least common prefix between
them in sorted order, found in a sparse table, is what two of them share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from barwise.llm.arrow import encoded, gather, strings
from barwise.llm.hashing import batches, prefix_hashes, range_hashes, spaces

# Every difference modulo CYCLE occurs between two members of COVER.
CYCLE, COVER = 13, np.array([0, 1, 3, 9])
_PICKED = np.isin(np.arange(CYCLE), COVER)
# Step that brings two places, by their remainders, to picked ones.
_STEP = np.array([[next(s for s in range(CYCLE) if _PICKED[(i + s) % CYCLE] and _PICKED[(j + s) % CYCLE])
                   for j in range(CYCLE)] for i in range(CYCLE)])
_SLOT = np.cumsum(_PICKED) - 1
# Grid points examined at a time.
STEP_POINTS = 1 << 20


def equal_words(codes: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many words from ``i`` and ``j`` on are equal, at most ``most``."""
    count = np.zeros(len(i), np.int64)
    most = np.broadcast_to(most, len(i))
    live = np.flatnonzero(most > 0)
    while len(live):
        live = live[codes[i[live] + count[live]] == codes[j[live] + count[live]]]
        count[live] += 1
        live = live[count[live] < most[live]]
    return count


class SharedStretch:
    """Length of the common stretch from any two places on, in constant time.

    No two suffixes of ``codes`` may be equal, which distinct separators ensure.
    """

    def __init__(self, codes: np.ndarray):
        blocks = len(codes) // CYCLE + 1
        tail = np.arange(1, (blocks + 2) * CYCLE - len(codes) + 1, dtype=np.uint64) + np.uint64(1 << 62)
        self.codes = np.concatenate((codes, tail))
        places = (np.arange(blocks)[:, None] * CYCLE + COVER).ravel()
        heads = self.codes[places[:, None] + np.arange(CYCLE)]
        order = np.lexsort(heads.T[::-1])
        rank = np.zeros(len(places), np.int64)
        rank[order[1:]] = np.cumsum((heads[order[1:]] != heads[order[:-1]]).any(axis=1))
        # Places CYCLE apart are both picked, so ranks of longer heads follow from those of shorter ones.
        levels = [rank]
        while rank.max() < len(rank) - 1:
            step = len(COVER) << (len(levels) - 1)
            after = np.concatenate((rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)))[:len(rank)]
            rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1].reshape(-1)
            levels.append(rank)
        self.rank = rank
        order = np.argsort(rank)
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for depth in range(len(levels) - 2, -1, -1):
            same = levels[depth][a] == levels[depth][b]
            shared[same] += CYCLE << depth
            a[same] += len(COVER) << depth
            b[same] += len(COVER) << depth
        shared += equal_words(self.codes, places[a], places[b], CYCLE)
        table = [shared]
        while 2 << (len(table) - 1) <= len(shared):
            half = 1 << (len(table) - 1)
            table.append(np.concatenate((np.minimum(table[-1][:-half], table[-1][half:]), table[-1][-half:])))
        self.least = np.array(table)

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        step = _STEP[i % CYCLE, j % CYCLE]
        count = equal_words(self.codes, i, j, step)
        far = np.flatnonzero(count == step)
        a, b = i[far] + step[far], j[far] + step[far]
        a = self.rank[a // CYCLE * len(COVER) + _SLOT[a % CYCLE]]
        b = self.rank[b // CYCLE * len(COVER) + _SLOT[b % CYCLE]]
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        count[far] += np.minimum(self.least[level, low], self.least[level, high - (1 << level)])
        return count


def grid_points(codes: np.ndarray, sizes: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods whose words one period apart are equal, from texts laid out longest first."""
    ends = np.cumsum(sizes + 1)
    found, held = [], 0
    for period in range(1, int(sizes.max(initial=0)) // 2 + 1):
        texts = np.searchsorted(-sizes, -max(shortest, 2 * period), side="right")
        if not texts:
            break
        part = codes[:ends[texts - 1]]
        at = np.flatnonzero(part[:-period:period] == part[period::period])
        if len(at):
            found.append((at * period, np.full(len(at), period)))
            held += len(at)
        if held > STEP_POINTS:
            yield tuple(map(np.concatenate, zip(*found)))
            found, held = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found)))


def periodic_runs(words: np.ndarray, sizes: np.ndarray, shortest: int = 12) -> np.ndarray:
    """Runs of several texts as rows ``(text, start, length, period)``, by text, start and period.

    ``words`` holds the hashes of all words, text after text, ``sizes`` the words of
    each text.  A run cannot be extended, has at least two periods and ``shortest``
    words, and no smaller period.
    """
    order = np.argsort(-sizes, kind="stable")
    firsts = np.concatenate(([0], np.cumsum(sizes)))[order]
    sizes = sizes[order]
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    # Each text ends with a code of its own.
    codes = np.arange(starts[-1], dtype=np.uint64)
    inside = np.ones(len(codes), bool)
    inside[starts[1:] - 1] = False
    codes[inside] = gather(words, firsts, sizes)[0]
    # Both ends are padded, so that short comparisons need no borders.
    edge = np.arange(CYCLE, dtype=np.uint64) + np.uint64(1 << 61)
    ahead = np.concatenate((codes, edge, edge + np.uint64(CYCLE)))
    behind = np.concatenate((codes[::-1], edge, edge + np.uint64(CYCLE)))
    size, runs, far = len(codes), [np.zeros((0, 3), np.int64)], []

    def add(at: np.ndarray, period: np.ndarray, before: np.ndarray, after: np.ndarray) -> None:
        length = before + after + period
        kept = length >= np.maximum(shortest, 2 * period)
        runs.append(np.unique(np.stack((at - before, length, period), axis=1)[kept], axis=0))

    for at, period in grid_points(codes, sizes, shortest):
        after = equal_words(ahead, at, at + period, CYCLE)
        before = equal_words(behind, size - at - period, size - at, CYCLE)
        near = (after < CYCLE) & (before < CYCLE)
        add(at[near], period[near], before[near], after[near])
        far.append((at[~near], period[~near]))
    if any(len(at) for at, _ in far):
        # Only texts with long shared stretches are sorted.
        at, period = map(np.concatenate, zip(*far))
        owner = np.searchsorted(starts, at, side="right") - 1
        texts = np.unique(owner)
        part, begins = gather(codes, starts[texts], sizes[texts] + 1)
        moved = begins[np.searchsorted(texts, owner)] - starts[owner]
        to_end, to_start = SharedStretch(part), SharedStretch(part[::-1])
        for first in range(0, len(at), STEP_POINTS):
            a, q = at[first:first + STEP_POINTS], period[first:first + STEP_POINTS]
            place = a + moved[first:first + STEP_POINTS]
            back = np.zeros(len(a), np.int64)
            inner = np.flatnonzero(place > 0)
            back[inner] = to_start(len(part) - place[inner] - q[inner], len(part) - place[inner])
            add(a, q, back, to_end(place, place + q))
    start, length, period = np.concatenate(runs).T
    by = np.lexsort((period, length, start))
    start, length, period = start[by], length[by], period[by]
    # A multiple of the smallest period spans the same words.
    new = np.concatenate(([True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    owner = np.searchsorted(starts, start, side="right") - 1
    rows = np.stack((order[owner], start - starts[owner], length, period), axis=1)
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def find_runs(docs: DataFrame, text_col: str = "text", shortest: int = 12) -> DataFrame:
    """Find periodic runs of words in whole texts and collapse them to one period.

    Words are separated by ASCII white space.  Returns one row per input row: ``row``
    (a struct of the other input columns), ``n_words``, ``runs`` (start, length and
    period in words, by start and period) and ``collapsed``: the words joined by single
    spaces, without those that a run holds after its first period.  A null, empty or
    blank text has no runs and an empty ``collapsed``; repeated rows are returned as
    often as they come, an empty table gives an empty one.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    source = docs.select((F.struct(*rest) if rest else F.struct(F.lit(0).alias("none"))).alias("row"), F.col(f"`{text_col}`").alias("text"))
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def scan(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in records:
            texts = encoded(batch.column("text"))
            for first, last in batches(texts):
                part = [t or b"" for t in texts[first:last]]
                data = np.frombuffer(b"\n".join(part) + b"\n", np.uint8)
                gap = spaces(data)
                edge = np.flatnonzero(np.diff(np.concatenate(([True], gap))))
                start, end = edge[::2], edge[1::2]
                bounds = np.concatenate(([0], np.searchsorted(start, np.cumsum([len(t) + 1 for t in part]))))
                found = periodic_runs(range_hashes(prefix_hashes(data), start, end), np.diff(bounds), shortest)
                begin = bounds[found[:, 0]] + found[:, 1]
                covered = np.cumsum(np.bincount(begin + found[:, 3], minlength=len(start) + 1)
                                    - np.bincount(begin + found[:, 2], minlength=len(start) + 1))[:len(start)]
                kept = np.flatnonzero(covered == 0)
                # Every kept word takes the white space after it along, but for the last one of a text.
                cuts = np.searchsorted(kept, bounds)
                sizes = (end - start)[kept] + 1
                sizes[cuts[1:][np.diff(cuts) > 0] - 1] -= 1
                words, offsets = gather(np.where(gap, np.uint8(32), data), start[kept], sizes)
                spans = pa.StructArray.from_arrays([pa.array(c) for c in found.T[1:]], fields=list(run))
                ends = np.searchsorted(found[:, 0], np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(first, last - first), pa.array(np.diff(bounds)),
                     pa.ListArray.from_arrays(pa.array(ends), spans), strings(words, offsets[cuts])],
                    ["row", "n_words", "runs", "collapsed"])

    runs = ArrayType(StructType([StructField(f.name, LongType()) for f in run]))
    return source.mapInArrow(scan, StructType([
        source.schema["row"], StructField("n_words", LongType()), StructField("runs", runs), StructField("collapsed", StringType())]))
