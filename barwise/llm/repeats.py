"""Removal of byte strings that occur more than once in a corpus.

Suffixes of all texts are compared by their first ``width`` bytes.  To keep most
suffixes at home, short leads are sampled from each text by a rule that depends
on nearby bytes alone, so equal passages yield equal leads.  A suffix is worth
comparing only if every lead inside its first ``width`` bytes also occurs
elsewhere.  Those suffixes are dealt by ranges of their fingerprints; each range
is sorted on its own, and equal fingerprints always meet in one range.

Passages may also be measured in words.  Then words take the place of bytes.

Texts are dealt into groups of bounded size.  A group sends each fingerprint
once, so thousands of copies cost no more than a few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from barwise.llm.arrow import encoded
from barwise.llm.hashing import mix, prefix_hashes, running_sums, sliding, window_hashes, word_codes, word_starts

# Text bytes per group, and so per task.
GROUP_BYTES = 12 << 20
# Text bytes that are laid end to end at once; their fingerprints take some fifty times as much memory.
LAID_BYTES = 1 << 18
# Kinds of fingerprints: sampled leads, whole texts (and whole texts that another group reports), windows.
LEAD, TEXT, COPY, WINDOW = 0, 1, 2, 3
_SENT = "bucket long, kind int, group long, prints binary"
_ANSWER = "group long, kind int, prints binary"


class Laid:
    """Texts laid end to end as bytes or words, with the fingerprints of their windows and sampled leads."""

    def __init__(self, texts: list[bytes], width: int, words: bool = False):
        self.width, self.lead, reach = width, max(1, width * 2 // 25), max(1, width * 4 // 25)
        self.ends = np.cumsum([len(t) for t in texts])
        if words:
            data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
            starts, borders = word_starts(data), self.ends + np.arange(1, len(texts) + 1)
            self.sums = running_sums(word_codes(data, starts))
            self.ends = np.searchsorted(starts, borders)
            self.places = starts - np.repeat(borders - [len(t) + 1 for t in texts], np.diff(self.ends, prepend=0))
        else:
            self.sums = prefix_hashes(np.frombuffer(b"".join(texts), np.uint8))
            self.places = None
        self.limit = np.repeat(self.ends, np.diff(self.ends, prepend=0))
        # The smallest print among each ``reach`` neighbours is a lead; it is known from the bytes it spans.
        self.least = sliding(window_hashes(self.sums, self.lead) | np.uint64(1), reach, np.minimum)
        self.least[np.arange(len(self.least)) + reach + self.lead - 1 > self.limit[:len(self.least)]] = 0
        self.turns = np.flatnonzero(np.diff(self.least, prepend=np.uint64(0)))
        self.leads, self.lengths = self.least[self.turns], np.diff(self.turns, append=len(self.least))
        # One occurrence is the smallest of ``reach`` runs at most; a longer run holds the lead again.
        self.again = self.leads[self.lengths > reach]

    def starts(self, repeated: np.ndarray) -> np.ndarray:
        """Starts of the windows inside one text whose leads all occur elsewhere too."""
        count = max(0, len(self.limit) - self.width + 1)
        alone = np.repeat(~within(self.leads, repeated), self.lengths)
        alone = np.concatenate((np.zeros(len(self.least) - len(alone) + 1, np.int32), np.cumsum(alone, dtype=np.int32)))
        span = len(self.least) - count + 1
        return np.flatnonzero((alone[span:span + count] == alone[:count])
                              & (np.arange(count) + self.width <= self.limit[:count]))

    def span(self, owner: int, start: int, end: int, size: int) -> tuple[int, int]:
        """Bytes of a text of ``size`` bytes that a run covers; words take the white space after them along."""
        first = int(self.ends[owner - 1]) if owner else 0
        if self.places is None:
            return int(start) - first, int(end) - first
        return (int(self.places[start]) if start > first else 0), (int(self.places[end]) if end < self.ends[owner] else size)

    def windows(self, starts: np.ndarray) -> np.ndarray:
        return window_hashes(self.sums, self.width)[starts] if len(starts) else np.zeros(0, np.uint64)


def within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value occurs in an ascending array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def laid_out(texts: list[bytes], width: int, words: bool = False) -> Iterator[tuple[int, Laid]]:
    """Runs of about ``LAID_BYTES`` of text, with the index of the first one."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > LAID_BYTES:
            yield first, Laid(texts[first:i], width, words)
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, Laid(texts[first:], width, words)


def text_prints(texts: list[bytes]) -> np.ndarray:
    return mix(np.array([hash_of(t) for t in texts], np.uint64))


def hash_of(text: bytes) -> int:
    import xxhash
    return xxhash.xxh3_64_intdigest(text)


def _distinct(*parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending distinct values, and those that occur more than once."""
    values = np.concatenate((np.zeros(0, np.uint64), *parts))
    # Sorted in place: a group may hold as many windows as bytes.
    values.sort()
    again = np.concatenate(([False], values[1:] == values[:-1]))[:len(values)]
    # The second of equal values stands for all that follow it.
    second = again & ~np.concatenate(([False], again[:-1]))[:len(values)]
    return values[~again], values[second]


def _sent(group: int, kind: int, prints: np.ndarray, buckets: int) -> list[tuple]:
    """One row per fingerprint range that the ascending ``prints`` fall in."""
    bucket = (prints >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = np.concatenate(([0], np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, [len(prints)])) if len(prints) else [0]
    return [(int(bucket[a]), kind, group, prints[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [part.split() for part in schema.split(",")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, columns)})


def _answers(table: pa.Table) -> pa.Table:
    """For one range: which leads and texts several groups hold, and which windows only one group holds."""
    groups = table.column("group").to_numpy()
    prints = [np.frombuffer(p, np.uint64) for p in table.column("prints").to_pylist()]
    kind = table.column("kind")[0].as_py()
    values = np.concatenate(prints)
    holder = np.repeat(groups, [len(p) for p in prints])
    order = np.lexsort((holder, values))
    values, holder = values[order], holder[order]
    same = np.concatenate(([False], values[1:] == values[:-1], [False]))
    again, shared = same[:-1], same[:-1] | same[1:]
    chosen = ([(LEAD, shared)] if kind == LEAD else [(WINDOW, ~shared)] if kind == WINDOW
              else [(TEXT, shared & ~again), (COPY, again)])
    rows = []
    for answer, mask in chosen:
        to, found = holder[mask], values[mask]
        order = np.argsort(to, kind="stable")
        to, found = to[order], found[order]
        cuts = [0, *(np.flatnonzero(to[1:] != to[:-1]) + 1).tolist(), len(to)] if len(to) else [0]
        rows += [(int(to[a]), answer, found[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
    return _table(rows, _ANSWER)


def _heard(table: pa.Table, kind: int) -> np.ndarray:
    """Ascending fingerprints of one kind in the answers to a group."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(
        np.frombuffer(p, np.uint64) for k, p in zip(table.column("kind").to_pylist(), table.column("prints").to_pylist())
        if k == kind)]))


def remove_repeats(docs: DataFrame, text_col: str = "text", width: int = 400, words: bool = False) -> DataFrame:
    """Remove each byte covered by a ``width``-byte string that also starts anywhere else in the corpus.

    Texts are judged as UTF-8 bytes, all against the unchanged input; overlapping
    occurrences and occurrences in the same text count, matches never cross texts.
    Returns one row per input row: ``row`` (a struct of the input columns but the
    text), ``kept`` (the remaining bytes; null for a null text), ``n_bytes`` and
    ``spans`` (start and end of each removed run).  Null, empty and short texts
    lose nothing.  Strings are compared by 64-bit fingerprints.

    With ``words``, ``width`` counts words instead of bytes, whatever their length and
    the white space between them.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = -(-total // GROUP_BYTES) or 1
    text = F.col(text_col)
    grouped = docs.select(F.struct(*rest).alias("row"), text.alias("text"),
                          F.pmod(F.xxhash64(*rest[:1], text), F.lit(buckets)).cast("long").alias("group"))

    def texts_of(table: pa.Table) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Distinct texts long enough to match, their fingerprints, and those held twice here."""
        texts = [t for t in encoded(table.column("text"))
                 if t and len(t) >= width and (not words or len(word_starts(np.frombuffer(t, np.uint8))) >= width)]
        _, double = _distinct(text_prints(texts))
        texts = list(dict.fromkeys(texts))
        return texts, text_prints(texts), double

    def local_leads(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return _distinct(*(part for _, laid in laid_out(texts, width, words) for part in (laid.leads, laid.again)))

    def send_leads(table: pa.Table) -> pa.Table:
        group = table.column("group")[0].as_py()
        texts, whole, _ = texts_of(table)
        return _table(_sent(group, LEAD, local_leads(texts)[0], buckets)
                      + _sent(group, TEXT, np.sort(whole), buckets), _SENT)

    def own_windows(texts: list[bytes], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _distinct(*(laid.windows(laid.starts(known)) for _, laid in laid_out(texts, width, words)))

    def send_windows(table: pa.Table, heard: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _table([], _SENT)
        texts, whole, _ = texts_of(table)
        known = np.union1d(_heard(heard, LEAD), local_leads(texts)[1])
        elsewhere = within(whole, _heard(heard, COPY))
        windows, _ = own_windows([t for t, other in zip(texts, elsewhere) if not other], known)
        return _table(_sent(table.column("group")[0].as_py(), WINDOW, windows, buckets), _SENT)

    def cut(table: pa.Table, heard: pa.Table) -> pa.Table:
        texts, whole, double = texts_of(table)
        known = np.union1d(_heard(heard, LEAD), local_leads(texts)[1])
        copies = np.union1d(double, np.union1d(_heard(heard, TEXT), _heard(heard, COPY)))
        spans = {t: [(0, len(t))] for t, copied in zip(texts, within(whole, copies)) if copied}
        elsewhere = within(whole, _heard(heard, COPY))
        _, twice = own_windows([t for t, other in zip(texts, elsewhere) if not other], known)
        alone = np.setdiff1d(_heard(heard, WINDOW), twice, assume_unique=True)
        single = [t for t in texts if t not in spans]
        for first, laid in laid_out(single, width, words):
            starts = laid.starts(known)
            starts = starts[~within(laid.windows(starts), alone)]
            owner = np.searchsorted(laid.ends, starts, side="right")
            new = np.concatenate(([True], (np.diff(starts) > width) | (np.diff(owner) > 0))) if len(starts) else []
            heads = np.flatnonzero(new)
            for a, b in zip(heads, [*heads[1:], len(starts)]):
                text = single[first + owner[a]]
                spans.setdefault(text, []).append(laid.span(owner[a], starts[a], starts[b - 1] + width, len(text)))
        kept, removed = [], []
        for text in encoded(table.column("text")):
            runs = spans.get(text, [])
            ends = [0, *(x for run in runs for x in run), len(text or b"")]
            kept.append(None if text is None else b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])))
            removed.append([{"start": a, "end": b} for a, b in runs])
        sizes = pa.array([len(t or b"") for t in encoded(table.column("text"))], pa.int64())
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"row": table.column("row"), "kept": pa.array(kept, pa.binary()), "n_bytes": sizes,
                         "spans": pa.array(removed, span)})

    def answers(sent: DataFrame) -> DataFrame:
        return sent.groupBy("bucket", "kind").applyInArrow(_answers, _ANSWER)

    by_group = grouped.groupBy("group")
    leads = answers(by_group.applyInArrow(send_leads, _SENT))
    windows = answers(by_group.cogroup(leads.groupBy("group")).applyInArrow(send_windows, _SENT))
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    schema = StructType([grouped.schema["row"], StructField("kept", BinaryType()), StructField("n_bytes", LongType()),
                         StructField("spans", ArrayType(span))])
    return by_group.cogroup(leads.unionByName(windows).groupBy("group")).applyInArrow(cut, schema)
