"""Passages of test questions and answers inside training texts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from barwise.llm.arrow import WorkerCache, encoded

# Words are runs of ASCII letters and digits and of all non-ASCII characters; A-Z is lower-cased.
_NORMAL = bytes((c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32)
                for c in range(256))
# Text bytes of the test items that one automaton holds; further items are searched by further automata.
AUTOMATON_BYTES = 8 << 20
_built = WorkerCache()


def item_windows(text: str | None, width: int) -> set[str]:
    """Each ``width`` consecutive words of a test item, or all of its words if they are fewer."""
    words = (text or "").encode().translate(_NORMAL).decode("latin-1").split(" ")
    words = [w for w in words if w]
    return {" " + " ".join(words[i:i + width]) + " " for i in range(max(1, len(words) - width + 1))} if words else set()


def _automaton(windows: Broadcast) -> ahocorasick.Automaton:
    """The automaton of one set of items, built once in each Python worker."""
    if windows.value[0] not in _built:
        _built.clear()
        automaton = ahocorasick.Automaton()
        for window, items in windows.value[1].items():
            automaton.add_word(window, (len(window), items))
        automaton.make_automaton()
        _built[windows.value[0]] = automaton
    return _built[windows.value[0]]


def _item_sets(items: DataFrame, width: int) -> Iterator[dict[str, list[str]]]:
    """Windows and the items that hold them, for as many items at a time as one automaton takes."""
    held: dict[str, list[str]] = {}
    size = 0
    for item, text in items.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        for window in item_windows(text, width):
            held.setdefault(window, []).append(item)
        size += len(text or "")
        if size > AUTOMATON_BYTES:
            yield held
            held, size = {}, 0
    yield held


def find_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", width: int = 13) -> DataFrame:
    """Find every occurrence of the ``width``-word windows of ``items(item_id, text)`` in each text.

    An Aho-Corasick automaton over the normalised windows reads each text once.
    Returns one row per input row: ``row`` (a struct of the input columns),
    ``n_words``, ``n_hit`` (words inside any occurrence), ``items`` (ids of the
    items found, as ascending strings) and ``spans`` (character ranges of the
    original text that the hit words cover, from the first word of a run to its
    last).  A null text has no words; null ids of items are left out of ``items``.
    """
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    found = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    found = found.select("row", "text", F.lit(0).cast("long").alias("n_words"),
                         F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for windows in _item_sets(items, width):
        shared = docs.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, windows))
        found = found.mapInArrow(_scanner(shared), found.schema)
    schema = StructType([found.schema["row"], StructField("n_words", LongType()), StructField("n_hit", LongType()),
                         StructField("items", ArrayType(StringType())), StructField("spans", ArrayType(span))])
    return found.mapInArrow(_spans, schema)


def _scanner(shared: Broadcast):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared)
        for batch in batches:
            counts, hits, items = [], [], []
            for text, before, known in zip(encoded(batch.column("text")), batch.column("hits"), batch.column("items")):
                words = (text or b"").translate(_NORMAL).split()
                line = (b" " + b" ".join(words) + b" ").decode("latin-1")
                matches = list(automaton.iter(line)) if len(automaton) else []
                counts.append(len(words))
                if not matches:
                    hits.append(before.as_py())
                    items.append(known.as_py())
                    continue
                gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                hit = np.zeros(len(words), bool)
                hit[before.as_py()] = True
                for end, (length, _) in matches:
                    hit[np.searchsorted(gaps, end - length + 1):np.searchsorted(gaps, end)] = True
                hits.append(np.flatnonzero(hit))
                names = {item for _, (_, holders) in matches for item in holders if item is not None}
                items.append(sorted(names.union(known.as_py())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(counts, pa.int64()),
                 pa.array(hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))], batch.schema.names)
    return scan


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map hit words to character ranges of the original text."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = []
        for text, hits in zip(batch.column("text"), batch.column("hits")):
            hits = np.array(hits.as_py(), np.int64)
            if not len(hits):
                spans.append([])
                continue
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            word = np.frombuffer(data.tobytes().translate(_NORMAL), np.uint8) != 32
            edges = np.flatnonzero(np.diff(np.concatenate(([False], word, [False]))))
            chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            first = hits[np.concatenate(([True], np.diff(hits) > 1))]
            last = hits[np.concatenate((np.diff(hits) > 1, [True]))]
            spans.append([{"start": int(a), "end": int(b)} for a, b in
                          zip(chars[edges[2 * first]], chars[edges[2 * last + 1]])])
        count = pa.array([len(h) for h in batch.column("hits")], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("n_words"), count, batch.column("items"),
                                          pa.array(spans, kind)], ["row", "n_words", "n_hit", "items", "spans"])


def is_contaminated(share: int = 20):
    """Whether hit words are at least one in ``share``."""
    return (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))
