"""Periodic runs against a search through all stretches."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barwise.llm.periodic import SharedStretch, find_runs, periodic_runs


def runs_by_brute_force(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(shortest, 2 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed_by_brute_force(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=70), min_size=1, max_size=6), st.sampled_from([2, 12]))
def test_runs_equal_brute_force(texts, shortest):
    words = np.array([word for text in texts for word in text], np.uint64) + np.uint64(1 << 40)
    found = periodic_runs(words, np.array([len(t) for t in texts]), shortest)
    assert [tuple(row) for row in found.tolist()] == [
        (i, *run) for i, text in enumerate(texts) for run in runs_by_brute_force(text, shortest)]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 1), min_size=2, max_size=200), st.data())
def test_shared_stretches_equal_plain_comparison(codes, data):
    shared = SharedStretch(np.array([*codes, 9], np.uint64))
    i, j = data.draw(st.tuples(*[st.integers(0, len(codes) - 1)] * 2).filter(lambda pair: pair[0] != pair[1]))
    length = next(k for k in range(len(codes)) if max(i, j) + k >= len(codes) or codes[i + k] != codes[j + k])
    assert shared(np.array([i]), np.array([j])).tolist() == [length]


def test_documents(spark):
    rng = random.Random(3)
    # Made-up texts with loops of several widths, odd white space, and the degenerate ones.
    texts = [None, "", " \n ", "one", "a b " * 6, "a b " * 5, "x\ty\r\nz  " * 40, "Ümlaut ß " * 9 + "end", "same " * 30_000]
    for _ in range(40):
        words = [f"w{rng.randrange(30)}" for _ in range(rng.randrange(1, 200))]
        width = rng.randrange(1, len(words) + 1)
        texts.append("  ".join(words[:width] * rng.randrange(1, 5) + words[width:]))
    rows = [(i, text, "kept") for i, text in enumerate(texts)] + [(4, texts[4], "kept")]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()
    assert sorted(r.row.doc_id for r in found) == sorted(row[0] for row in rows)
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.row.doc_id] or "")
        runs = runs_by_brute_force(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert [tuple(run) for run in r.runs] == runs and r.row.runs == "kept"
        assert (r.n_words, r.collapsed) == (len(words), collapsed_by_brute_force(words, runs))


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
