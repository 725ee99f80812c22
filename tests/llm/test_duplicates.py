"""Near-duplicate groups and repeated passages against brute force."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from barwise.llm import jaccard, repeats
from barwise.llm.components import connected_components


def texts_with_copies(seed):
    """Made-up texts: random words, edited copies, exact copies, short, blank and missing texts."""
    rng = random.Random(seed)
    rows = [None, "", " \n\t", "one", "One", "one two three", "ONE two\nthree", "x" * 3000]
    for _ in range(25):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 5, 8, 30, 120]))]
        rows.append(" ".join(words))
        for _ in range(rng.randrange(5)):
            edited = list(words)
            for _ in range(rng.randrange(4)):
                edited[rng.randrange(len(edited))] = f"e{rng.randrange(50)}"
            rows.append("  ".join(edited).upper() if rng.random() < 0.2 else " ".join(edited))
    return list(enumerate(rows))


def groups_by_brute_force(rows):
    sets = {}
    for doc, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if g == high else g for doc, g in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


@pytest.mark.parametrize("part_texts", [4000, 3])
def test_groups_equal_all_pairs(spark, monkeypatch, part_texts):
    monkeypatch.setattr(jaccard, "PART_TEXTS", part_texts)
    rows = texts_with_copies(5)
    found = jaccard.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_brute_force(rows)


def test_texts_with_null_or_repeated_ids_link_others(spark):
    words = [f"w{i}" for i in range(60)]
    first, middle, last = " ".join(words), " ".join(words + ["a", "b", "c", "d", "e", "f"]), " ".join(words[6:] + ["a", "b", "c", "d", "e", "f"])
    for bridge in (None, 7):
        rows = [(3, first), (bridge, middle), (5, last), (7, "other words " * 9), (7, "more of them here")]
        found = jaccard.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert sorted(r.component_id for r in found) == [3, 3, 3, 7, 7]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(4, text, "a"), (2, text + " end", "b"), (2, text + " end", "b"), (9, None, "c"), (None, "other words here", "d")]
    kept = jaccard.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, set_key string"))
    assert sorted(kept.collect(), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)


def test_null_and_repeated_ids_lose_no_other_text(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcde"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (3, texts[3] + " end"), (None, texts[4]), (8, texts[4])]
    kept = jaccard.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(kept, key=str) == sorted([rows[0], rows[1], rows[3], rows[5], rows[7]], key=str)


def test_pipeline_finds_four_fifths_of_five_word_shingles(spark):
    words = [f"w{i}" for i in range(100)]
    edited = [*words[:30], "x", *words[31:70], "y", *words[71:]]
    # 86 of 106 five-word shingles are equal (81 %), but only 89 of 105 four-word ones (under 85 %).
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_distinct(spark, docs, "").collect()] == [1]


def test_components_of_a_long_chain(spark):
    edges = [(i * 7 % 101, (i + 1) * 7 % 101) for i in range(60)] + [(500, 500), (700, 600)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    chain = {i * 7 % 101 for i in range(61)}
    assert found == {**dict.fromkeys(chain, min(chain)), 500: 500, 600: 600, 700: 600}


def repeats_by_brute_force(rows, width):
    seen = {}
    for _, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - width + 1):
            seen[data[i:i + width]] = seen.get(data[i:i + width], 0) + 1
    result = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - width + 1):
            if seen[data[i:i + width]] > 1:
                gone[i:i + width] = [True] * width
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        result.append((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return result


@pytest.mark.parametrize("width,group_bytes", [(400, 12 << 20), (40, 12 << 20), (40, 3000), (7, 3000)])
def test_repeats_equal_brute_force(spark, monkeypatch, width, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    rng = random.Random(width)
    passages = ["".join(rng.choice("abcdé \n") for _ in range(rng.choice([width - 2, width, width + 9, 3 * width]))) for _ in range(9)]
    rows = [(None, None), (1, ""), (2, "a" * (width + 30)), (3, "ab" * width), (4, passages[0]), (4, passages[0])]
    rows += [(i, "".join(rng.choice(passages) if rng.random() < 0.3 else "".join(rng.choice("xyzü") for _ in range(width))
                         for _ in range(rng.randrange(1, 6)))) for i in range(10, 50)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), width=width).collect()
    digests = [(r.row.doc_id, r.n_bytes, sum(b - a for a, b in r.spans), len(r.spans),
                hashlib.sha256(r.kept or b"").hexdigest()) for r in found]
    assert sorted(digests, key=str) == sorted(repeats_by_brute_force(rows, width), key=str)


@pytest.mark.parametrize("width,group_bytes", [(51, 12 << 20), (7, 3000)])
def test_repeated_words_equal_brute_force(spark, monkeypatch, width, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    rng = random.Random(width)
    passages = [[f"w{rng.randrange(999)}" for _ in range(rng.choice([width - 1, width, width + 9]))] for _ in range(9)]
    rows = [(0, None), (1, ""), (2, "  a" * (width + 3)), (3, " \n".join(passages[0]) + "\n"), (4, " \n".join(passages[0]) + "\n")]
    for i in range(10, 50):
        parts = [rng.choice(passages) if rng.random() < 0.3 else [f"é{rng.random()}" for _ in range(9)] for _ in range(rng.randrange(1, 6))]
        rows.append((i, "".join(word + rng.choice([" ", "\n", "  "]) for part in parts for word in part)))
    own = {doc: (text or "").split() for doc, text in rows}
    windows = Counter(tuple(w[i:i + width]) for w in own.values() for i in range(len(w) - width + 1))
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), width=width, words=True).collect()
    assert len(found) == len(rows)
    for r in found:
        words = own[r.row.doc_id]
        gone = {i + k for i in range(len(words) - width + 1) if windows[tuple(words[i:i + width])] > 1 for k in range(width)}
        assert (r.kept or b"").decode().split() == [w for i, w in enumerate(words) if i not in gone]


def test_pipeline_cuts_passages_of_over_fifty_words(spark):
    def text(name, count):
        return " ".join(f"{name}{i}" for i in range(count))

    rows = [(1, f"{text('a', 60)} {text('p', 51)} {text('q', 50)}"), (2, f"{text('p', 51)} {text('b', 60)}"), (3, f"{text('c', 60)} {text('q', 50)}")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, "").collect()}
    assert left == {1: f"{text('a', 60)} {text('q', 50)}", 2: text("b", 60), 3: rows[2][1]}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard.jaccard_groups(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0


def test_fingerprints_of_a_group_take_little_memory():
    """Made-up texts of 4 MB are laid out in short runs; their windows are told apart without several copies of them."""
    rng = np.random.default_rng(5)
    texts = [rng.integers(97, 123, 4000, np.uint8).tobytes() for _ in range(1000)]
    texts += texts[:10]
    tracemalloc.start()
    leads, again = repeats._distinct(*(laid.leads for _, laid in repeats.laid_out(texts, 400)))
    lead_peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.reset_peak()
    windows, twice = repeats._distinct(*(laid.windows(laid.starts(leads)) for _, laid in repeats.laid_out(texts, 400)))
    window_peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(windows) == 1000 * 3601 and len(twice) == 10 * 3601 and len(again)
    assert lead_peak < 80e6
    assert window_peak < 5.5 * windows.nbytes
