"""Phrases and their scores against counting every phrase."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barwise.llm import collocations as co


def phrases_by_brute_force(rows, least, top=2000):
    found = []
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang in {row[1] or "und" for row in rows}:
        f, n = Counter(), 0
        for _, other, text in rows:
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)) if (other or "und") == lang else []:
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longest = Counter()
        for p, a in candidates.items():
            for width in range(2, len(p)):
                for i in range(len(p) - width + 1):
                    longest[p[i:i + width]] = max(longest[p[i:i + width]], a)
        ranked = []
        for p, a in candidates.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if 100 * longest[p] < 80 * a:
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, phrase.decode(), -a, left, right, n, -score)
                  for i, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("budget", [1 << 20, 40])
def test_phrases_equal_brute_force(spark, monkeypatch, budget):
    monkeypatch.setattr(co, "GROUP_SUFFIXES", budget)
    monkeypatch.setattr(co, "RANGE_BYTES", 1 << 12)
    rng = random.Random(11)
    # Made-up texts of few words, so that many phrases are frequent.
    rows = [(i, rng.choice(["en", "de", None]), "".join(
        rng.choice(["a", "B", "c", "New York city", "é", "of the"]) + rng.choice([" ", " ", "  ", "\t", ", ", "\n"])
        for _ in range(rng.randrange(40)))) for i in range(300)]
    rows += [(300, "en", None), (301, None, ""), (302, "xx", "one"), *rows[:5]]
    found = co.collocations(spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5), least=8)
    assert sorted(map(tuple, found.collect())) == phrases_by_brute_force(rows, 8)


def test_documents(spark, documents):
    df, _ = documents
    rows = [(r.doc_id, r.lang, r.text) for r in df.select("doc_id", "lang", "text").collect()]
    assert sorted(map(tuple, co.collocations(df).collect())) == phrases_by_brute_force(rows, 30)


def test_scores_beyond_64_bits(spark):
    row = spark.createDataFrame([(9 * 10**17, 10**18)], "a long, parts long").select(co._score(F.col("a"), F.col("parts")))
    assert row.first()[0] == 1_800_000


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
