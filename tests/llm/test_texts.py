"""Quality rules, licence scans, decontamination and language of small made-up texts."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barwise.llm import decontamination
from barwise.llm.decontamination import find_contamination
from barwise.llm.language import identify_language
from barwise.llm.licenses import scan_licenses
from barwise.llm.quality import quality_rules


def rule_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 2 * len(repeated) > len(words))


def test_quality_counts_equal_a_plain_count(spark, documents):
    df, _ = documents
    extra = spark.createDataFrame([(-1, "a b c a b c a b"), (-2, "é#\n\né#\n x\x0b\n"), (None, "a\na\na")], "doc_id long, text string")
    found = quality_rules(df.select("doc_id", "text").unionByName(extra), df.select("doc_id").limit(0)).collect()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == rule_counts(r.row.text)


def test_quality_verdict_follows_trusted_text(spark):
    good = [(i, " ".join(f"word{(i * k) % 97}" for k in range(1, 80)), "good") for i in range(40)]
    junk = [(100 + i, " ".join(f"$$${(i * k) % 97}" for k in range(1, 80)), "junk") for i in range(10)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, weights string")
    kept = quality_rules(docs, docs.where("doc_id < 30").select("doc_id")).where("kept").select("row.weights").distinct()
    assert [r[0] for r in kept.collect()] == ["good"]


@pytest.mark.parametrize("count", [0, 30, 100, 170])
def test_good_documents_stay_however_few_are_trusted(spark, documents, count):
    df, _ = documents
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "labels.parquet"))
    good = [r[0] for r in labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).collect()]
    trusted = spark.createDataFrame([(doc,) for doc in good[:count]], "doc_id long")
    judged = quality_rules(df.select("doc_id", "text"), trusted).where("not base_failed")
    held_out = judged.where(F.col("row.doc_id").isin(good[count:]))
    assert held_out.count() > 100 and held_out.where("not kept").count() == 0


def test_decontamination_maps_hits_to_the_original(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 20)
    items = spark.createDataFrame([(7, "Was  ist – das?"), (10, "one two three four"), (10, "one two three four"), (3, None),
                                   (None, "nameless thing"), (4, "...")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "Oh: “WAS ist–das”, é one,TWO three one two three four"), (2, None), (3, ""), (4, "a nameless thing")],
        "doc_id long, text string")
    found = {r.row.doc_id: r for r in find_contamination(docs, items, width=3).collect()}
    text = found[1].row.text
    assert [text[a:b] for a, b in found[1].spans] == ["one,TWO three one two three four"]
    assert (found[1].n_words, found[1].n_hit, found[1].items) == (11, 7, ["10"])
    assert (found[2].n_words, found[2].n_hit, found[3].n_words) == (0, 0, 0)
    assert (found[4].n_hit, found[4].items) == (2, [])


def test_decontamination_equals_window_lookup(spark, documents):
    df, rows = documents
    items = df.where("doc_id % 50 = 0").selectExpr("doc_id as item_id", "substr(text, 100, 300) as text")
    words = {doc: re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for doc, text in rows}
    windows = {}
    for item, text in items.collect():
        own = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        for i in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[i:i + 13]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    for r in find_contamination(df.select("doc_id", "text"), items).collect():
        own, hit, held = words[r.row.doc_id], set(), set()
        for length in lengths:
            for i in range(len(own) - length + 1):
                if tuple(own[i:i + length]) in windows:
                    hit.update(range(i, i + length))
                    held |= windows[tuple(own[i:i + length])]
        assert (r.n_words, r.n_hit, r.items) == (len(own), len(hit), sorted(held))


def test_every_stretch_with_a_statement_is_compared_by_itself(spark):
    from barwise.llm import licenses
    said = "released under the mit license".split()
    pairs = spark.createDataFrame([(1, "mit", " ".join(said + ["word"] * 20 + said), said, said, 4)],
                                  "key long, label string, block string, said array<string>, tokens array<string>, least int")
    found = licenses._together(pairs, licenses.MARKS)
    assert [r.share for r in found.where("share = 5").collect()] == [5, 5]


def test_licence_phrases_and_statements(spark):
    rows = [(1, "CC-BY, cc by cc\nby! All rights\n\nreserved."), (2, None), (3, ""), (4, "text\nLicensed under the APACHE License 2.0.\nmore"),
            (5, "General public licenses"), (5, "General public licenses"), (6, "this work is licensed under the gnu general public license version 3")]
    found = {r.row.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(p) for p in found[1].places] == [(0, "cc-by"), (2, "cc-by"), (4, "cc-by"), (6, "reserved")]
    assert (found[1].n_words, found[1].score, found[2].n_words, found[2].score) == (9, 1.0, 0, 0.0)
    assert found[4].statements == ["apache-2.0"] and 0.8 <= found[4].score <= 1
    assert (found[5].places, found[5].statements) == ([], [])
    assert [p.label for p in found[6].places] == ["gpl"] and found[6].statements == ["gpl-3.0"]


def test_wrapped_and_similar_statements(spark):
    from barwise.llm.licenses import STATEMENTS
    filler = "some other text here " * 40
    expected = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"], "Licensed under CC BY-SA 4.0": ["cc-by-sa-4.0"], "Licensed under CC BY 4.0": [],
        "Released under the Apache License": [], "Released under the MIT License.": ["mit"],
        "This work is licensed under the GNU General Public License, version 2": []}
    for label, statement in STATEMENTS.items():
        words = statement.split()
        expected[filler + "\n * ".join(" ".join(words[i:i + 4]) for i in range(0, len(words), 4)) + "\n" + filler] = [label]
    found = scan_licenses(spark.createDataFrame([(text,) for text in expected], "text string")).collect()
    assert {r.row.text: r.statements for r in found} == expected


def test_scattered_words_are_no_statement(spark):
    texts = ["He was released under the custody of MIT license holders.",
             "This work is licensed under the GNU GPL v2, a general public license. Version 3 of our tool is out.",
             "To work under this law, the author has, to the full extent possible, no rights, and all related copyright or"
             " neighboring claims are waived.",
             "Released under the Apache License. We like the MIT license."]
    found = scan_licenses(spark.createDataFrame([(text,) for text in texts], "text string")).collect()
    assert {r.row.text: r.statements for r in found} == dict.fromkeys(texts, [])


def test_licence_phrases_equal_a_plain_search(spark, documents):
    df, _ = documents
    extra = spark.createDataFrame([(-1, "CC BY cc-by\ncc: by"), (-2, "All rights reserved, all RIGHTS  reserved é"), (None, "general\u00a0public license")],
                                  "doc_id long, text string")
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for r in scan_licenses(df.select("doc_id", "text").unionByName(extra)).collect():
        words = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.row.text or ""))
        expected = [(i, name) for i in range(len(words)) for phrase, name in phrases.items() if tuple(words[i:i + len(phrase)]) == phrase]
        assert (r.n_words, [tuple(p) for p in r.places]) == (len(words), expected)


def test_statement_join_equals_all_comparisons(spark):
    from barwise.llm.licenses import STATEMENTS, find_statements
    words = {k: set(re.findall("[a-z0-9]+", v.lower())) for k, v in STATEMENTS.items()}
    lines = [" ".join(sorted(w)[skip:]) for w in words.values() for skip in range(6)] + ["under the license of this work"]
    found = find_statements(spark.createDataFrame(list(enumerate(lines)), "key long, text string")).collect()
    expected = {(i, k): len(w & set(line.split())) / len(w) for i, line in enumerate(lines) for k, w in words.items()}
    assert {(r.key, r.label): r.score for r in found} == {k: v for k, v in expected.items() if v >= 0.8}


def test_language_uses_text_markup_and_host(spark):
    english, german = "the cat and the dog went to the house of the king ", "der hund und die katze gingen in das haus des königs "
    labelled = spark.createDataFrame([(english * 3, "en"), (german * 3, "de"), (None, "en"), ("x", None)], "text string, lang string")
    pages = [(i, f"http://www.a.de/{i}", f"<html lang=de><p>{german[i:]}</p>") for i in range(9)]
    pages += [(20 + i, f"http://b.com/{i}", f"<html><style>der die das</style>{english[i:]}") for i in range(9)]
    pages += [(40, "http://www.a.de/x", ""), (41, "http://b.com/y", None), (42, None, f"<p>{german}"), (43, None, None)]
    found = {r.page_id: r.lang for r in identify_language(spark.createDataFrame(pages, "page_id long, url string, html string"), labelled).collect()}
    assert len(found) == len(pages) and found[43] in ("de", "en")
    assert {k: v for k, v in found.items() if k != 43} == {**dict.fromkeys([*range(9), 40, 42], "de"), **dict.fromkeys([*range(20, 29), 41], "en")}
