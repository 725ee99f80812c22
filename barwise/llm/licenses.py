"""Licence statements in texts: fixed phrases, and blocks that contain most of a known statement.

All of it is Spark expressions and joins.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.storage import written

# Signs that separate words; words are runs of ASCII letters and digits and of all non-ASCII characters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Phrases that are labelled wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Statements that are recognised as a whole, by label.
STATEMENTS = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
           " that the following conditions are met",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
           " this work",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "mit": "Released under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
                 " associated documentation files",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
           " granted",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

# What tells a statement from those of similar licences, as a pattern over lower-case words.
MARKS = {
    "apache-2.0": r"\bapache ([a-z]+ ){0,3}v?2\b",
    "cc-by-nc-4.0": r"\bby (sa )?nc (sa )?4\b",
    "cc-by-sa-4.0": r"\bby (nc )?sa 4\b",
    "gpl-3.0": r"(?<!lesser |affero )\bgeneral public license ([a-z]+ ){0,12}v?3\b",
    "mit": r"\bunder (the |an )?mit\b|\bmit (x11 )?licen[cs]e\b",
    "mpl-2.0": r"\bmozilla public license ([a-z]+ ){0,3}v?2\b",
}

# Stands between two sentences: no statement goes on after a full stop and a capital letter.
STOP = "\uE000"
SENTENCE_END = r"[.!?][\x22\x27)\]]*\s+(?=[A-Z])"


def _words(text):
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), GAP), "")


def find_statements(docs: DataFrame, statements: dict[str, str] | None = None, percent: int = 80,
                    marks: dict[str, str] | None = None) -> DataFrame:
    """Blocks of ``docs(key, text)`` that hold at least ``percent``/100 of the distinct words of a statement.

    Blocks are overlapping runs of words across line breaks, so that a statement of up
    to twice the longest known one lies within a block wherever it is wrapped.  With
    ``marks``, the words must also stand together: within one sentence, in a stretch at
    most an eighth longer than the statement, with half of its neighbouring words still
    neighbours, and matching the pattern of the label, if it has one.

    An exact set-similarity join.  Statement words are ordered from the rarest in
    the blocks to the most common.  A block that meets the threshold holds one of the
    first few (prefix filter), enough statement words in all (length filter) and
    enough from its first match on (positional filter); what passes is compared in
    full.  Returns ``key``, ``label`` and ``score``, the best share by key and label.
    """
    spark: SparkSession = docs.sparkSession
    known = (spark.createDataFrame(list((statements or STATEMENTS).items()), "label string, text string")
             .select("label", _words(F.col("text")).alias("said"), F.array_distinct(_words(F.col("text"))).alias("tokens"))
             .withColumn("least", F.ceil(F.size("tokens") * percent / 100).cast("int")))
    longest = max(len(text.split()) for text in (statements or STATEMENTS).values()) + 8
    # The vocabulary is that of the statements alone, a few hundred words at most.
    vocabulary = [row[0] for row in known.select(F.explode("tokens")).distinct().collect()]
    fewest = known.agg(F.min("least")).first()[0]
    listed = F.array(*map(F.lit, vocabulary))
    # A text that lacks the words as a whole has no block with them.
    rows = known.collect()
    def able(held):
        return reduce(or_, [F.size(F.array_intersect(held, F.array(*map(F.lit, row.tokens)))) >= row.least for row in rows])
    # Nor has a text that lacks more of a statement's words than may be missing; the longest are looked up before it is split.
    telling = sorted({word for row in rows for word in sorted(row.tokens, key=len)[row.least - 1:]})
    lowered = F.lower("text")
    whole = (docs.where(reduce(or_, [F.contains(lowered, F.lit(word)) for word in telling]))
             .withColumn("words", _words(F.regexp_replace("text", SENTENCE_END, f" {STOP} ")))
             .withColumn("held", F.array_intersect("words", listed))
             # As a list of one, the words are looked up once for all statements.
             .where(F.exists(F.array("held"), able)))
    blocks = whole.select("key", F.explode(F.expr(
        f"transform(sequence(0, greatest(size(words) - {2 * longest} - 1, 0), {longest}), i -> slice(words, i + 1, {3 * longest}))"
    )).alias("block"))
    held = written(blocks.select("key", F.array_join("block", " ").alias("block"), F.array_intersect("block", listed).alias("held"))
                   .where(F.size("held") >= fewest), "statements")
    counts = held.select(F.explode("held").alias("token")).groupBy("token").count()
    order = Window.partitionBy("label").orderBy(F.coalesce("count", F.lit(0)), "token")
    ranked = (known.select("label", "said", "tokens", "least", F.explode("tokens").alias("token")).join(counts, "token", "left")
              .withColumn("position", F.row_number().over(order) - 1))
    prefix = ranked.where(F.col("position") <= F.size("tokens") - F.col("least"))
    pairs = (held.select("key", "block", "held", F.explode("held").alias("token"))
             .join(F.broadcast(prefix), "token")
             .where((F.size("held") >= F.col("least")) & (F.size("tokens") - F.col("position") >= F.col("least"))))
    pairs = pairs.withColumn("share", F.size(F.array_intersect("held", "tokens"))).where("share >= least")
    if marks is not None:
        pairs = _together(pairs, marks).where("share >= least")
    return pairs.groupBy("key", "label").agg(F.max(F.col("share") / F.size("tokens")).alias("score"))


def _together(pairs: DataFrame, marks: dict[str, str]) -> DataFrame:
    """One row for each stretch of a block that holds a statement's words together; ``share`` is how many of them it holds."""
    mark = F.lit("")
    for label, pattern in marks.items():
        mark = F.when(F.col("label") == label, pattern).otherwise(mark)
    neighbours = "zip_with(slice({0}, 1, size({0}) - 1), slice({0}, 2, size({0}) - 1), (a, b) -> concat(a, ' ', b))"
    # Every stretch is a row of its own, so that the lists of a block are made once and not for each of its stretches.
    stretches = (pairs.dropDuplicates(["key", "label", "block"]).withColumn("words", F.split("block", " "))
                 .select("key", "label", "tokens", "least", mark.alias("mark"), "words", F.expr("size(said) + size(said) div 8").alias("span"),
                         F.expr(neighbours.format("words")).alias("steps"), F.expr(neighbours.format("said")).alias("known_steps"),
                         F.explode(F.expr("sequence(1, size(words))")).alias("i"))
                 .where("2 * size(array_intersect(slice(steps, i, span - 1), known_steps)) >= size(array_distinct(known_steps))")
                 .select("key", "label", "tokens", "least", "mark", F.expr("slice(words, i, span)").alias("w")))
    # A stretch ends where its sentence does.
    ended = stretches.withColumn("w", F.expr(f"slice(w, 1, coalesce(cast(nullif(array_position(w, '{STOP}'), 0) as int) - 1, size(w)))"))
    return ended.where("array_join(w, ' ') rlike mark").withColumn("share", F.size(F.array_intersect("w", "tokens")))


def scan_licenses(docs: DataFrame, text_col: str = "text", percent: int = 80) -> DataFrame:
    """Label every text with the licence phrases and statements it holds.

    Returns ``row`` (a struct of the input columns), ``n_words``, ``places`` (word
    positions and labels of the phrases), ``statements`` (labels of the statements
    found) and ``score``: 1 for a phrase, otherwise the best share of a statement
    that one block holds, 0 without any.  Null and empty texts have no words and no
    labels.  Equal rows get equal results.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64(text).alias("key"),
                       F.crc32(text).alias("check"))
    pattern = "(?i)" + "|".join(GAP.join(phrase.split()) for phrase in PHRASES)
    # Only texts that seem to hold a phrase are split into lower-case words.
    worded = rows.withColumn("words", F.when(F.col("text").rlike(pattern), _words(F.col("text")))
                             .otherwise(F.array().cast("array<string>")))
    expression = "case " + " ".join(
        "when " + " and ".join(f"coalesce(get(words, i + {i}) = '{word}', false)" for i, word in enumerate(phrase.split()))
        + f" then '{name}'" for phrase, name in PHRASES.items()) + " end"
    placed = worded.withColumn("places", F.expr(
        f"filter(transform(words, (w, i) -> struct(i as word, {expression} as label)), p -> p.label is not null)"))
    found = find_statements(rows.select(F.struct("key", "check").alias("key"), "text").where("text <> ''"), percent=percent, marks=MARKS)
    found = (found.groupBy("key").agg(F.sort_array(F.collect_set("label")).alias("statements"),
                                      F.max("score").alias("share"))
             .select(F.col("key.key").alias("key"), F.col("key.check").alias("check"), "statements", "share"))
    small = placed.select("row", F.size(F.array_remove(F.split("text", GAP), "")).cast("long").alias("n_words"), "places",
                          "key", "check")
    return (small.join(found, ["key", "check"], "left")
            .select("row", "n_words", "places",
                    F.coalesce("statements", F.array().cast("array<string>")).alias("statements"),
                    F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))
