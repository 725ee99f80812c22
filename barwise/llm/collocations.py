"""Word sequences that occur together far more often than their parts do.

Counting every phrase of a corpus needs an index of all suffixes.  Phrases of
interest are short and frequent, which keeps the index small:

1.  Shorter phrases are counted first.  A phrase can only be frequent if all
    shorter ones in it are, so a suffix ends where the next word makes it rare.  The
    frequent phrases are marked in a bitmap of fixed size that all tasks share; two
    phrases on one bit only lengthen a few suffixes.
2.  Suffixes cut to the longest phrase are gathered with their counts.  Their
    prefixes are split vertically: a prefix of one word, or of more where too many
    suffixes begin with it, so that each group of prefixes fits a memory budget.
3.  Every group builds its own part of the suffix tree.  The count of a node is the
    total of the leaves below it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.joins import broadcast_if_small
from barwise.llm.arrow import encoded, gather, strings
from barwise.llm.hashing import batches, lower_case, mix, prefix_hashes, range_hashes
from barwise.llm.storage import written

# Bits of the bitmap of frequent phrases (8 MB).
FILTER_BITS = 26
# Phrases that a task counts before it sends them on; distinct suffixes in a group of prefixes.
HELD_PHRASES, GROUP_SUFFIXES = 1 << 22, 1 << 20
# Bytes of text for each range of phrase hashes.
RANGE_BYTES = 32 << 20
_BREAK, _GAP = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP[list(b" \t")] = True


def _words(texts: list[bytes | None], langs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lower-cased bytes of all texts, with start, end, hash and language of each word and whether the next one follows directly."""
    data = lower_case(np.frombuffer(b"\n".join(t or b"" for t in texts) + b"\n", np.uint8))
    ends = _BREAK[data]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], ends | _GAP[data]))))
    start, end = edge[::2], edge[1::2]
    pieces = np.cumsum(ends)[start] if len(start) else start
    owner = np.searchsorted(np.cumsum([len(t or b"") + 1 for t in texts]), start, side="right")
    # Equal words of different languages are different words.
    lang = langs[owner]
    codes = mix(range_hashes(prefix_hashes(data), start, end) + lang)
    return data, start, end, codes, owner, np.append(pieces[1:] == pieces[:-1], False)[:len(start)]


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(64 - FILTER_BITS)
    return (bitmap[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def _phrases(codes: np.ndarray, joined: np.ndarray, bitmap: np.ndarray | None, known: int,
             longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of words, where phrases begin that may be frequent, and their hashes.

    Both shorter phrases inside must be frequent as far as that is known: ``bitmap``
    marks the frequent phrases of up to ``known`` words.
    """
    at, keys = np.arange(len(codes)), codes
    for width in range(1, longest + 1):
        if width > 1:
            inner = np.zeros(len(codes) + 1, bool)
            inner[at] = True
            kept = joined[at + width - 2] & inner[at + 1]
            at = at[kept]
            keys = mix(keys[kept] * np.uint64(5) + codes[at + width - 1])
        if width <= known:
            kept = _marked(bitmap, keys)
            at, keys = at[kept], keys[kept]
        yield at, keys


def _lang_codes(column: pa.Array) -> np.ndarray:
    kinds = column.dictionary_encode()
    codes = np.array([int.from_bytes(lang.encode()[-7:], "little") + len(lang) for lang in kinds.dictionary.to_pylist()], np.uint64)
    return mix(codes)[kinds.indices.to_numpy()]


def mark_frequent(texts: DataFrame, least: int, width: int, shorter: np.ndarray | None = None) -> np.ndarray:
    """Bitmap over the leading bits of phrase hashes, set where a phrase occurs ``least`` times or more.

    Phrases have ``width`` words, or fewer that ``shorter``, an earlier bitmap, does not cover yet.

    Hashes are dealt by ranges, and each range fills its own part of the bitmap.
    Counts are added up before they are sent, so a very common phrase is one entry of a task.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    marked, known = (None, 0) if shorter is None else (texts.sparkSession.sparkContext.broadcast(shorter), width - 1)
    bits = min(FILTER_BITS - 3, max(0, math.ceil(math.log2(max(1, total / RANGE_BYTES)))))

    def sent(held: list[np.ndarray]) -> pa.RecordBatch:
        # Forty leading bits tell phrases apart well enough, and counts matter up to ``least``.
        keys, counts = np.unique(np.concatenate(held) >> np.uint64(24), return_counts=True)
        counts = np.minimum(counts, min(least, 255)).astype(np.uint8)
        cuts = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(40 - bits))
        cuts[-1] = len(keys)
        filled = np.flatnonzero(np.diff(cuts))
        columns = keys.view(np.uint8).reshape(-1, 8)[:, 4::-1]
        # Sorted hashes are written byte column by byte column, which compresses well.
        return pa.RecordBatch.from_arrays(
            [pa.array(filled.astype(np.int32)), pa.array([columns[cuts[r]:cuts[r + 1]].T.tobytes() for r in filled], pa.binary()),
             pa.array([counts[cuts[r]:cuts[r + 1]].tobytes() for r in filled], pa.binary())], ["range", "keys", "counts"])

    def count(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in records:
            texts, langs = encoded(batch.column("text")), _lang_codes(batch.column("lang"))
            for first, last in batches(texts):
                *_, codes, _, joined = _words(texts[first:last], langs[first:last])
                found = list(_phrases(codes, joined, marked and marked.value, known, width))[known:]
                held += [keys for _, keys in found]
                size += sum(len(keys) for _, keys in found)
                if size > HELD_PHRASES:
                    yield sent(held)
                    held, size = [], 0
        if size:
            yield sent(held)

    def mark(table: pa.Table) -> pa.Table:
        counts = [np.frombuffer(part, np.uint8) for part in table.column("counts").to_pylist()]
        keys = np.concatenate([np.frombuffer(part, np.uint8).reshape(5, -1) for part in table.column("keys").to_pylist()], axis=1)
        whole = np.zeros((keys.shape[1], 8), np.uint8)
        whole[:, 4::-1] = keys.T
        values, place = np.unique(whole.view(np.uint64).ravel(), return_inverse=True)
        often = values[np.bincount(place.reshape(-1), np.concatenate(counts)) >= min(least, 255)]
        marks = np.zeros(1 << (FILTER_BITS - bits), bool)
        marks[(often >> np.uint64(40 - FILTER_BITS)).astype(np.int64) & (len(marks) - 1)] = True
        return pa.table({"range": table.column("range")[:1], "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})

    found = (texts.mapInArrow(count, "range int, keys binary, counts binary")
             .groupBy("range").applyInArrow(mark, "range int, marks binary"))
    bitmap, size = np.zeros(1 << (FILTER_BITS - 3), np.uint8), 1 << (FILTER_BITS - 3 - bits)
    # At most the 8 MB of the whole bitmap, whatever the size of the corpus.
    for row in found.toLocalIterator():
        bitmap[row.range * size:(row.range + 1) * size] = np.frombuffer(row.marks, np.uint8)
    return bitmap if shorter is None else bitmap | shorter


def cut_suffixes(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """Distinct suffixes, cut where a rare phrase begins and at ``longest`` words: ``lang``, ``words`` and ``total``."""
    marks = mark_frequent(texts, least, min(2, longest))
    for width in range(3, longest):
        marks = mark_frequent(texts, least, width, marks)
    bitmap = texts.sparkSession.sparkContext.broadcast(marks)

    def cut(records: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in records:
            texts, langs = encoded(batch.column("text")), _lang_codes(batch.column("lang"))
            for first, last in batches(texts):
                data, start, end, codes, owner, joined = _words(texts[first:last], langs[first:last])
                size, key = np.zeros(len(codes), np.int64), np.zeros(len(codes), np.uint64)
                for width, (at, keys) in enumerate(_phrases(codes, joined, bitmap.value, max(2, longest - 1), longest), 1):
                    size[at], key[at] = width, keys
                suffix = np.flatnonzero(size)
                _, chosen, total = np.unique(key[suffix], return_index=True, return_counts=True)
                chosen = suffix[chosen]
                words, _ = gather(np.arange(len(codes)), chosen, size[chosen])
                ends = np.concatenate(([0], np.cumsum(size[chosen]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(first + owner[chosen])),
                     pa.ListArray.from_arrays(pa.array(ends), strings(*gather(data, start[words], (end - start)[words]))),
                     pa.array(total)], ["lang", "words", "total"])

    return (texts.mapInArrow(cut, "lang string, words array<string>, total long")
            .groupBy("lang", "words").agg(F.sum("total").alias("total")))


def _subtree(least: int, longest: int):
    """Counts of all nodes below one group of prefixes; nodes above a prefix hold only the group's share."""
    def grow(table: pa.Table) -> pa.Table:
        words, total = table.column("words").combine_chunks(), table.column("total").to_numpy()
        sizes = pc.list_value_length(words).to_numpy()
        row = np.repeat(np.arange(len(words)), sizes)
        path = np.full((len(words), longest + 1), -1, np.int64)
        path[:, 0] = table.column("lang").combine_chunks().dictionary_encode().indices.to_numpy()
        path[row, 1 + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = (
            words.flatten().dictionary_encode().indices.to_numpy())
        order = np.lexsort(path.T[::-1])
        path, total, sizes, above = path[order], total[order], sizes[order], table.column("depth").to_numpy()[order]
        nodes = []
        for depth in range(1, longest + 1):
            new = np.concatenate(([True], (path[1:, :depth + 1] != path[:-1, :depth + 1]).any(axis=1)))
            heads = np.flatnonzero(new)
            counts = np.add.reduceat(total, heads)
            kept = (sizes[heads] >= depth) & ((counts >= least) | (above[heads] > depth))
            leaf = pa.array(order[heads[kept]])
            nodes.append(pa.table({"lang": table.column("lang").take(leaf), "words": pc.list_slice(words.take(leaf), 0, depth),
                                   "f": pa.array(counts[kept])}))
        return pa.concat_tables(nodes)
    return grow


def phrase_counts(docs: DataFrame, least: int = 30, longest: int = 4) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more in a language: ``lang``, ``words``, ``f``."""
    suffixes = written(cut_suffixes(docs, least, longest), "suffixes")
    dealt = suffixes.withColumn("depth", F.lit(1))
    for depth in range(1, longest):
        prefix = F.slice("words", 1, depth)
        # Each of these prefixes takes up a whole group, so there are no more of them than groups.
        large = (dealt.where((F.col("depth") == depth) & (F.size("words") > depth))
                 .groupBy("lang", prefix.alias("prefix")).count().where(F.col("count") > GROUP_SUFFIXES).drop("count"))
        if large.isEmpty():
            break
        large = broadcast_if_small(large.withColumn("more", F.lit(1)))
        dealt = (dealt.withColumn("prefix", F.when(F.size("words") > depth, prefix)).join(large, ["lang", "prefix"], "left")
                 .withColumn("depth", F.col("depth") + F.coalesce("more", F.lit(0))).drop("prefix", "more"))
    groups = -(-suffixes.count() // (GROUP_SUFFIXES // 4)) or 1
    group = F.pmod(F.xxhash64("lang", F.slice("words", F.lit(1), F.col("depth"))), F.lit(groups))
    nodes = (dealt.groupBy(group.alias("group")).applyInArrow(_subtree(least, longest), "lang string, words array<string>, f long"))
    return nodes.groupBy("lang", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _score(a: Column, parts: Column) -> Column:
    """``floor(2000000 * a / parts)`` in whole numbers; the product may pass 64 bits."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(10,0)"), parts.cast("decimal(20,0)"))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, longest: int = 4,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    A-Z is lower-cased; phrases do not cross ``. , ; : ! ?`` or line breaks.  A phrase of 2 to
    ``longest`` words that occurs ``a`` times, ``least`` or more, is cut in two where its
    parts, with ``l`` and ``r`` occurrences, bind it least: ``score`` is a millionfold
    of the Dice coefficient ``2a / (l + r)``.  A phrase that a longer one explains (80 % of
    its occurrences lie in it) is left out.  Returns ``lang`` (``und`` for null), ``rank``, ``phrase``,
    ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``, highest first.
    Null and empty texts hold no phrases, repeated rows count each time, and an empty
    table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    counts = written(phrase_counts(texts, least, longest), "phrases")
    phrases = counts.where("size(words) > 1").withColumnRenamed("f", "a")
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    halves = cuts.select("*", F.posexplode(F.array(F.slice("words", F.lit(1), F.col("k")),
                                                   F.slice("words", F.col("k") + 1, F.size("words")))).alias("side", "part"))
    parts = counts.select("lang", F.col("words").alias("part"), "f")
    cuts = (halves.join(parts, ["lang", "part"]).groupBy("lang", "words", "a", "k")
            .agg(F.sum(F.when(F.col("side") == 0, F.col("f"))).alias("l"), F.sum(F.when(F.col("side") == 1, F.col("f"))).alias("r")))
    weakest = F.min(F.struct(_score(F.col("a"), F.col("l") + F.col("r")).alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "words", "a").agg(weakest)
    inner = (phrases.where("size(words) > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        """flatten(transform(sequence(2, size(words) - 1), width ->
               transform(sequence(1, size(words) - width + 1), first -> slice(words, first, width))))""")).alias("words"))
             .groupBy("lang", "words").agg(F.max("longer").alias("longer")))
    wide = "decimal(20,0)"
    free = (scored.join(inner, ["lang", "words"], "left")
            .where(F.col("longer").isNull() | (F.col("longer").cast(wide) * 100 < F.col("a").cast(wide) * 80))
            .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    # Ranked in parts first, so that no task orders all phrases of a language.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = (free.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .where(F.col("rank") <= top).drop("part"))
    best = (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top))
    return best.join(F.broadcast(_word_totals(texts)), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _word_totals(texts: DataFrame) -> DataFrame:
    """Words of each language; the table is as long as the list of languages."""
    words = F.regexp_count(F.col("text"), F.lit(r"[^\x20\x09.,;:!?\x0A-\x0D]+"))
    return texts.groupBy("lang").agg(F.sum(words).cast("long").alias("n"))
