"""Near-duplicate groups by exact Jaccard similarity of word n-gram sets.

Three steps find every pair of texts at or above the threshold without comparing
all texts:

1.  The n-grams of a text are hashed into groups, more groups than two linked
    texts can have differences.  Two linked texts therefore agree in several whole
    groups, and equal group contents bring them together.  The most common
    contents (a shared first line, an empty group) are left out for each text, one
    fewer than linked texts must share, so no link is lost by it.
2.  Each text is a point whose coordinates count its n-grams by hash.  Among the
    texts with equal contents an R-tree over these points finds possible partners:
    the sum of coordinate minima bounds the overlap.  Unrelated texts that share a
    common line part here, so only real candidates form a family.
3.  Within a family the pairs that the points allow are verified on the sets
    themselves, unless they are already known to belong together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.arrow import encoded, runs
from barwise.llm.components import connected_components
from barwise.llm.hashing import mix, shingle_sets
from barwise.llm.storage import written

# Ratio between the largest and the smallest set size of one size class.
CLASS_RATIO = 1.6
# Equal groups that two linked sets have at least; all but one may be left out.
SHARED_GROUPS = 16
# Most n-grams for each coordinate of a count vector, on average; children of an R-tree node.
COUNTED, FANOUT = 5.6, 32
# Largest part of a family, or of the texts with equal contents, that one task compares: texts and their bytes.
PART_TEXTS, PART_BYTES = 4000, 16 << 20
# Group contents that a task passes on at once.
CONTENT_ROWS = 1 << 18


def set_key(items: np.ndarray) -> int:
    """Hash of a whole set as a signed number; 0 for the empty set."""
    return int(mix(np.array([mix(items).sum() + np.uint64(len(items))], np.uint64)).view(np.int64)[0]) if len(items) else 0


def group_contents(items: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the contents of each hash group of a set, for its size class.

    A set whose size lies just above a class also takes part in that class, so
    that linked sets on either side of the border meet.  Empty groups count as
    contents too.
    """
    size = len(items)
    if not size:
        return np.zeros(0, np.uint64)
    # |A ^ B| is largest against |A| when a set holds all of the smaller one.
    spread = max(2 * (100 - percent) / (100 + percent), 100 / percent - 1)
    own = math.ceil(math.log(size) / math.log(CLASS_RATIO) - 1e-9)
    below = max(0, math.ceil(math.log(size * percent / 100) / math.log(CLASS_RATIO) - 1e-9))
    found = []
    for level in range(below, own + 1):
        groups = int(spread * CLASS_RATIO ** level + 1e-6) + SHARED_GROUPS
        group = (items % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(items)[order])))
        ends = np.cumsum(np.bincount(group, minlength=groups))
        content = sums[ends] - sums[np.concatenate(([0], ends[:-1]))]
        found.append(mix(content + (np.arange(groups, dtype=np.uint64) + np.uint64(level << 32))
                         * np.uint64(0x9E3779B97F4A7C15)))
    return np.concatenate(found)


def count_vector(items: np.ndarray) -> np.ndarray:
    """N-grams by hash, in a power of two of coordinates that follows the size of the set."""
    width = 1 << max(3, math.ceil(math.log2(max(1, len(items)) / COUNTED)))
    counts = np.bincount((items >> np.uint64(24) & np.uint64(width - 1)).astype(np.int64), minlength=width)
    # Distinct hashes spread evenly; no coordinate comes near the limit of 8 bits.
    return counts.astype(np.uint8)


def folded(vectors: list[np.ndarray]) -> np.ndarray:
    """Count vectors as rows of one matrix, as wide as the narrowest of them."""
    width = min(map(len, vectors))
    return np.array([v.reshape(-1, width).sum(axis=0, dtype=np.int32) for v in vectors])


def close_points(counts: np.ndarray, sizes: np.ndarray, percent: int, part: np.ndarray | None = None,
                 verify: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """Links that join the same sets as all pairs whose counts allow a Jaccard similarity of ``percent``.

    An R-tree over the count vectors is searched for every set.  ``verify`` may refuse a
    pair; pairs already joined are not looked at again.  With ``part`` (0 or 1 per set)
    only links between the two parts are searched.
    """
    order = np.lexsort((*counts.T[:3], sizes))
    sizes, counts = sizes[order], counts[order]
    side = None if part is None else part[order]
    # Levels of the tree from the leaves up: upper corner and smallest size of each node.
    levels = [(counts, sizes)]
    while len(levels[-1][1]) > FANOUT:
        corners, least = levels[-1]
        starts = np.arange(0, len(least), FANOUT)
        levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts)))
    joined = np.arange(len(sizes))
    links = []
    for i in range(1, len(sizes)):
        if not sizes[i]:
            continue
        # The other set, the smaller one, has at least this size.
        first = np.searchsorted(sizes, -(-percent * sizes[i] // 100))
        nodes = np.arange(len(levels[-1][1]))
        for depth in range(len(levels) - 1, -1, -1):
            corners, least = levels[depth]
            nodes = nodes[(nodes * FANOUT ** depth < i) & ((nodes + 1) * FANOUT ** depth > first)]
            bound = np.minimum(corners[nodes], counts[i]).sum(axis=1)
            passed = (100 + percent) * bound >= percent * (least[nodes] + sizes[i])
            nodes, bound = nodes[passed], bound[passed]
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(levels[depth - 1][1])]
        if side is not None:
            bound, nodes = bound[side[nodes] != side[i]], nodes[side[nodes] != side[i]]
        nodes = nodes[np.argsort(-bound, kind="stable")]
        nodes = nodes[joined[nodes] != joined[i]]
        while len(nodes):
            other, nodes = nodes[0], nodes[1:]
            if verify is None or verify(order[i], order[other]):
                links.append((int(order[i]), int(order[other])))
                joined[joined == joined[other]] = joined[i]
                nodes = nodes[joined[nodes] != joined[i]]
    return links


def linked_sets(sets: list[np.ndarray], percent: int, part: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join the same sets as all pairs with Jaccard similarity of ``percent`` or more."""
    def verify(i: int, j: int) -> bool:
        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both)

    return close_points(folded([count_vector(s) for s in sets]), np.array([len(s) for s in sets]), percent, part, verify)


def jaccard_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                   percent: int = 85) -> DataFrame:
    """Group texts whose sets of ``width``-word shingles have a Jaccard similarity of ``percent``/100 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (smallest ``doc_id`` reachable over links) and ``set_key``
    (a hash of the set; 0 for none).  Null, empty and blank texts have an empty
    set, link with nothing and keep their own id.  Rows with a null id take part
    but never name a group.  Repeated rows are returned as often as they come,
    other input columns are not used.
    """
    return _grouped(docs, id_col, text_col, width, percent).select("doc_id", "n_shingles", "component_id", "set_key")


def _grouped(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """``jaccard_groups`` with ``text_key`` (a hash of the text) and ``component``, which tells groups apart whatever their ids."""
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, counts = [], [], []
            for items in shingle_sets(encoded(batch.column("text")), width):
                keys.append(set_key(items))
                sizes.append(len(items))
                counts.append(count_vector(items).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(counts, pa.binary())],
                ["doc_id", "text_key", "set_key", "n_shingles", "counts"])

    described = written(source.withColumn("text_key", F.xxhash64("text")).mapInArrow(
        describe, "doc_id long, text_key long, set_key long, n_shingles long, counts binary"), "jaccard")
    families = connected_components(_candidates(_contents(source, width, percent), described.where("n_shingles > 0"), percent))
    links = written(_family_links(source, described, families, width, percent), "jaccard")
    groups = connected_components(links)
    named = (described.groupBy("set_key").agg(F.min("doc_id").alias("least"))
             .join(groups, F.col("set_key") == F.col("node"), "left")
             .select("set_key", "least", F.coalesce("component", "set_key").alias("component")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select("set_key", "component", "component_id")
    return (described.join(named, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id"), "set_key", "text_key", "component"))


def _contents(source: DataFrame, width: int, percent: int) -> DataFrame:
    """Group contents ``(content, set_key)`` of every set, once for each task that meets the set."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        keys, contents, rows = [], [], 0

        def taken() -> pa.RecordBatch:
            repeated = np.repeat(np.array(keys, np.int64), [len(c) for c in contents])
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(contents).view(np.int64)), pa.array(repeated)],
                                              ["content", "set_key"])

        for batch in batches:
            for items in shingle_sets(encoded(batch.column("text")), width):
                key = set_key(items)
                if not len(items) or key in met:
                    continue
                met.add(key)
                keys.append(key)
                contents.append(group_contents(items, percent))
                rows += len(contents[-1])
                if rows >= CONTENT_ROWS:
                    yield taken()
                    keys, contents, rows = [], [], 0
        if keys:
            yield taken()

    return source.select("text").mapInArrow(spread, "content long, set_key long")


def _candidates(contents: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of sets with equal group contents that join all sets which may be linked.

    A set that several tasks met has as many rows for each of its contents.  That
    changes neither which contents have the same holders nor their common order.
    """
    holders = Window.partitionBy("content")
    held = (contents.select("*", F.count("*").over(holders).alias("holders"),
                            F.sum(F.xxhash64("set_key").cast("decimal(20,0)")).over(holders).alias("who"),
                            F.min("set_key").over(holders).alias("low"), F.max("set_key").over(holders).alias("high"))
            .where("low <> high").groupBy("content", "set_key").agg(F.first("holders").alias("holders"), F.first("who").alias("who")))
    rank = F.row_number().over(Window.partitionBy("set_key").orderBy(F.desc("holders"), "content"))
    # Near copies share many contents.  Of those with the same holders, each holder keeps the one that comes last.
    held = (held.withColumn("rank", rank).where(F.col("rank") >= SHARED_GROUPS)
            .groupBy("set_key", "who").agg(F.max("content").alias("content"), F.first("holders").alias("holders")))
    sets = described.groupBy("set_key").agg(F.first("n_shingles").alias("size"), F.first("counts").alias("counts"))
    points = held.join(sets, "set_key")
    dealt = _dealt(points, "content", F.ceil(F.col("holders") / PART_TEXTS).cast("int"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "task"):
            keys, part = run.column("set_key").to_numpy(), run.column("part").to_numpy()
            counts = folded([np.frombuffer(c, np.uint8) for c in run.column("counts").to_pylist()])
            found = close_points(counts, run.column("size").to_numpy(), percent, part if len(set(part)) > 1 else None)
            yield _pairs(keys, found)

    return (dealt.select("task", "set_key", "part", "size", "counts").repartition("task").sortWithinPartitions("task")
            .mapInArrow(compare, "a long, b long").distinct())


def _pairs(keys: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = keys[np.array(links, np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _dealt(rows: DataFrame, group: str, parts: Column) -> DataFrame:
    """Deal large groups of sets into ``parts``; every two parts of a group meet in a ``task`` of their own."""
    part = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    return (rows.withColumn("parts", parts).select("*", part.alias("part"), other)
            .withColumn("task", F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other"))))


def _family_links(source: DataFrame, described: DataFrame, families: DataFrame, width: int,
                  percent: int) -> DataFrame:
    """Verified links ``(a, b)`` between the sets of each family.

    One text stands for each set, found by its id and its hash: ids may be null or
    repeated.  A family too large for one task is dealt into parts, and every two
    parts meet in a task of their own.
    """
    chosen = (described.join(families, F.col("set_key") == F.col("node"))
              .groupBy("set_key", F.col("component").alias("family"))
              .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("row"))
              .select("set_key", "family", F.coalesce("row.doc_id", F.lit(0)).alias("id"), "row.text_key"))
    texts = (source.where("text is not null")
             .select(F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_key"), "text")
             .join(chosen, ["id", "text_key"]).withColumn("bytes", F.octet_length("text")))
    sizes = (texts.groupBy("family")
             .agg(F.greatest(F.ceil(F.count("*") / PART_TEXTS), F.ceil(F.sum("bytes") / PART_BYTES)).cast("int")
                  .alias("parts")))
    dealt = _dealt(texts.join(sizes, "family"), "family", F.col("parts"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, "task"):
            keys = run.column("set_key").to_numpy()
            _, once = np.unique(keys, return_index=True)
            run, keys = run.take(once), keys[once]
            sets = list(shingle_sets(encoded(run.column("text")), width))
            part = run.column("part").to_numpy()
            found = linked_sets(sets, percent, part if len(set(part)) > 1 else None)
            yield _pairs(keys, found)

    return (dealt.select("task", "set_key", "part", "text").repartition("task").sortWithinPartitions("task")
            .mapInArrow(verify, "a long, b long"))


def drop_near_duplicates(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Keep one document of each group of near duplicates, with all its columns.

    The document with the group's smallest id stays, a null id only where the group has
    no other; rows that repeat its id and text stay once.  Documents are told apart by
    id and text, so null and repeated ids lose no other text.  Documents without words
    stay, once for each row.
    """
    groups = written(_grouped(docs, "doc_id", "text", width, percent).where("n_shingles > 0")
                     .select("component", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key").alias("own")),
                     "near-duplicates")
    first = groups.groupBy("component").agg(F.min("own").alias("first"))
    losers = (groups.join(first, "component").where("own <> first")
              .select(F.col("own.doc_id").alias("lost_id"), F.col("own.text_key").alias("lost_key")).distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text_key"))
    kept = rows.join(losers, F.col("id").eqNullSafe(F.col("lost_id")) & (F.col("text_key") == F.col("lost_key")), "left_anti")
    worded = F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return kept.where(worded).dropDuplicates(["id", "text_key"]).unionByName(kept.where(~worded)).select("row.*")
