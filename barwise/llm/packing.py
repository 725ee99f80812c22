"""Packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.storage import written
from barwise.llm.tokens import encoder

# Pieces that one task packs at a time.
PART_PIECES = 50_000


class CapacityTree:
    """Segment tree over free capacities; finds the smallest one that is large enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def change(self, free: int, by: int) -> None:
        node = free + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def smallest(self, needed: int) -> int | None:
        node = needed + self.leaves
        if self.counts[node]:
            return needed
        while node > 1:
            if not node & 1 and self.counts[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.counts[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, longest first, each into the fullest bin that still takes it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, free, count = CapacityTree(capacity), {}, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room = tree.smallest(length)
        if room is None:
            room, chosen, count = capacity, count, count + 1
        else:
            chosen = free[room].pop()
            tree.change(room, -1)
        bins[i], offsets[i] = chosen, capacity - room
        if room > length:
            free.setdefault(room - length, []).append(chosen)
            tree.change(room - length, 1)
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound of the number of bins, the best of a family of dual-feasible functions.

    Function ``k`` counts lengths over ``capacity - k`` as whole bins, drops those
    below ``k`` and leaves the others as they are.  Lengths over half a bin never
    share one.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    k = np.arange(1, capacity // 2 + 1)
    half = capacity // 2
    large = number[-1] - number[half]
    middle = number[capacity - k] - number[half]
    room = middle * capacity - (total[capacity - k] - total[half])
    small = total[half] - total[k - 1]
    return int((large + np.maximum(0, -(-(small - room) // capacity))).max(initial=0))


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, closed by ``end_id``; only longer documents are cut.

    A cut document has full pieces after its first one, which takes the rest.
    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian
    unsigned 16-bit integers, 32-bit where an id of the piece needs them), ``ids_crc32``
    (of the 32-bit form) and ``key``, a number of its own for every piece.  A null text
    counts as empty.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                doc, ids = doc.as_py(), encoder(tokenizer)(text.as_py())
                ids = np.append(ids, np.uint32(end_id))
                for n, end in enumerate(range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)):
                    start = max(0, end - capacity)
                    part = ids[start:end]
                    short = part if part.max() > 0xFFFF else part.astype("<u2")
                    rows.append((doc, n, start, end - start, short.tobytes(), zlib.crc32(part.tobytes()), key))
                    key += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()])],
                ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "key"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long, key long"))


def _packer(capacity: int, turn: int, last: bool):
    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        part = table.column("part")[0].as_py()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        fill = np.bincount(bins, lengths)
        settled = np.full(len(bins), last or len(fill) <= fewest_bins(lengths, capacity)) | (fill == capacity)[bins]
        return (table.drop_columns(["part"]).append_column("sequence_id", pa.array((turn << 56) + (part << 24) + bins))
                .append_column("offset", pa.array(offsets)).append_column("settled", pa.array(settled)))
    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place pieces (``length`` and any other columns) in as few sequences of ``capacity`` tokens as possible.

    Each part of the pieces is packed by best fit decreasing and compared with a
    lower bound.  A part that meets its bound is done.  The others keep their full
    sequences and put the rest into a pool, which is dealt and packed anew, until
    the pool fits one part or no longer shrinks.  Adds ``sequence_id`` and
    ``offset``.
    """
    schema = f"{_ddl(pieces)}, sequence_id long, offset long, settled boolean"
    done, pool, turn = None, pieces, 0
    size = pool.count()
    while True:
        parts = -(-size // PART_PIECES) or 1
        # Rows are dealt by all of their values, and anew in every turn.
        part = F.pmod(F.xxhash64(F.lit(turn), *pieces.columns), F.lit(parts)).cast("long").alias("part")
        packed = written(pool.select("*", part).groupBy("part").applyInArrow(_packer(capacity, turn, parts == 1), schema), "packing")
        settled = packed.where("settled")
        left = packed.where("not settled").count()
        final = left == 0 or left > 0.9 * size
        settled = packed if final else settled
        done = settled if done is None else done.unionByName(settled)
        if final:
            return done.drop("settled")
        pool, size, turn = packed.where("not settled").select(*pieces.columns), left, turn + 1


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack whole documents; see ``token_pieces`` and ``pack_pieces``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``, ``ids`` and ``id_bytes`` (bytes for each id): the ids of a sequence are those
    of its pieces by ``offset``.
    """
    pieces = written(token_pieces(docs, tokenizer, capacity=capacity), "pieces")
    # Only lengths are packed, perhaps several times over; the ids move once, to their places.
    places = pack_pieces(pieces.drop("ids", "ids_crc32"), capacity)
    return (places.join(pieces.select("key", "ids", "ids_crc32"), "key")
            .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids",
                    F.expr("octet_length(ids) div length").cast("int").alias("id_bytes")))
