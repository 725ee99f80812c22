"""Packed token sequences, ready to train on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.packing import best_fit_decreasing
from barwise.llm.tokens import encoder

# Tokens that a task packs at a time.
STEP_TOKENS = 4 << 20


def token_sequences(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                    capacity: int = 2048, end_id: int = 0, pad_id: int = 0) -> DataFrame:
    """Pack documents into rows of ``capacity`` token ids, each document closed by ``end_id``.

    Every task packs its own documents by best fit decreasing, so no text moves
    between machines.  A document longer than a row is cut into full rows and a
    rest; nothing is lost.  Returns one row per sequence: ``input_ids`` (all ids as
    little-endian unsigned 16-bit integers, 32-bit if ``pad_id``, ``end_id`` or an
    id of the row needs them; see ``id_bytes``), ``cumulative_lengths`` (0, then the
    end of each segment), ``position_starts`` (position within its document at which
    each segment starts, 0 where positions are reset) and ``doc_ids`` by segment.
    Null and empty texts are documents of ``end_id`` alone.
    """
    def pack(held: list[tuple[int | None, int, np.ndarray]]) -> pa.RecordBatch:
        bins, offsets = best_fit_decreasing(np.array([len(ids) for _, _, ids in held], np.int64), capacity)
        order = np.lexsort((offsets, bins))
        cuts = np.concatenate((np.flatnonzero(np.diff(bins[order], prepend=-1)), [len(order)]))
        rows, widths, ends, starts, names = [], [], [], [], []
        for a, b in zip(cuts[:-1], cuts[1:]):
            segments = [held[i] for i in order[a:b]]
            row = np.full(capacity, pad_id, "<u4")
            ids = np.concatenate([s[2] for s in segments])
            row[:len(ids)] = ids
            wide = row.max() > 0xFFFF
            rows.append(row.tobytes() if wide else row.astype("<u2").tobytes())
            widths.append(4 if wide else 2)
            ends.append(np.cumsum([0, *(len(s[2]) for s in segments)]))
            starts.append([s[1] for s in segments])
            names.append([s[0] for s in segments])
        longs = pa.list_(pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.binary()), pa.array(widths, pa.int32()), pa.array(ends, pa.list_(pa.int32())),
             pa.array(starts, longs), pa.array(names, longs)],
            ["input_ids", "id_bytes", "cumulative_lengths", "position_starts", "doc_ids"])

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = np.append(encoder(tokenizer)(text.as_py()), np.uint32(end_id))
                held += [(doc.as_py(), at, ids[at:at + capacity]) for at in range(0, len(ids), capacity)]
                size += len(ids)
                if size > STEP_TOKENS:
                    yield pack(held)
                    held, size = [], 0
        if held:
            yield pack(held)

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(tokenise, "input_ids binary, id_bytes int, cumulative_lengths array<int>, "
                                  "position_starts array<long>, doc_ids array<long>"))


def write_token_rows(sequences: DataFrame, path: str) -> None:
    """Write sequences as new Parquet files of fixed-length rows; an existing folder is left as it is."""
    sequences.write.option("compression", "zstd").parquet(path)
