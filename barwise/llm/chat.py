"""Conversations as training text: marked turns, with the parts that a model learns from.

A turn is written as ``<|im_start|>role``, a line break, the text and ``<|im_end|>``
with a line break.  Texts may hold such marks, or those of other common formats, as
plain words.  A backslash inside each of them keeps a tokenizer from taking it for a
mark; a text that holds a backslash there already gets one more, so reading the
output back always gives the text as it was.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from barwise.llm.arrow import gather, strings

START, BREAK, END = "<|im_start|>", "\n", "<|im_end|>\n"
# Stands for a line break within the name of a role.
ROLE_BREAK = "<|br|>"
# Control strings: anything that begins with "<|", and <s>, </s>, [INST], [/INST].
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\])"
# Text bytes put together at a time; a longer conversation is a step of its own.
STEP_BYTES = 8 << 20


def escaped(texts: pa.Array) -> pa.Array:
    """Texts whose control strings hold one more backslash; nulls become empty."""
    return pc.replace_substring_regex(pc.fill_null(texts, ""), _CONTROL, r"\1\2\\\3")


def assembled(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns as one run of bytes, with where each turn ends and where its text begins and ends.

    Marks, roles and texts lie end to end in one source array.  Their lengths give
    the place of every segment in the output, which is filled in one copy.
    """
    roles = pc.replace_substring(escaped(roles), BREAK, ROLE_BREAK)
    parts, segments, base = [], [], 0
    for column in (pa.array([START]), roles, pa.array([BREAK]), escaped(texts), pa.array([END])):
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        parts.append(np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8))
        starts, lengths = base + offsets[:-1] - offsets[0], np.diff(offsets)
        segments.append((np.broadcast_to(starts, len(roles)), np.broadcast_to(lengths, len(roles))))
        base += len(parts[-1])
    starts, lengths = (np.stack(values, axis=1).ravel() for values in zip(*segments))
    data, offsets = gather(np.concatenate(parts), starts, lengths)
    return data, offsets[5::5], np.stack((offsets[3::5], offsets[4::5]), axis=1)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole conversations, with the first row of each, from rows sorted by ``conv_id``."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < STEP_BYTES:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        firsts = _firsts(table)
        if firsts[-1]:
            yield table.slice(0, firsts[-1]), firsts[:-1]
            # Copied, so that the rest does not keep all rows before it in memory.
            held = table.slice(firsts[-1]).take(np.arange(table.num_rows - firsts[-1])).to_batches()
        size = sum(rest.nbytes for rest in held)
    if any(batch.num_rows for batch in held):
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, _firsts(table)


def _firsts(table: pa.Table) -> np.ndarray:
    ids = table.column("conv_id").fill_null(0).to_numpy()
    missing = table.column("conv_id").is_null().to_numpy()
    return np.flatnonzero(np.concatenate(([True], (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1]))))


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """Write every conversation as one text.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    used.  Rows come by ``turn``, those without one first; rows that share a turn come by
    role and text, and repeated rows stay.  A null role or text counts as empty.  Rows without
    a ``conv_id`` form one conversation.  Returns ``conv_id``, ``formatted`` and ``learned``:
    start and end, in UTF-8 bytes, of the text of each turn whose role is ``learned``.
    A conversation is one row, so one task holds all of its turns.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, firsts in _conversations(batches):
            roles, texts = (table.column(name).combine_chunks() for name in ("role", "text"))
            data, ends, places = assembled(roles, texts)
            ends = np.concatenate(([0], ends))
            cuts = np.append(firsts, table.num_rows)
            chosen = np.flatnonzero(pc.fill_null(pc.equal(roles, learned), False).to_numpy(zero_copy_only=False))
            places = places[chosen] - ends[firsts][np.searchsorted(firsts, chosen, side="right") - 1][:, None]
            spans = pa.StructArray.from_arrays([pa.array(places[:, 0]), pa.array(places[:, 1])], fields=list(span))
            yield pa.RecordBatch.from_arrays(
                [table.column("conv_id").combine_chunks().take(pa.array(firsts)), strings(data, ends[cuts]),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(chosen, cuts).astype(np.int32)), spans)],
                ["conv_id", "formatted", "learned"])

    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"))
    spans = ArrayType(StructType([StructField(f.name, LongType()) for f in span]))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
            .mapInArrow(write, StructType([StructField("conv_id", LongType()), StructField("formatted", StringType()),
                                           StructField("learned", spans)])))


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Turns (``role`` and ``text``) and learned texts of formatted conversations, as they were before.

    Adds ``turns`` and ``learned_texts``; null roles and texts come back empty.
    """
    def plain(text):
        return F.regexp_replace(text, _ESCAPED, "$1$2$3")

    def turn(part):
        at = F.locate(BREAK, part)
        role = F.replace(F.substring(part, F.lit(len(START) + 1), at - len(START) - 1), F.lit(ROLE_BREAK), F.lit(BREAK))
        return F.struct(plain(role).alias("role"), plain(F.substring(part, at + 1, F.length(part))).alias("text"))

    parts = F.split("formatted", END.replace("|", r"\|"))
    content = F.col("formatted").cast("binary")
    return formatted.select(
        "*", F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn).alias("turns"),
        F.transform("learned", lambda s: plain(F.substring(content, (s.start + 1).cast("int"), (s.end - s.start).cast("int"))
                                               .cast("string"))).alias("learned_texts"))
