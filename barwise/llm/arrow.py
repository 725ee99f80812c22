"""Helpers for Arrow-batched tasks: runs of rows with one key, and values kept by a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


class WorkerCache(dict):
    """Values kept within one process; it arrives empty in another one."""

    def __reduce__(self):
        return WorkerCache, ()


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of neighbouring rows with the same ``key``, also across batch borders.

    The input must be sorted by ``key`` within the partition.  Only one run is
    held at a time.
    """
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for first, last in zip(cuts[:-1], cuts[1:]):
            if held and keys[first] != current:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, last - first))
            current = keys[first]
    if held:
        yield pa.Table.from_batches(held)


def encoded(column: pa.ChunkedArray | pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of a string column, nulls kept."""
    return column.cast(pa.binary()).to_pylist()


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay the slices ``values[start:start + length]`` end to end; also returns where each begins, and the end."""
    offsets = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    index = np.arange(offsets[-1])
    index += np.repeat(np.asarray(starts, np.int64) - offsets[:-1], lengths)
    return values[index], offsets


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column over UTF-8 bytes without copying them."""
    wide = len(data) >= 1 << 31
    return pa.Array.from_buffers(pa.large_string() if wide else pa.string(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64 if wide else np.int32)), pa.py_buffer(data)])
