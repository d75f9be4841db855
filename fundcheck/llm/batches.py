"""Slicing of Arrow batches so that a worker's memory follows a few megabytes
of text and not the number of rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer single text is one slice.
SLICE_BYTES = 2 << 20


def text_offsets(column: pa.Array) -> np.ndarray:
    """Where each value of a string or binary column starts in its buffer, and
    where the last one ends."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    return offsets[column.offset:column.offset + len(column) + 1]


def text_ends(column: pa.Array) -> np.ndarray:
    """Where each value of a string or binary column ends, in bytes from the
    start of the column's first value."""
    offsets = text_offsets(column)
    return offsets[1:] - offsets[:1]


def text_slices(batches: Iterable[pa.RecordBatch], column: int,
                size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of ``column``
    (null texts included, a row is never split)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends, start = text_ends(batch.column(column)), 0
        while start < batch.num_rows:
            base = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop
