"""Read texts from Arrow batches in portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time inside a task, unless one text is longer.
PORTION = 2 << 20


def portions(
    batches: Iterator[pa.RecordBatch], limit: int = PORTION, column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of the batches with their text (or binary) ``column`` as bytes, null as empty."""
    for batch in batches:
        sizes = [n or 0 for n in pc.binary_length(batch.column(column)).to_pylist()]
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > limit:
                yield _cut(batch, column, start, i)
                start, held = i, 0
            held += size
        if len(sizes) > start:
            yield _cut(batch, column, start, len(sizes))


def _cut(batch: pa.RecordBatch, column: str, start: int, end: int) -> tuple[pa.RecordBatch, list[bytes]]:
    part = batch.slice(start, end - start)
    return part, [t or b"" for t in part.column(column).cast(pa.binary()).to_pylist()]
