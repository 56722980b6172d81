"""Working through Arrow batches in steps of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def row_slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose ``column`` takes up to ``most_bytes``, or of one larger row."""
    first = 0
    while first < batch.num_rows:
        n = batch.num_rows - first
        while n > 1 and batch.column(column).slice(first, n).nbytes > most_bytes:
            n = (n + 1) // 2
        yield batch.slice(first, n)
        first += n
