"""Cutting Arrow batches of texts into blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_blocks(batches: Iterator[pa.RecordBatch], max_bytes: int, column: str = "text") -> Iterator[tuple[int, pa.RecordBatch]]:
    """Slices of whole rows with about ``max_bytes`` of text each, numbered uniquely over all tasks.

    A longer text has a block of its own. The numbers are those of one run, so write what
    carries them before it is read twice.
    """
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield number, batch.slice(start, stop - start)
            number, start = number + 1, stop
