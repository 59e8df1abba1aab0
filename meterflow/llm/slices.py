"""Small slices of Arrow batches, so that a Python worker never holds much more than one."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 500


def small_slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The batches' rows in order, at most ``rows`` at a time, without copying them."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
