"""Running Python work over texts in small Arrow slices, so that memory stays bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa


def in_slices(work: Callable[[pa.RecordBatch], pa.RecordBatch], rows: int = 256):
    """A function for ``mapInArrow`` that hands ``work`` at most ``rows`` rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield work(batch.slice(start, rows))

    return run
