"""Counts of hashed items in a table of fixed size, added up over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Cells that are exchanged as one piece.
PIECE = 1 << 16


def count_cells(rows: DataFrame, cells: int, items: Callable[[pa.RecordBatch], Iterator[np.ndarray]], pack: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Count the cells that ``items`` yields for every batch of ``rows``.

    A task's counts stop at 255 per cell.  ``pack`` turns the sums of a piece into the bytes that
    are returned, so that what reaches the Spark driver has a fixed size.  Pieces without items are zeros.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(cells, np.uint8)
        for batch in batches:
            for some in items(batch):
                at, n = np.unique(some, return_counts=True)
                seen[at] = np.minimum(255, seen[at] + n)
        pieces = seen.reshape(-1, min(cells, PIECE))
        for at in np.flatnonzero(pieces.any(1)):
            yield piece(at, pieces[at])

    def add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(min(cells, PIECE), np.int64)
        for batch in batches:
            for counts in batch["counts"].to_pylist():
                total += np.frombuffer(counts, np.uint8)
        yield piece(key[0].as_py(), pack(total))

    def piece(at: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"piece": pa.array([at], pa.int32()), "counts": pa.array([counts.tobytes()], pa.binary())})

    schema = "piece int, counts binary"
    nothing = pack(np.zeros(min(cells, PIECE), np.int64))
    out = np.tile(nothing, (max(1, cells // PIECE), 1))
    for found in rows.mapInArrow(count, schema).groupBy("piece").applyInArrow(add_up, schema).collect():
        out[found.piece] = np.frombuffer(found.counts, nothing.dtype)
    return out.ravel()
