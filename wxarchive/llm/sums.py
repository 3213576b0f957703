"""Sums of arrays over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 14  # numbers added up under one key


def add_up(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], zero: np.ndarray) -> np.ndarray:
    """Sum over all rows of the array that `part` makes of each batch; `zero` gives its shape and type.

    Each task adds up its own batches. The tasks' sums meet in a shuffle, block by block, so the result
    alone reaches the driver, however many tasks there are.
    """
    shape, kind = zero.shape, zero.dtype

    def blocks(sums):
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["block", "total"])

    def add_batches(batches):
        total = np.zeros(shape, kind)
        for batch in batches:
            total += part(batch)
        flat = total.ravel()
        yield from blocks({at // BLOCK: flat[at : at + BLOCK] for at in range(0, len(flat), BLOCK)})

    def add_tasks(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, total in zip(batch.column("block").to_pylist(), batch.column("total"), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(total.as_buffer(), kind)
        yield from blocks(sums)

    schema = "block int, total binary"
    out = np.zeros(zero.size, kind)
    for block, total in rows.mapInArrow(add_batches, schema).repartition("block").mapInArrow(add_tasks, schema).collect():
        out[block * BLOCK : (block + 1) * BLOCK] += np.frombuffer(total, kind)
    return out.reshape(shape)
