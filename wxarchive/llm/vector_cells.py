"""Vectors of whole numbers, and the meeting of a query set with all rows in cells of bounded size."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.storage import stored

CELL_ROWS = 65536
SMALL_CELL_ROWS = 4096
# While no component of vectors of length n exceeds this over sqrt(n), a hundred times a score fits a long.
LARGEST = 3.0e8


def whole_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int, *others: Column) -> DataFrame:
    """`vec_id, vector, *others` with each component x as floor(scale * x), one row per id, stored in the shared folder.

    Rows without an id or a vector, or with a component that is null, not finite or so large that
    scores would not fit a long, are left out. Of rows that share an id, the greatest vector counts.
    """
    vector = F.col(vector_column)
    limit = F.least(F.lit(2.0**31 - 2), F.lit(LARGEST) / F.sqrt(F.greatest(F.size(vector), F.lit(1))))
    usable = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double") * scale) < limit), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = table.where(F.col(id_column).isNotNull() & vector.isNotNull() & usable)
    rows = rows.select(F.col(id_column).cast("long").alias("vec_id"), F.struct(scaled.alias("vector"), *others).alias("row"))
    return stored(rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*"), "vectors")


def matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Each column's vectors as rows of a matrix, all of one width; shorter vectors end in zeros."""
    lists = [pa.concat_arrays(column.chunks) for column in columns]
    lengths = [part.value_lengths().to_numpy(zero_copy_only=False) for part in lists]
    width = max(1, *(int(part.max()) for part in lengths))
    out = [np.zeros((len(part), width), dtype=np.int64) for part in lists]
    for target, part, length in zip(out, lists, lengths, strict=True):
        target[np.arange(width) < length[:, None]] = part.flatten().to_numpy(zero_copy_only=False)
    return out


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the `count` highest scores, best first; ties go to smaller ids."""
    where = np.arange(len(scores))
    if len(scores) > count:
        where = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return where[np.lexsort((ids[where], -scores[where]))][:count]


def meet_in_cells(queries: DataFrame, rows: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Union of `work(some queries, some rows)` over a grid of cells in which every query meets every row once.

    Both tables need a column `vec_id` without repeats; its hash deals them evenly. A cell holds about
    65,536 queries and rows at most, so a task's memory does not depend on the size of the tables.
    """
    found, asked = rows.count(), queries.count()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    lanes = max(1, ceil(found / CELL_ROWS), min(cores, ceil(found / SMALL_CELL_ROWS)))
    columns = max(1, ceil(asked / CELL_ROWS))

    def dealt(count: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = queries.withColumn("_column", dealt(columns)).withColumn("_lane", every(lanes))
    right = rows.withColumn("_lane", dealt(lanes)).withColumn("_column", every(columns))
    return left.groupBy("_lane", "_column").cogroup(right.groupBy("_lane", "_column")).applyInArrow(work, schema)
