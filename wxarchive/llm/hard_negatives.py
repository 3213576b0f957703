"""Hard negatives for contrastive training: rows of another label that score a little below a positive.

Vectors are scanned dimension by dimension. An anchor reads the dimensions in descending order of its own
components, so scores settle early; the least and most that the unread dimensions can still add bound
every row's score, and rows whose bounds leave the wanted range drop out of the candidates. What is
left at the end has exact scores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.llm.storage import stored
from wxarchive.llm.vector_cells import best, matrices, meet_in_cells, whole_vectors

CHECK_EVERY = 8


class ColumnScan:
    """A block of vectors stored by dimension, with each dimension's least and greatest component."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.columns = np.ascontiguousarray(vectors.T)
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def scores(self, anchor: np.ndarray, rows: np.ndarray, still_possible: Callable) -> tuple[np.ndarray, np.ndarray]:
        """The rows that remain possible and their exact scores.

        `still_possible(lowest, highest)` gets bounds of the rows' scores and returns a mask.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.greatest])[:, order]
        # What the dimensions from each place on can add, at least and at most.
        low, high = (np.append(np.cumsum(part[::-1])[::-1], 0) for part in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(rows), dtype=np.int64)
        for read, dimension in enumerate(order, start=1):
            scores += anchor[dimension] * self.columns[dimension][rows]
            if read % CHECK_EVERY == 0 or read == len(order):
                keep = still_possible(scores + low[read], scores + high[read])
                rows, scores = rows[keep], scores[keep]
        return rows, scores


def _reach_top(count: int) -> Callable:
    """Rows that can still be among the `count` highest."""

    def still_possible(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        if len(lowest) <= count:
            return np.ones(len(lowest), dtype=bool)
        return highest >= np.partition(lowest, -count)[-count]

    return still_possible


def _reach_windows(windows: np.ndarray, count: int) -> Callable:
    """Rows that can still be among the `count` highest within one of the score windows (first, last)."""

    def still_possible(lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(lowest), dtype=bool)
        for first, last in windows:
            inside = lowest[(lowest >= first) & (highest <= last)]
            if len(inside) >= count:
                first = np.partition(inside, -count)[-count]
            keep |= (highest >= first) & (lowest <= last)
        return keep

    return still_possible


def _table(found: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = [np.concatenate(part) for part in zip(*found, strict=True)] if found else [np.zeros(0, dtype=np.int64)] * len(names)
    return pa.table(dict(zip(names, columns, strict=True)))


def _positives(anchors: DataFrame, rows: DataFrame, count: int) -> DataFrame:
    """Each anchor's `count` best other rows of its label: `anchor_id, positive_id, positive_score`."""
    names = ("anchor_id", "positive_id", "positive_score")

    def scan(asking: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(block):
            anchor_vectors, vectors = matrices(asking["vector"], block["vector"])
            ids, labels, columns = block["vec_id"].to_numpy(), block["label"].to_numpy(), ColumnScan(vectors)
            for anchor_id, label, anchor in zip(asking["vec_id"].to_pylist(), asking["label"].to_pylist(), anchor_vectors, strict=True):
                same = np.flatnonzero((labels == label) & (ids != anchor_id))
                same, scores = columns.scores(anchor, same, _reach_top(count))
                top = best(scores, ids[same], count)
                found.append((np.full(len(top), anchor_id), ids[same[top]], scores[top]))
        return _table(found, names)

    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    partial = meet_in_cells(anchors, rows, scan, ", ".join(f"{name} long" for name in names))
    return partial.withColumn("place", F.row_number().over(best_first)).where(F.col("place") <= count).drop("place")


def mine_hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Hard negatives of every anchor and positive: `anchor_id, positive_id, rank, negative_id, positive_score, negative_score`.

    Components become floor(scale * x); a score is the inner product with the anchor, and ties go to the
    smaller id. Positives are the anchor's best other rows of its label. Negatives are the best rows of
    another label whose score lies within `window_percent` of the positive's; a negative positive score
    leaves no such window. With fewer rows than asked for, all are returned. Rows without an id or label, or
    with an unusable vector, take no part (see `whole_vectors`). An empty table gives no rows.
    """
    labelled = table.where(F.col(label_column).isNotNull())
    rows = whole_vectors(labelled, id_column, vector_column, scale, F.col(label_column).cast("long").alias("label"), is_anchor.alias("asks"))
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")
    low, high = window_percent
    window = F.struct(
        F.expr(f"(positive_score * {low} + 99) div 100").alias("first"),
        F.expr(f"positive_score * {high} div 100").alias("last"),
        "positive_id",
        "positive_score",
    )
    pairs = _positives(anchors, rows, positives).where("positive_score >= 0")
    windows = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    asking = stored(windows.join(anchors, "vec_id"), "score-windows")
    names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")

    def scan(asking: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(block):
            anchor_vectors, vectors = matrices(asking["vector"], block["vector"])
            ids, labels, columns = block["vec_id"].to_numpy(), block["label"].to_numpy(), ColumnScan(vectors)
            for row, anchor in zip(asking.drop(["vector"]).to_pylist(), anchor_vectors, strict=True):
                windows = np.array([(w["first"], w["last"]) for w in row["windows"]])
                other, scores = columns.scores(anchor, np.flatnonzero(labels != row["label"]), _reach_windows(windows, negatives))
                for w in row["windows"]:
                    inside = np.flatnonzero((scores >= w["first"]) & (scores <= w["last"]))
                    top = inside[best(scores[inside], ids[other[inside]], negatives)]
                    fixed = (np.full(len(top), value) for value in (row["vec_id"], w["positive_id"], w["positive_score"]))
                    anchor_id, positive_id, positive_score = fixed
                    found.append((anchor_id, positive_id, ids[other[top]], positive_score, scores[top]))
        return _table(found, names)

    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    partial = meet_in_cells(asking, rows, scan, ", ".join(f"{name} long" for name in names))
    ranked = partial.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
