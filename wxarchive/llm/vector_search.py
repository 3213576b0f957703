"""Exact nearest vectors by inner product, from an index ordered by impact.

Each block of vectors is indexed by dimension: its postings are cut into segments of similar value. A
query takes the segments of all dimensions by descending impact, the most they can add to a score, and
sums the impacts per vector. What a vector has not met yet adds at most the next impact each, which
bounds its score. Vectors whose bound stays below the k-th best exact score are proven losers; the
others are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.llm.vector_cells import best, matrices, meet_in_cells, whole_vectors

LEVELS = 16
# Impacts are rounded up to this many steps, so that their sums are small whole numbers.
IMPACT_STEPS = 1 << 16
# Shares of the useful postings after which a query checks whether few vectors are left.
CHECKPOINTS = (0.25, 0.5, 0.75, 1.0)
FEW = 0.02


class ImpactIndex:
    """Postings of a block of vectors: per dimension, the vectors in segments of similar value."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        self.vectors, self.ids = vectors, ids
        count, width = vectors.shape
        order = np.argsort(vectors, axis=0)
        values = np.take_along_axis(vectors, order, axis=0).T
        self.postings = order.T.ravel()
        step = (values[:, -1:] - values[:, :1]) // LEVELS + 1
        level = ((values - values[:, :1]) // step + np.arange(width)[:, None] * LEVELS).ravel()
        self.first = np.flatnonzero(np.diff(level, prepend=-1))
        self.last = np.append(self.first[1:], count * width)
        self.dimension = self.first // count
        self.lowest, self.highest = values.ravel()[self.first], values.ravel()[self.last - 1]

    def search(self, query: np.ndarray, own_id: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the `count` best vectors other than the query's own."""
        weight = query[self.dimension]
        impact = np.maximum(weight * self.lowest, weight * self.highest)
        by_impact = np.argsort(-impact)
        by_impact = by_impact[impact[by_impact] > 0]
        unit = int(impact.max(initial=0)) // IMPACT_STEPS + 1
        steps = -(-impact[by_impact] // unit)
        sizes = (self.last - self.first)[by_impact]
        done_after = np.cumsum(sizes)
        points, met = np.zeros(len(self.ids)), np.zeros(len(self.ids), dtype=np.int64)
        possible, least, start = np.arange(len(self.ids)), None, 0
        for share in CHECKPOINTS if len(by_impact) else ():
            end = int(np.searchsorted(done_after, share * done_after[-1])) + 1
            if end <= start:
                continue
            chosen = by_impact[start:end]
            where = np.concatenate([self.postings[a:b] for a, b in zip(self.first[chosen], self.last[chosen], strict=True)])
            points += np.bincount(where, np.repeat(steps[start:end], sizes[start:end]), len(points))
            met += np.bincount(where, minlength=len(points))
            start = end
            ahead = int(steps[end]) if end < len(steps) else 0
            bound = (points.astype(np.int64) + ahead * (len(query) - met)) * unit
            least = self._proven_score(query, own_id, bound, count, least)
            if least is not None:
                possible = np.flatnonzero(bound >= least)
                if len(possible) <= FEW * len(points):
                    break
        possible = possible[self.ids[possible] != own_id]
        scores = self.vectors[possible] @ query
        top = best(scores, self.ids[possible], count)
        return self.ids[possible[top]], scores[top]

    def _proven_score(self, query: np.ndarray, own_id: int, bound: np.ndarray, count: int, known: int | None) -> int | None:
        """A score that `count` vectors reach for certain: exact scores of the most promising ones."""
        promising = min(4 * count + 1, len(bound))
        tried = np.argpartition(bound, -promising)[-promising:]
        scores = np.sort(self.vectors[tried[self.ids[tried] != own_id]] @ query)
        if len(scores) < count:
            return known
        return max(int(scores[-count]), known) if known is not None else int(scores[-count])


def nearest_vectors(
    table: DataFrame, is_query: Column, count: int = 5, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The `count` best rows for every query row: `query_id, rank, vec_id, score`.

    Components become floor(scale * x); the score is the inner product of these whole numbers, and ties
    go to the smaller id. `is_query` marks the rows that ask; every row but the query's own can
    answer, copies of its vector included. With fewer other rows, all are returned. Rows without an
    id or with an unusable vector take no part (see `whole_vectors`); missing components of a shorter
    vector count as 0. An empty table gives no rows.
    """
    rows = whole_vectors(table, id_column, vector_column, scale, is_query.alias("asks"))
    queries, rows = rows.where("asks").drop("asks"), rows.drop("asks")
    schema = "query_id long, vec_id long, score long"

    def search(asking: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(block):
            query_vectors, vectors = matrices(asking["vector"], block["vector"])
            index = ImpactIndex(vectors, block["vec_id"].to_numpy())
            for query_id, query in zip(asking["vec_id"].to_pylist(), query_vectors, strict=True):
                ids, scores = index.search(query, query_id, count)
                found.append((np.full(len(ids), query_id), ids, scores))
        columns = [np.concatenate(part) for part in zip(*found, strict=True)] if found else [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    partial = meet_in_cells(queries, rows, search, schema)
    return partial.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
