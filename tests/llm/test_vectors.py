"""Exact vector search and hard negatives against brute force, with odd rows."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from wxarchive.llm.hard_negatives import mine_hard_negatives
from wxarchive.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from wxarchive.llm.vector_search import ImpactIndex, nearest_vectors

# Extra columns have names that the operators use themselves.
SCHEMA = "vec_id long, embedding array<float>, label int, score double, vector string, asks string, _lane int"


def _asks():
    return F.col("vec_id") % 10 == 0


def _table(spark, rows):
    return spark.createDataFrame([(i, v, label, 0.5, "x", "y", 3) for i, v, label in rows], SCHEMA)


def _made_up_rows(seed: int = 5, count: int = 400):
    """Clustered vectors with many copies of one of them, and rows that take no part."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, 12))
    rows = []
    for i in range(count):
        label = int(draw.integers(0, 4))
        vector = centres[0] if i % 3 == 0 else centres[label] + draw.normal(size=12) * 0.8
        rows.append((i, [float(np.float32(x)) for x in vector], label))
    odd = [(None, [1.0] * 12, 1), (1001, None, 1), (1002, [1.0] * 11 + [None], 1), (1003, [1.0] * 11 + [math.nan], 2), (1010, [math.inf] + [1.0] * 11, 2)]
    return [*rows, *odd, (1020, [0.0] * 12, 1), (1030, [1.0, 2.0], 2), (1040, [], 2), (1050, [1.0e30] * 12, 1)]


def _taking_part(rows):
    width = 12
    kept = {}
    for i, vector, label in rows:
        if i is None or vector is None or any(x is None or not math.isfinite(x) or abs(x) > 1e6 for x in vector):
            continue
        kept[i] = ([math.floor(256 * x) for x in vector] + [0] * (width - len(vector)), label)
    return kept


def _scores(kept, anchor):
    return {i: sum(a * b for a, b in zip(kept[anchor][0], vector, strict=True)) for i, (vector, _) in kept.items() if i != anchor}


def _ranked(scores):
    return sorted(scores, key=lambda i: (-scores[i], i))


def test_search_equals_brute_force(spark):
    rows = _made_up_rows()
    kept = _taking_part(rows)
    expected = []
    for query in (i for i in kept if i % 10 == 0):
        scores = _scores(kept, query)
        expected += [(query, rank, i, scores[i]) for rank, i in enumerate(_ranked(scores)[:7], start=1)]
    found = nearest_vectors(_table(spark, rows), _asks(), count=7)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_equals_sql(spark, tables_root):
    root = f"{tables_root}/sf0.001"
    database = duckdb.connect()
    database.execute(f"create view embeddings as from '{root}/embeddings.parquet'")
    expected = database.execute(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert expected
    assert sorted(map(tuple, nearest_embeddings(spark, root).collect())) == sorted(expected)


@pytest.mark.parametrize("spread", [1, 50, 40_000_000])
def test_index_stops_only_on_proof(spread):
    draw = np.random.default_rng(spread)
    vectors = draw.integers(-spread, spread + 1, size=(500, 16))
    ids = draw.permutation(500)
    index = ImpactIndex(vectors, ids)
    for place in range(0, 500, 25):
        found, scores = index.search(vectors[place], int(ids[place]), 5)
        exact = vectors @ vectors[place]
        order = [i for i in np.lexsort((ids, -exact)) if i != place][:5]
        assert found.tolist() == ids[order].tolist()
        assert scores.tolist() == exact[order].tolist()


def test_hard_negatives_equal_brute_force(spark):
    rows = [*_made_up_rows(seed=8), (2000, [1.0] * 12, None)]
    kept = {i: row for i, row in _taking_part(rows).items() if row[1] is not None}
    expected = []
    for anchor in (i for i in kept if i % 10 == 0):
        scores = _scores(kept, anchor)
        order = _ranked(scores)
        for positive in [i for i in order if kept[i][1] == kept[anchor][1]][:5]:
            best = scores[positive]
            inside = [i for i in order if kept[i][1] != kept[anchor][1] and 50 * best <= 100 * scores[i] <= 95 * best]
            expected += [(anchor, positive, rank, i, best, scores[i]) for rank, i in enumerate(inside[:3], start=1)]
    found = mine_hard_negatives(_table(spark, rows), _asks())
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_repeated_ids_count_once(spark):
    rows = [(10, [1.0, 0.0], 1), (10, [1.0, 0.0], 1), (10, [0.5, 0.0], 1), (11, [1.0, 1.0], 1), (11, [1.0, 1.0], 1)]
    assert [tuple(r) for r in nearest_vectors(_table(spark, rows), _asks()).collect()] == [(10, 1, 11, 65536)]


def test_empty_and_lonely_tables(spark):
    for rows in ([], [(10, [1.0], 1)], [(11, [1.0], 1), (12, [1.0], 2)]):
        table = _table(spark, rows)
        assert nearest_vectors(table, _asks()).collect() == []
        assert mine_hard_negatives(table, _asks()).collect() == []
