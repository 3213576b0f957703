"""Sharding by histogram sort.

Rows are ordered by a key. To cut that order into shards of equal weight, candidate boundaries are
probed: one pass counts the exact weight and number of rows below every probe, the interval around
each wanted cut shrinks to the gap between two probes, and probing goes on until each cut is within
tolerance or cannot be moved. Only then do rows move, once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxarchive.llm.storage import stored

PROBES = 128
ROWS_PER_PIECE = 500_000


@dataclass(frozen=True)
class Cut:
    """A boundary: rows before (key, row) lie below it, `weight` and `rows` in total."""

    key: int
    row: int
    weight: int
    rows: int


def weights_below(rows: DataFrame, column: str, probes: list[int]) -> list[tuple[int, int]]:
    """Exact weight and row count of all rows whose `column` is smaller than each of the sorted probes."""
    edges = np.array(probes, dtype=np.int64)

    def histogram(batches):
        weight, count = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(edges, batch.column(0).to_numpy(zero_copy_only=False), side="right")
            np.add.at(weight, at, batch.column(1).to_numpy(zero_copy_only=False))
            count += np.bincount(at, minlength=len(count))
        filled = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(weight[filled]), pa.array(count[filled])], names=["bin", "weight", "rows"])

    bins = rows.select(column, "weight").mapInArrow(histogram, "bin long, weight long, rows long")
    total = np.zeros((len(edges) + 1, 2), np.int64)
    for found in bins.groupBy("bin").agg(F.sum("weight"), F.sum("rows")).collect():
        total[found[0]] = found[1:]
    return [tuple(int(x) for x in below) for below in total.cumsum(axis=0)[:-1]]


def _search(rows: DataFrame, column: str, low: int, high: int, total: tuple[int, int], targets: list[int], tolerance: int):
    """For each target weight the bracketing values [(value, weight, rows) below, the same above]."""
    brackets = [[(low, 0, 0), (high, *total)] for _ in targets]

    def is_open(bracket, target):
        (lo, under, _), (hi, over, _) = bracket
        return hi - lo > 1 and min(abs(target - under), abs(over - target)) > tolerance

    while unsettled := [i for i, target in enumerate(targets) if is_open(brackets[i], target)]:
        probes = set()
        for i in unsettled:
            lo, hi = brackets[i][0][0], brackets[i][1][0]
            probes.update(lo + (hi - lo) * k // (PROBES + 1) for k in range(1, PROBES + 1))
        probes = sorted(probes - {brackets[i][0][0] for i in unsettled})
        counted = [(p, *below) for p, below in zip(probes, weights_below(rows, column, probes), strict=True)]
        for i in unsettled:
            lo, hi = brackets[i]
            inner = [c for c in counted if lo[0] < c[0] < hi[0]]
            brackets[i] = [max([lo, *(c for c in inner if c[1] <= targets[i])]), min([hi, *(c for c in inner if c[1] > targets[i])])]
    return brackets


def find_cuts(rows: DataFrame, parts: int, tolerance: float) -> list[Cut]:
    """Boundaries that split `rows` (`key, row, weight`) into `parts` of equal weight, in order.

    A key that holds more than the tolerance is itself cut, by the unique row number.
    """
    low, high, weight, count = rows.agg(F.min("key"), F.max("key"), F.sum("weight"), F.count("key")).first()
    if not count:
        return []
    targets = [weight * k // parts for k in range(1, parts)]
    slack = int(tolerance * weight / parts)
    cuts: list[Cut | None] = [None] * len(targets)
    tied: dict[int, list[int]] = {}
    brackets = _search(rows, "key", low, high + 1, (weight, count), targets, slack)
    for i, (below, above) in enumerate(brackets):
        near = min(below, above, key=lambda c: abs(c[1] - targets[i]))
        cuts[i] = Cut(near[0], -1, near[1], near[2])
        if abs(near[1] - targets[i]) > slack and above[2] - below[2] > 1:
            tied.setdefault(below[0], []).append(i)
    for key, members in tied.items():
        below, above = brackets[members[0]]
        same = rows.where(F.col("key") == key)
        first, last = same.agg(F.min("row"), F.max("row")).first()
        inside = _search(same, "row", first, last + 1, (above[1] - below[1], above[2] - below[2]), [targets[i] - below[1] for i in members], slack)
        for i, bracket in zip(members, inside, strict=True):
            near = min(bracket, key=lambda c: abs(below[1] + c[1] - targets[i]))
            cuts[i] = Cut(key, near[0], below[1] + near[1], below[2] + near[2])
    return cuts


def shard_by_weight(docs: DataFrame, shards: int = 24, law: str = "bytes", id_column: str = "doc_id", text_column: str = "text", tolerance: float = 1e-4) -> DataFrame:
    """Deal all rows into `shards` contiguous ranges of the id: `doc_id, size, text_crc32, law, shard, slot, grown_shard`.

    `law="bytes"` makes the summed sizes (UTF-8 bytes of the text plus 8) as equal as whole rows
    allow; `law="rows"` makes the row counts differ by one at most. `slot` numbers a shard's rows
    from 0 without gaps, in id order. A null text has size 8 and the checksum of an empty text, a
    null id comes first, and repeated ids may be cut between shards. An empty table gives no rows.
    """
    if law not in ("bytes", "rows"):
        raise ValueError(f"unknown law: {law}")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63))).alias("key"),
            F.monotonically_increasing_id().alias("row"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
        ).withColumn("weight", F.col("size") if law == "bytes" else F.lit(1).cast("long")),
        "shard-rows",
    )
    # Each shard is numbered in pieces, so that no task sorts more than about ROWS_PER_PIECE rows.
    pieces = max(1, -(-rows.count() // (shards * ROWS_PER_PIECE)))
    cuts = find_cuts(rows, shards * pieces, 0 if law == "rows" else tolerance)
    return _number(rows, cuts, shards, pieces, law)


def _number(rows: DataFrame, cuts: list[Cut], shards: int, pieces: int, law: str) -> DataFrame:
    keys = np.array([c.key for c in cuts], np.int64)
    ties = np.array([c.row for c in cuts], np.int64)
    starts = np.array([0, *(c.rows for c in cuts)], np.int64)
    starts = starts - np.repeat(starts[::pieces], pieces)[: len(starts)]

    def place(batches):
        for batch in batches:
            key = batch.column("key").to_numpy(zero_copy_only=False)
            row = batch.column("row").to_numpy(zero_copy_only=False)
            at = np.searchsorted(keys, key, side="left")
            for i in np.unique(np.searchsorted(keys, keys, side="left")):
                same = key == keys[i]
                last = np.searchsorted(keys, keys[i], side="right")
                at[same] += np.searchsorted(ties[i:last], row[same], side="right")
            columns = [batch.column(c) for c in ("doc_id", "key", "row", "size", "text_crc32")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(at.astype(np.int64)), pa.array(starts[at])], names=["doc_id", "key", "row", "size", "text_crc32", "piece", "start"])

    placed = rows.mapInArrow(place, "doc_id long, key long, row long, size long, text_crc32 long, piece long, start long")
    position = F.row_number().over(Window.partitionBy("piece").orderBy("key", "row")) - 1
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit(law).alias("law"),
        F.expr(f"cast(piece div {pieces} as int)").alias("shard"),
        (F.col("start") + position).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
