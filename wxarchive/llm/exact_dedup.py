"""Exact duplicates by a tree-merge of digest runs.

Each scan partition turns its texts into a run: one row per distinct digest with the row it would
keep and the number of texts seen. Runs are then merged `FAN_IN` at a time. In every round the
partitions exchange runs so that a task receives one slice of the digests of one group of runs,
sorts and merges them, and passes on a single row per digest. A text repeated a billion times is
therefore one row per run after the first round, and no task ever holds a whole group of copies.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.storage import stored

FAN_IN = 16


def _digest(batches):
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        # bytes.lower() changes A-Z only, which is the equality wanted here.
        folded = [(text.as_py() or b"").lower() for text in texts]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array([hashlib.sha256(text).digest() for text in folded], pa.binary()),
                pa.array([len(text) for text in folded], pa.int64()),
            ],
            names=["doc_id", "digest", "n_bytes"],
        )


def digest_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """SHA-256 and length of every A-Z lower-cased text, the scan partition it came from and a row number."""
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    digests = rows.mapInArrow(_digest, "doc_id long, digest binary, n_bytes long")
    return digests.select("*", F.spark_partition_id().alias("run"), F.monotonically_increasing_id().alias("row"))


def merge_runs(runs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Merge runs round by round until one row per distinct text is left: `digest, n_bytes, keep, group_size`.

    `keep` is the (doc_id, row) that stays: the largest. Digests only count as equal when the
    lengths of their texts agree as well.
    """
    merged = runs.select("digest", "n_bytes", "run", F.struct("doc_id", "row").alias("keep"), F.lit(1).cast("long").alias("group_size"))
    last = runs.agg(F.max("run")).first()[0] or 0
    while True:
        last //= fan_in
        merged = (
            merged.withColumn("run", F.expr(f"cast(run div {fan_in} as int)"))
            .groupBy("digest", "n_bytes", "run")
            .agg(F.max("keep").alias("keep"), F.sum("group_size").alias("group_size"))
        )
        if last == 0:
            return merged.drop("run")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of `docs`: `doc_id, keep_id, group_size, kept, text_sha256`.

    Texts are equal when identical after lower-casing A-Z; a null text equals an empty one. The row
    with the largest id stays; of repeated rows with that id exactly one does, and a null id is
    smaller than any other. An empty table gives no rows, and other columns of `docs` are ignored.
    """
    runs = stored(digest_runs(docs, id_column, text_column), "digest-runs")
    # Texts without copies keep themselves, so only real groups take part in the join back.
    groups = stored(merge_runs(runs).where("group_size > 1"), "digest-groups")
    back = runs.join(groups, ["digest", "n_bytes"], "left")
    alone = F.col("group_size").isNull()
    return back.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("keep.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
