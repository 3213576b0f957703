"""From raw documents to token ids: a training corpus in five stages.

Poor texts go first, then exact copies, near copies and documents that contain benchmark items; what
is left is encoded. Each stage is a function of (session, documents, folder of the tables) and works
on all that its predecessor kept. `run` stores every stage's result in the shared folder before the
next one reads it, so a failed stage can be repeated alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.llm.byte_bpe import encode_documents
from wxarchive.llm.decontamination import find_leaks
from wxarchive.llm.exact_dedup import exact_duplicates
from wxarchive.llm.near_dedup import near_duplicates
from wxarchive.llm.quality import keep_good, train_quality
from wxarchive.llm.queries import vocabulary
from wxarchive.llm.storage import ship_library, stored


def _without(docs: DataFrame, find: Callable[[DataFrame, str], DataFrame], order: Column | None = None) -> DataFrame:
    """The rows of `docs` but those that `find` names in its column `doc_id`.

    `find` gets the documents and the name of their id column. Where ids repeat or are missing, they
    do not tell which row is meant. Such a table is stored with row numbers, which follow the ids
    (or `order`), and those serve as ids.
    """
    columns, key = docs.columns, "doc_id"
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").count():
        while key.lower() in map(str.lower, columns):
            key += "_row"
        ordered = docs.withColumn(key, F.monotonically_increasing_id()).orderBy(F.asc("doc_id") if order is None else order, key)
        docs = stored(ordered.withColumn(key, F.monotonically_increasing_id()), "numbered-rows")
    gone = find(docs, key).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(gone, key, "left_anti").select(*columns)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the texts that the quality model accepts."""
    ship_library(spark)
    return keep_good(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    ship_library(spark)
    return _without(docs, lambda rows, key: exact_duplicates(rows, id_column=key).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, whose five-word shingles overlap by 80 % or more."""
    ship_library(spark)
    return _without(docs, lambda rows, key: near_duplicates(rows, percent=80, id_column=key).where("not kept"), F.asc_nulls_last("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    ship_library(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, lambda rows, key: find_leaks(rows, benchmark, id_column=key))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining text: `doc_id, ids`, little-endian unsigned 32-bit."""
    ship_library(spark)
    return encode_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", filter_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
