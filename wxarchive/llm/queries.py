"""Named jobs of the text operators: each takes a session and the folder of the tables.

Vocabulary files are read from `tokenizer_dir`, by default the folder that the environment variable
TOKENIZER_DIR names on the machine that starts the job; tasks get their content from there.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxarchive.llm.byte_bpe import token_digests
from wxarchive.llm.chat import render_conversations
from wxarchive.llm.decontamination import find_leaks
from wxarchive.llm.exact_dedup import exact_duplicates
from wxarchive.llm.language import identify_languages
from wxarchive.llm.main_text import extract_main_text
from wxarchive.llm.near_dedup import near_duplicates
from wxarchive.llm.quality import score_quality, train_quality
from wxarchive.llm.sharding import shard_by_weight
from wxarchive.llm.storage import ship_library
from wxarchive.llm.token_counts import token_counts
from wxarchive.llm.vector_search import nearest_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Content of a vocabulary file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another text exactly, and which copy stays."""
    return exact_duplicates(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal the documents into 24 shards of nearly equal bytes."""
    return shard_by_weight(_table(spark, root, "documents"), shards=24, law="bytes")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 % or more."""
    return near_duplicates(_table(spark, root, "documents"), percent=85)


def document_token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary and decode it again."""
    return token_digests(_table(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document under the 32k piece vocabulary, flagging those over 4096 tokens."""
    return token_counts(_table(spark, root, "documents"), vocabulary("piece_bpe_32k.model", tokenizer_dir), limit=4096)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, verbatim or with a few words changed."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    docs = _table(spark, root, "documents")
    return score_quality(docs, train_quality(docs, _table(spark, root, "labels")))


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(_table(spark, root, "pages"))


def rendered_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Chat-formatted conversations, without those that a longer one already contains."""
    return render_conversations(_table(spark, root, "conversations"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page, from its text, markup, address and host."""
    return identify_languages(_table(spark, root, "pages"), _table(spark, root, "documents"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best other vectors of every fiftieth vector, by inner product."""
    return nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, count=5)


# The same in SQL, for tests on small tables.
NEAREST_EMBEDDINGS_SQL = """
with scaled as (
    select vec_id, [floor(256 * x::double)::bigint for x in embedding] as v
    from embeddings
    where embedding is not null and len([x for x in embedding if x is null or not isfinite(x)]) = 0
), scored as (
    select q.vec_id as query_id, c.vec_id, list_dot_product(q.v::double[], c.v::double[])::bigint as score
    from scaled q join scaled c on q.vec_id % 50 = 0 and c.vec_id <> q.vec_id
)
select query_id, row_number() over (partition by query_id order by score desc, vec_id)::int as rank, vec_id, score
from scored
qualify rank <= 5
"""
