"""Tokenizers against the public libraries, and shards against their laws."""

from __future__ import annotations

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken

from wxarchive.llm.byte_bpe import ByteBpe, PerfectHash, decode_documents, encode_documents, token_digests, tokenizer
from wxarchive.llm.sharding import shard_by_weight
from wxarchive.llm.token_counts import token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "  ", "Hello world, it's 2024!", " leading and trailing ", "a  b   c", "tab\tline\n\n  next\r\n", "ünïcödé ß 漢字 🙂🙂", "<s>x</s> <|endoftext|>",
    "▁marks ▁ here", " nbsp wide\x1f\x85", "aaaa" * 3000, "pneumonoultramicroscopicsilicovolcanoconiosis " * 50,
]


def test_perfect_hash_finds_its_keys_only():
    keys = {str(i).encode(): i for i in range(5000)}
    table = PerfectHash(keys)
    assert all(table.get(k) == v for k, v in keys.items())
    assert table.size == len(keys) and table.get(b"absent") is None
    assert PerfectHash({}).get(b"a") is None


def test_byte_bpe_equals_the_library(spark, documents, tokenizer_dir):
    raw = (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes()
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ByteBpe(raw).ranks, special_tokens={})
    docs = documents(list(enumerate(TEXTS)))
    found = {r.doc_id: r for r in token_digests(docs, raw).collect()}
    back = {r.doc_id: bytes(r.decoded) for r in decode_documents(encode_documents(docs, raw), raw).collect()}
    for i, text in enumerate(TEXTS):
        ids = np.array(library.encode_ordinary(text or ""), "<u4").tobytes()
        assert (found[i].n_tokens, found[i].ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert back[i] == (text or "").encode()
        assert found[i].decoded_sha256 == hashlib.sha256(back[i]).hexdigest()
    assert token_digests(documents([]), raw).collect() == []


def test_workers_forget_pieces_after_encoding(spark, documents, tokenizer_dir):
    # Made-up words; more texts than are encoded at a time.
    raw = (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes()
    docs = documents([(i, f"qzx{i} vlorp{i}") for i in range(1200)]).repartition(8).cache()
    assert {r.doc_id for r in encode_documents(docs, raw).collect()} == set(range(1200))

    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(tokenizer(raw).known)])], names=["pieces"])

    assert {r.pieces for r in docs.mapInArrow(remembered, "pieces long").collect()} == {0}


def test_token_counts_equal_the_library(spark, documents, tokenizer_dir):
    raw = (tokenizer_dir / "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=raw)
    found = {r.doc_id: r for r in token_counts(documents(list(enumerate(TEXTS))), raw, limit=100).collect()}
    for i, text in enumerate(TEXTS):
        count = len(library.encode(text or ""))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), count, count > 100)


def test_token_counts_of_odd_tables(spark, documents, tokenizer_dir):
    raw = (tokenizer_dir / "piece_bpe_32k.model").read_bytes()
    assert token_counts(documents([]), raw).collect() == []
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (2, None), (3, "")]
    found = token_counts(documents(rows), raw).collect()
    assert sorted(((r.doc_id, r.n_tokens) for r in found), key=str) == sorted([(1, 2), (1, 2), (None, 2), (2, 0), (3, 0)], key=str)


@pytest.mark.parametrize("law", ["bytes", "rows"])
def test_shards_are_even_and_gapless(spark, documents, law):
    rows = [(i * 37 % 1009, "x" * (i % 50)) for i in range(1009)] + [(2000, None), (None, "é")]
    found = shard_by_weight(documents(rows), shards=7, law=law).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in found) == sorted(
        (i or -1, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows
    )
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    assert sorted(shards) == list(range(7))
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    weights = [sum(r.size if law == "bytes" else 1 for r in s) for s in shards.values()]
    assert max(weights) - min(weights) <= (2 * 58 if law == "bytes" else 1)


def test_a_hot_key_is_cut_between_shards(spark, documents):
    found = shard_by_weight(documents([(5, "same")] * 600 + [(i, "other") for i in range(100, 200)]), shards=7, law="rows").collect()
    sizes = [sum(r.shard == s for r in found) for s in range(7)]
    assert sizes == [100] * 7
    assert shard_by_weight(documents([]), shards=7).collect() == []
