"""Byte-level BPE: encoding texts to token ids and back.

Pre-tokens are resolved in two tiers. Most running text consists of pieces that are tokens
themselves; a minimal perfect hash over the vocabulary finds those with one probe. The others are
merged from single bytes: a heap holds the ranks of neighbouring pairs and a linked list joins
them, so a pre-token of n bytes costs O(n log n), also when a text is one long run of letters.
Results are remembered up to a fixed number of pre-tokens.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# White space is spelled out as the Unicode property, which leaves out the control characters 1C to 1F.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64
BATCH_TEXTS = 500  # texts whose ids are held at a time


class PerfectHash:
    """A minimal perfect hash of byte strings to their values, built by hash and displace.

    Keys fall into buckets; each bucket stores the seed under which all of its keys land on free
    slots, or, for a bucket of one key, the slot itself. There are exactly as many slots as keys.
    """

    def __init__(self, values: dict[bytes, int]) -> None:
        self.size = size = max(1, len(values))
        self.seeds = [0] * size
        self.keys: list[bytes | None] = [None] * size
        self.values = [0] * size
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in values:
            buckets[xxhash.xxh3_64_intdigest(key) % size].append(key)
        order = sorted(range(size), key=lambda b: -len(buckets[b]))
        for b in order:
            bucket = buckets[b]
            if len(bucket) < 2:
                break
            seed = 1
            while len(slots := {s for key in bucket if self.keys[s := xxhash.xxh3_64_intdigest(key, seed) % size] is None}) < len(bucket):
                seed += 1
            self.seeds[b] = seed
            for key in bucket:
                self._put(xxhash.xxh3_64_intdigest(key, seed) % size, key, values[key])
        free = iter([s for s in range(size) if self.keys[s] is None])
        for b in order:
            if len(buckets[b]) == 1:
                slot = next(free)
                self.seeds[b] = -slot - 1
                self._put(slot, buckets[b][0], values[buckets[b][0]])

    def _put(self, slot: int, key: bytes, value: int) -> None:
        self.keys[slot], self.values[slot] = key, value

    def get(self, key: bytes) -> int | None:
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.size]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.size
        return self.values[slot] if self.keys[slot] == key else None


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the lowest-ranked neighbouring pair again and again, the leftmost first among equals."""
    n = len(word)
    if n == 1:
        return [ranks[word]]
    after = list(range(1, n + 1))
    before = list(range(-1, n))
    # pending[i]: the heap entry that is valid for the pair starting at byte i; entries are rank << 32 | start.
    rank_of = ranks.get
    pending = [-1] * n
    heap = []
    for i in range(n - 1):
        rank = rank_of(word[i : i + 2])
        if rank is not None:
            pending[i] = entry = rank << 32 | i
            heap.append(entry)
    heapify(heap)
    while heap:
        entry = heappop(heap)
        i = entry & 0xFFFFFFFF
        if pending[i] != entry:
            continue
        gone = after[i]
        end = after[i] = after[gone]
        pending[gone] = pending[i] = -1
        if end < n:
            before[end] = i
            rank = rank_of(word[i : after[end]])
            if rank is not None:
                pending[i] = entry = rank << 32 | i
                heappush(heap, entry)
        left = before[i]
        if left >= 0:
            rank = rank_of(word[left:end])
            if rank is None:
                pending[left] = -1
            else:
                pending[left] = entry = rank << 32 | left
                heappush(heap, entry)
    out, i = [], 0
    while i < n:
        end = after[i]
        out.append(ranks[word[i:end]])
        i = end
    return out


class _Remembered(dict):
    """Token ids of pre-tokens as little-endian bytes; works out and keeps what is missing."""

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode(piece.encode()), dtype="<u4").tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings with ranks, given as the lines of its file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, rank_file.splitlines()))}
        self.whole = PerfectHash(self.ranks)
        self.split = regex.compile(pattern).findall
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.known = _Remembered(self._encode_piece)

    def _encode_piece(self, piece: bytes) -> list[int]:
        rank = self.whole.get(piece)
        return merge_bytes(piece, self.ranks) if rank is None else [rank]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.known.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def tokenizer(rank_file: bytes) -> ByteBpe:
    """One tokenizer per worker process and vocabulary."""
    return ByteBpe(rank_file)


def encode_documents(docs: DataFrame, rank_file: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text: `doc_id, ids` (binary, little-endian unsigned 32-bit), in the rows' order.

    Each match of the split pattern is encoded on its own, without special tokens. Null and empty
    texts have no ids; repeated rows stay repeated. A task forgets its pre-tokens when it ends, so that
    workers which serve later jobs do not carry them along.
    """

    def encode(batches):
        bpe = tokenizer(rank_file)
        try:
            for batch in batches:
                for first in range(0, len(batch), BATCH_TEXTS):
                    part = batch.slice(first, BATCH_TEXTS)
                    ids = [bpe.encode(text.as_py() or "") for text in part.column("text")]
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])
        finally:
            bpe.known.clear()

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Decode `doc_id, ids` back to bytes, keeping the ids: `doc_id, ids, decoded`. Null ids decode to nothing."""

    def decode(batches):
        bpe = tokenizer(rank_file)
        for batch in batches:
            decoded = [bpe.decode(ids.as_py() or b"") for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def token_digests(docs: DataFrame, rank_file: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Round trip of every text as digests: `doc_id, n_tokens, ids_sha256, decoded_sha256`."""

    def digest(batches):
        bpe = tokenizer(rank_file)
        for batch in batches:
            counts, coded, decoded = [], [], []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                coded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
