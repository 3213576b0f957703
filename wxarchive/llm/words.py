"""Word and shingle hashes of whole batches of texts, computed with NumPy on the UTF-8 bytes.

By default a word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, after lower-casing A-Z. Those six never occur inside a multi-byte character, so
the bytes give the same words as the characters would.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
# Longer words are hashed one by one: a polynomial hash modulo 2**64 is weak on long periodic strings.
LONG_WORD = 64
BLOCK_BYTES = 1 << 18

# Which bytes belong to words: everything but white space, or only letters, digits and non-ASCII characters.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer block arrives."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def of(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < count:
            size = max(count, BLOCK_BYTES + 1)
            self.up, self.down = _powers(BASE, size), _powers(INVERSE, size)
        return self.up[:count], self.down[:count]


_POWERS = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: `hashes` in text order, text i owning [bounds[i], bounds[i + 1])."""

    hashes: np.ndarray
    bounds: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and its offsets; null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(raw: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Hash every word of the texts lying in `raw` between consecutive `offsets`."""
    lower = np.where((raw >= 65) & (raw <= 90), raw | 32, raw)
    inside = np.ones(len(raw) + 1, dtype=bool)
    inside[:-1] = word_bytes[raw]
    inside[-1] = False
    starts = inside[:-1].copy()
    starts[1:] &= ~inside[:-2]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    starts[edges] = inside[edges]
    start = np.flatnonzero(starts)
    if not len(start):
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64))
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:] - 1
    cuts = cuts[cuts >= 0]
    ends[cuts] = inside[cuts]
    end = np.flatnonzero(ends) + 1
    up, down = _POWERS.of(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    for i in np.flatnonzero(end - start > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(lower[start[i] : end[i]].tobytes())
    return Words(hashes, np.searchsorted(start, offsets))


def word_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, word_bytes: np.ndarray = NOT_SPACE):
    """Yield (first text, words) for runs of whole texts of about `block_bytes`, so memory stays bounded."""
    raw, offsets = text_buffer(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        yield first, hash_words(raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], word_bytes)
        first = last


def shingles(words: Words, size: int = 5) -> Words:
    """Hashes of every run of `size` words of a text; a shorter text is one run; without words, none."""
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    if not bounds[-1]:
        return Words(np.zeros(0, dtype=np.uint64), bounds)
    owner = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(bounds[-1]) - bounds[owner] + words.bounds[owner]
    left = np.minimum(counts[owner], size)
    padded = np.concatenate([words.hashes, np.zeros(size, dtype=np.uint64)])
    total = left.astype(np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + np.where(k < left, padded[at + k], np.uint64(0))
    return Words(mix(total), bounds)


def distinct(runs: Words) -> Words:
    """Each text's distinct hashes in ascending order."""
    values = runs.hashes.copy()
    for first, last in zip(runs.bounds[:-1], runs.bounds[1:], strict=True):
        values[first:last].sort()
    fresh = np.ones(len(values), dtype=bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[runs.bounds[:-1][runs.bounds[:-1] < len(values)]] = True
    return Words(values[fresh], np.concatenate([[0], np.cumsum(fresh)])[runs.bounds])
