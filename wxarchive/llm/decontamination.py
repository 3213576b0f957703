"""Benchmark passages inside documents, found by latent semantic retrieval.

Documents and benchmark items are compared as passages of TF-IDF weighted words in a latent space
of `RANK` dimensions. A randomised singular value decomposition finds that space: the passages of all
documents multiply their part of the matrix with a few random directions, twice, and the summed
products give the main directions. Every passage of every document is then searched
for items by cosine, long items piece by piece. Close candidates are checked word by word: the
longest common subsequence with the whole item must cover most of it, and half of its answer words,
its rarest, must occur in it. So passages with a few words changed, dropped or added are found, and
chance resemblance is not.

Words are reduced to 16-bit codes first, so that texts are read and cut into words only once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.storage import stored
from wxarchive.llm.sums import add_up
from wxarchive.llm.words import LETTERS, word_blocks

CODES = 1 << 16
STEP = 8  # words per step between passages
WINDOWS = (2, 4, 8)  # passage lengths in steps; an item's piece is searched with the one nearest to its length
RANK = 64
LEAST_RARITY = 1 / 3  # an item's words are common when their root mean square is below this part of the rarest word's
ITEM_SHARE = 10.0
NEAR = 0.5  # least cosine of a candidate
LATENT_NEAR = 0.45  # the same in the latent space, relative to that of the item with itself
ANSWER_PART = 3  # one in so many of an item's distinct words, the rarest, are its answer words
GROUP_ITEMS = 100_000  # items searched at once; more are searched in groups
# Bounds of the matrices held at a time, so that neither long texts nor many items need more memory.
BLOCK_PASSAGES, BLOCK_STEPS, BLOCK_ITEMS = 1 << 7, 1 << 13, 1 << 10


def _encode(batches):
    for batch in batches:
        ids = batch.column("doc_id")
        for first, words in word_blocks(batch.column("text"), word_bytes=LETTERS):
            codes = (words.hashes >> np.uint64(48)).astype("<u2")
            offsets = pa.array((words.bounds * 2).astype(np.int32))
            size = len(words.bounds) - 1
            packed = pa.Array.from_buffers(pa.binary(), size, [None, offsets.buffers()[1], pa.py_buffer(codes.tobytes())])
            yield pa.RecordBatch.from_arrays([ids.slice(first, size), packed], names=["doc_id", "codes"])


def word_codes(docs: DataFrame) -> DataFrame:
    """Each text's words, lower-cased and without punctuation, as 16-bit codes: `doc_id, codes`."""
    return docs.select("doc_id", "text").mapInArrow(_encode, "doc_id long, codes binary")


def _codes_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All codes of a batch, and each row's first position (with the end last)."""
    packed = batch.column("codes").fill_null(b"")
    offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset : packed.offset + len(packed) + 1].astype(np.int64)
    data = packed.buffers()[2]
    codes = np.frombuffer(data, "<u2") if data is not None and data.size else np.zeros(0, "<u2")
    return codes[offsets[0] // 2 : offsets[-1] // 2], (offsets - offsets[0]) // 2


def _passage_counts(batches):
    """Number of passages of four steps that hold each code, and of all passages under code -1."""
    seen, passages = np.zeros(CODES, np.int64), 0
    for batch in batches:
        codes, bounds = _codes_of(batch)
        if not len(codes):
            continue
        size = np.diff(bounds)
        own = -(-size // (4 * STEP))
        first = np.cumsum(own) - own
        owner = np.repeat(np.arange(len(size)), size)
        passage = first[owner] + (np.arange(len(codes)) - bounds[owner]) // (4 * STEP)
        keys = passage * CODES + codes
        keys.sort()
        fresh = np.append(True, keys[1:] != keys[:-1])
        seen += np.bincount(keys[fresh] % CODES, minlength=CODES)
        passages += int(own.sum())
    found = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(seen[found], passages))], names=["code", "passages"])


def inverse_frequencies(coded: DataFrame) -> np.ndarray:
    """Rarity of each code, log(passages / passages with it) over all documents, smoothed so that it is above 0."""
    counts = coded.select("codes").mapInArrow(_passage_counts, "code long, passages long").groupBy("code").agg(F.sum("passages")).collect()
    table = np.zeros(CODES + 1)
    for code, passages in counts:
        table[code] = passages
    return np.log((table[-1] + 2) / (table[:-1] + 1)).astype(np.float32)


@dataclass
class _Steps:
    """Words of a batch grouped into steps; every text is followed by empty steps, so passages stay within it."""

    row: np.ndarray
    start: np.ndarray
    of_word: np.ndarray


def _steps(bounds: np.ndarray) -> _Steps:
    size = np.diff(bounds)
    own = np.where(size > 0, -(-size // STEP) + WINDOWS[-1] - 1, 0)
    first = np.cumsum(own) - own
    row = np.repeat(np.arange(len(size)), own)
    owner = np.repeat(np.arange(len(size)), size)
    return _Steps(row, (np.arange(len(row)) - first[row]) * STEP, first[owner] + (np.arange(bounds[-1]) - bounds[owner]) // STEP)


def _window(values: np.ndarray, length: int) -> np.ndarray:
    """Sum over `length` consecutive steps from each step on."""
    padded = np.concatenate([values, np.zeros((length - 1, *values.shape[1:]), values.dtype)])
    return sum(padded[k : k + len(values)] for k in range(length))


@dataclass(frozen=True)
class Items:
    """Benchmark items: ids, word codes, and for each code its row among the codes that occur in any item."""

    ids: list[int]
    codes: list[np.ndarray]
    place: np.ndarray


def load_items(benchmark: DataFrame) -> Items:
    """The items of one group, which every task holds in full."""
    rows = word_codes(benchmark.select(F.col("item_id").alias("doc_id"), "text")).where("doc_id is not null and length(codes) > 0").collect()
    codes = [np.frombuffer(r.codes, "<u2") for r in rows]
    used = np.unique(np.concatenate(codes)) if codes else np.zeros(0, np.int64)
    place = np.full(CODES, -1, np.int64)
    place[used] = np.arange(len(used))
    return Items([r.doc_id for r in rows], codes, place)


def search_weights(rarity: np.ndarray, items: Items) -> np.ndarray:
    """Weight of each code in the search: its rarity, raised for items that have common words only.

    An item that many documents repeat makes its own words common. They then weigh at least half as
    much as the rarest word, so that the text around the item cannot hide it.
    """
    weights, most = rarity.copy(), rarity.max()
    for codes in items.codes:
        if np.sqrt(np.mean(rarity[codes] ** 2)) < LEAST_RARITY * most:
            weights[codes] = np.maximum(weights[codes], most / 2)
    return weights


def latent_basis(coded: DataFrame, items: Items, weights: np.ndarray, rank: int = RANK, seed: int = 11) -> np.ndarray:
    """Main directions of the passages' TF-IDF matrix over the items' words: words x rank, orthonormal.

    Fitted on the items and on the passages of all documents. Together the items weigh ITEM_SHARE
    times as much as the documents, so that they stay distinct.
    """
    terms = int(items.place.max()) + 1
    rank = min(rank, terms)
    own = np.concatenate(items.codes), np.cumsum([0, *map(len, items.codes)])
    directions = np.random.default_rng(seed).standard_normal((terms, rank)).astype(np.float32)
    for _ in range(2):
        directions = np.linalg.qr(_product(coded, own, weights, items.place, directions))[0].astype(np.float32)
    return directions


def _product(coded: DataFrame, own, weights: np.ndarray, place: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The matrix's transpose times the matrix times `directions`, over all documents and the items' `own` words."""

    def multiply(batch):
        return _gram(*_codes_of(batch), weights, place, directions)

    # The last row holds the number of passages.
    documents = add_up(coded.select("codes"), multiply, np.zeros((len(directions) + 1, directions.shape[1]), np.float32))
    benchmark = _gram(*own, weights, place, directions)
    return documents[:-1] + benchmark[:-1] * (ITEM_SHARE * max(1, documents[-1, 0]) / max(1, benchmark[-1, 0]))


def _gram(codes, bounds, weights, place, directions) -> np.ndarray:
    """Sum over passages of four steps, scaled to length one, of (passage) x (passage times directions); below it, their number."""
    out = np.zeros((len(directions) + 1, directions.shape[1]), np.float32)
    keep = np.flatnonzero((place[codes] >= 0) & (weights[codes] > 0))
    if not len(keep):
        return out
    size = np.diff(bounds)
    own = -(-size // (4 * STEP))
    owner = np.repeat(np.arange(len(size)), size)[keep]
    passage = (np.cumsum(own) - own)[owner] + (keep - bounds[owner]) // (4 * STEP)
    fresh = np.append(True, passage[1:] != passage[:-1])
    nth, starts = np.cumsum(fresh) - 1, np.flatnonzero(fresh)
    edges = np.append(starts[::BLOCK_PASSAGES], len(keep))
    for begin, end in zip(edges[:-1], edges[1:], strict=True):
        code = codes[keep[begin:end]]
        columns, column = np.unique(place[code], return_inverse=True)
        matrix = np.zeros((nth[end - 1] - nth[begin] + 1, len(columns)), np.float32)
        matrix[nth[begin:end] - nth[begin], column] = weights[code]  # a repeated word counts once
        matrix /= np.sqrt((matrix**2).sum(axis=1, keepdims=True))
        out[columns] += matrix.T @ (matrix @ directions[columns])
    out[-1] = len(starts)
    return out


def common_subsequence(words: list[int], positions: dict[int, int], length: int) -> int:
    """Length of the longest common subsequence; `positions` holds a bit for each place of a word in the item."""
    full = (1 << length) - 1
    row = full
    for word in words:
        match = row & positions.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return length - row.bit_count()


class _Search:
    """Finds items in a batch of documents."""

    def __init__(self, items: Items, rarity: np.ndarray, weights: np.ndarray, basis: np.ndarray, overlap: float) -> None:
        self.items, self.weights, self.basis, self.overlap = items, weights, basis, overlap
        self.positions, self.answers, vectors, lengths, owners = [], [], [], [], []
        for item, codes in enumerate(items.codes):
            where: dict[int, int] = {}
            for i, code in enumerate(codes.tolist()):
                where[code] = where.get(code, 0) | 1 << i
            self.positions.append(where)
            self.answers.append(set(sorted(where, key=lambda c: (-rarity[c], c))[: -(-len(where) // ANSWER_PART)]))
            # No passage is longer than the longest window, so a longer item is searched in pieces.
            for piece in np.array_split(codes, -(-len(codes) // (WINDOWS[-1] * STEP))):
                latent = (basis[items.place[piece]] * weights[piece, None]).sum(axis=0)
                vectors.append(latent / max(1e-9, float(np.sqrt((weights[piece] ** 2).sum()))))
                lengths.append(min(WINDOWS, key=lambda w: abs(w * STEP - len(piece))))
                owners.append(item)
        self.vectors, self.lengths, self.owners = np.array(vectors, np.float32), np.array(lengths), np.array(owners)
        # Seen through the latent space, a piece has this cosine with its own passage.
        self.least = LATENT_NEAR * (self.vectors**2).sum(axis=1)

    def find(self, codes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, float]]:
        """Best overlap per (row, item) that passes the word-by-word check."""
        steps = _steps(bounds)
        energy = self.weights[codes].astype(np.float64) ** 2
        known = self.items.place[codes] >= 0
        all_energy = np.bincount(steps.of_word, energy, len(steps.row))
        known_energy = np.bincount(steps.of_word[known], energy[known], len(steps.row))
        # A cosine is at most the root of the share of a passage's energy that lies in the items' words.
        passages = []
        for length in WINDOWS:
            at = np.arange(0, len(steps.row), max(1, length // 2))
            total = _window(all_energy, length)[at]
            open_ = (_window(known_energy, length)[at] >= NEAR**2 * total) & (total > 0)
            passages.append((length, at[open_], np.sqrt(total[open_]).astype(np.float32)))
        usable = known & (energy > 0)
        best: dict[tuple[int, int], float] = {}
        for low in range(0, len(steps.row), BLOCK_STEPS):
            parts = []
            for length, at, norm in passages:
                here = slice(*np.searchsorted(at, (low, low + BLOCK_STEPS)))
                parts.append((length, at[here], norm[here]))
            if any(len(at) for _, at, _ in parts):
                latent = self._latent(codes, steps, usable, low, parts)
                for step, length, item in self._candidates(latent, low, parts):
                    row = int(steps.row[step])
                    if best.get((row, item)) == 1.0:
                        continue
                    share = self._check(codes, bounds[row], bounds[row + 1], bounds[row] + steps.start[step], length, item)
                    if share > best.get((row, item), 0.0):
                        best[row, item] = share
        return [(row, item, share) for (row, item), share in best.items()]

    def _candidates(self, latent: np.ndarray, low: int, parts):
        """(step, length, item) of the passages close to an item or a piece of it."""
        for length, at, norm in parts:
            chosen = np.flatnonzero(self.lengths == length)
            if not len(chosen) or not len(at):
                continue
            sums = sum(latent[at - low + k] for k in range(length))
            for first in range(0, len(chosen), BLOCK_ITEMS):
                pieces = chosen[first : first + BLOCK_ITEMS]
                near = sums @ self.vectors[pieces].T >= self.least[pieces] * norm[:, None]
                for which, piece in zip(*np.nonzero(near), strict=True):
                    yield at[which], length, int(self.owners[pieces[piece]])

    def _latent(self, codes, steps: _Steps, usable: np.ndarray, low: int, parts) -> np.ndarray:
        """Latent sums of the steps from `low` on that the given passages cover, zero elsewhere."""
        covered = np.zeros(BLOCK_STEPS + WINDOWS[-1], bool)
        for length, at, _ in parts:
            for k in range(length):
                covered[at - low + k] = True
        latent = np.zeros((len(covered), self.basis.shape[1]), np.float32)
        first, last = np.searchsorted(steps.of_word, (low, low + len(covered)))
        words = first + np.flatnonzero(usable[first:last] & covered[steps.of_word[first:last] - low])
        if len(words):
            step = steps.of_word[words] - low
            fresh = np.append(True, step[1:] != step[:-1])
            nth = np.arange(len(step)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
            for k in range(STEP):  # no step twice in one assignment
                own = codes[words[nth == k]]
                latent[step[nth == k]] += self.basis[self.items.place[own]] * self.weights[own, None]
        return latent

    def _check(self, codes, first: int, end: int, start: int, length: int, item: int) -> float:
        size = len(self.items.codes[item])
        passage = codes[max(first, start - size) : min(end, start + length * STEP + size)].tolist()
        answers = self.answers[item]
        if 2 * len(answers.intersection(passage)) < len(answers):
            return 0.0
        share = common_subsequence(passage, self.positions[item], size) / size
        return share if share >= self.overlap else 0.0


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: float = 0.8, id_column: str = "doc_id", text_column: str = "text", group_items: int = GROUP_ITEMS
) -> DataFrame:
    """Documents that contain a benchmark item: `doc_id, item_id, overlap`, one row per such pair.

    `overlap` is the share of the item's words that the document repeats in order within one passage;
    pairs below the given share are no leaks. Case (A-Z), punctuation and line breaks do not matter.
    Null ids, null and empty texts and items without words take part in nothing; repeated ids give
    one row each time they match; without items or documents there are no rows. Any number of items can
    be searched: `group_items` of them at a time, each group reading the documents' word codes once.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where("doc_id is not null")
    found = texts.where("false").select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("overlap"))
    groups = -(-benchmark.count() // group_items)
    if not groups:
        return found
    coded = stored(word_codes(texts), "word-codes")
    rarity = inverse_frequencies(coded)
    for group in range(groups):
        items = load_items(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group))
        if items.ids:
            found = found.unionByName(_search_items(coded, items, rarity, overlap)) if groups > 1 else _search_items(coded, items, rarity, overlap)
    return found


def _search_items(coded: DataFrame, items: Items, rarity: np.ndarray, overlap: float) -> DataFrame:
    weights = search_weights(rarity, items)
    basis = latent_basis(coded, items, weights)

    def search(batches):
        finder = _Search(items, rarity, weights, basis, overlap)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                found = finder.find(*_codes_of(part))
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(ids[r]) for r, _, _ in found], pa.int64()), pa.array([items.ids[i] for _, i, _ in found], pa.int64()), pa.array([s for _, _, s in found], pa.float64())],
                    names=["doc_id", "item_id", "overlap"],
                )

    return coded.mapInArrow(search, "doc_id long, item_id long, overlap double")
