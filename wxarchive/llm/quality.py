"""Text quality by Bradley-Terry ranking.

The model gives every text a worth such that the chance of one text being the better of two is the
logistic function of their difference in worth. It is learned from all pairs of a good and a poor
text by logistic loss on the differences of their features. Pairs are never listed: texts of nearly the
same worth lose or win alike, so each step sums the features of every class in narrow bins of worth and
compares the bins. A quantile of the learned worths divides the classes; scores are scaled so that this
quantile has the score `THRESHOLD`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.storage import stored
from wxarchive.llm.sums import add_up
from wxarchive.llm.words import BLOCK_BYTES, distinct, hash_words, text_buffer

THRESHOLD = 0.3
BINS = 512  # of worth
RIDGE = 1e-3

_UPPER, _LOWER, _DIGIT, _STOP, _SYMBOL, _SPACE, _OTHER = range(7)
_CLASS = np.full(256, _OTHER, np.uint8)
_CLASS[:128] = _SYMBOL
for _kind, _chars in ((_UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (_LOWER, b"abcdefghijklmnopqrstuvwxyz"), (_DIGIT, b"0123456789"), (_STOP, b".,;:?'\"()-"), (_SPACE, b" \t\n\v\f\r")):
    _CLASS[list(_chars)] = _kind
FEATURES = ("upper", "digits", "stops", "symbols", "spaces", "other", "repeated", "distinct", "length", "word_length")


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of character classes and of repeated words, and lengths: one row per text, zeros for an empty one."""
    raw, offsets = text_buffer(texts)
    out = np.zeros((len(texts), len(FEATURES)))
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1)
        out[first:last] = _block_features(raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
    return out


def _block_features(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    out = np.zeros((len(offsets) - 1, len(FEATURES)))
    size = np.diff(offsets)
    some = np.flatnonzero(size)
    if not len(some):
        return out
    classes = _CLASS[raw]
    share = {k: np.add.reduceat(classes == k, offsets[:-1][some], dtype=np.int64) for k in range(7)}
    words = hash_words(raw, offsets)
    count = np.diff(words.bounds)[some]
    again = np.zeros(len(words.hashes) + 1, np.int64)
    again[1:-1] = np.cumsum(words.hashes[1:] == words.hashes[:-1]) if len(words.hashes) > 1 else 0
    again[-1] = again[-2] if len(again) > 1 else 0
    ends = words.bounds
    # Repeats between a text's own neighbouring words: those up to its last word less those up to its first.
    repeated = np.where(count > 1, again[np.maximum(ends[1:][some] - 1, 0)] - again[ends[:-1][some]], 0)
    fresh = np.diff(distinct(words).bounds)[some]
    letters = np.maximum(share[_UPPER] + share[_LOWER], 1)
    length = size[some]
    out[some] = np.stack(
        [
            share[_UPPER] / letters,
            *(np.sqrt(share[k] / length) for k in (_DIGIT, _STOP, _SYMBOL, _SPACE, _OTHER)),
            repeated / np.maximum(count, 1),
            fresh / np.maximum(count, 1),
            np.log1p(count) / 10,
            np.log1p(length / np.maximum(count, 1)),
        ],
        axis=1,
    )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardised features, and the scaling from worth to score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    divide: float
    slope: float

    def score(self, features: np.ndarray) -> np.ndarray:
        worth = (features - self.mean) / self.scale @ self.weights
        offset = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(self.slope * (worth - self.divide) + offset, -50, 50)))


def _features_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(len(batch), len(FEATURES))


def fit_ranking(rows: DataFrame) -> QualityModel:
    """Learn from all `rows` (`good, features`); with one class only, every text scores just above the threshold."""
    size = len(FEATURES)

    def moments(batch):
        values, good = _features_of(batch), batch.column("good").to_numpy(zero_copy_only=False)
        return np.stack([np.append([good.sum()], values.sum(axis=0)), np.append([len(good)], (values**2).sum(axis=0))])

    (better, *total), (count, *squares) = add_up(rows, moments, np.zeros((2, 1 + size)))
    mean = np.array(total) / max(1, count)
    scale = np.sqrt(np.maximum(np.array(squares) / max(1, count) - mean**2, 0)) + 1e-6 if count else np.ones(size)
    if not 0 < better < count:
        return QualityModel(mean, scale, np.zeros(size), -1e-6, 1.0)
    weights = np.zeros(size)
    for _ in range(25):  # Newton steps on the mean logistic loss of all pairs
        slope, curve = _pair_loss(_worth_bins(rows, mean, scale, weights), weights)
        step = np.linalg.solve(curve + RIDGE * np.eye(size), slope + RIDGE * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break

    def worth(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array((_features_of(batch) - mean) / scale @ weights)], names=["worth"])

    # The worths next to the border between as many texts as there are poor ones and the others.
    border = [(count - better + side) / count for side in (-0.5, 0.5)]
    found = rows.mapInArrow(worth, "worth double").agg(F.percentile_approx("worth", border, 100_000).alias("sides"), F.stddev_pop("worth").alias("spread")).first()
    return QualityModel(mean, scale, weights, sum(found["sides"]) / 2, 4.0 / (found["spread"] or 1.0))


def _worth_bins(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sums over the texts of each class (poor, good) and bin of worth: number, features, products of two features."""
    size = len(weights)

    def sums(batch):
        z = (_features_of(batch) - mean) / scale
        # The logistic function squeezes the endless range of worths into BINS.
        bins = np.minimum((BINS / (1 + np.exp(-np.clip(z @ weights, -50, 50) / 4))).astype(np.int64), BINS - 1)
        key = bins + BINS * batch.column("good").to_numpy(zero_copy_only=False)
        order = np.argsort(key, kind="stable")
        z, key = z[order], key[order]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        out = np.zeros((2 * BINS, 1 + size + size * size))
        if len(key):
            terms = np.hstack([np.ones((len(z), 1)), z, (z[:, :, None] * z[:, None, :]).reshape(len(z), -1)])
            out[key[starts]] = np.add.reduceat(terms, starts, axis=0)
        return out

    return add_up(rows, sums, np.zeros((2 * BINS, 1 + size + size * size)))


def _pair_loss(bins: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the mean logistic loss over all pairs of a good and a poor text."""
    size = len(weights)
    (n_poor, poor, poor_squares), (n_good, good, good_squares) = (
        (part[:, 0], part[:, 1 : 1 + size], part[:, 1 + size :]) for part in (half[half[:, 0] > 0] for half in (bins[:BINS], bins[BINS:]))
    )
    gap = (good @ weights / n_good)[:, None] - (poor @ weights / n_poor)[None, :]
    won = 1 / (1 + np.exp(-np.clip(gap, -50, 50)))
    lost, unsure, pairs = won - 1, won * (1 - won), n_good.sum() * n_poor.sum()
    slope = (lost @ n_poor @ good - n_good @ lost @ poor) / pairs
    mixed = good.T @ unsure @ poor
    curve = (unsure @ n_poor @ good_squares + n_good @ unsure @ poor_squares).reshape(size, size) - mixed - mixed.T
    return slope, curve / pairs


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all labelled rows of `docs`.

    Rows whose CRC-32 of the id as text is divisible by 5 are held out and never used.
    """
    usable = F.crc32(F.col("doc_id").cast("string")) % 5 != 0
    marked = labels.where(usable & F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 1).alias("good"))

    def features(batches):
        for batch in batches:
            values = pa.array(text_features(batch.column("text")).ravel())
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, values)], names=["doc_id", "features"])

    # Features are small beside the texts, so they are what meets the labels.
    rows = docs.where(usable).select("doc_id", "text")
    known = rows.mapInArrow(features, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, features array<double>")
    return fit_ranking(stored(known.join(marked, "doc_id").select("good", "features"), "quality-features"))


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text: `doc_id, held_out, score, predicted`.

    Only the text counts. Null and empty texts have all features zero and are scored like any
    other; repeated rows stay repeated, and a null id counts as not held out.
    """

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(text_features(batch.column("text"))))], names=["doc_id", "score"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    scored = rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """The rows of `docs`, all columns, whose text scores at least the threshold."""

    def keep(batches):
        for batch in batches:
            good = model.score(text_features(batch.column(text_column))) >= THRESHOLD
            yield batch.filter(pa.array(good))

    return docs.mapInArrow(keep, docs.schema)
