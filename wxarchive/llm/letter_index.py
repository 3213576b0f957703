"""An FM-index over a list of words: the words that differ from a pattern by one letter, found by suffix ranks.

The index holds the words one after the other, each between separators. A range of suffix ranks stands
for all places where what was matched so far occurs; one more letter in front narrows the range with a
single lookup. Words are stored backwards, so patterns are matched from their first letter on.
"""

from __future__ import annotations

import numpy as np

SEPARATOR = 1
BATCH = 4096


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, each followed by a separator, and where each word starts."""
    text = "".join(word + chr(SEPARATOR) for word in words)
    starts = np.concatenate([[0], np.cumsum([len(word) + 1 for word in words])]).astype(np.int64)
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64), starts


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of the text's rotations in sorted order, by doubling the compared length."""
    rank = np.unique(text, return_inverse=True)[1]
    length = 1
    while True:
        order = np.argsort(rank * len(text) + np.roll(rank, -length), kind="stable")
        pair = np.stack([rank[order], np.roll(rank, -length)[order]])
        fresh = np.concatenate([[0], np.cumsum((pair[:, 1:] != pair[:, :-1]).any(axis=0))])
        rank = np.empty_like(rank)
        rank[order] = fresh
        if fresh[-1] == len(text) - 1 or length >= len(text):
            return order
        length *= 2


class LetterIndex:
    """FM-index of distinct words without the separator character."""

    def __init__(self, words: list[str]) -> None:
        text, starts = _codes([word[::-1] for word in words])
        self.size = len(text)
        order = _suffix_order(text)
        self.before = text[order - 1]
        # Sorted (letter, rank) pairs: the place of a pair is the rank of the suffix that starts with that letter.
        self.steps = np.sort(self.before * (self.size + 1) + np.arange(self.size))
        self.letters = np.unique(text[text != SEPARATOR])
        # The word behind each suffix's separator; that of the last one is the first word.
        self.word_after = np.searchsorted(starts, order, side="right") % len(words)

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank ranges after one more letter; empty ones have low = high."""
        key = letter * (self.size + 1)
        return np.searchsorted(self.steps, key + low), np.searchsorted(self.steps, key + high)

    def _any_letter(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(range number, letter) of every letter that may extend a range: read off narrow ranges, tried on wide ones."""
        width = high - low
        narrow, wide = np.flatnonzero(width <= len(self.letters)), np.flatnonzero(width > len(self.letters))
        of = np.repeat(narrow, width[narrow])
        place = np.arange(len(of)) - np.repeat(np.cumsum(width[narrow]) - width[narrow], width[narrow]) + low[of]
        found = np.unique(np.stack([of, self.before[place]]), axis=1)
        found = found[:, found[1] != SEPARATOR]
        tried = np.stack([np.repeat(wide, len(self.letters)), np.tile(self.letters, len(wide))])
        return tuple(np.concatenate([found, tried], axis=1))

    def one_edit(self, patterns: list[str], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """(pattern number, word number) of all words that start with the first `exact` letters of a pattern
        and differ from it by one inserted, deleted or replaced letter behind them."""
        parts = [self._one_edit(patterns[i : i + BATCH], np.array(exact[i : i + BATCH]), i) for i in range(0, len(patterns), BATCH)]
        return tuple(np.concatenate(part) for part in zip(*parts, strict=True))

    def _one_edit(self, patterns: list[str], exact: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
        text, starts = _codes(patterns)
        ends = starts[1:] - 1
        # A state is (pattern, next place in its text, rank range). All words start behind a separator.
        pattern = np.arange(len(patterns))
        low, high = self.extend(np.full(len(patterns), SEPARATOR), np.zeros_like(pattern), np.full(len(patterns), self.size))
        clean = np.stack([pattern, starts[:-1], low, high])
        edited = np.zeros((4, 0), dtype=np.int64)
        found = []
        while clean.shape[1] or edited.shape[1]:
            edited = np.concatenate([edited, self._edits(clean[:, clean[1] - starts[clean[0]] >= exact[clean[0]]], text, ends)], axis=1)
            clean = self._match(clean[:, clean[1] < ends[clean[0]]], text)
            edited = self._match(edited, text)
            done = edited[1] > ends[edited[0]]
            found.append(edited[:, done])
            edited = edited[:, ~done]
        found = np.concatenate(found, axis=1)
        pairs = np.unique(np.stack([found[0] + offset, self.word_after[found[2]]]), axis=1)
        return pairs[0], pairs[1]

    def _match(self, states: np.ndarray, text: np.ndarray) -> np.ndarray:
        """States after the next letter of their pattern, without those that match nothing."""
        low, high = self.extend(text[states[1]], states[2], states[3])
        return np.stack([states[0], states[1] + 1, low, high])[:, low < high]

    def _edits(self, states: np.ndarray, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """States after one edit at the next place: a letter of the pattern skipped, replaced, or another one put before it."""
        inside = states[1] < ends[states[0]]
        skipped = states[:, inside] + np.array([[0], [1], [0], [0]])
        of, letter = self._any_letter(states[2], states[3])
        low, high = self.extend(letter, states[2][of], states[3][of])
        inserted = np.stack([states[0][of], states[1][of], low, high])
        replaced = (inserted + np.array([[0], [1], [0], [0]]))[:, inside[of] & (letter != text[states[1][of]])]
        edited = np.concatenate([skipped, inserted, replaced], axis=1)
        return edited[:, edited[2] < edited[3]]
