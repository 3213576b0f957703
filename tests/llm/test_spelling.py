"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wxarchive.llm.letter_index import LetterIndex
from wxarchive.llm.spelling import near_words, spelling_variants


def _differ_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _made_up_words(letters: str, count: int, longest: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return sorted({"".join(draw.choices(letters, k=draw.randint(1, longest))) for _ in range(count)})


@pytest.mark.parametrize("seed", range(12))
def test_index_finds_every_word_one_edit_away(seed):
    words = _made_up_words("abé", 10 + 20 * seed, 7, seed)
    found = LetterIndex(words).one_edit(words, [len(word) // 2 for word in words])
    expected = {(a, b) for a in words for b in words if _differ_by_one(a, b) and b.startswith(a[: len(a) // 2])}
    assert sorted((words[i], words[j]) for i, j in zip(*found, strict=True)) == sorted(expected)


@pytest.mark.parametrize("shard_words", [10, 100_000])
def test_near_words_survive_crowded_halves(spark, shard_words):
    """With small shards, words that share a half lie in several of them."""
    words = _made_up_words("ab", 400, 9, 3)
    table = spark.createDataFrame([(word, len(word)) for word in words], "word string, n long")
    found = [tuple(row) for row in near_words(table, shard_words).collect()]
    assert sorted(found) == sorted((a, b, len(b)) for a in words for b in words if _differ_by_one(a, b))


def _expected(texts, min_count=5, ratio=5):
    """Forms and roots in plain Python."""
    runs = Counter(run for text in texts for run in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))
    words = {word: n for word, n in runs.items() if len(word) >= 6 and n >= min_count}
    form, near = {}, {}
    for word in words:
        others = sorted((o for o in words if _differ_by_one(word, o)), key=lambda o: (-words[o], o))
        near[word] = len(others)
        form[word] = others[0] if others and words[others[0]] >= ratio * words[word] else None
    rows = []
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, n, near[word], words.get(form[word])))
    return rows


def test_forms_and_roots_equal_plain_python(spark, documents):
    """Made-up misspellings: a chain of ever rarer forms, ties, accents and words that are too rare or too short."""
    counts = {"weather": 2000, "wether": 300, "wethr": 900, "wethers": 50, "wethersq": 6, "Élèves": 30, "élèves": 7, "station": 50, "stations": 50}
    counts |= {"stationx": 10, "stattion": 4, "short": 99, "shorts": 7, "QUALITY": 25, "quality": 10, "qualty": 7, "×÷×÷×÷": 5, "a" * 3000: 5, "a" * 3001: 26}
    texts = [f"{word}, " * count for word, count in counts.items()]
    table = documents([*enumerate(texts), (900, None), (901, ""), (901, "12 -- 34"), (None, "weather")])
    found = spelling_variants(table)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_expected([*texts, "weather"]), key=str)


def test_no_words(spark, documents):
    assert spelling_variants(documents([])).collect() == []
    assert spelling_variants(documents([(1, None), (2, "a b c")])).collect() == []
