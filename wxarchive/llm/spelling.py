"""Spelling variants: rare words one letter away from a much more frequent word.

If two words differ by one letter, one half of the first stands unchanged in the second, at its start or
its end. So words are dealt to shards by the halves that they may share, and every shard matches
one half exactly and extends across the other with one error, in an FM-index of its words.
"""

from __future__ import annotations

import re
from collections import Counter
from math import ceil, log, log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxarchive.llm.letter_index import LetterIndex
from wxarchive.llm.storage import stored

LETTERS = "[a-zÀ-ÿ]+"
HELD_WORDS = 500_000
SHARD_WORDS = 100_000


def count_words(docs: DataFrame, text_column: str = "text", min_letters: int = 6) -> DataFrame:
    """`word, n`: occurrences of every run of letters, A-Z in lower case, with at least `min_letters`.

    Words are counted within tasks first, so a frequent word costs each of them a few rows.
    """

    def count(batches):
        letters, counts = re.compile(LETTERS), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(letters.findall((text or "").encode().lower().decode()))
                if len(counts) >= HELD_WORDS:
                    yield _counted(counts, min_letters)
                    counts.clear()
        yield _counted(counts, min_letters)

    counted = docs.select(F.col(text_column).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter, min_letters: int) -> pa.RecordBatch:
    kept = [(word, n) for word, n in counts.items() if len(word) >= min_letters]
    return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Pairs of words that differ by exactly one inserted, deleted or replaced letter: `word, near, near_n`.

    `words` has distinct `word` and their `n`; every pair comes in both directions. A shard's index
    holds about `shard_words` words. When more words share one half, they are spread over several
    shards and each of these is asked.
    """
    size = F.length("word")

    def filed(halves) -> DataFrame:
        """Words once for every half that `halves` lists as (backwards, length)."""
        rows = words.select("word", "n", F.explode(halves).alias("half")).select("word", "n", "half.*")
        oriented = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
        return rows.withColumn("start", F.substring(oriented, F.lit(1), F.col("length")))

    def half(backwards: bool, length) -> Column:
        return F.struct(F.lit(backwards).alias("backwards"), length.cast("int").alias("length"))

    # A word of n letters asks with its first floor(n / 2) letters and its last ceil(n / 2); it is found by words of n - 1 to n + 1.
    asked = filed(F.array(half(False, F.floor(size / 2)), half(True, F.ceil(size / 2))))
    reachable = [half(back, F.floor((size + shift) / 2)) for back, shifts in ((False, (-1, 0, 1)), (True, (0, 1, 2))) for shift in shifts]
    held = filed(F.array_distinct(F.array(*reachable)))
    key = ["backwards", "start"]
    crowded = held.groupBy(*key).count().where(F.col("count") > shard_words).select(*key, F.ceil(F.col("count") / shard_words).cast("int").alias("parts"))
    crowded = stored(crowded, "crowded-halves")
    shards = max(1, ceil(4 * words.count() / shard_words))
    shard = F.pmod(F.xxhash64(*key, "part"), F.lit(shards)).alias("shard")
    parts = F.coalesce("parts", F.lit(1))
    held = held.join(crowded, key, "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
    asked = asked.join(crowded, key, "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    held = held.select("backwards", shard, "word", "n").distinct()
    asked = asked.select("backwards", shard, F.col("word").alias("pattern"), "length")

    def search(asking: pa.Table, block: pa.Table) -> pa.Table:
        pairs = ([], [], [])
        if len(asking) and len(block):
            patterns, exact = asking["pattern"].to_pylist(), asking["length"].to_pylist()
            kept, counts = block["word"].to_pylist(), block["n"].to_pylist()
            backwards = block["backwards"][0].as_py()
            turn = slice(None, None, -1 if backwards else 1)
            index = LetterIndex([word[turn] for word in kept])
            for i, j in zip(*index.one_edit([word[turn] for word in patterns], exact), strict=True):
                word, near = patterns[i], kept[j]
                # A pair that also shares the first half is found by the forward search.
                if not (backwards and near.startswith(word[: len(word) // 2])):
                    for column, value in zip(pairs, (word, near, counts[j]), strict=True):
                        column.append(value)
        return pa.table({"word": pa.array(pairs[0], pa.string()), "near": pa.array(pairs[1], pa.string()), "near_n": pa.array(pairs[2], pa.int64())})

    cell = ["backwards", "shard"]
    return asked.groupBy(*cell).cogroup(held.groupBy(*cell)).applyInArrow(search, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, text_column: str = "text", min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent enough word with its likely intended form: `word, form, root, n, n_near, form_n`.

    Words are runs of Latin letters with A-Z in lower case, at least `min_letters` long and found
    `min_count` times or more. `n_near` counts the words one letter away. The most frequent of them (of
    equals, the first in code-point order) is the word's form if it is at least `ratio` times as frequent as
    the word; else form and form_n are null. `root` follows the forms to the last one. Null and empty
    texts have no words, and an empty table gives no rows.
    """
    words = stored(count_words(docs, text_column, min_letters).where(F.col("n") >= min_count), "words")
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("top"))
    top = nearest.select("word", "n_near", F.col("top.near").alias("form"), (-F.col("top.col1")).alias("form_n"))
    frequent = F.col("form_n") >= ratio * F.col("n")
    words = words.join(top, "word", "left").select(
        "word",
        F.when(frequent, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("form_n")).alias("form_n"),
    )
    words = stored(words, "word-forms")
    return words.join(_roots(words, min_count, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(words: DataFrame, min_count: int, ratio: int) -> DataFrame:
    """The last form of every word that has one: `word, root`.

    Each form is `ratio` times as frequent as its word, so the greatest count bounds the length of
    a chain, and every round doubles the steps taken.
    """
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or min_count
    longest = max(1.0, log(most / min_count, ratio))
    for _ in range(ceil(log2(longest)) + 1):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return roots
