"""Exact and near duplicates against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from wxarchive.llm.components import connected_components
from wxarchive.llm.exact_dedup import exact_duplicates, merge_runs
from wxarchive.llm.near_dedup import _links_in_block, near_duplicates
from wxarchive.llm.words import hash_words, text_buffer


def folded(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def test_exact_groups(spark, documents):
    rows = [(1, "Same Text"), (5, "same text"), (3, "SAME TEXT"), (4, "other"), (6, None), (7, ""), (8, "É"), (9, "é"), (10, "x" * 200_000), (None, "same text")]
    found = {r.doc_id: r for r in exact_duplicates(documents(rows)).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        equal = [i for i, other in rows if folded(other) == folded(text)]
        keep = max(i for i in equal if i is not None)
        row = found[doc_id]
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(equal), doc_id == keep)
        assert row.text_sha256 == hashlib.sha256(folded(text).encode()).hexdigest()


def test_exact_keeps_one_of_repeated_rows_and_takes_empty_tables(spark, documents):
    assert sum(r.kept for r in exact_duplicates(documents([(1, "a"), (1, "a"), (1, "b")])).collect()) == 2
    assert exact_duplicates(documents([])).collect() == []


def test_runs_merge_over_several_rounds(spark):
    runs = spark.range(1000).selectExpr("binary(string(id % 7)) digest", "1L n_bytes", "int(id % 90) run", "id doc_id", "id row")
    merged = {bytes(r.digest): (r.keep.doc_id, r.group_size) for r in merge_runs(runs, fan_in=3).collect()}
    assert merged == {str(k).encode(): (max(range(k, 1000, 7)), len(range(k, 1000, 7))) for k in range(7)}


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows, percent=85):
    sets = {i: shingle_set(text) for i, text in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def test_near_groups_match_brute_force(spark, documents):
    draw = random.Random(3)
    base = [f"w{draw.randrange(10**6)}" for _ in range(300)]
    rows = [(0, " ".join(base)), (1, None), (2, ""), (3, " \n\t"), (4, "two words"), (5, "Two  Words"), (6, "a b c d e"), (7, "a b c d f")]
    for i in range(10, 130):  # copies of one text with few to many words changed
        words = list(base)
        for k in draw.sample(range(300), draw.randrange(0, 16)):
            words[k] = f"n{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(200 + i, " ".join(f"u{draw.randrange(50)}" for _ in range(40))) for i in range(60)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(rows)).collect()}
    assert found == brute_components(rows)


def test_near_handles_repeated_and_missing_ids(spark, documents):
    found = near_duplicates(documents([(3, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")])).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in found) == [(-1, None, True), (2, 2, True), (3, 2, False), (3, 2, False)]
    assert near_duplicates(documents([])).collect() == []


def test_links_in_block_skip_connected_pairs_and_keep_sides_apart():
    tokens = [np.arange(shift, 100 + shift, dtype=np.uint64) for shift in (0, 1, 2, 50)]
    sketches = np.zeros((4, 8), np.uint64)
    ids, components = np.arange(4), np.array([0, 0, 2, 3])
    assert _links_in_block(ids, np.zeros(4, int), components, sketches, tokens, 85) == [(0, 2), (1, 2)]
    assert _links_in_block(ids, np.array([0, 1, 1, 0]), components, sketches, tokens, 85) == [(0, 2)]


@pytest.mark.parametrize("links", [[], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 30)] + [(50, 60), (60, 55)]])
def test_components(spark, links):
    frame = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in connected_components(frame).collect()}
    assert found == {n: (0 if n < 50 else 50) for pair in links for n in pair}


def test_word_hashes_follow_words():
    import pyarrow as pa

    texts = ["Ab ab\tAB", None, "", " x ", "ab" + "y" * 100, "ünï ab"]
    words = hash_words(*text_buffer(pa.array(texts)))
    counts = np.diff(words.bounds).tolist()
    assert counts == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert len(set(words.hashes[:3].tolist())) == 1 and words.hashes[0] == words.hashes[-1] != words.hashes[3]
