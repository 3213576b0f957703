"""Stages of the corpus pipeline, on documents made up for the tests."""

from __future__ import annotations

import struct

from tokenizers import Tokenizer

import corpus_pipeline
from wxarchive.llm.near_dedup import SAMPLES, band_rows


def ids(frame):
    return sorted((r.doc_id for r in frame.collect()), key=lambda i: (i is None, i))


def test_near_copies_from_80_percent_on_are_dropped(spark, documents):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    rows = [(1, " ".join(words)), (2, " ".join(words[:86])), (3, " ".join(f"v{i}" for i in range(104))), (4, " ".join(f"v{i}" for i in range(82)))]
    # Document 2 shares 82 % with document 1, document 4 only 78 % with document 3.
    assert ids(corpus_pipeline.drop_near_copies(spark, documents(rows), "")) == [1, 3, 4]


def test_bands_fit_the_similarity():
    assert [band_rows(percent) for percent in (85, 80)] == [5, 4]
    assert all((1 - (p / 100) ** band_rows(p)) ** (SAMPLES // band_rows(p)) <= 1e-6 for p in range(20, 100))


def test_repeated_and_missing_ids_lose_no_document(spark, documents, tmp_path):
    def left(stage, rows):
        found = stage(spark, documents(rows), str(tmp_path))
        assert found.columns == documents([]).columns
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)

    rows = [(1, "same"), (1, "same"), (2, "b c"), (2, "other"), (3, "b c"), (4, "Case"), (4, "case"), (None, "x"), (None, "x"), (None, "b c")]
    kept = left(corpus_pipeline.drop_exact_copies, rows)
    assert [(i, text.lower()) for i, text in kept] == [(1, "same"), (2, "other"), (3, "b c"), (4, "case"), (None, "x")]

    long, item, clean = (" ".join(f"{stem}{i}" for i in range(60)) for stem in "wqd")
    near = [(5, long), (5, long), (5, clean), (7, long + " end"), (None, long + " more")]
    assert left(corpus_pipeline.drop_near_copies, near) == sorted([(5, long), (5, clean)])

    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaks = [(8, item), (8, clean), (9, long), (9, long), (None, item)]
    assert left(corpus_pipeline.drop_benchmark_leaks, leaks) == [(8, clean), (9, long), (9, long)]


def test_columns_keep_their_values_where_ids_repeat(spark):
    rows = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (2, "c", 6)], "doc_id long, text string, doc_id_row int")
    found = corpus_pipeline.drop_exact_copies(spark, rows, "")
    assert found.columns == rows.columns
    assert sorted(map(tuple, found.collect())) == [(1, "a b", 5), (2, "c", 6)]


def test_quality_stage_keeps_good_texts(spark, documents, tmp_path):
    """Made-up texts: sentences are good, strings of symbols are poor; half of them are labelled."""
    good = [(i, f"The weather of day {i} was fair, and station {i % 7} reported it on time.") for i in range(0, 200, 2)]
    poor = [(i, f"$$ {i} ### %% {i} @@ !! " * 3) for i in range(1, 200, 2)]
    labels = [(i, int(i % 2 == 0), 0) for i in range(100)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.filter_quality(spark, documents(good + poor), str(tmp_path))
    assert found.columns == documents([]).columns
    assert ids(found) == [i for i, _ in good]


def test_token_stage_encodes_what_is_left(spark, documents, tokenizer_dir):
    found = corpus_pipeline.encode_texts(spark, documents([(1, "Hello world"), (2, None), (3, "")]), "").collect()
    tokens = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json")).encode("Hello world").ids
    assert {r.doc_id: list(struct.unpack(f"<{len(r.ids) // 4}I", r.ids)) for r in found} == {1: tokens, 2: [], 3: []}
