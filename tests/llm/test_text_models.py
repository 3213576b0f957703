"""Main text, quality, benchmark leaks, languages and chat logs, on content made up for the tests."""

from __future__ import annotations

import itertools
import math
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from wxarchive.llm.chat import render_conversations
from wxarchive.llm.decontamination import common_subsequence, find_leaks, latent_basis, load_items, word_codes
from wxarchive.llm import language
from wxarchive.llm.language import identify_languages
from wxarchive.llm.main_text import extract_main_text, main_text, minimum_cut
from wxarchive.llm.quality import RIDGE, keep_good, score_quality, text_features, train_quality

LONG = "This is a paragraph of the story that is long enough for anybody to take it for content, no matter how they look at it."
PAGE = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body class="has-comments">
<div id="cookie-notice"><p>We use cookies to make this site better for everyone who visits it, which takes a while to explain.</p></div>
<header><h1>Site name</h1></header><nav><ul><li><a href=/a>Home</a></li></ul></nav><script>var s = "</p><p>no</p>";</script>
<div class="post-content"><h1>Title &amp; more</h1><p>{LONG}<p>Short   <b>one</b>.</p><ul><li>Item</li></ul><p>{LONG}</p></div>
<div class="sidebar"><a href=/b>More</a></div><div id="comments"><article><p>{LONG} says a reader.</p></article></div>
<form><label>Mail</label><input></form><footer>(c) Site</footer></body></html>"""


def test_main_text_leaves_out_the_rest_of_a_page():
    assert main_text(PAGE) == "\n\n".join(["Title & more", LONG, "Short one.", "Item", LONG])


def test_main_text_of_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>"), (4, "u", f"<article><p>{LONG}<br>a &lt; b"), (4, "u", "no tags < 3"), (5, "u", "<a href='x" * 3000)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found[:4]] == ["", "", "", f"{LONG} a < b"]
    assert len(found) == 6 and all(r.n_chars == len(r.text) for r in found)


def test_minimum_cut_is_minimal():
    draw = random.Random(5)
    for _ in range(60):
        n = draw.randrange(1, 8)
        own = [draw.uniform(-2, 2) for _ in range(n)]
        ties = [{} for _ in range(n)]
        for i, j in itertools.combinations(range(n), 2):
            if draw.random() < 0.6:
                ties[i][j] = ties[j][i] = draw.uniform(0, 2)

        def cost(label):
            cut = sum(c for i, t in enumerate(ties) for j, c in t.items() if i < j and label[i] != label[j])
            return cut + sum(abs(c) for c, kept in zip(own, label, strict=True) if (c > 0) != kept)

        assert cost(minimum_cut(own, ties)) == pytest.approx(min(map(cost, itertools.product([True, False], repeat=n))))


def words(draw, count, stem="w"):
    return [f"{stem}{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}" for _ in range(count)]


def test_quality_ranks_held_out_texts(spark, documents):
    draw = random.Random(1)
    good = [(i, " ".join(words(draw, draw.randrange(5, 60))) + ".") for i in range(0, 400, 2)]
    poor = [(i, " ".join(f"{w}$$$" for w in words(draw, draw.randrange(5, 60)))) for i in range(1, 400, 2)]
    docs = documents(good + poor + [(900, None), (901, ""), (None, "a b")])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)] + [(900, None)], "doc_id long, quality int")
    model = train_quality(docs, labels)
    found = score_quality(docs, model).collect()
    assert len(found) == 403 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    held = [r for r in found if r.doc_id is not None and r.doc_id < 400 and r.held_out]
    assert held and all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in held)
    assert sum(r.predicted == 1 - r.doc_id % 2 for r in held) >= 0.95 * len(held)
    kept = keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted for r in found)


def test_quality_learns_from_every_pair(spark, documents):
    """Made-up texts of two overlapping kinds: no pair of a good and a poor one may be left out."""
    draw = random.Random(4)
    texts = [" ".join(w + "$" * (draw.random() < (0.5 if i % 3 else 0.3)) for w in words(draw, draw.randrange(3, 40))) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(900)], "doc_id long, quality int")
    model = train_quality(documents(list(enumerate(texts))), labels)
    used = [i for i in range(900) if zlib.crc32(str(i).encode()) % 5]
    features = text_features(pa.array([texts[i] for i in used]))
    good = np.array([i % 3 == 0 for i in used])
    assert model.mean == pytest.approx(features.mean(axis=0))
    z = (features - model.mean) / model.scale
    gap = (z[good][:, None] - z[~good][None]).reshape(-1, z.shape[1])
    slope = gap.T @ (1 / (1 + np.exp(-gap @ model.weights)) - 1) / len(gap) + RIDGE * model.weights
    assert np.abs(slope).max() < 1e-4
    above = z @ model.weights - model.divide
    assert (above < -1e-9).sum() <= (~good).sum() <= (above < 1e-9).sum()


def test_quality_without_labels_accepts_all(spark, documents):
    docs = documents([(1, "a"), (2, None)])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.predicted for r in score_quality(docs, train_quality(docs, none)).collect()] == [1, 1]
    assert score_quality(documents([]), train_quality(documents([]), none)).collect() == []


def test_subsequence_length():
    item = [1, 2, 3, 2, 5]
    places = {w: sum(1 << i for i, x in enumerate(item) if x == w) for w in item}
    assert [common_subsequence(text, places, 5) for text in ([], [1, 2, 3, 2, 5], [9, 2, 9, 5, 1], [5, 2, 3, 2, 1])] == [0, 5, 2, 3]


def test_leaks_are_found_also_when_reworded(spark, documents):
    draw = random.Random(9)
    items = [words(draw, n, "q") for n in (16, 30, 45, 60, 30)]
    rows = [(i, " ".join(words(draw, 200, "d"))) for i in range(300)] + [(800, None), (801, ""), (None, " ".join(items[0]))]
    planted = {(300 + k, k % 5) for k in range(20)}
    for doc_id, k in planted:
        passage = list(items[k])
        if doc_id % 2:  # reworded: one word of twelve replaced
            passage[3::12] = ["other"] * len(passage[3::12])
        text = words(draw, draw.randrange(0, 150), "d") + [w.capitalize() + "," for w in passage] + words(draw, draw.randrange(0, 150), "d")
        rows.append((doc_id, "\n".join(text)))
    rows.append((700, " ".join(items[1][:12] + words(draw, 50, "d"))))  # less than half of an item
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(98, None), (99, "")], "item_id long, text string")
    found = find_leaks(documents(rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert sorted(find_leaks(documents(rows), benchmark, group_items=20).collect()) == sorted(found)
    assert find_leaks(documents(rows), benchmark.where("item_id > 90")).collect() == []
    assert find_leaks(documents([]), benchmark).collect() == []


def test_all_documents_shape_the_latent_space(spark):
    """Which ids the documents have must not matter, however many there are."""
    vocabulary = [f"w{i}" for i in range(90)]
    items = load_items(spark.createDataFrame([(0, " ".join(vocabulary))], "item_id long, text string"))
    word = "concat('w', pmod(xxhash64(id, {}), 40 + pmod(id, 50)))"
    texts = spark.range(40_000).selectExpr("id as doc_id", "concat_ws(' ', " + ", ".join(word.format(k) for k in range(12)) + ") as text")
    one, other = (latent_basis(word_codes(docs), items, np.ones(1 << 16, np.float32), rank=4) for docs in (texts, texts.selectExpr("doc_id + 7 as doc_id", "text")))
    assert np.abs(one @ one.T - other @ other.T).max() < 1e-3


@pytest.mark.parametrize(("size", "leaked"), [(600, 300), (600, 600), (3, 1), (3, 3), (1, 1)])
def test_leaks_are_found_in_many_documents_and_in_small_tables(spark, documents, size, leaked):
    draw = random.Random(5)
    items = [words(draw, n, "q") for n in (24, 40)]
    rows = []
    for i in range(size):
        around = [words(draw, draw.randrange(0, 60), "d") for _ in range(2)]
        rows.append((i, " ".join(around[0] + (items[i % 2] if i < leaked else []) + around[1])))
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents(rows), benchmark).collect()} == {(i, i % 2) for i in range(leaked)}


def test_long_items_are_found_whole_and_reworded(spark, documents):
    draw = random.Random(6)
    items = [words(draw, n, "q") for n in (65, 350, 1500)]
    reworded = [["other" if i % 12 == 3 else w for i, w in enumerate(item)] for item in items]
    halves = [item[: len(item) // 2] for item in items]
    rows = [(i, " ".join(words(draw, 90, "d") + text + words(draw, 90, "d"))) for i, text in enumerate(items + reworded + halves)]
    rows += [(i, " ".join(words(draw, 200, "d"))) for i in range(100, 300)]
    benchmark = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents(rows), benchmark).collect()} == {(i, i % 3) for i in range(6)}


def test_languages_fuse_text_markup_and_host(spark):
    text = {"en": "the cat and the dog with the other thing", "de": "der hund und die katze mit dem anderen ding"}
    docs = spark.createDataFrame([(t, lang) for lang, t in text.items()] * 5 + [(None, "en"), ("x", None)], "text string, lang string")
    page = '<html lang="{}"><body><article><p>{}</p></article></body></html>'
    rows = [(i, f"http://a.{s}/p", page.format(lang, text[lang])) for i, (s, lang) in enumerate([("uk", "en"), ("de", "de")] * 10)]
    rows += [(50, "http://a.de/p", '<html lang="de"></html>'), (51, None, None), (52, "http://a.uk/p", page.format("de", text["en"]))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in identify_languages(pages, docs).collect()}
    assert len(found) == len(rows) and all(0 < r.probability <= 1 for r in found.values())
    assert [found[i].lang for i in (0, 1, 50, 52)] == ["en", "de", "de", "en"]
    assert identify_languages(pages, docs.limit(0)).where("lang is not null").count() == 0
    assert identify_languages(pages.limit(0), docs).collect() == []


def test_host_priors_lean_on_their_site(spark):
    # Made-up hosts: a site with three hosts, one of them new to us; a site that is its own host; pages without text or address.
    pages = [("a.x.org", 0)] * 30 + [("b.x.org", 0)] * 5 + [("b.x.org", 1)] * 5 + [("c.x.org", None)] + [("y.org", 1)] * 8 + [("", 1), ("", None)]
    found = {r.host: [math.exp(x) for x in r.host_log] for r in language._host_priors(spark.createDataFrame(pages, "host string, best int"), ["de", "en"]).collect()}

    def shares(name, towards):
        own = [best for host, best in pages if best is not None and (host == name or host.endswith("." + name))]
        return [(own.count(i) + 10 * towards[i]) / (len(own) + 10) for i in (0, 1)]

    whole = [36 / 51, 15 / 51]
    site = shares("x.org", whole)
    expected = {host: shares(host, site) for host in ("a.x.org", "b.x.org", "c.x.org")} | {"y.org": shares("y.org", whole)}
    assert found.keys() == expected.keys() | {""}
    assert all(found[host] == pytest.approx(prior) for host, prior in expected.items())
    assert found["c.x.org"] == pytest.approx(site) and sum(found[""]) == pytest.approx(1)


def test_long_texts_are_counted_in_blocks():
    text = bytes(random.Random(3).randrange(32, 127) for _ in range(2 * language.BLOCK_BYTES + 1))
    totals = language._trigram_totals(np.frombuffer(text, "uint8"))
    assert totals.sum() == len(text) - 2
    assert (totals == np.bincount(language._trigrams(np.frombuffer(text, "uint8")), minlength=language.TRIGRAMS)).all()
    assert [language._trigram_totals(np.frombuffer(t, "uint8")).sum() for t in (b"", b"ab", b"abc")] == [0, 0, 1]


def test_chat_keeps_maximal_conversations(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "x")]
    logs = {1: turns[:2], 2: turns, 3: turns[:1], 4: turns, 5: [("user", "bye")], 6: turns[:1] + [("assistant", "other")]}
    long = [("user" if i % 2 == 0 else "assistant", str(i)) for i in range(150)]
    logs |= {7: long, 8: long[:70], 9: [*long[:70], ("user", "new")]}
    rows = [(c, i, role, text) for c, log in logs.items() for i, (role, text) in enumerate(log)]
    rows += [(2, 0, "user", "hi"), (None, 0, "user", "lost"), (10, None, "user", "late"), (10, 0, "user", "first")]
    found = render_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id for r in found} == {2, 5, 6, 7, 9, 10}
    assert len(found) == 6 and {r.part for r in found} == {0}
    text = {r.conv_id: r.text for r in found}
    assert text[2] == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\n\n<|unknown|>\nx\n"
    assert text[7] == "".join(f"<|{role}|>\n{t}\n" for role, t in long)
    assert text[10] == "<|user|>\nfirst\n<|user|>\nlate\n"
    assert {r.conv_id: r.n_turns for r in found}[7] == 150


def test_chat_equals_plain_python(spark):
    """Made-up logs that share many beginnings, with repeated rows and extra columns."""
    draw = random.Random(9)
    logs = {i: [("user", draw.choice("ab")) for _ in range(draw.randrange(1, 7))] for i in range(300)}
    logs[300] = logs[0] + [("user", "more")] * 200
    expected = {}
    for i, log in logs.items():
        longer = any(len(other) > len(log) and other[: len(log)] == log for other in logs.values())
        if not longer and min(j for j, other in logs.items() if other == log) == i:
            expected[i] = "".join(f"<|{role}|>\n{text}\n" for role, text in log)
    rows = [(c, t, role, text, 1, 2) for c, log in logs.items() for t, (role, text) in enumerate(log)]
    table = spark.createDataFrame(rows + rows[::7], "conv_id long, turn long, role string, text string, part int, turns int")
    assert {r.conv_id: r.text for r in render_conversations(table).collect()} == expected
    pieces = render_conversations(table.where("conv_id = 300"), row_bytes=1000).sort("part").collect()
    assert [r.part for r in pieces] == list(range(len(pieces))) and len(pieces) > 1
    assert "".join(r.text for r in pieces) == expected[300]
    assert render_conversations(table.limit(0)).collect() == []


# Made-up pages on which a name, a form or the brevity of the text hides the content from a careless reader.
WHOLE_PAGES = {
    "state in a class name": f'<nav><a href=/>Home</a></nav><article class="post comments-open"><p>{LONG}</p></article>',
    "wrapper of both": f'<div class="content-sidebar-wrap"><main><p>{LONG}</p></main><aside><p>More from us.</p></aside></div>',
    "layout in a class name": f'<div class="with-sidebar"><p>{LONG}</p></div><div class="sidebar"><p>More from us.</p></div>',
    "page in a form": f'<form action="/page"><div class="menu"><a href=/>Home</a></div><div><p>{LONG}</p></div></form>',
    "widgets only": f'<div class="widget"><p>{LONG}</p></div><div class="widget"><a href=/>Home</a></div>',
    "other sense of a word": f'<div class="social-studies"><p>{LONG}</p></div><div class="social-icons">Tell your friends</div>',
    "named header": f'<div id="header">Site name</div><div class="post"><p>{LONG}</p></div>',
}


@pytest.mark.parametrize("page", WHOLE_PAGES)
def test_wrappers_do_not_hide_an_article(page):
    assert main_text(WHOLE_PAGES[page]) == LONG


def test_text_without_signs_of_boilerplate_is_kept():
    lines = ["Yes.", "No, said Ann.", "Why?"] * 8
    assert main_text("<div>" + "".join(f"<p>{line}</p>" for line in lines) + "</div>") == "\n\n".join(lines)
    assert main_text("<p>Short page.</p>") == "Short page."
    assert main_text("plain text, no tags") == "plain text, no tags"


def test_comments_that_outweigh_an_article_are_left_out():
    comments = "".join(f'<li class="comment"><p>{LONG} I agree.</p></li>' for _ in range(9))
    html = f'<div class="entry-header"><h1>Title</h1></div><div class="entry"><p>{LONG}</p></div><ol class="comment-list">{comments}</ol>'
    assert main_text(html) == f"Title\n\n{LONG}"


def test_long_pages_take_linear_time():
    """The cut of 40,000 undecided blocks; a search per augmenting path would take minutes."""
    draw = random.Random(2)
    own = [draw.uniform(-1, 1) for _ in range(40_000)]
    ties = [{j: 0.8 for j in (i - 1, i + 1) if 0 <= j < len(own)} for i in range(len(own))]
    start = time.process_time()
    minimum_cut(own, ties)
    assert time.process_time() - start < 20


def test_pages_without_rows_or_with_clashing_columns(spark):
    schema = "page_id long, url string, html string, text int, n_chars string"
    assert extract_main_text(spark.createDataFrame([], schema)).collect() == []
    found = extract_main_text(spark.createDataFrame([(1, "u", "<p>a</p>", 7, "x")], schema)).collect()
    assert [tuple(r) for r in found] == [(1, "u", "a", 1)]
