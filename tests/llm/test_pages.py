"""Article extraction on labelled pages the model has not seen, and on odd markup."""

from __future__ import annotations

import itertools
import re
import time

import numpy as np

from epiload.llm.labelled_pages import labelled_pages
from epiload.llm.pages import ChainModel, default_model, extract_text, leaf_blocks, main_text


def test_held_out_pages():
    model, right, total, exact = default_model(), 0, 0, 0
    for html, wanted in labelled_pages(300, seed=9):
        states = model.decode(leaf_blocks(html))
        right += sum(s == y for s, (_, y) in zip(states, wanted))
        total += len(wanted)
        exact += states == [y for _, y in wanted]
    print(right / total, exact)
    assert right / total > 0.97 and exact > 200


def test_viterbi_equals_trying_all_states():
    rnd = np.random.default_rng(0)
    for _ in range(50):
        pair, scores = rnd.normal(size=(2, 2)), rnd.normal(size=6)
        model = ChainModel({f"f{i}": s for i, s in enumerate(scores)}, pair)
        value = lambda y: sum(scores[i] for i in range(6) if y[i]) + sum(pair[a, b] for a, b in zip(y, y[1:]))
        best = max(itertools.product((0, 1), repeat=6), key=value)
        assert tuple(model.decode([("x", 0.0, (f"f{i}",)) for i in range(6)])) == best


def test_markup():
    # made up for the test
    html = """<html><head><title>no</title><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav>
      <article><h1>A&nbsp;B &amp; c</h1><p>One <b>bo</b>ld<br>line, with a good many words in it.<p>Two &lt;x&gt; is
      the next line, and it also has many words.</article><div class="cookie-notice"><p>We use cookies.</p></div>
      <section id="comments"><h3>Comments</h3><p>Nice read. Thank you for this.</p></section>
      <form><label>Mail</label></form><footer>&copy; us</footer>"""
    assert main_text(html, default_model()) == ("A B & c One bold line, with a good many words in it. "
                                                "Two <x> is the next line, and it also has many words.")


def test_deeply_nested_and_stray_tags_take_little_time():
    n = 50_000
    deep = "<table><p>" + "".join(f"<div class=box{i % 7}><b>word {i}</i></span>" for i in range(n))
    strays = "<p>" + "<section><b>" + "<i><p>word</p></em>" * n
    start = time.perf_counter()
    assert (len(leaf_blocks(deep)), len(leaf_blocks(strays))) == (n, n)
    assert time.perf_counter() - start < 5


def test_given_pages(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    html = {r.page_id: r.html for r in pages.collect()}
    wrong = 0
    for r in extract_text(pages).collect():
        article = re.search(r"<article>(.*?)</article>", html[r.page_id], re.DOTALL)[1]
        wrong += r.text != " ".join(t for t, _, _ in leaf_blocks(article))
    assert wrong <= len(html) * 0.02


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, None, 1), (1, None, None, 1), (None, "u", "", 2), (3, "u", "<p", 3), (4, "u", "</div></p>&amp", 3)],
                                 "page_id long, url string, html string, text int")
    assert sorted((r.page_id or 0, r.n_chars) for r in extract_text(rows).collect())[:4] == [(0, 0), (1, 0), (1, 0), (3, 0)]
    assert extract_text(rows.limit(0)).count() == 0
