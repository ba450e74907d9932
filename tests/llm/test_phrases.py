"""Collocations equal a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from epiload.llm import phrases
from epiload.llm.phrases import collocations


def plain(rows, top, least):
    """The same report from Python counters over all phrases."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    absorbed = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) - 1 and 100 * a >= 80 * found[(p[0], *p[i:j])]}
    out = []
    for p, a in found.items():
        cuts = [(counts[p[:k]], counts[(p[0], *p[k:])]) for k in range(2, len(p))]
        score, _, left, right = min((2000000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        if p not in absorbed:
            out.append((p[0], -score, -a, " ".join(p[1:]).encode(), left, right))
    ranked, seen = [], Counter()
    for lang, score, a, phrase, left, right in sorted(out):
        seen[lang] += 1
        if seen[lang] <= top:
            ranked.append((lang, seen[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return ranked


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)
    words = ["New", "york", "CITY", "of", "the", "é", "Straße", "10%", "\x00", "a\xa0b", "ÉCOLE", "x" * 300]
    def text():
        return "".join(rnd.choices(words, [9, 9, 9, 5, 5, 2, 2, 1, 1, 1, 1, 1])[0] + rnd.choice([" ", " ", "  ", " \t", ", ", ".", "\n", "\r\n"])
                       + "new york city of " * (rnd.random() < 0.1) for _ in range(rnd.randint(0, 40)))
    rows = [(rnd.choice(["en", "en", "en", "de", "und", None]), text()) for _ in range(600)]
    return rows + [("en", None), (None, None), ("fr", ""), ("fr", " .,"), ("fr", "one")] + [("en", "the same text again")] * 300


@pytest.mark.parametrize("top", [7, 2000])
def test_equals_a_plain_count(spark, texts, top):
    frame = spark.createDataFrame([(*r, 1, "x") for r in texts], "lang string, text string, n int, phrase string").repartition(7)
    got = sorted(tuple(r) for r in collocations(frame, top=top).collect())
    assert got == sorted(plain(texts, top, 30)) and len({g[0] for g in got}) == 3


def test_a_full_filter_changes_nothing(spark, texts, monkeypatch):
    frame = spark.createDataFrame(texts, "lang string, text string")
    want = sorted(plain(texts, 50, 5))
    monkeypatch.setattr(phrases, "FILTER_BITS", (64, 64))
    assert sorted(tuple(r) for r in collocations(frame, top=50, min_count=5).collect()) == want


@pytest.mark.parametrize("size", [1, 4, 1 << 20])
def test_slices_cut_between_texts(size, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(phrases, "SLICE_BYTES", size)
    batch = pa.RecordBatch.from_pydict({"lang": ["a", "a", "b", "a"], "text": ["x y", None, "", "Y. zz"]})
    words = list(phrases._slices(iter([batch, batch[1:3], batch[3:]])))
    assert [w.names[i].as_py() for w in words for i in w.word.tolist()] == ["x", "y", "y", "zz", "y", "zz"]
    assert [w.piece.tolist() for w in words] == {1: [[1, 1], [1, 2], [1, 2]], 4: [[1, 1], [1, 2], [1, 2]], 1 << 20: [[1, 1, 2, 3], [1, 2]]}[size]


def test_empty_tables_and_long_texts(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations(empty).count() == 0
    long = spark.createDataFrame([("en", "to be or not " * 300_000), ("en", " " * 2_000_000)], "lang string, text string")
    rows = collocations(long).collect()
    assert {r.phrase: r.a for r in rows} == {"to be or not": 300_000, "be or not to": 299_999, "or not to be": 299_999, "not to be or": 299_999}
