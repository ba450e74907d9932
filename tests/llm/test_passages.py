"""Index search equals a plain scan for every benchmark window."""

from __future__ import annotations

import hashlib
import random
import re

from epiload.llm import passages
from epiload.llm.passages import benchmark_contamination, covered_words, drop_contaminated, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def scan(text, items, window=10):
    """Covered words and items of one text."""
    own, hit, found = fold(text), set(), set()
    for item, t in items:
        w = fold(t)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            phrase = w[i:i + window]
            for j in range(len(own) - len(phrase) + 1):
                if own[j:j + len(phrase)] == phrase:
                    hit.update(range(j, j + len(phrase)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def corpus(n):
    rnd = random.Random(2)
    text = lambda k: " ".join(rnd.choice(["A", "b", "ç", "D-d", "e"]) for _ in range(k))
    items = [(i, text(rnd.choice([3, 12, 14]))) for i in range(20)] + [(90, None), (91, "--"), (92, "zz"), (92, "zz")]
    docs = [(i, text(rnd.randint(0, 30))) for i in range(n)]
    docs += [(n, None), (n + 1, ""), (n + 2, "x zz, ZZ"), (n + 2, "x zz, ZZ"), (n + 3, items[2][1] + " " + items[2][1])]
    return docs, items


def test_equals_a_plain_scan(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(passages, "SEGMENT_CHARS", 500)
    monkeypatch.setattr(passages, "BLOCK_CHARS", 200)  # several blocks
    docs, items = corpus(300)
    spark.createDataFrame(docs, "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in benchmark_contamination(spark, str(tmp_path)).collect())
    want = []
    for i, text in docs:
        n, hit, found = scan(text, items)
        want.append((i, n, hit, len(found), hashlib.sha256(",".join(found).encode()).hexdigest()))
    assert got == sorted(want)
    clean = drop_contaminated(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, n, h, *_ in want if not h)


def test_proximity_matches(spark):
    # made up for the test: the benchmark's words with one word put in, and one left out
    item = "one two three four five six seven eight nine ten"
    rows = [(1, item), (2, item.replace("five", "five odd")), (3, item.replace("five ", "")), (4, " ".join(reversed(item.split())))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    bench = spark.createDataFrame([(7, item)], "item_id int, text string")
    assert [r.id for r in find_passages(docs, bench)[1].collect()] == [1]
    near = find_passages(docs, bench, slop=1)[1]
    assert sorted(r.id for r in near.collect()) == [1, 2]
    assert near.select(covered_words(near.spans)).first()[0] >= 10


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id int, text string, items string")
    bench = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert find_passages(docs, bench.limit(0))[1].count() == 0
    assert find_passages(docs.limit(0), bench)[0].count() == 0
    assert find_passages(docs, bench)[0].count() == 1
