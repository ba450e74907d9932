"""Groups and link counts equal a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from epiload.llm import near_duplicates as nd
from epiload.llm.components import connected_components


def brute_force(docs):
    """Links and smallest connected id of each row."""
    sets = []
    for _, text in docs:
        w = [x.lower() for x in (text or "").split()]
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, group = [0] * len(docs), list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return sorted((docs[i][0], docs[group[i]][0], links[i]) for i in range(len(docs)))


def corpus():
    rnd = random.Random(6)
    word = lambda: f"w{rnd.randint(0, 3000)}"
    docs = []
    for size in (1, 1, 1, 2, 3, 8, 60):
        base = [word() for _ in range(rnd.randint(60, 160))]
        for _ in range(size):
            own = list(base)
            for _ in range(rnd.randint(0, 4)):
                own[rnd.randrange(len(own))] = word()
            docs.append(" ".join(own))
    docs += [docs[5]] * 4 + ["a b", "A b", "b a", "", None, None, "--"]
    return [(i, t) for i, t in enumerate(docs)]


def test_equals_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 9)  # several blocks for the large group
    docs = corpus()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, nd.document_classes(spark, str(tmp_path)).collect()))
    assert got == brute_force([(i, None if t == "--" else t) for i, t in docs])


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(5, text, 1), (3, text.upper(), 2), (3, text.upper(), 2), (9, text + " x", 3), (None, text, 4), (8, "other words", 5), (7, None, 6), (7, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int")
    kept = nd.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.id for r in kept.collect()) == [2, 5, 6, 6]
    assert nd.keep_one_of_each(spark, docs.limit(0), "").count() == 0


def test_posterior_keeps_similar_pairs():
    few = nd.fewest_matches()
    assert list(few) == [20, 40, 60, 80, 100, 120] and all(0 < m < 0.8 * n for n, m in few.items())
    rnd, misses = np.random.default_rng(1), 0
    for _ in range(200):
        a = rnd.integers(0, 2**62, 90, dtype=np.uint64)
        b = np.concatenate([a[:81], rnd.integers(0, 2**62, 9, dtype=np.uint64)])  # 81 / 99
        sets = [np.unique(a), np.unique(b)]
        misses += not len(nd.similar_pairs(sets, np.array([nd.signature(s) for s in sets]), np.array([0]), np.array([1]))[0])
    assert misses == 0


def test_components(spark):
    rnd = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100 + rnd.randint(0, 300), 100 + rnd.randint(0, 300)) for _ in range(150)]
    group = {x: x for e in edges for x in e}
    for a, b in edges * 80:
        group[a] = group[b] = min(group[a], group[b])
    single = {x for x in group if all(a == b for a, b in edges if x in (a, b))}
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {x: g for x, g in group.items() if x not in single}
