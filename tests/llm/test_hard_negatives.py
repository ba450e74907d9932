"""Hard negatives equal a full comparison of all rows."""

from __future__ import annotations

import math
import random

from epiload.llm import hard_negatives as module
from epiload.llm.hard_negatives import hard_negatives


def plain(rows, anchors):
    """The same result from the scores of all pairs, in Python's whole numbers."""
    fine = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    scaled = lambda table: {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in table if label is not None and fine(v)}
    rows, out = scaled(rows), []
    for a, (label, v) in scaled(anchors).items():
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, own) for i, (own, w) in rows.items() if len(w) == len(v))
        for p, positive, _ in [s for s in scores if s[2] == label and s[1] != a][:5]:
            fits = [s for s in scores if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits[:10], 1)]
    return sorted(out)


def check(spark, rows, anchors):
    schema = "vec_id long, label int, embedding array<double>, size int, score string"
    frame = lambda table: spark.createDataFrame([(*r, 1, "x") for r in table], schema)
    got = sorted(tuple(r) for r in hard_negatives(frame(rows), frame(anchors)).collect())
    assert got == plain(rows, anchors)
    return got


def test_equals_all_pairs_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "CANDIDATES", 300)
    monkeypatch.setattr(module, "ANCHORS", 20)
    rnd = random.Random(2)
    rows = [(i, rnd.randrange(4), [rnd.gauss(0, 0.4) for _ in range(8)]) for i in range(900)]
    same = [0.5, -0.25, 0.0, 0.125] * 2
    rows += [(i, i % 3, same) for i in range(900, 1300)]  # equal scores
    rows += [(2000, None, same), (2001, 1, None), (2002, 1, []), (2003, 1, [math.nan] * 8), (2004, 2, [math.inf] * 8), (2005, 1, [None] * 8),
             (2006, 1, [0.0] * 8), (2007, 1, [1.0, 2.0]), (2008, 1, [1.0, 1.0]), (2009, 2, [1.0, 1.0]), (2010, 3, [-1.0] * 8)]
    assert len(check(spark, rows, [r for r in rows if r[0] % 20 == 0 or r[0] > 2000])) > 1000


def test_large_components_stay_exact(spark):
    rnd = random.Random(3)
    rows = [(i, i % 2, [rnd.uniform(-130_000, 130_000) for _ in range(5)]) for i in range(60)]
    assert check(spark, rows, rows[:9])


def test_repeated_and_missing_rows(spark):
    rows = [(i, i % 2, [1.0, i / 20]) for i in range(20)]
    frame = spark.createDataFrame(rows * 2, "vec_id long, label int, embedding array<float>")
    got = sorted(tuple(r) for r in hard_negatives(frame, frame).collect())
    assert got == plain([(i, label, [1.0, float(module.np.float32(v[1]))]) for i, label, v in rows], rows) and got
    assert hard_negatives(frame.limit(0), frame.limit(0)).count() == 0
    assert hard_negatives(frame, frame.limit(0)).count() == 0


def test_search_stops_early():
    """Rows that cannot qualify are never scored."""
    vectors = module.np.arange(20_000, 0, -1)[:, None] * module.np.array([[2, 1]])
    lists = module.SortedLists(module.np.arange(20_000), module.np.zeros(20_000, int), vectors)
    scored = []
    lists.vectors = type("Counted", (), {"dtype": vectors.dtype, "__getitem__": lambda _, i: scored.append(len(i)) or vectors[i]})()
    (places, _), = lists.search(module.np.array([1, 1]), module.np.ones(20_000, bool), [(0, 1 << 60)], 10)
    assert places.tolist() == list(range(10)) and sum(scored) < 100
