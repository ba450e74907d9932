"""Boilerplate removal equals a plain Python count over each host's texts."""

from __future__ import annotations

import random
from collections import Counter

from epiload.llm.lines import drop_boilerplate, strip_boilerplate
from epiload.llm.near_duplicates import keep_one_of_each


def test_equals_a_plain_count(spark):
    rnd = random.Random(1)
    pages = []
    for i in range(400):
        host = rnd.choice(["a", "a", "b", "c", None])
        lines = [f"own {i} {j}" for j in range(rnd.randint(0, 3))] + [x for x in ("menu", "  menu ", "rare", "") if rnd.random() < (0.04 if x == "rare" else 0.4)]
        rnd.shuffle(lines)
        pages.append((i, host, "\n".join(lines) if rnd.random() < 0.95 else None))
    split = lambda t: [x.strip() for x in (t or "").split("\n")]
    size = lambda lines: sum(len(x.replace(" ", "")) for x in lines)
    total = Counter(h for h, _ in {p[1:] for p in pages})
    frequent = lambda seen: {k for k, n in seen.items() if k[0] and (n >= 5 and n > 0.05 * total[k[0]] or n >= 3 and n > total[k[0]] / 2)}
    repeated = frequent(Counter((h, x) for _, h, t in pages for x in set(split(t)) if x))
    share = lambda h, t: size(y for y in split(t) if (h, y) in repeated) / max(1, size(split(t)))
    counted = lambda most: Counter((h, x) for h, t in {p[1:] for p in pages} if t and share(h, t) <= most for x in set(split(t)) if (h, x) in repeated)
    drop = frequent(counted(0.5)) | {k for k, n in counted(0.9999).items() if n >= 3 and n > total[k[0]] / 2}
    assert drop

    def clean(h, t):
        kept = [x for x in t.split("\n") if (h, x.strip()) not in drop]
        return t if size(kept) < 0.1 * size(split(t)) else "\n".join(kept)

    want = {i: None if t is None else clean(h, t) for i, h, t in pages}
    assert "menu" in want.values()
    rows = drop_boilerplate(spark.createDataFrame(pages, "doc_id long, source string, text string"), ratio=0.05).collect()
    assert {r.row.doc_id: r.text for r in rows} == want
    assert sum(r.n_dropped_lines for r in rows) == sum((t or "").count("\n") - (want[i] or "").count("\n") for i, _, t in pages)


def test_copies_keep_their_text(spark):
    prose = [f"sentence {k} of a page that has many copies" for k in range(8)]
    near = [[*prose[:i % 8], f"{prose[i % 8]} {i}", *prose[i % 8 + 1:]] for i in range(20)]
    own = [[f"line {k} of page {i}" for k in range(4)] for i in range(80)]
    pages = [*[prose] * 20, *near, *own]
    rows = spark.createDataFrame([(i, "h", "\n".join(["menu", *p])) for i, p in enumerate(pages)], "doc_id long, source string, text string")
    assert {r.row.doc_id: r.text for r in drop_boilerplate(rows).collect()} == {i: "\n".join(p) for i, p in enumerate(pages)}


def test_own_columns_survive(spark):
    rows = spark.createDataFrame([(i, "h", f"x\nown {i}", 1, 2) for i in range(9)] + [(10, None, None, None, None)],
                                 "doc_id long, source string, text string, n_lines int, host int")
    out = strip_boilerplate(spark, rows, "")
    assert out.columns == rows.columns
    assert {r.doc_id: r.text for r in out.collect()} == {i: f"own {i}" for i in range(9)} | {10: None}
    assert strip_boilerplate(spark, rows.limit(0), "").count() == 0


def test_lines_of_few_pages_are_boilerplate(spark):
    text = lambda i: f"own {i}\nand more {i}" + "\nnotice" * (i % 50 == 0) + "\nchance" * (i % 100 == 1)
    rows = spark.createDataFrame([(i, "h", text(i)) for i in range(400)], "doc_id long, source string, text string")
    assert {r.row.doc_id: r.text for r in drop_boilerplate(rows).collect()} == {i: text(i).replace("\nnotice", "") for i in range(400)}


def test_small_hosts_lose_what_most_pages_have(spark):
    text = lambda host, i: f"own {host} {i}\nand more {i}" + "\nmenu" * (i < 3)
    pages = [(host, i) for host in (2, 3, 4, 5, 6) for i in range(host)]
    rows = spark.createDataFrame([(10 * h + i, str(h), text(h, i)) for h, i in pages], "doc_id long, source string, text string")
    want = {10 * h + i: text(h, i).replace("\nmenu", "" if h in (3, 4, 5) else "\nmenu") for h, i in pages}
    assert {r.row.doc_id: r.text for r in drop_boilerplate(rows).collect()} == want


def test_sites_that_are_mostly_menu(spark):
    menu = [f"menu entry {k}" for k in range(12)]
    own = lambda i: [f"the first line of page {i}, as long as three entries", f"and the second line of page {i}"]
    rows = spark.createDataFrame([(i, "h", "\n".join([*menu, *own(i)])) for i in range(500)], "doc_id long, source string, text string")
    assert {r.row.doc_id: r.text for r in drop_boilerplate(rows).collect()} == {i: "\n".join(own(i)) for i in range(500)}
