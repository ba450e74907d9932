"""Quality measures equal a plain Python count; cutoffs hold their guarantee on labelled rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from epiload.llm.quality import STEPS, binomial_tail, certified_steps, document_quality, judge, measured


def brute_force(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    hit = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_measures_equal_a_plain_count(spark):
    rnd = random.Random(3)
    texts = [None, "", " \n\t ", "a " * 30, "x\r\nx\r\n x", "é𝒳 ü b #|", "a b c d e f g h " * 2]
    texts += ["".join(rnd.choice(["a", "b ", "c\n", " d", "#", "\n\n", "a b c a b c a b c "]) for _ in range(rnd.randint(1, 80))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    for r in measured(rows).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_force(texts[r.row.doc_id])


def test_binomial_tail(spark):
    cases = [(0, 10), (0, 500), (3, 400), (7, 1000), (500, 1000)]
    got = spark.createDataFrame(cases, "k long, n long").select(binomial_tail(F.col("k"), F.col("n"), 0.02)).collect()
    for (k, n), (p,) in zip(cases, got):
        want = sum(math.comb(n, i) * 0.02**i * 0.98 ** (n - i) for i in range(k + 1)) if k <= 0.02 * n else 1
        assert p == pytest.approx(want, rel=1e-9)


def test_steps_are_certified_for_each_stratum(spark):
    rows = [("large", 0)] * 2900 + [("large", 2)] * 20 + [("large", 1)] * 80 + [("small", 0)] * 50 + [("bad", STEPS)] * 30 + [("bad", 0)] * 970
    steps = dict(certified_steps(spark.createDataFrame(rows, "stratum string, severity int")).collect())
    assert steps == {"large": 2, "small": STEPS + 1, "bad": STEPS + 1}


def test_odd_rows_and_clashing_columns(spark):
    good = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(1, good, "en", 7), (1, good, "en", 7), (None, good, None, 8), (2, None, "en", 9)],
                                 "doc_id long, text string, lang string, kept int")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 1)], "doc_id long, quality int")
    got = judge(rows, labels).select("row.kept", F.col("kept").alias("verdict")).collect()
    assert sorted(map(tuple, got)) == [(7, True), (7, True), (8, True), (9, False)]
    assert judge(rows.limit(0), labels).count() == 0


def test_good_documents_are_kept_and_junk_goes(spark, data_root):
    root = f"{data_root}/sf0.1"
    judged = document_quality(spark, root).where("not base_failed").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    share = dict(judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert share[1] > 0.98 and share[0] < 0.2
