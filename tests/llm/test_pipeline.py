"""The pipeline removes junk, boilerplate, copies and benchmark passages, and packs what is left."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline(spark, tmp_path):
    rnd = random.Random(8)
    text = lambda n: " ".join(f"w{rnd.randint(0, 50000)}" for _ in range(n))
    item = text(15)
    docs = [(i, text(120) + "\nsite menu", "en", "host") for i in range(30)]
    docs += [(100, docs[3][1] + " end", "en", "host"), (101, text(50) + " " + item, "en", "host"), (102, "too short", "en", "host"), (103, None, None, None)]
    frame = spark.createDataFrame([(*d, len(d[1] or "")) for d in docs], "doc_id long, text string, lang string, source string, n_chars long")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = []
    documents = frame
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, str(tmp_path))
        assert documents.columns == frame.columns
        left.append(documents.count())
    assert left == [32, 32, 31, 30]
    assert all("menu" not in r.text and r.n_chars == len(r.text) for r in documents.collect())
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(30))
