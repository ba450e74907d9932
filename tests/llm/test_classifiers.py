"""Toxicity and language predictions on documents that the models have not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from epiload.llm.language import document_languages, identify_language
from epiload.llm.toxicity import document_toxicity, fit, score_text, score_toxicity


def test_held_out_toxicity(spark, data_root):
    root = f"{data_root}/sf0.1"
    scored = document_toxicity(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    rows = scored.select("toxic", "predicted", "score").collect()
    hit = sum(r.toxic and r.predicted for r in rows)
    print(len(rows), sum(r.toxic for r in rows), hit, sum(r.predicted for r in rows))
    assert hit / sum(r.toxic for r in rows) > 0.8
    assert hit / sum(r.predicted for r in rows) > 0.9


def test_offending_sentence_is_found():
    # made up for the test: one word marks toxic documents
    clean = [f"plain words {i}. more of them. and more" for i in range(200)]
    weights, bias = fit(clean + [f"plain words {i}. you GRUMP {i}. and more" for i in range(60)], [0] * 200 + [1] * 60)
    score, found = score_text("More plain words. Such a grump! and more", weights, bias)
    assert score > 0.5 and [s for s, _ in found] == ["Such a grump"]
    assert score_text(clean[0], weights, bias)[0] < 0.5 and score_text("", weights, bias)[0] < 0.5
    # repeated words, and words of one beginning, weigh as much as in training: once
    assert score_text("such a grump grump grump", weights, bias)[0] == score_text("such a grump", weights, bias)[0]
    assert score_text("grumpy grumpier", weights, bias)[0] == score_text("grumpy", weights, bias)[0] > score_text("", weights, bias)[0]


def test_held_out_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out and lang_pred <> 'und'")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_odd_rows(spark):
    rows = [(1, "the cat", "en", 0.5), (2, "der Hund", "de", 0.5), (2, "der Hund", "de", 0.5), (3, None, "en", None), (None, "12 !", None, None), (5, "", "en", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    assert sorted((r.doc_id or 0, r.lang_pred) for r in identify_language(docs, docs).collect()) == [
        (0, "und"), (1, "en"), (2, "de"), (2, "de"), (3, "und"), (5, "und")]
    assert {r.lang_pred for r in identify_language(docs, docs.limit(0)).collect()} == {"und"}
    assert identify_language(docs.limit(0), docs).count() == 0
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "doc_id long, toxic int")
    assert score_toxicity(docs, labels).where("score between 0 and 1").count() == 6
    assert score_toxicity(docs, labels.limit(0)).where("score <= 0.5").count() == 6
    assert score_toxicity(docs.limit(0), labels).count() == 0
