"""Language of documents by multinomial naive Bayes over hashed character n-grams.

Texts become sequences of lower-case letters with one blank for everything
between words.  Their n-grams of one to three characters are hashed to buckets;
the logarithms of the buckets' probabilities in each language form one matrix of
fixed width, which every task gets, and a text's score is the sum of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiload.llm.tables import stored
from epiload.llm.tokens import safe_parts

BUCKETS = 1 << 16
#: Labelled documents the model is fitted on, about, shared evenly by the languages.
TRAINING_ROWS = 10_000
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def buckets(text: str) -> np.ndarray:
    """The bucket of every n-gram of a text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(32))
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    if len(codes) < 3:
        return np.zeros(0, np.uint32)
    mix = lambda h: (h * np.uint32(2654435761)) >> np.uint32(16)
    one = codes * np.uint32(0x9E3779B1) + np.uint32(1)
    two = (one[:-1] ^ (one[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + codes[1:]
    three = (two[:-1] ^ (two[:-1] >> np.uint32(13))) * np.uint32(0xC2B2AE35) + codes[2:]
    return np.concatenate([mix(one[1:-1]), mix(two), mix(three)])


class NaiveBayes:
    """``scores`` holds the log probability of each bucket (rows) in each language (columns)."""

    def __init__(self, labelled: list[tuple[str, str]]):
        self.languages = sorted({lang for _, lang in labelled})
        counts = np.full((BUCKETS, len(self.languages)), 0.1)
        rows = np.zeros(len(self.languages))
        for text, lang in labelled:
            k = self.languages.index(lang)
            rows[k] += 1
            counts[:, k] += np.bincount(buckets(text), minlength=BUCKETS)
        self.scores = np.log(counts / counts.sum(0)).astype(np.float32)
        self.prior = np.log(rows / max(1, rows.sum()))

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text and its posterior probability."""
        parts = [(i, p) for i, t in enumerate(texts) for p in safe_parts(t)]
        total = np.tile(self.prior, (len(texts), 1))
        grams = np.zeros(len(texts), np.int64)
        for i, part in parts:
            found = buckets(part)
            grams[i] += len(found)
            total[i] += self.scores[found].sum(0, dtype=np.float64)
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        best = total.argmax(1)
        posterior = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return ([self.languages[b] if n else UNDETERMINED for b, n in zip(best, grams)],
                np.where(grams > 0, posterior, 0.0).tolist())


def identify_language(documents: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      language_column: str = "lang") -> DataFrame:
    """The id column, ``lang_pred`` and ``score``, one row per document.

    The model learns from ``labelled``, rows with a text and a language, of
    which a share chosen by hash is used (about TRAINING_ROWS).  A text without
    a letter, a null text, and any text if nothing was learned is ``und`` with
    score 0.  Repeated rows are predicted each; other columns are ignored.
    """
    known = labelled.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang"),
                            F.xxhash64(id_column, text_column).alias("key")).where("text is not null and lang is not null")
    sizes = stored(known.groupBy("lang").agg(F.count("*").alias("n")), "language")
    quota = TRAINING_ROWS / max(1, sizes.count())
    sample = known.join(sizes, "lang").where(F.pmod("key", F.lit(1_000_000)) < F.lit(quota * 1_000_000) / F.col("n"))
    model = NaiveBayes([(r["text"], r["lang"]) for r in sample.select("text", "lang").collect()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = model.predict([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             ["id", "lang_pred", "score"])

    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language by a model that has not seen a quarter of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predicted = identify_language(documents, documents.where(~held_out))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
