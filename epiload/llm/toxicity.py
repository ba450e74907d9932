"""Toxicity of documents, learned from document labels alone (multiple-instance learning).

A document is toxic if any of its sentences is.  Each sentence has a
probability from its words and their prefixes; a document's is their noisy-or,
``1 - prod(1 - p)``.  Fitting the documents' labels through it teaches the model
which sentences offend, and scoring names them.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiload.llm.passages import words
from epiload.llm.tables import stored

#: Labelled documents the model is fitted on at most, and words and prefixes it weighs.
TRAINING_ROWS = 8_000
FEATURES = 20_000
#: Lengths in bytes of the beginnings of words that are weighed too: inflected words share them.
PREFIXES = (4, 6, 8)
#: Words whose features a task remembers.
REMEMBERED = 500_000
_SENTENCE_END = re.compile(r"[.!?\n]+")


def _prefixes(word: bytes) -> list[bytes]:
    """Beginnings of a word, marked by a star, which no word contains."""
    return [word[:n] + b"*" for n in PREFIXES if n < len(word)]


class Weights(dict):
    """The features that a word brings: itself and its prefixes, as far as they have a weight in ``learned``."""

    def __init__(self, learned: dict[bytes, float]) -> None:
        super().__init__()
        self.learned = learned

    def __missing__(self, word: bytes) -> tuple[bytes, ...]:
        found = tuple([f for f in (word, *_prefixes(word)) if f in self.learned])
        if len(self) < REMEMBERED:
            self[word] = found
        return found

    def total(self, sentence: str) -> float:
        """The weight of a sentence, each feature counted once as in training."""
        own = dict.fromkeys(chain.from_iterable(map(self.__getitem__, words(sentence))))
        return sum(map(self.learned.__getitem__, own))


def _features(sentence: str) -> dict[bytes, None]:
    own = dict.fromkeys(words(sentence))
    return own | dict.fromkeys(p for w in own for p in _prefixes(w))


def fit(texts: list[str], toxic: list[int], iterations: int = 200) -> tuple[Weights, float]:
    """Weights of words and of the empty sentence, by gradient descent on the noisy-or likelihood."""
    labels = np.array(toxic, float)
    ids: dict[bytes, int] = {}
    flat, sizes, sentences = array("i"), array("i"), []
    for text in texts:  # numbers instead of words keep the training rows small
        before = len(sizes)
        for sentence in _SENTENCE_END.split(text.lower()):
            own = _features(sentence)
            flat.extend([ids.setdefault(f, len(ids)) for f in own])
            sizes.append(len(own))
        sentences.append(len(sizes) - before)
    feature, size = np.array(flat, np.int32), np.array(sizes, np.int64)
    document = np.repeat(np.arange(len(texts)), sentences)
    seen = np.zeros((2, len(ids)))
    bounds = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(sentences)]).astype(int)].astype(int)
    for label, start, end in zip(toxic, bounds, bounds[1:]):
        seen[int(label), np.unique(feature[start:end])] += 1
    total = seen.sum(0)
    spread = np.abs(seen[1] / max(1.0, labels.sum()) - seen[0] / max(1.0, (1 - labels).sum())) / np.sqrt(np.maximum(total, 1))
    chosen = np.argsort(np.where(total > 2, -spread, 1), kind="stable")[:min(FEATURES, int((total > 2).sum()))]
    place = np.full(len(ids), -1, np.int32)
    place[chosen] = np.arange(len(chosen))
    at, feature = np.repeat(np.arange(len(size), dtype=np.int32), size), place[feature]
    at, feature = at[feature >= 0], feature[feature >= 0]
    number = {f: int(place[i]) for f, i in ids.items() if place[i] >= 0}
    del ids, flat

    prior = min(max(labels.mean() if len(labels) else 0.0, 1e-3), 1 - 1e-3)
    w, bias = np.zeros(len(number)), math.log(prior / (1 - prior)) - math.log(max(1.0, len(document) / max(1, len(texts))))
    step, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for i in range(1, iterations + 1 if number else 0):
        z = np.bincount(at, w[feature], len(document)) + bias
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(-np.bincount(document, np.logaddexp(0, z), len(texts)))  # probability that no sentence offends
        error = np.where(labels == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)[document] * p
        slope = np.append(np.bincount(feature, error[at], len(w)) + 0.05 * w, error.sum()) / len(texts)
        step, square = 0.9 * step + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.1 * (step / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return Weights({f: float(w[i]) for f, i in number.items()}), float(bias)


def score_text(text: str, weights: Weights, bias: float, offending: float = 0.5) -> tuple[float, list[tuple[str, float]]]:
    """The document's probability, and its sentences of at least ``offending`` with theirs."""
    scores = [bias + weights.total(s) for s in _SENTENCE_END.split(text.lower())]
    clean = sum(math.log1p(math.exp(z)) if z < 30 else z for z in scores)
    limit, found = math.log(offending / (1 - offending)), []
    if max(scores) >= limit:
        found = [(s.strip(), 1 / (1 + math.exp(-z))) for s, z in zip(_SENTENCE_END.split(text), scores) if z >= limit]
    return -math.expm1(-clean), found


def score_toxicity(documents: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column, ``score`` and ``offending`` (sentences with their scores), one row per document.

    ``labelled`` has the id column and ``toxic`` of documents to learn from; at
    most TRAINING_ROWS of them are used, chosen by hash.  Null labels are left
    out.  Null and empty texts are scored as one empty sentence, and without any
    labels no text is called toxic.  Repeated rows are scored each.
    """
    chosen = (labelled.where("toxic is not null").select(F.col(id_column).alias("label_id"), F.col("toxic").cast("int").alias("toxic"))
              .distinct().orderBy(F.xxhash64("label_id"), "toxic").limit(TRAINING_ROWS))
    docs = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sample = docs.join(stored(chosen, "toxicity"), F.col("id") == F.col("label_id")).select("id", "text", "toxic")
    rows = sorted(map(tuple, sample.collect()))
    weights, bias = fit([t for _, t, _ in rows], [y for _, _, y in rows])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
        for batch in batches:
            scored = [score_text(t.as_py(), weights, bias) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in scored], pa.float64()),
                 pa.array([[{"sentence": s, "score": p} for s, p in found] for _, found in scored], spans)], ["id", "score", "offending"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {id_type}, score double, offending array<struct<sentence:string,score:double>>").withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity by a model that has not seen the labels of a fifth of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out)
    scores = score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
