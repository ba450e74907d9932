"""Benchmark passages inside a training corpus, found in a positional inverted index.

The index is cut into segments of documents.  Each holds, for every word that
the benchmark uses, the ascending positions at which the segment has it, and is
built and stored by the task that reads the documents, so no word is a hot key.
A search takes each benchmark window, starts from the window's rarest word in a
segment, and intersects the other words' positions, moved by their place in the
window.  With ``slop`` 0 the matches are exact phrases; otherwise every word
may stand up to ``slop`` words from its place.

The benchmark is the query set: it is read in blocks of bounded size, each of
which is searched in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiload.llm.tables import stored, without

WINDOW = 10
#: Characters of benchmark text searched at once, and of documents in a segment.
BLOCK_CHARS = 20_000_000
SEGMENT_CHARS = 8_000_000
#: Lower-cases A to Z and blanks every other ASCII character that is no letter or digit.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A to Z in lower case, in UTF-8."""
    return (text or "").encode().translate(_FOLD).split()


class Phrases:
    """The distinct windows of some benchmark items, as places in the stream of all their word numbers.

    ``starts`` and ``lengths`` say where each window stands; it takes 16 bytes
    and those of its items, however many words it has.
    """

    def __init__(self, items: list[tuple[object, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        number = lambda w: self.vocabulary.setdefault(w, len(self.vocabulary))
        texts = [np.fromiter(map(number, words(text)), np.int32) for _, text in items]
        self.ids = [None if item is None else str(item) for item, _ in items]
        sizes = np.array([len(t) for t in texts], np.int64)
        self.stream = np.concatenate([*texts, np.zeros(window, np.int32)])  # a short item's window may reach past the end
        own = np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0)
        owner = np.repeat(np.arange(len(items), dtype=np.int32), own)
        starts = (np.repeat(np.cumsum(sizes) - sizes - np.cumsum(own) + own, own) + np.arange(own.sum())).astype(np.int32)
        lengths = np.minimum(sizes, window).astype(np.int8)[owner]

        key = lengths.astype(np.uint64)
        for k in range(window):
            key ^= np.where(k < lengths, self.stream[starts + k] + 1, 0).astype(np.uint64)
            key *= np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        order = np.argsort(key, kind="stable")
        key, starts, lengths = key[order], starts[order], lengths[order]
        new = np.append(True, key[1:] != key[:-1])[:len(key)]
        first = np.maximum.accumulate(np.where(new, np.arange(len(key), dtype=np.int32), 0))
        differs = lengths != lengths[first]
        for k in range(window):
            differs |= (k < lengths) & (self.stream[starts + k] != self.stream[starts[first] + k])
        new |= np.isin(first, first[differs])  # windows that only share a hash stand alone
        self.starts, self.lengths = starts[new], lengths[new]
        self.owners, self.owner_ends = owner[order], np.append(np.flatnonzero(new), len(key))

    def items_of(self, phrase: int) -> set[str]:
        """The ids of the items that have the window."""
        owners = self.owners[self.owner_ends[phrase]:self.owner_ends[phrase + 1]]
        return {self.ids[i] for i in owners.tolist()} - {None}

    def search(self, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, slop: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each phrase found in a segment with the positions where it starts."""
        count = np.zeros(len(self.vocabulary) + 1, np.int32)
        count[terms] = counts
        end = np.zeros(len(count), np.int64)
        end[terms] = np.cumsum(counts)
        there = np.append(0, np.cumsum(count[self.stream] > 0, dtype=np.int32))
        for p in np.flatnonzero(there[self.starts + self.lengths] - there[self.starts] == self.lengths):
            phrase = self.stream[self.starts[p]:self.starts[p] + self.lengths[p]]
            starts = None
            for k in np.argsort(count[phrase], kind="stable"):
                term = phrase[k]
                listed = positions[end[term] - count[term]:end[term]]
                if starts is None:
                    starts = listed - k
                else:
                    at = np.searchsorted(listed, starts + (k - slop))
                    near = listed[np.minimum(at, len(listed) - 1)] <= starts + (k + slop)
                    starts = starts[near & (at < len(listed))]
                if not len(starts):
                    break
            else:
                yield int(p), starts


def _segments(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about SEGMENT_CHARS characters."""
    first = size = 0
    for i, text in enumerate(texts):
        if size > SEGMENT_CHARS:
            yield first, i
            first, size = i, 0
        size += len(text or "")
    if first < len(texts):
        yield first, len(texts)


def build_index(docs: DataFrame, phrases: Phrases, gap: int) -> DataFrame:
    """Segments of the positional index over ``id``, ``text_hash`` and ``text``, restricted to the phrases' words.

    ``gap`` positions stay free between documents, so that no match spans two.
    """
    vocabulary = phrases.vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for first, end in _segments(texts):
                found, sizes = [], []
                for text in texts[first:end]:
                    own = words(text)
                    sizes.append(len(own))
                    found.append(np.fromiter(map(vocabulary.get, own, repeat(-1)), np.int32, len(own)))
                sizes = np.array(sizes, np.int64)
                bases = np.cumsum(sizes + gap) - sizes - gap
                terms = np.concatenate(found)
                at = np.arange(len(terms)) + np.repeat(bases - (np.cumsum(sizes) - sizes), sizes)
                at, terms = at[terms >= 0], terms[terms >= 0]
                order = np.argsort(terms, kind="stable")
                listed, counts = np.unique(terms, return_counts=True)
                one = pa.array([0, end - first], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(one, batch.column(0)[first:end]), pa.ListArray.from_arrays(one, batch.column(1)[first:end]),
                     pa.ListArray.from_arrays(one, pa.array(sizes)), pa.array([listed.astype(np.int32).tobytes()]),
                     pa.array([counts.astype(np.int32).tobytes()]), pa.array([at[order].astype(np.int32).tobytes()])],
                    ["ids", "text_hashes", "n_words", "terms", "counts", "positions"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"ids array<{id_type}>, text_hashes array<long>, n_words array<long>, "
                                "terms binary, counts binary, positions binary")


def search_index(index: DataFrame, phrases: Phrases, gap: int, slop: int = 0) -> DataFrame:
    """``id``, ``text_hash``, ``items`` and ``spans`` (first word and end) of each document with a match."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                terms, counts, positions = (np.frombuffer(batch.column(c)[row].as_py(), np.int32).astype(np.int64) for c in (3, 4, 5))
                sizes = np.array(batch.column(2)[row].values)
                bases = np.cumsum(sizes + gap) - sizes - gap
                items: dict[int, set[str]] = {}
                spans: dict[int, set[tuple[int, int]]] = {}
                for p, starts in phrases.search(terms, counts, positions, slop):
                    docs = np.searchsorted(bases, starts + slop, side="right") - 1
                    for doc, start in zip(docs.tolist(), (starts - bases[docs]).tolist()):
                        end = min(start + int(phrases.lengths[p]), int(sizes[doc]))
                        items.setdefault(doc, set()).update(phrases.items_of(p))
                        spans.setdefault(doc, set()).add((max(start, 0), end))
                hit = pa.array(sorted(items), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row].values.take(hit), batch.column(1)[row].values.take(hit),
                     pa.array([sorted(items[d]) for d in sorted(items)], pa.list_(pa.string())),
                     pa.array([[{"first": a, "end": b} for a, b in sorted(spans[d])] for d in sorted(items)],
                              pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))],
                    ["id", "text_hash", "items", "spans"])

    id_type = index.schema["ids"].dataType.elementType.simpleString()
    return index.mapInArrow(run, f"id {id_type}, text_hash long, items array<string>, spans array<struct<first:int,end:int>>")


def _blocks(benchmark: DataFrame, item_column: str) -> Iterator[list[tuple[object, str | None]]]:
    """The benchmark's items in lists of about BLOCK_CHARS characters; at least one list."""
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    items = benchmark.select(F.col(item_column).alias("item"), "text").distinct()
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]


def find_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", window: int = WINDOW, slop: int = 0) -> tuple[DataFrame, DataFrame]:
    """The corpus as ``id``, ``text_hash`` and ``n_words``, one row per document, and the documents with matches.

    The matches have ``id``, ``text_hash``, ``items`` (item ids as strings, in
    order) and ``spans`` (the words that each occurrence of a window covers).
    An item of fewer words than a window is one window; null and empty texts
    have none.  Rows that are equal in id and text have equal matches and appear
    once among them.  Items without an id give spans but no item.  Columns other
    than those named are ignored; either table may be empty.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    gap = window + 2 * slop
    parts = []
    for items in _blocks(benchmark, item_column):
        phrases = Phrases(items, window)
        index = stored(build_index(docs, phrases, gap), "passages")
        parts.append(search_index(index, phrases, gap, slop))
    corpus = (index.select(F.explode(F.arrays_zip("ids", "text_hashes", "n_words")).alias("d"))
              .select(F.col("d.ids").alias("id"), F.col("d.text_hashes").alias("text_hash"), F.col("d.n_words").alias("n_words")))
    together = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return corpus, stored(reduce(DataFrame.unionByName, parts).groupBy("id", "text_hash").agg(together("items"), together("spans")), "passages")


def covered_words(spans: Column) -> Column:
    """How many words the sorted ``spans`` cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    add = lambda s, x: F.struct(F.greatest(s["end"], x["end"]).alias("end"),
                                (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["first"]))).alias("n"))
    return F.aggregate(spans, start, add, lambda s: s["n"])


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words and benchmark hits of every document."""
    corpus, found = find_passages(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    hits = found.select(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "items", covered_words(F.col("spans")).alias("hit"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("hit", F.lit(0)).cast("long")
    return (corpus.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
            .select(F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")))


def drop_contaminated(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents in which no benchmark window occurs, with their own columns."""
    _, found = find_passages(documents, spark.read.parquet(f"{root}/benchmark.parquet"))
    return without(documents, found.select("id", "text_hash"))
