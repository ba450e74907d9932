"""Collocations: phrases whose words occur together far more often than apart.

Occurrences are counted in three reads of the texts: words, then pairs of
frequent words, then longer phrases of frequent pairs, because a phrase is never
more frequent than its parts.  Each task counts its own texts in numpy, so Spark
shuffles sums instead of occurrences.

The frequent phrases are then streams of (phrase, count).  Sorted by a phrase's
first words, a merge join with the stream of counts finds the count of each left
part; sorted by its last words, another finds each right part and the longer
phrases that contain it.  Spark's sort-merge joins walk both streams in
lockstep, spill what does not fit, and split ranges that one word fills.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiload.llm.tables import stored

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase goes if a longer one has at least this percentage of its occurrences.
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000
UNKNOWN_LANGUAGE = "und"
#: Bytes of text that a task counts at once; one text is never divided.
SLICE_BYTES = 2 << 20
#: Bits of the filters for frequent words and pairs: 16 for each, between these bounds (128 KB to 32 MB).
FILTER_BITS = (1 << 20, 1 << 28)

_BLANK, _BREAK = 1, 2
_BYTE_KIND = np.zeros(256, np.uint8)
_BYTE_KIND[[0x20, 0x09]] = _BLANK
_BYTE_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Stands for any word in the counts.
ALL_WORDS = ""
_KEY = "lang string, phrase string, n long"


class Words:
    """The words of many texts as numbers, with the piece and the language that each stands in."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        texts = texts.cast(pa.large_string())  # a null has no bytes, like an empty text
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
        kind = _BYTE_KIND[data]
        in_word = kind == 0
        first = np.zeros(len(data) + 1, bool)
        first[offsets - offsets[0]] = True  # a text's first byte begins a word and a piece
        first = first[:-1]
        starts = np.flatnonzero(in_word & (first | ~np.concatenate([[False], in_word[:-1]])))
        self.piece = np.cumsum((kind == _BREAK) | first, dtype=np.int32)[starts]
        ends = np.append(np.cumsum(in_word, dtype=np.int32)[starts] - 1, in_word.sum())
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[in_word]))
        coded = words.dictionary_encode()
        self.names = coded.dictionary
        self.word = coded.indices.to_numpy().astype(np.int64)
        text = np.searchsorted(offsets - offsets[0], starts, side="right") - 1
        coded = langs.take(pa.array(text)).dictionary_encode()
        self.langs = coded.dictionary
        self.lang = coded.indices.to_numpy().astype(np.int64)

    def counted(self, codes: np.ndarray, at: np.ndarray, size: int) -> tuple[pa.RecordBatch, np.ndarray]:
        """Counts of the phrases of ``size`` words that begin ``at`` these places, equal where ``codes`` are; and their numbers."""
        _, one, inverse, n = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
        one = at[one]
        parts = [self.names.take(pa.array(self.word[one + k])) for k in range(size)]
        phrase = parts[0] if size == 1 else pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
        return pa.RecordBatch.from_arrays([self.langs.take(pa.array(self.lang[one])), phrase.cast(pa.string()), pa.array(n)], ["lang", "phrase", "n"]), inverse


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
        group = np.cumsum(sizes) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            words = Words(batch.column(0)[a:b], batch.column(1)[a:b])
            if len(words.word):
                yield words


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for w in _slices(batches):
        yield w.counted(w.lang * len(w.names) + w.word, np.arange(len(w.word)), 1)[0]
        total = np.bincount(w.lang)
        yield pa.RecordBatch.from_arrays([w.langs.cast(pa.string()), pa.array([ALL_WORDS] * len(total)), pa.array(total)], ["lang", "phrase", "n"])


def _rotated(number: np.ndarray, by: int) -> np.ndarray:
    return (number << np.uint64(by)) | (number >> np.uint64(64 - by))


def _hashes(names: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in names.to_pylist()), np.uint64, len(names))


class FrequentParts:
    """A table of bits, of bounded size, in which all frequent words or pairs are marked.

    Others may be marked by chance, the more the fuller the table is; their
    phrases are then counted and found too rare, so the result is the same.
    """

    def __init__(self, frequent: DataFrame, size: int):
        low, high = FILTER_BITS
        bits = min(high, max(low, 1 << (16 * frequent.count()).bit_length()))
        place = self._column(size).bitwiseAND(F.lit(bits - 1).cast("long")).alias("place")
        words = (frequent.select(place).select(F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bit"))
                 .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())  # at most FILTER_BITS / 64 rows
        table = np.zeros(bits // 64, np.int64)
        table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
        self.size, self.table = size, table.view(np.uint64)

    @staticmethod
    def _column(size: int) -> Column:
        """The hash that ``begin`` computes in numpy; ``xxhash64`` has the seed 42."""
        def rotated(c: Column, by: int) -> Column:
            return F.shiftleft(c, by).bitwiseOR(F.shiftrightunsigned(c, 64 - by))

        words = F.split("phrase", " ")
        last = rotated(F.xxhash64("lang"), 42).bitwiseXOR(F.xxhash64(words[size - 1]))
        return last if size == 1 else last.bitwiseXOR(rotated(F.xxhash64(words[0]), 21))

    def begin(self, w: Words) -> np.ndarray:
        """For each word, whether a frequent part within one piece may begin there."""
        name = _hashes(w.names)[w.word]
        place = _rotated(_hashes(w.langs), 42)[w.lang] ^ name
        if self.size == 2:
            place = place[1:] ^ _rotated(name, 21)[:-1]
        place &= np.uint64(64 * len(self.table) - 1)
        marked = (self.table[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
        return marked if self.size == 1 else np.append(marked & (w.piece[:-1] == w.piece[1:]), False)


def _has_blank(phrase: str) -> Column:
    return F.contains(F.col(phrase), F.lit(" "))


def phrase_counts(texts: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """(``lang``, ``phrase``, ``n``) of all phrases with ``min_count`` occurrences, and (``lang``, ``n``) of all words.

    ``texts`` has ``lang`` and ``text``.  Phrases have two to ``max_words`` words, or one.
    """
    def summed(count) -> DataFrame:
        counts = texts.mapInArrow(count, _KEY).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        return stored(counts.where((F.col("n") >= min_count) | (F.col("phrase") == ALL_WORDS)), "phrases")

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w in _slices(batches):
            frequent = known_words.value.begin(w)
            at = np.flatnonzero(frequent[:-1] & frequent[1:] & (w.piece[:-1] == w.piece[1:]))
            yield w.counted((w.lang[at] * len(w.names) + w.word[at]) * len(w.names) + w.word[at + 1], at, 2)[0]

    def count_longer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for w in _slices(batches):
            frequent = known_pairs.value.begin(w)
            at = np.flatnonzero(frequent)
            code = np.unique((w.lang[at] * len(w.names) + w.word[at]) * len(w.names) + w.word[at + 1], return_inverse=True)[1]
            for size in range(3, max_words + 1):
                longer = frequent[at + size - 2]
                at, code = at[longer], code[longer]
                counts, code = w.counted(code * len(w.names) + w.word[at + size - 1], at, size)
                yield counts

    broadcast = texts.sparkSession.sparkContext.broadcast
    words = summed(_count_words)
    totals, words = words.where(F.col("phrase") == ALL_WORDS).select("lang", "n"), words.where(F.col("phrase") != ALL_WORDS)
    known_words = broadcast(FrequentParts(words, 1))
    pairs = summed(count_pairs)
    known_pairs = broadcast(FrequentParts(pairs, 2))
    return words.unionByName(pairs).unionByName(summed(count_longer)), totals


def collocations(documents: DataFrame, top: int = 2000, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The best ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two or more words lies within a piece of text between
    punctuation marks or line breaks, and occurs ``a`` times.  It is cut where
    its halves, which occur ``l`` and ``r`` times, speak least for it:
    ``score`` is a million if they never occur apart.  Phrases that mostly stand
    inside one longer phrase are left out.  ``n`` counts the language's words.

    A null language is ``und``, a null text is empty, repeated rows count each,
    ties go to the more frequent and then the first phrase in byte order, other
    columns are ignored, and an empty table has no phrases.
    """
    texts = documents.select(F.coalesce(lang_column, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_column).alias("text"))
    counts, totals = phrase_counts(texts, min_count, max_words)
    candidates = counts.where(_has_blank("phrase")).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = candidates.select("lang", "phrase", "a", F.size("words").alias("size"), "words",
                             F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", "size", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))

    of = lambda part, count: counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)).hint("merge")
    cuts = cuts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"])
    score = F.expr(f"cast(a as decimal(20,0)) * {SCORE_SCALE} div cast(l + r as decimal(20,0))").cast("long")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    # a phrase with two more words that absorbs it has a part with one more that does too
    one_less = F.explode(F.array(F.array_join(F.slice("words", 1, F.size("words") - 1), " "), F.array_join(F.slice("words", 2, F.size("words") - 1), " ")))
    longer = (candidates.where(F.size("words") > 2).select("lang", one_less.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = (scored.join(longer.hint("merge"), ["lang", "phrase"], "left")
           .where(F.col("longer").isNull() | (F.expr("100 * cast(longer as decimal(20,0))") < F.expr(f"{ABSORBED_PERCENT} * cast(a as decimal(20,0))"))))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return (ranked.join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
