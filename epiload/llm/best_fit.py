"""Best-fit packing of tokenized documents, planned over lengths instead of documents.

A document is cut only if it is longer than a sequence.  Best fit puts each
piece, longest first, where it leaves the least room.  Pieces of equal length
are interchangeable, so the plan is made for counts of pieces: it takes the
histogram of lengths, which never has more entries than a sequence has tokens,
and says for each run of ranks within a length which sequences they fill.
Pieces then take the planned places by their rank within their length.

Each input split ranks its own pieces, and only counts are summed over splits,
so a length that a third of all pieces share is no hot key.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiload.llm.tables import stored
from epiload.llm.tokens import tokenizer_file
from epiload.llm.word_tokens import id_encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: A length and a rank within it share 63 bits: up to 4 trillion pieces of each length.
RANK_BITS = 42


def plan_best_fit(histogram: dict[int, int], room: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Runs of places as rows (length, first rank, first sequence, pieces in each sequence, offset), by length and rank.

    Sequences with equal room are one group.  A length uses a group up or splits
    it at most once, and each use leaves a group less than half its room, so
    there are only some ten thousand runs at any number of pieces.
    """
    groups: dict[int, list[tuple[int, int]]] = {}  # by room left: first sequence and number of sequences
    rooms: list[int] = []
    runs, sequences = [], 0

    def add(left: int, first: int, count: int) -> None:
        if left and count:
            if left not in groups:
                insort(rooms, left)
                groups[left] = []
            groups[left].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, n = 0, histogram[length]
        while rank < n:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                left = rooms[at]
                first, count = groups[left].pop()
                if not groups[left]:
                    del groups[left], rooms[at]
            else:
                left, first, count = room, sequences, -(-(n - rank) // (room // length))
                sequences += count
            each = min(left // length, n - rank)
            used = min(count, (n - rank) // each)
            runs.append((length, rank, first, each, room - left))
            rank += used * each
            add(left - each * length, first, used)
            add(left, first + used, count - used)
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _pieces(docs: DataFrame, tokenizer: str | None, size: int) -> DataFrame:
    """Every document's pieces with their checksums and their rank within the length in this input split."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = id_encoder(tokenizer_file(tokenizer))
        split, ranks = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            at, rows = [], []
            for i, text in enumerate(batch.column(1)):
                ids = encoder.id_bytes(text.as_py() or "") + END_OF_DOCUMENT.to_bytes(4, "little")
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[start:start + 4 * size]
                    length = len(own) // 4
                    at.append(i)
                    rows.append((piece, start // 4, length, zlib.crc32(own), split, ranks[length]))
                    ranks[length] += 1
            numbers = np.array(rows, np.int64).reshape(-1, 6)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), pa.array(numbers[:, 0], pa.int32()),
                                              *(pa.array(numbers[:, j]) for j in range(1, 6))],
                                             ["id", "piece", "start", "length", "ids_crc32", "split", "rank"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, split long, rank long")


def _placed(pieces: DataFrame, plan: np.ndarray) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, from the last run of their length that begins at or before their rank."""
    table = pieces.sparkSession.sparkContext.broadcast(plan)  # a few hundred KB, see plan_best_fit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, firsts, each, offsets = table.value.T
        begins = (lengths << RANK_BITS) + ranks
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(begins, (length << RANK_BITS) + rank, side="right") - 1
            within = rank - ranks[at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(firsts[at] + within // each[at]), pa.array(offsets[at] + within % each[at] * length)],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    kept = ["id", "piece", "start", "length", "ids_crc32"]
    fields = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in kept)
    return pieces.select(*kept, "rank").mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_whole(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None,
               size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece: the id column, ``piece, start, length, ids_crc32, sequence_id, offset``.

    Sequences hold at most ``size`` tokens.  ``start`` is the piece's place in
    its document's ids, which end with id 0; ``ids_crc32`` is taken of its ids as
    little-endian unsigned 32-bit integers.  A null text is an empty one, so it
    is a piece of one id; repeated rows and rows without an id are packed each;
    other columns are ignored; an empty table gives no pieces.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    pieces = stored(_pieces(docs, tokenizer, size), "pieces")
    counts = stored(pieces.groupBy("split", "length").agg(F.count("*").alias("n")), "lengths")
    plan = plan_best_fit({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)  # one row for each length
    before = Window.partitionBy("length").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("split", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["split", "length"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    return _placed(ranked, plan).withColumnRenamed("id", id_column)


def pack_whole_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens of a word-level vocabulary, cut only where they are longer."""
    return pack_whole(spark.read.parquet(f"{root}/documents.parquet"), tokenizer="word_bpe_49k.json")
