"""Packing of tokenized documents into fixed windows with little padding.

Each document becomes full windows and a tail.  A histogram of the tails'
lengths (one bin for every ``GRAIN`` tokens, so its size never grows) decides
how they share windows: all combinations of up to ``DEPTH`` bins that fill a
window are enumerated, non-negative least squares finds how often to repeat
each so that the histogram is used up, and the repeats are rounded.  Tails that
no combination takes are packed greedily, one after the other, and cut where a
window ends.

Texts are encoded once.  Tails get their places from their rank within their
bin, which each input split counts on its own; only bins and splits are summed
over, so a length that a third of all documents share is no hot key.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiload.llm.tokens import tokenizer_file, worker_encoder
from epiload.session import new_work_dir

WINDOW = 2048
GRAIN = 16
DEPTH = 4
END_OF_DOCUMENT = 1


def combinations(bins: int, depth: int = DEPTH) -> np.ndarray:
    """All ways to fill ``bins`` with up to ``depth`` bin numbers, largest first; 0 stands for none."""
    rows = np.arange(1, bins + 1)[:, None]
    for _ in range(depth - 1):
        last, left = rows[:, -1], bins - rows.sum(1)
        most = np.minimum(last, left)
        at = np.repeat(np.arange(len(rows)), most + 1)
        step = np.arange(len(at)) - np.repeat(np.cumsum(most + 1) - most - 1, most + 1)
        rows = np.column_stack([rows[at], step])
    return rows[rows.sum(1) == bins]


def non_negative_least_squares(combos: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Repeats x >= 0 of each combination with the least squared distance to the histogram (active sets).

    ``histogram[k]`` is the number of pieces in bin k; index 0 is unused.  At
    most one combination for each bin ends up with repeats.
    """
    def column(i: int) -> np.ndarray:
        return np.bincount(combos[i], minlength=len(histogram))[1:].astype(float)

    target = histogram[1:].astype(float)
    chosen: list[int] = []
    matrix = np.zeros((len(target), 0))
    x = np.zeros(0)
    for _ in range(6 * len(target)):
        rest = np.concatenate([[0.0], target - matrix @ x])
        gain = rest[combos].sum(1)
        gain[chosen] = -1
        best = int(gain.argmax())
        if gain[best] <= 1e-6 * max(1.0, target.max()):
            break
        chosen, matrix, x = [*chosen, best], np.column_stack([matrix, column(best)]), np.append(x, 0.0)
        while True:
            z = np.linalg.lstsq(matrix, target, rcond=None)[0]
            if (z > 1e-9).all():
                x = z
                break
            low = z <= 1e-9
            step = np.min(x[low] / np.maximum(x[low] - z[low], 1e-12))
            x = x + step * (z - x)
            keep = x > 1e-9
            chosen, matrix, x = [c for c, k in zip(chosen, keep) if k], matrix[:, keep], x[keep]
            if not chosen:
                break
    repeats = np.zeros(len(combos))
    repeats[chosen] = x
    return repeats


def plan_windows(histogram: dict[int, int], bins: int = WINDOW // GRAIN) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Slots (bin, first rank, end rank, first sequence, position) for the pieces of each bin, and the number of sequences."""
    left = np.zeros(bins + 1, np.int64)
    for k, n in histogram.items():
        left[k] = n
    combos = combinations(bins)
    repeats = np.rint(non_negative_least_squares(combos, left)).astype(np.int64)
    taken, slots, sequences = np.zeros(bins + 1, np.int64), [], 0
    for i in np.flatnonzero(repeats):
        need = Counter(int(k) for k in combos[i] if k)
        n = min(int(repeats[i]), *(int(left[k]) // m for k, m in need.items()))
        if n <= 0:
            continue
        for position, k in enumerate(int(k) for k in combos[i] if k):
            slots.append((k, int(taken[k]), int(taken[k]) + n, sequences, position))
            taken[k] += n
            left[k] -= n
        sequences += n
    return slots, sequences


def _encode_pieces(docs: DataFrame, tokenizer: str | None) -> DataFrame:
    """Full windows and tail of every document, each with its checksum, bin and rank within this split's bin."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file(tokenizer))
        split = TaskContext.get().partitionId()
        ranks: Counter[int] = Counter()
        for batch in batches:
            at, rows = [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                ids = np.append(encoder.ids(text or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for start in range(0, len(ids), WINDOW):
                    piece = ids[start:start + WINDOW]
                    k = -(-len(piece) // GRAIN)
                    at.append(i)
                    rows.append((start, len(piece), zlib.crc32(piece), len(ids), split, k, ranks[k]))
                    ranks[k] += 1
            at = pa.array(at, pa.int64())
            numbers = np.array(rows, np.int64).reshape(-1, 7)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(numbers[:, j]) for j in range(7))],
                ["id", "text_hash", "start", "length", "ids_crc32", "doc_tokens", "split", "bin", "rank"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {id_type}, text_hash long, start long, length long, ids_crc32 long, "
                                "doc_tokens long, split long, bin long, rank long")


def _place(pieces: DataFrame) -> DataFrame:
    """``pieces`` with sequence_id and offset; a piece that a window's end cuts has two rows and no checksum."""
    spark = pieces.sparkSession
    # at most one row for each bin
    slots, sequences = plan_windows({r["bin"]: r["count"] for r in pieces.groupBy("bin").count().collect()})
    slot_rows = spark.createDataFrame(slots, "slot_bin long, first_rank long, end_rank long, first_sequence long, position long")
    before = Window.partitionBy("bin").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (pieces.groupBy("split", "bin").agg(F.count("*").alias("n"))
               .select("split", "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    ranked = pieces.join(earlier, ["split", "bin"]).withColumn("rank", F.col("rank") + F.col("earlier")).drop("earlier")
    # at most DEPTH slots for each of the combinations in use, of which there are no more than bins
    slotted = ranked.join(F.broadcast(slot_rows), (F.col("bin") == F.col("slot_bin")) & (F.col("rank") >= F.col("first_rank"))
                          & (F.col("rank") < F.col("end_rank")), "left")
    columns = ["id", "text_hash", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    within = Window.partitionBy("sequence_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    combined = (slotted.where("position is not null")
                .withColumn("sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank"))
                .withColumn("offset", F.coalesce(F.sum("length").over(within), F.lit(0))))

    rest = slotted.where("position is null")
    totals = rest.groupBy("split").agg(F.sum("length").alias("n"))  # one row for each input split
    base = totals.select("split", F.coalesce(F.sum("n").over(Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)),
                                             F.lit(0)).alias("base"))
    in_split = Window.partitionBy("split").orderBy(F.desc("bin"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("base") + F.coalesce(F.sum("length").over(in_split), F.lit(0))
    rest = rest.join(base, "split").withColumn("at", at).withColumn("room", WINDOW - F.col("at") % WINDOW)
    sequence = F.floor(F.col("at") / WINDOW) + sequences
    whole = F.struct(F.col("start"), F.col("length"), F.col("ids_crc32"), sequence.alias("sequence_id"), (F.col("at") % WINDOW).alias("offset"))
    unknown = F.lit(None).cast("long").alias("ids_crc32")
    first = F.struct(F.col("start"), F.col("room").alias("length"), unknown, sequence.alias("sequence_id"), (F.col("at") % WINDOW).alias("offset"))
    second = F.struct((F.col("start") + F.col("room")).alias("start"), (F.col("length") - F.col("room")).alias("length"), unknown,
                      (sequence + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    cut = rest.select("id", "text_hash", "doc_tokens",
                      F.explode(F.when(F.col("length") > F.col("room"), F.array(first, second)).otherwise(F.array(whole))).alias("p"))
    return combined.select(columns).unionByName(cut.select("id", "text_hash", "doc_tokens", "p.*").select(columns))


def _checksum_cut_pieces(docs: DataFrame, cut: DataFrame, tokenizer: str | None) -> DataFrame:
    """Checksums of the cut pieces, from their documents' texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_file(tokenizer))
        for batch in batches:
            at, rows = [], []
            for i, (text, spans) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                ids = np.append(encoder.ids(text or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
                for s in spans:
                    at.append(i)
                    rows.append((s["start"], s["length"], zlib.crc32(ids[s["start"]:s["start"] + s["length"]])))
            at = pa.array(at, pa.int64())
            numbers = np.array(rows, np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(numbers[:, j]) for j in range(3))],
                ["id", "text_hash", "start", "length", "crc"])

    spans = cut.groupBy(F.col("id").alias("cut_id"), F.col("text_hash").alias("cut_hash")).agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    texts = docs.join(spans, F.col("id").eqNullSafe(F.col("cut_id")) & (F.col("text_hash") == F.col("cut_hash")))
    texts = texts.select("id", "text_hash", "text", "spans").dropDuplicates(["id", "text_hash"])
    id_type = docs.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, text_hash long, start long, length long, crc long")


def pack(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """One row for each piece of a document: where it starts in the document's ids and where it lies in its sequence.

    Columns: the id column, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset``.  A document's ids end with id 1.  A null text is an empty one,
    so it is a piece of one id; repeated rows and rows without an id are packed
    each; other columns are ignored; an empty table gives no pieces.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    folder = new_work_dir(spark, "packing")
    _encode_pieces(docs, tokenizer).write.parquet(f"{folder}/pieces")
    _place(spark.read.parquet(f"{folder}/pieces")).write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    cut = placed.where("ids_crc32 is null")
    cut.select("id", "text_hash", "start", "length").write.parquet(f"{folder}/cut")  # read again, its size is known to the join
    sums = _checksum_cut_pieces(docs, spark.read.parquet(f"{folder}/cut"), tokenizer)
    sums = sums.select(*(F.col(c).alias(f"s_{c}") for c in sums.columns))
    mended = cut.join(sums, F.col("id").eqNullSafe(F.col("s_id")) & (F.col("text_hash") == F.col("s_text_hash"))
                      & (F.col("start") == F.col("s_start")) & (F.col("length") == F.col("s_length")))
    out = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    mended = mended.withColumn("ids_crc32", F.col("s_crc")).select(out)
    return placed.where("ids_crc32 is not null").select(out).unionByName(mended).withColumnRenamed("id", id_column)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"))
