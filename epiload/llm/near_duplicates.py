"""Near-duplicate documents: all pairs whose five-word shingles have a Jaccard similarity of 0.8 or more.

1. Documents with equal shingle sets form a class and are handled as one.
2. MinHash bands give candidate clusters: classes that share a band's value
   are linked to the smallest of them, never to each other.
3. Clusters are cut into blocks, and pairs of blocks are compared in one task
   each.  MinHash values are compared a few at a time; after each step, pairs
   whose similarity reaches the threshold with a posterior probability below
   ``TOLERANCE`` (uniform prior) are dropped.  The rest are verified exactly.
4. Tasks report each class's number of links and one link that ties it to its
   group, not the pairs, so groups of copies never grow the output by their square.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiload.llm.components import connected_components
from epiload.llm.passages import words
from epiload.llm.tables import split_by_filter, stored, without

SHINGLE = 5
THRESHOLD = 0.8
#: A pair at the threshold shares no band with probability (1 - 0.8 ** 5) ** 24, which is 7 in 100,000.
BANDS, ROWS = 24, 5
STEP = 20
TOLERANCE = 1e-5
BLOCK = 100
_FACTORS = np.random.default_rng(20).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of five words; a shorter text is one run, an empty one has none."""
    own = words(text)
    if not own:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(zlib.crc32, own), np.uint64, len(own))
    size = min(SHINGLE, len(own))
    mixed = np.full(len(own) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(own: np.ndarray) -> np.ndarray:
    """MinHash values of a set of shingles."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(own), 20_000):
        least = np.minimum(least, (own[None, start:start + 20_000] * _FACTORS[:, None]).min(axis=1))
    return least


@cache
def fewest_matches() -> dict[int, int]:
    """After n compared values, the fewest equal ones at which a pair may still reach the threshold.

    With m of n equal and a uniform prior, that has the probability P(X <= m) for X ~ Binomial(n + 1, THRESHOLD).
    """
    def posterior(m: int, n: int) -> float:
        return sum(comb(n + 1, j) * THRESHOLD**j * (1 - THRESHOLD) ** (n + 1 - j) for j in range(m + 1))

    return {n: next(m for m in range(n + 1) if posterior(m, n) >= TOLERANCE) for n in range(STEP, BANDS * ROWS + 1, STEP)}


def similar_pairs(sets: list[np.ndarray], signatures: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The similar pairs among the candidate pairs (left[i], right[i])."""
    equal = np.zeros(len(left), np.int64)
    for n, fewest in fewest_matches().items():
        equal += (signatures[left, n - STEP:n] == signatures[right, n - STEP:n]).sum(axis=1)
        alive = equal >= fewest
        left, right, equal = left[alive], right[alive], equal[alive]
    if not len(left):
        return left, right
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat := np.concatenate(sets), kind="stable")
    owner, first = owner[order], np.append(True, np.diff(flat[order]) > 0)
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1  # only these count for an intersection
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, 20_000):
        part = (column >= start) & (column < start + 20_000)
        has = np.zeros((len(sets), 20_000), np.float32)
        has[owner[part], column[part] - start] = 1
        common += has @ has.T
    both = common[left, right].astype(np.int64)
    enough = both >= THRESHOLD * (sizes[left] + sizes[right] - both) - 1e-9
    return left[enough], right[enough]


def _sketch(docs: DataFrame) -> DataFrame:
    """``id``, ``text_hash``, ``key`` (of the shingle set) and ``bands`` of every document that has words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, keys, bands = [], [], []
            for i, text in enumerate(batch.column(2)):
                own = shingles(text.as_py())
                if len(own):
                    at.append(i)
                    keys.append(int.from_bytes(blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True))
                    rows = signature(own).reshape(BANDS, ROWS)
                    mixed = np.arange(BANDS, dtype=np.uint64)
                    for k in range(ROWS):
                        mixed = (mixed ^ rows[:, k]) * np.uint64(0x9E3779B97F4A7C15)
                        mixed ^= mixed >> np.uint64(31)
                    bands.append(mixed.view(np.int64))
            flat = pa.array(np.concatenate(bands) if bands else np.zeros(0, np.int64))
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS), flat)], ["id", "text_hash", "key", "bands"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {id_type}, text_hash long, key long, bands array<long>")


def _compare_blocks(members: DataFrame) -> DataFrame:
    """Links within and between blocks: ``key``, ``tied_to`` (a class of the same group) and ``links``.

    ``members`` has ``cluster``, ``i``, ``j`` (the pair of blocks), ``block`` (one of them), ``key``, ``copies`` and ``text``.
    """
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[tuple]]]:
        current, rows = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[:3] != current:
                    if rows:
                        yield current, rows
                    current, rows = row[:3], []
                if not rows or row[4] != rows[-1][1]:  # a repeated row comes twice
                    rows.append(row[3:])
        if rows:
            yield current, rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, i, j), rows in groups(batches):
            sets = [np.frombuffer(r[3], np.uint64) for r in rows]
            blocks, copies = np.array([r[0] for r in rows]), np.array([r[2] for r in rows], np.int64)
            left, right = np.triu_indices(len(rows), 1)
            if i != j:
                apart = blocks[left] != blocks[right]
                left, right = left[apart], right[apart]
            if not len(left):
                continue
            left, right = similar_pairs(sets, np.array([signature(s) for s in sets]), left, right)
            links = np.bincount(left, copies[right], len(rows)) + np.bincount(right, copies[left], len(rows))
            group = np.arange(len(rows))
            while True:  # the smallest row of each connected group
                least = group.copy()
                np.minimum.at(least, left, group[right])
                np.minimum.at(least, right, group[left])
                least = least[least]
                if (least == group).all():
                    break
                group = least
            linked = np.flatnonzero(links)
            keys = np.array([r[1] for r in rows], np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(keys[group[linked]]), pa.array(links[linked].astype(np.int64))],
                                             ["key", "tied_to", "links"])

    dealt = (members.select("cluster", "i", "j", "block", "key", "copies", "shingles").repartition("cluster", "i", "j")
             .sortWithinPartitions("cluster", "i", "j", "key"))
    return dealt.mapInArrow(run, "key long, tied_to long, links long")


def _with_shingles(members: DataFrame) -> DataFrame:
    """Replace ``text`` by its shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(t.as_py()).tobytes() for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sets], [*batch.schema.names[:-1], "shingles"])

    return members.mapInArrow(run, "cluster long, size long, key long, copies long, shingles binary")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``documents``: ``id``, ``text_hash``, ``n_links``, ``first_id`` and ``first_hash``.

    ``n_links`` counts the other documents that are similar to this one, copies
    included.  Documents that links connect form a group; ``first_id`` and
    ``first_hash`` name its document with the smallest id, ids before nulls.
    Null texts and texts without words are similar to nothing; a text of fewer
    than five words only to those with the same words.  Repeated rows are copies
    of each other.  Other columns are ignored.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    sketches = stored(_sketch(docs), "near")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash"))
    classes = stored(sketches.groupBy("key").agg(F.count("*").alias("copies"), first.alias("first"), F.min("bands").alias("bands")), "near")

    bands = classes.select("key", F.explode("bands").alias("band"))
    shared = stored(bands.groupBy("band").agg(F.min("key").alias("hub"), F.count("*").alias("n")).where("n > 1"), "near")
    bands = split_by_filter(bands, "band", shared, "band")[0]
    clusters = stored(connected_components(bands.join(shared, "band").select(F.col("key").alias("a"), F.col("hub").alias("b"))), "near")
    sizes = clusters.groupBy(F.col("component").alias("cluster")).agg(F.count("*").alias("size"))
    members = stored(clusters.select(F.col("node").alias("key"), F.col("component").alias("cluster")).join(sizes, "cluster").join(classes, "key")
                     .select("cluster", "size", "key", "copies", F.col("first.id").alias("first_id"), F.col("first.text_hash").alias("first_hash")), "near")
    texts = members.join(split_by_filter(docs, "text_hash", members, "first_hash")[0], F.col("id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash")))
    blocks = F.ceil(F.col("size") / BLOCK)
    placed = (_with_shingles(texts.select("cluster", "size", "key", "copies", "text"))
              .withColumn("block", F.pmod(F.xxhash64("key"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))
    links = stored(_compare_blocks(placed), "near")

    groups = connected_components(links.select(F.col("key").alias("a"), F.col("tied_to").alias("b")))
    linked = (groups.select(F.col("node").alias("key"), F.col("component").alias("group"))
              .join(links.groupBy("key").agg(F.sum("links").alias("links")), "key").join(classes.select("key", "first"), "key"))
    linked = stored(linked, "near")
    firsts = linked.groupBy("group").agg(F.min("first").alias("first_of_group"))
    about = stored(linked.join(firsts, "group").select("key", "links", "first_of_group"), "near")
    found = sketches.select("id", "text_hash", "key").join(classes.select("key", "copies", "first"), "key").join(about, "key", "left")
    group_first = F.coalesce("first_of_group", "first")
    found = found.select("id", "text_hash", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         group_first["id"].alias("first_id"), group_first["text_hash"].alias("first_hash"))
    wordless = docs.where(~F.coalesce(F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]"), F.lit(False)))
    return found.unionByName(wordless.select("id", "text_hash", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("first_id"), F.col("text_hash").alias("first_hash")))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates, named by its smallest doc_id, and its number of links."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.col("first_id").alias("class_id"), "n_links")


def keep_one_of_each(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents with their own columns, without all but the first of each group of near duplicates."""
    found = near_duplicates(documents).where("n_links > 0")
    is_first = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    copied = stored(found.groupBy("id", "text_hash").agg(F.count("*").alias("n"), F.bool_or(is_first).alias("is_first")), "near")
    gone = copied.where("not is_first or n > 1").select("id", "text_hash")
    repeated = copied.where("is_first and n > 1").select("id", "text_hash")
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("own_hash"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash"))
    once = (split_by_filter(rows, "own_hash", repeated, "text_hash")[0].join(repeated, same, "left_semi")
            .groupBy("row.doc_id", "own_hash").agg(F.min("row").alias("row")))
    return without(documents, gone).unionByName(once.select("row.*"))
