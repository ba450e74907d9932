"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Candidates lie in blocks of bounded size.  For each dimension, a block lists its
rows by value.  An anchor reads all lists at once, from the top where its own
component is positive and from the bottom where it is negative (the threshold
algorithm of Fagin, Lotem and Naor).  Each row it meets is scored in full.  No
row below the current depth can score more than the values at that depth, so
the search ends once this threshold is lower than the worst row still wanted.

Anchors meet candidates block by block, so no task holds more than one block of
each, and Spark keeps the best rows over all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epiload.llm.tables import stored

#: Components are compared as whole multiples of 1/SCALE.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score lies between these percentages of the positive's.
WINDOW_PERCENT = (30, 90)
#: Rows of a block of candidates and of a block of anchors.
CANDIDATES, ANCHORS = 8192, 4096
#: Larger components could make a score overflow 64 bits.
LARGEST = 1 << 25
#: Rows of each list that an anchor reads first; the depth doubles from there.
FIRST_DEPTH = 32


class SortedLists:
    """A block of candidates with one list for each dimension, sorted by value."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # so that the first of equal scores has the smallest id
        self.ids, self.labels, vectors = ids[order], labels[order], vectors[order]
        largest = int(np.abs(vectors).max(initial=0))
        exact = vectors.shape[1] * largest * largest < 1 << 52  # then sums of products are exact in doubles, which are faster
        self.vectors = vectors.astype(np.float64 if exact else np.int64)
        self.lists = np.argsort(-vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(self.vectors.T, self.lists, axis=1)

    def search(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest and highest score) its first ``k`` rows among those ``wanted``: places and scores."""
        anchor = anchor.astype(self.vectors.dtype)
        used = np.flatnonzero(anchor)
        up = anchor[used] > 0
        n = len(self.ids)
        seen = np.zeros(n, bool)
        scores = np.zeros(n, np.int64)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(windows)
        depth, end = 0, min(FIRST_DEPTH, n) if len(used) else n
        while True:
            met = np.zeros(n, bool)
            met[self.lists[used[up], depth:end]] = True
            met[self.lists[used[~up], n - end:n - depth]] = True
            if end == n:
                met[:] = True
            new = np.flatnonzero(met & ~seen & wanted)
            seen |= met
            scores[new] = self.vectors[new] @ anchor
            at = np.where(up, end - 1, n - end)
            threshold = int(self.values[used, at] @ anchor[used]) if len(used) else 0
            going = False
            for i, (low, high) in enumerate(windows):
                fits = new[(scores[new] >= low) & (scores[new] <= high)]
                best = np.concatenate([found[i][0], fits])
                best = best[np.lexsort((best, -scores[best]))][:k]
                found[i] = (best, scores[best])
                worst = int(found[i][1][-1]) if len(best) == k else low
                going |= threshold >= worst and low <= high
            if end == n or not going:
                return found
            depth, end = end, min(n, 2 * end)


def _vectors(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def score_window(positive_score: int | None) -> tuple[int, int]:
    """Lowest and highest score of a negative for a positive with this score; any score without one."""
    if positive_score is None:
        return -(1 << 63), (1 << 63) - 1
    low, high = WINDOW_PERCENT
    return -(-low * positive_score // 100), high * positive_score // 100


def _search_blocks(anchors: pa.Table, candidates: pa.Table, same_label: bool, k: int) -> pa.Table:
    """The first ``k`` candidates of each window of each anchor, all from one block."""
    columns: list[list] = [[], [], [], [], []]
    if anchors.num_rows and candidates.num_rows:
        lists = SortedLists(candidates.column("vec_id").to_numpy(), candidates.column("label").to_numpy(), _vectors(candidates))
        ids, labels, positives = (anchors.column(c).to_pylist() for c in ("vec_id", "label", "positives"))
        for anchor, own, label, ps in zip(_vectors(anchors), ids, labels, positives):
            wanted = (lists.labels == label) & (lists.ids != own) if same_label else lists.labels != label
            for p, (places, scores) in zip(ps, lists.search(anchor, wanted, [score_window(p["score"]) for p in ps], k)):
                for column, new in zip(columns, ([own] * len(places), [p["id"]] * len(places), [p["score"]] * len(places),
                                                 lists.ids[places].tolist(), scores.tolist())):
                    column.extend(new)
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def _vectors(rows: pa.Table) -> np.ndarray:
    return rows.column("vector").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def _nearest(anchors: DataFrame, candidates: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` rows for each anchor and positive over all blocks, with their ``rank``."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_blocks(left, right, same_label, k)

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return (rows.join(blocks, "size").withColumn(own, F.pmod(F.xxhash64("vec_id"), f"{own}s").cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("candidate_blocks", "anchor_blocks"))

    keys = ["size", "candidate_block", "anchor_block"]
    found = (dealt(anchors, "anchor_block", "candidate_block").groupBy(keys).cogroup(dealt(candidates, "candidate_block", "anchor_block").groupBy(keys))
             .applyInArrow(run, "anchor_id long, positive_id long, positive_score long, vec_id long, score long"))
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` and ``anchors`` have ``vec_id``, ``label`` and ``embedding``.  A
    score is the inner product of two vectors of whole numbers, floor(256 x).
    Each anchor takes its ``positives`` best other rows of its label; for each
    of these, the ``negatives`` best rows of other labels whose score is 30 to
    90 % of the positive's.  Ties go to the smaller id.  An anchor or positive
    for which no row qualifies has no rows in the result.

    Rows with a null id, label or vector, an empty vector, or a component that is
    null, not finite or beyond 2^17 take no part.  Only vectors of equal length
    are compared.  Ids are unique: of several rows with one id, the first by
    label and vector counts.  Other columns are ignored, and an empty table gives
    no rows.
    """
    def prepared(table: DataFrame) -> DataFrame:
        usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / SCALE))
        scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
        return (table.where("vec_id is not null and label is not null and size(embedding) > 0").where(usable)
                .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"))).alias("row"))
                .select("vec_id", "row.*", F.size("row.vector").alias("size")))

    candidates, anchors = stored(prepared(rows), "candidates"), stored(prepared(anchors), "anchors")
    counts = (candidates.select("size", F.lit(1).alias("c"), F.lit(0).alias("a")).unionByName(anchors.select("size", F.lit(0).alias("c"), F.lit(1).alias("a")))
              .groupBy("size").agg(F.sum("c").alias("c"), F.sum("a").alias("a")).where("a > 0 and c > 0"))
    blocks = stored(counts.select("size", F.ceil(F.col("c") / CANDIDATES).cast("int").alias("candidate_blocks"),
                                  F.ceil(F.col("a") / ANCHORS).cast("int").alias("anchor_blocks")), "blocks")

    any_row = F.struct(F.lit(None).cast("long").alias("id"), F.lit(None).cast("long").alias("score"))
    best = stored(_nearest(anchors.withColumn("positives", F.array(any_row)), candidates, blocks, True, positives), "positives")
    own = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives"))
    found = _nearest(anchors.join(own, "vec_id"), candidates, blocks, False, negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
