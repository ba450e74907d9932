"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiload.session import new_work_dir


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write ``table`` as Parquet in the shared folder and read it again.

    A lost executor then costs no recomputation of what led to the table, and
    joins know its size, so Spark broadcasts it only if it is small.
    """
    path = new_work_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


#: Rows of a filter's bit table, 64 bits each; this bounds what is broadcast to a few MB.
FILTER_WORDS = 1 << 17


def split_by_filter(rows: DataFrame, column: str, keys: DataFrame, key_column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose hash in ``column`` may be one of ``keys``, and those whose hash cannot be.

    A table of bits, as large at any number of keys, marks the keys.  It spares
    an exact join on large rows the shuffle of rows that cannot match.
    """
    def place(name: str) -> tuple[Column, Column]:
        slot = F.pmod(F.col(name), F.lit(64 * FILTER_WORDS))
        return F.floor(slot / 64), F.expr(f"shiftleft(1L, cast(pmod(`{name}`, 64) as int))")

    word, bit = place(key_column)
    bits = stored(keys.select(word.alias("filter_word"), bit.alias("bit")).groupBy("filter_word").agg(F.bit_or("bit").alias("filter_bits")), "filter")
    word, bit = place(column)
    marked = (word == F.col("filter_word")) & (F.col("filter_bits").bitwiseAND(bit) != 0)
    return rows.join(F.broadcast(bits), marked, "left_semi"), rows.join(F.broadcast(bits), marked, "left_anti")


def without(documents: DataFrame, gone: DataFrame) -> DataFrame:
    """``documents`` but for those whose ``doc_id`` and hash of ``text`` are an ``id`` and ``text_hash`` of ``gone``."""
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("own_hash"))
    maybe, others = split_by_filter(rows, "own_hash", gone, "text_hash")
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash"))
    return others.select("row.*").unionByName(maybe.join(gone, same, "left_anti").select("row.*"))
