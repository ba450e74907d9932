"""From raw documents to packed training sequences.

Each stage reads all documents that the one before it kept.  ``run`` writes
every stage's result to the cluster's shared folder, so a lost executor or a
failed stage costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiload.llm.lines import strip_boilerplate
from epiload.llm.near_duplicates import keep_one_of_each
from epiload.llm.packing import pack
from epiload.llm.passages import drop_contaminated
from epiload.llm.quality import keep_good_documents
from epiload.llm.tables import stored


def pack_sequences(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents as pieces of training sequences (see ``epiload.llm.packing``); no documents give no pieces."""
    return pack(documents)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the packed pieces."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, root), name)
    return documents
