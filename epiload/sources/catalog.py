"""The open-data catalog: one row per dataset with nested keywords and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DISTRIBUTION = T.StructType(
    [
        T.StructField("downloadURL", T.StringType()),
        T.StructField("mediaType", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("identifier", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("keyword", T.ArrayType(T.StringType())),
        T.StructField("distribution", T.ArrayType(DISTRIBUTION)),
        T.StructField("modified", T.StringType()),
    ]
)


def catalog_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog with its nested schema.

    A ``.json`` path is the portal's document (``{"dataset": [...]}``), read with
    an explicit schema and exploded to one row per dataset; any other path is a
    table already holding one row per dataset.
    """
    if path.endswith(".json"):
        doc = T.StructType([T.StructField("dataset", T.ArrayType(CATALOG_SCHEMA))])
        raw = spark.read.schema(doc).option("multiLine", True).json(path)
        return raw.select(F.explode("dataset").alias("d")).select("d.*")
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields])
