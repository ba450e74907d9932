"""Delivered rows of any feed, under the column names that its specification uses.

Feeds with a raw table of their own are read from it.  The others share the
table ``feed_deliveries``, where each row holds its feed's name and its cells
as (header, value) pairs.  Both write a CSV header as a plain column name.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiload.plans.specs import FeedSpec
from epiload.session import new_work_dir
from epiload.sources.tables import read_raw


def column_name(header: str) -> str:
    """A CSV header as a column name: lower case, ``_`` for each run of other characters, ``group`` as ``group_name``."""
    name = re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")
    return "group_name" if name == "group" else name


def partitioned_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The shared deliveries rewritten with one folder per feed, so that loading many feeds reads each row once."""
    path = new_work_dir(spark, "deliveries")
    read_raw(spark, root, "feed_deliveries").write.partitionBy("table_name").parquet(path)
    return spark.read.schema("cells array<struct<header string, value string>>, table_name string").parquet(path)


def delivered_rows(spark: SparkSession, root: str, spec: FeedSpec, deliveries: DataFrame | None = None) -> DataFrame:
    """The rows delivered for ``spec``, all text; a header that was not delivered is null.

    ``deliveries`` replaces the shared table under ``root``.
    """
    if spec.raw_table:
        raw = read_raw(spark, root, spec.raw_table)
        return raw.select([F.col(f"`{column_name(s)}`").alias(s) for s in spec.sources()])
    shared = deliveries if deliveries is not None else read_raw(spark, root, "feed_deliveries")
    cells = shared.where(F.col("table_name") == spec.table).select(F.map_from_entries("cells").alias("cells"))
    return cells.select([F.col("cells")[column_name(s)].alias(s) for s in spec.sources()])
