"""Warehouse tables over JDBC: read a table or query, and publish a table.

Reads are split by a numeric column so every executor pulls its own slice.
Writes go through Spark's JDBC sink in batches.  Note that the sink commits per
partition, so a failed write can leave part of a load in the database; the
audited Parquet store (``operators.warehouse``) is the atomic one, and a JDBC
table is a published copy of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table (or ``(SELECT ...) alias``) over JDBC, split by ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
            numPartitions=num_partitions or spark.sparkContext.defaultParallelism, properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def jdbc_publish(df: DataFrame, url: str, table: str, mode: str = "append",
                 properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Append to, or replace the contents of (``mode='replace'``, keeping the table definition), a JDBC table."""
    props = dict(properties or {})
    writer = df.write.option("batchsize", batch_size)
    if mode == "replace":
        writer = writer.option("truncate", True).mode("overwrite")
    else:
        writer = writer.mode("append")
    writer.jdbc(url, table, properties=props)
