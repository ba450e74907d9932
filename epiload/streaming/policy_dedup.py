"""Write each distinct policy order once from a stream of (repeated) orders.

Streaming ``dropDuplicates`` keeps the set of orders already seen in the
checkpointed state store and emits a row only the first time it appears; the
file sink commits each micro-batch exactly once, so restarts write no row twice.
The seen-set grows with the number of distinct orders, which is what exact
deduplication requires; a RocksDB state store keeps it off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiload.plans.policies import ORDER_COLUMNS
from epiload.session import RECOMMENDED_CONF, new_work_dir
from epiload.streaming.case_counts import table_stream


def dedup_orders(orders: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append every order not seen before to ``out_dir`` until the input is drained."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = orders.sparkSession.conf.get(provider)
    orders.sparkSession.conf.set(provider, RECOMMENDED_CONF[provider])  # keeps the orders seen on disk
    q = (
        orders.select(ORDER_COLUMNS).dropDuplicates(ORDER_COLUMNS)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    orders.sparkSession.conf.set(provider, before)  # a stream keeps the settings it started with
    q.awaitTermination()


def stream_policy_orders_dedup(spark: SparkSession, raw_root: str, work_dir: str | None = None) -> DataFrame:
    """Distinct policy orders written once each by a checkpointed deduplicating stream."""
    work = work_dir or new_work_dir(spark, "stream_policy_dedup")
    dedup_orders(table_stream(spark, raw_root, "policy_orders"), f"{work}/orders", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/orders")
