"""Running case counts per report date from case records arriving as a stream.

The stream's aggregation state (one row per report date) lives in the
checkpoint, so a restart resumes exactly where the last committed micro-batch
ended: no record is skipped or counted twice.  Each micro-batch rewrites the
small result table (one row per report date) from the complete state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiload.functions.missing import nulls_for_missing
from epiload.operators.warehouse import is_folder
from epiload.plans.cases import counts_by_report_date
from epiload.session import new_work_dir


def table_stream(spark: SparkSession, raw_root: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Read raw table ``table`` (``<table>.parquet`` under ``raw_root``, a file or a folder of files) as a file stream."""
    path = f"{raw_root.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    folder = is_folder(spark, path)
    if not folder:  # a file stream watches folders
        reader = reader.option("pathGlobFilter", f"{table}.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path if folder else raw_root)


def running_case_counts(records: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Maintain per-report-date counts from a stream of raw case records until the input is drained."""
    counts = counts_by_report_date(nulls_for_missing(records))

    def publish(batch: DataFrame, _epoch: int) -> None:
        # a shuffle of the few counts: coalesce would run every partition of the state in one task
        batch.repartition(1).write.mode("overwrite").parquet(out_dir)

    q = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_case_counts(spark: SparkSession, raw_root: str, work_dir: str | None = None) -> DataFrame:
    """Case counts per report date maintained by a checkpointed stream over the case records."""
    work = work_dir or new_work_dir(spark, "stream_case_counts")
    running_case_counts(table_stream(spark, raw_root, "case_reports"), f"{work}/counts", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/counts")
