"""Load feed deliveries from a landing folder as a file stream, each delivery exactly once.

The file source remembers in its checkpoint which files it has processed, so a
restart never replays a delivery.  Each micro-batch is split by publication
date and the deliveries it holds are applied oldest first, each as one ordinary
incremental load (rows plus audit row, published together); a delivery whose
publication is not after the stored watermark loads nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from epiload.plans.feed_specs import TABLE_FEEDS
from epiload.plans.loads import DEFAULT_CLOCK, LoadReport, Run, load_in_slices, open_run, run_feed_load
from epiload.plans.specs import FeedSpec
from epiload.sources.csv import csv_files, csv_scan


def apply_deliveries(run: Run, spec: FeedSpec, batch: DataFrame) -> list[LoadReport]:
    """Apply the deliveries of one micro-batch: incremental feeds oldest first, one audited load
    per publication; a full-refresh feed replaces its table with the batch's rows.

    A delivery that breaks a limit raises an error, so the stream does not count
    its files as done; they load when the delivery is corrected in place.
    """
    reports = [rep for _, rep in load_in_slices(run, spec, batch)] if spec.incremental else [run_feed_load(run, spec, batch)]
    failed = [rep for rep in reports if rep.status == "failed"]
    if failed:
        raise ValueError(f"{spec.table}: a delivery breaks declared limits: {failed[0].violations}")
    return reports


def feed_spec(table: str) -> FeedSpec:
    from epiload.plans.csv_feeds import CSV_FEEDS

    return TABLE_FEEDS.get(table) or CSV_FEEDS[table]


def load_delivery_stream(
    spark: SparkSession,
    landing_dir: str,
    raw_root: str,
    table: str,
    warehouse_root: str,
    checkpoint: str,
    now: dt.datetime = DEFAULT_CLOCK,
    fmt: str = "parquet",
) -> Run:
    """Drain the landing folder of ``table``'s feed into the warehouse; returns the run.

    ``fmt`` is ``parquet`` or ``csv``; CSV deliveries are read as text with the
    header layout of the files already landed.
    """
    spec = feed_spec(table)
    run = open_run(spark, raw_root, warehouse_root, now)
    if spec.incremental:
        run.warehouse.seed_watermarks([spec.table])
    if fmt == "csv":
        headers = csv_files(spark, landing_dir)
        if len(headers) > 1:  # the stream reads columns by position
            raise ValueError(f"{landing_dir}: files with different headers: {sorted(headers)}")
        schema = csv_scan(spark, landing_dir, spec.multiline).schema
        reader = (spark.readStream.schema(schema).option("header", True).option("multiLine", spec.multiline)
                  .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False).format("csv"))
    else:
        schema = spark.read.parquet(landing_dir).schema
        reader = spark.readStream.schema(schema).format("parquet")

    def each(batch: DataFrame, _epoch: int) -> None:
        apply_deliveries(run, spec, batch)

    q = (
        reader.load(landing_dir)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(each)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return run
