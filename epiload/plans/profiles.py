"""Profiles of the published tables, merged from the statistics that each load keeps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiload.operators.statistics import table_statistics
from epiload.plans.feed_specs import COUNTY_DEATHS, TABLE_FEEDS
from epiload.plans.loads import Run, load_in_slices, open_run, refresh_all
from epiload.plans.specs import FeedSpec
from epiload.sources.tables import read_raw


def table_profiles(run: Run, specs: list[FeedSpec]) -> DataFrame:
    """Rows, nulls and distinct values of every column of the tables that have a published load.

    ``distinct_values`` is an estimate with a standard error of 0.4 %, exact for small numbers.
    """
    found = []
    for spec in specs:
        if run.warehouse.published_loads(spec.table):
            columns = run.spark.createDataFrame([(spec.table, c) for c in spec.target_columns()], "table_name string, column_name string")
            found.append(columns.join(table_statistics(run.warehouse, spec.table, spec.target_schema()), "column_name", "left"))
    if not found:
        return run.spark.createDataFrame([], "table_name string, column_name string, rows bigint, nulls bigint, distinct_values bigint")
    zero = F.lit(0).cast("long")
    return reduce(DataFrame.unionByName, found).select(
        "table_name", "column_name", F.coalesce("rows", zero).alias("rows"), F.coalesce("nulls", zero).alias("nulls"),
        F.coalesce(F.hll_sketch_estimate("sketch"), zero).alias("distinct_values"))


def profile_published_tables(spark: SparkSession, raw_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Publish the feeds that have raw tables, county deaths publication by publication, and profile every column."""
    run = open_run(spark, raw_root, warehouse_root, statistics=True)
    run.warehouse.seed_watermarks([COUNTY_DEATHS.table])
    load_in_slices(run, COUNTY_DEATHS, read_raw(spark, raw_root, COUNTY_DEATHS.raw_table))
    refresh_all(run, [s for s in TABLE_FEEDS.values() if s is not COUNTY_DEATHS], raw_root)
    return table_profiles(run, list(TABLE_FEEDS.values()))
