"""The two dimensions every fact table refers to: states and calendar days.

Both are small by construction - one row per jurisdiction, one row per day of
the covered range - so lookups against them are broadcast hash joins (see
``operators.lookups``), which keep every feed load free of shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiload.functions.dates import week_start_sunday

# The calendar starts here by default: some feeds compare with the years from 2015 on.
CALENDAR_START = dt.date(2015, 1, 1)

STATE_COLUMNS = ["state_key", "state_code", "state_name", "created_datetime"]


def state_dimension(
    jurisdictions: DataFrame,
    now: dt.datetime,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Give each distinct state code a stable integer key.

    Repeated jurisdiction rows collapse to one.  New codes are numbered in
    ascending binary order of the code, above the current maximum key of
    ``existing`` (empty by default), so existing rows keep their keys.
    The numbering window runs over the distinct codes only (a few dozen rows).
    """
    rows = jurisdictions.select("state_code", "state_name").dropDuplicates(["state_code", "state_name"])
    base = 0
    if existing is not None:
        rows = rows.join(existing.select("state_code"), "state_code", "left_anti")
        base = existing.agg(F.max("state_key")).first()[0] or 0
    numbered = rows.withColumn(
        "rn", F.row_number().over(Window.orderBy(F.col("state_code").cast("binary"), "state_name"))
    )
    new_rows = numbered.select(
        (F.lit(base) + F.col("rn")).cast("int").alias("state_key"),
        "state_code",
        "state_name",
        F.lit(now).cast("timestamp_ntz").alias("created_datetime"),
    )
    if existing is not None:
        return existing.select(*STATE_COLUMNS).unionByName(new_rows)
    return new_rows


def state_dimension_conflicts(dim: DataFrame) -> DataFrame:
    """Codes or names that would repeat in the dimension; a build with any is rejected."""
    by_code = dim.groupBy(F.col("state_code").alias("value")).count().where("count > 1")
    by_name = dim.groupBy(F.col("state_name").alias("value")).count().where("count > 1")
    return by_code.select(F.lit("state_code").alias("column_name"), "value", "count").unionByName(
        by_name.select(F.lit("state_name").alias("column_name"), "value", "count")
    )


def calendar_dimension(
    spark: SparkSession,
    now: dt.datetime,
    start: dt.date = CALENDAR_START,
    end: dt.date | None = None,
) -> DataFrame:
    """One row per day with its ``yyyyMMdd`` key, month, year and Sunday-to-Saturday week.

    ``end`` is the last day of the run clock's year unless it is given.
    """
    end = end or dt.date(now.year, 12, 31)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("calendar_date")
    )
    return days.select(
        F.date_format("calendar_date", "yyyyMMdd").cast("int").alias("calendar_key"),
        "calendar_date",
        F.month("calendar_date").alias("calendar_month"),
        F.year("calendar_date").alias("calendar_year"),
        week_start_sunday("calendar_date").alias("week_start_date"),
        F.date_add(week_start_sunday("calendar_date"), 6).alias("week_end_date"),
        F.lit(now).cast("timestamp_ntz").alias("created_datetime"),
    )
