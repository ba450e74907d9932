"""Forecasts of weekly new cases, made for past weeks too so that their errors can be seen.

The cases of all states two weeks earlier are carried on at the growth of that
week, and each state gets the share that it had of the eight weeks up to then.
A forecast for a week uses nothing dated less than 14 days before its end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiload.functions.dates import week_start_sunday
from epiload.operators.lookups import bounded_broadcast
from epiload.plans.state_cases import merged_daily_cases
from epiload.session import new_work_dir

FIRST_WEEK = dt.date(2020, 7, 4)
FORECAST = "state string, week_end_date date, actual bigint, predicted double"

#: A forecast looks back from day 14 before the week's end to day 63, which is eight weeks.
AHEAD, BACK = 14, 63
#: Growth from one week to the next is kept within these bounds.
LEAST_GROWTH, MOST_GROWTH = 0.5, 2.0


def forecast_weeks(daily: DataFrame, model_dir: str) -> DataFrame:
    """Actual and predicted cases of each state and week from ``daily`` (``state``, ``submission_date``, ``new_case``).

    The parts of the forecasts for the two newest weeks are written below ``model_dir``.
    """
    spark = daily.sparkSession
    week_end = F.date_add(week_start_sunday("submission_date"), 6)
    daily.where("submission_date is not null").groupBy("state", week_end.alias("week_end_date")).agg(
        F.sum("new_case").alias("actual"), F.max("submission_date").alias("newest")).write.parquet(f"{model_dir}/weeks")
    weeks = spark.read.parquet(f"{model_dir}/weeks")
    newest = weeks.agg(F.max("newest")).first()[0]
    last = newest - dt.timedelta(days=(newest.weekday() + 2) % 7) if newest else FIRST_WEEK - dt.timedelta(days=AHEAD + 7)
    if last + dt.timedelta(days=AHEAD) < FIRST_WEEK:
        return spark.createDataFrame([], FORECAST)

    wanted = F.explode(F.sequence(F.lit(FIRST_WEEK), F.lit(last + dt.timedelta(days=AHEAD)), F.expr("interval 7 day")))
    complete = weeks.where(F.col("week_end_date") <= F.lit(last)).select("state", "week_end_date", "actual")
    grid = weeks.select("state").distinct().select("state", wanted.alias("week_end_date"), F.lit(None).cast("long").alias("actual"))
    series = complete.unionByName(grid).groupBy("state", "week_end_date").agg(F.sum("actual").alias("actual")).withColumn("day", F.unix_date("week_end_date"))

    def before(first: int, end: int, *by: str) -> F.Column:
        return F.sum("actual").over(Window.partitionBy(*by).orderBy("day").rangeBetween(-first, -end))

    together = series.groupBy("day").agg(F.sum("actual").alias("actual"))  # one row for each week
    level, earlier = before(AHEAD, AHEAD), before(AHEAD + 7, AHEAD + 7)
    growth = F.when((level > 0) & (earlier > 0), F.greatest(F.lit(LEAST_GROWTH), F.least(F.lit(MOST_GROWTH), level / earlier))).otherwise(1.0)
    country = together.select("day", level.alias("level"), growth.alias("growth"), before(BACK, AHEAD).alias("all_recent"))
    parts = series.withColumn("recent", before(BACK, AHEAD, "state")).join(bounded_broadcast(country), "day").select(
        "state", "week_end_date", "actual", "level", "growth", F.when(F.col("all_recent") > 0, F.col("recent") / F.col("all_recent")).alias("share"))
    parts.where(F.col("week_end_date") > F.lit(last)).write.parquet(f"{model_dir}/newest")
    predicted = F.greatest(F.lit(0.0), F.coalesce(F.col("share") * F.col("level") * F.col("growth") ** 2, F.lit(0.0)))
    return parts.where(F.col("week_end_date") >= F.lit(FIRST_WEEK)).select("state", "week_end_date", "actual", predicted.alias("predicted"))


def forecast_state_cases(spark: SparkSession, raw_root: str, model_dir: str | None = None) -> DataFrame:
    """Each state's new cases two weeks ahead, beside earlier forecasts and what came of them."""
    return forecast_weeks(merged_daily_cases(spark, raw_root), model_dir or new_work_dir(spark, "forecast"))
