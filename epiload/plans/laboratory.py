"""Analyses of COVID-19 laboratory test results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiload.functions.dates import parse_date_strict, week_start_sunday
from epiload.functions.missing import nulls_for_missing
from epiload.functions.numbers import to_int_rounded
from epiload.operators.lookups import bounded_broadcast
from epiload.plans.csv_feeds import CSV_FEEDS
from epiload.plans.sql_text import nz, strict_date, to_int
from epiload.sources.deliveries import delivered_rows
from epiload.sources.tables import read_raw


def weekly_test_positivity(spark: SparkSession, raw_root: str) -> DataFrame:
    """Share of positive tests per state and Sunday-to-Saturday week of 2020 and 2021, among those with a result.

    A result delivered again for the same state, day, region and outcome counts
    once, with the greatest number.
    """
    spec = CSV_FEEDS["covid_diagnostic_lab_testing"]
    rows = nulls_for_missing(delivered_rows(spark, raw_root, spec)).select(
        F.col("state").alias("state_code"), parse_date_strict("date", spec.watermark_fmt).alias("day"), "fema_region", "overall_outcome",
        to_int_rounded("new_results_reported", "bigint").alias("results"))
    states = bounded_broadcast(read_raw(spark, raw_root, "jurisdictions").select("state_code").distinct())
    known = rows.where(F.year("day").isin(2020, 2021)).join(states, "state_code", "left_semi")
    once = known.groupBy("state_code", "day", "fema_region", "overall_outcome").agg(F.max("results").alias("results"))
    total = lambda outcome: F.coalesce(F.sum(F.when(F.col("overall_outcome") == outcome, F.col("results"))), F.lit(0)).cast("long")
    weeks = once.groupBy("state_code", F.date_add(week_start_sunday("day"), 6).alias("week_end_date")).agg(
        total("Positive").alias("positive"), total("Negative").alias("negative"))
    return weeks.withColumn("positivity", F.try_divide("positive", F.col("positive") + F.col("negative")))


def _cell(header: str) -> str:
    return nz(f"list_filter(cells, lambda x: x.header = '{header}')[1].value")


WEEKLY_TEST_POSITIVITY_SQL = f"""WITH src AS (
    SELECT {_cell('state')} AS state_code, {strict_date(_cell('date'), 'yyyy-M-d')} AS day, {_cell('fema_region')} AS region,
           {_cell('overall_outcome')} AS outcome, {to_int(_cell('new_results_reported'), 'BIGINT')} AS results
    FROM feed_deliveries WHERE table_name = 'covid_diagnostic_lab_testing'
),
once AS (
    SELECT state_code, day, region, outcome, max(results) AS results FROM src
    WHERE year(day) IN (2020, 2021) AND state_code IN (SELECT state_code FROM jurisdictions)
    GROUP BY ALL
),
weeks AS (
    SELECT state_code, day - CAST(dayofweek(day) AS INTEGER) + 6 AS week_end_date,
           CAST(COALESCE(sum(results) FILTER (WHERE outcome = 'Positive'), 0) AS BIGINT) AS positive,
           CAST(COALESCE(sum(results) FILTER (WHERE outcome = 'Negative'), 0) AS BIGINT) AS negative
    FROM once GROUP BY ALL
)
SELECT *, CASE WHEN positive + negative <> 0 THEN positive / (positive + negative) END AS positivity FROM weeks"""
