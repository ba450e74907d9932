"""Analytics over the biweekly anxiety and depression survey estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiload.functions.missing import na_to_null
from epiload.operators.lookups import bounded_broadcast
from epiload.plans.sql_text import nz
from epiload.sources.tables import read_raw


def survey_ci_consistency(spark: SparkSession, raw_root: str) -> DataFrame:
    """Estimates outside their confidence bounds, or whose interval text disagrees with the bounds."""
    s = read_raw(spark, raw_root, "survey_estimates")
    value = na_to_null("value").try_cast("decimal(20,6)")
    low = na_to_null("low_ci").try_cast("decimal(20,6)")
    high = na_to_null("high_ci").try_cast("decimal(20,6)")
    expected_text = F.concat(F.col("low_ci"), F.lit(" - "), F.col("high_ci"))
    rows = s.where(na_to_null("value").isNotNull()).select(
        "indicator", "group_name", "subgroup", "time_period",
        F.array(
            F.when((value < low) | (value > high), F.lit("outside")),
            F.when(~F.col("confidence_interval").eqNullSafe(expected_text), F.lit("text_mismatch")),
        ).alias("problems"),
    )
    return rows.select("indicator", "group_name", "subgroup", "time_period",
                       F.explode("problems").alias("problem")).where(F.col("problem").isNotNull())


def _state_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    s = read_raw(spark, raw_root, "survey_estimates")
    names = read_raw(spark, raw_root, "jurisdictions").select(F.col("state_name").alias("__name")).distinct()
    rows = s.where((F.col("group_name") == "By State") & na_to_null("value").isNotNull())
    rows = rows.join(bounded_broadcast(names), rows["state"] == F.col("__name"), "left_semi")
    return rows.select(
        "state", "indicator",
        na_to_null("time_period").try_cast("int").alias("time_period"),
        na_to_null("value").try_cast("decimal(20,6)").cast("double").alias("value"),
        "time_period_label",
    ).distinct()  # a repeated row is one estimate


def survey_latest_by_state(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each state's most recent estimate for every indicator."""
    rows = _state_rows(spark, raw_root)
    latest = rows.groupBy("state", "indicator").agg(
        F.max_by(F.struct("time_period", "value", "time_period_label"), "time_period").alias("r")
    )
    return latest.select("state", "indicator", "r.time_period", "r.value", "r.time_period_label")


def survey_state_quartiles(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each state's quartile of its estimate per indicator and period (ties ordered by state)."""
    rows = _state_rows(spark, raw_root)
    part = Window.partitionBy("indicator", "time_period")
    w = part.orderBy("value", "state")
    pos = F.row_number().over(w)
    n = F.count(F.lit(1)).over(part)
    return rows.select(
        "state", "indicator", "time_period", "value",
        F.ceil(F.lit(4) * pos / n).cast("int").alias("quartile"),
    )


def survey_national_trend(spark: SparkSession, raw_root: str) -> DataFrame:
    """National estimate per indicator and period, with its change from the previous period."""
    s = read_raw(spark, raw_root, "survey_estimates").where(F.col("group_name") == "National Estimate")
    rows = s.select(
        "indicator",
        na_to_null("time_period").try_cast("int").alias("time_period"),
        na_to_null("value").try_cast("decimal(20,6)").cast("double").alias("value"),
    ).distinct()
    w = Window.partitionBy("indicator").orderBy("time_period")
    return rows.select("indicator", "time_period", "value", (F.col("value") - F.lag("value").over(w)).alias("change"))


# ----- reference SQL (DuckDB, raw tables as views) ------------------------------

SURVEY_CI_CONSISTENCY_SQL = f"""WITH s AS (
    SELECT indicator, group_name, subgroup, time_period, confidence_interval, low_ci, high_ci,
           try_cast({nz('value')} AS DECIMAL(20,6)) AS v, try_cast({nz('low_ci')} AS DECIMAL(20,6)) AS lo,
           try_cast({nz('high_ci')} AS DECIMAL(20,6)) AS hi
    FROM survey_estimates WHERE {nz('value')} IS NOT NULL
)
SELECT indicator, group_name, subgroup, time_period, 'outside' AS problem FROM s WHERE v < lo OR v > hi
UNION ALL
SELECT indicator, group_name, subgroup, time_period, 'text_mismatch' FROM s
WHERE confidence_interval IS DISTINCT FROM (low_ci || ' - ' || high_ci)"""

_STATE_ROWS_SQL = f"""rows AS (
    SELECT state, indicator, try_cast({nz('time_period')} AS INTEGER) AS time_period,
           CAST(try_cast({nz('value')} AS DECIMAL(20,6)) AS DOUBLE) AS value, time_period_label
    FROM survey_estimates
    WHERE group_name = 'By State' AND {nz('value')} IS NOT NULL
      AND state IN (SELECT state_name FROM jurisdictions)
)"""

SURVEY_LATEST_BY_STATE_SQL = f"""WITH {_STATE_ROWS_SQL}
SELECT state, indicator, time_period, value, time_period_label FROM (
    SELECT *, row_number() OVER (PARTITION BY state, indicator ORDER BY time_period DESC) AS rn FROM rows
) WHERE rn = 1"""

SURVEY_STATE_QUARTILES_SQL = f"""WITH {_STATE_ROWS_SQL}
SELECT state, indicator, time_period, value,
       CAST(ceil(4.0 * row_number() OVER (PARTITION BY indicator, time_period ORDER BY value, state)
                 / count(*) OVER (PARTITION BY indicator, time_period)) AS INTEGER) AS quartile
FROM rows"""

SURVEY_NATIONAL_TREND_SQL = f"""WITH n AS (
    SELECT indicator, try_cast({nz('time_period')} AS INTEGER) AS time_period,
           CAST(try_cast({nz('value')} AS DECIMAL(20,6)) AS DOUBLE) AS value
    FROM survey_estimates WHERE group_name = 'National Estimate'
)
SELECT indicator, time_period, value, value - lag(value) OVER (PARTITION BY indicator ORDER BY time_period) AS change
FROM n"""
