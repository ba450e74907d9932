"""Analytics over the county-by-day stay-at-home order table.

A county is (fips_state, fips_county) as delivered; a day is in effect when the
order code is exactly ``1``.  Runs of consecutive in-effect days are found with
the gaps-and-islands rule: within one county, ``day - dense_rank(day)`` is
constant along a run of consecutive days.  The window per county is bounded by
the days listed for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiload.functions.dates import parse_date_strict
from epiload.plans.inputs import raw_nulls
from epiload.plans.sql_text import nz, strict_date

COUNTY = ["fips_state", "fips_county"]


def _days(spark: SparkSession, raw_root: str) -> DataFrame:
    rows = raw_nulls(spark, raw_root, "stay_home_orders")
    return rows.select(
        *COUNTY, "county_name",
        parse_date_strict("date", "M/d/yyyy").alias("date"),
        (F.col("order_code") == "1").alias("in_effect"),
    )


def stay_home_order_days(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per county: days under an order, the first and last such day, and days listed."""
    d = _days(spark, raw_root)
    on = F.coalesce(F.col("in_effect"), F.lit(False))
    return d.groupBy(*COUNTY).agg(
        F.max("county_name").alias("county_name"),
        F.count_if(on).alias("days_in_effect"),
        F.min(F.when(on, F.col("date"))).alias("first_day"),
        F.max(F.when(on, F.col("date"))).alias("last_day"),
        F.count(F.lit(1)).alias("days_listed"),
    )


def stay_home_order_spells(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each county's in-effect days split into maximal runs of consecutive days."""
    d = _days(spark, raw_root).where(F.col("in_effect") & F.col("date").isNotNull()).select(*COUNTY, "date").distinct()
    w = Window.partitionBy(*COUNTY).orderBy("date")
    islands = d.withColumn("__grp", F.date_sub("date", F.row_number().over(w)))
    spells = islands.groupBy(*COUNTY, "__grp").agg(
        F.min("date").alias("spell_start"), F.max("date").alias("spell_end")
    )
    return spells.select(
        *COUNTY, "spell_start", "spell_end",
        (F.datediff("spell_end", "spell_start") + 1).cast("int").alias("days"),
    )


def order_coverage_by_state_day(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per state FIPS code and day: listed counties, counties under an order, and their share."""
    d = _days(spark, raw_root)
    agg = d.groupBy("fips_state", "date").agg(
        F.count(F.lit(1)).alias("counties"),
        F.count_if(F.coalesce(F.col("in_effect"), F.lit(False))).alias("in_effect"),
    )
    return agg.withColumn("share", F.col("in_effect") / F.col("counties"))


# ----- reference SQL (DuckDB, raw tables as views) ------------------------------

_DAYS_SQL = f"""d AS (
    SELECT {nz('fips_state')} AS fips_state, {nz('fips_county')} AS fips_county, {nz('county_name')} AS county_name,
           {strict_date(nz('date'), 'M/d/yyyy')} AS date, COALESCE({nz('order_code')} = '1', false) AS in_effect
    FROM stay_home_orders
)"""

STAY_HOME_ORDER_DAYS_SQL = f"""WITH {_DAYS_SQL}
SELECT fips_state, fips_county, max(county_name) AS county_name, count(*) FILTER (WHERE in_effect) AS days_in_effect,
       min(date) FILTER (WHERE in_effect) AS first_day, max(date) FILTER (WHERE in_effect) AS last_day,
       count(*) AS days_listed
FROM d GROUP BY fips_state, fips_county"""

STAY_HOME_ORDER_SPELLS_SQL = f"""WITH {_DAYS_SQL},
on_days AS (SELECT DISTINCT fips_state, fips_county, date FROM d WHERE in_effect AND date IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN lag(date) OVER (PARTITION BY fips_state, fips_county ORDER BY date) = date - 1
                   THEN 0 ELSE 1 END AS starts
    FROM on_days
),
grouped AS (
    SELECT *, sum(starts) OVER (PARTITION BY fips_state, fips_county ORDER BY date) AS g FROM marked
)
SELECT fips_state, fips_county, min(date) AS spell_start, max(date) AS spell_end,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS days
FROM grouped GROUP BY fips_state, fips_county, g"""

ORDER_COVERAGE_BY_STATE_DAY_SQL = f"""WITH {_DAYS_SQL}
SELECT fips_state, date, count(*) AS counties, count(*) FILTER (WHERE in_effect) AS in_effect,
       count(*) FILTER (WHERE in_effect) / count(*) AS share
FROM d GROUP BY fips_state, date"""
