"""Analytics over weekly county death counts, which arrive as revised publications.

Every weekly publication re-sends recent weeks with revised counts, so the
loaded table holds several versions of each county-week.  Queries either pick
one version per county-week (the latest, or the latest as of a date) or compare
versions.

Picking a version is a single aggregation per county-week with mergeable
``max``/``min`` over ``struct(data_as_of, value)``: structs order field by field
with NULL first, so ``max(struct(as_of, x)).x`` is the largest non-null ``x`` of
the newest publication (NULL only when all are NULL).  Partial aggregation runs
before the shuffle, so repeated copies and hot keys collapse map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiload.operators.lookups import Dimensions, bounded_broadcast
from epiload.plans.inputs import dimensions, feed_rows, with_calendar_date, with_state_code
from epiload.plans.sql_text import CALENDAR_CTE, CALENDAR_SQL, CLOCK_SQL, STATES_CTE, STATES_SQL, lenient_date, nz, strict_date, to_int

COUNTY_WEEK = ["fips_county", "week_end_date"]


def county_versions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Loaded county death rows with state code and week dates resolved from the dimensions."""
    dims = dimensions(spark, raw_root)
    return resolve_versions(with_state_code(feed_rows(spark, raw_root, "covid_deaths_by_county", dims), dims), dims)


def resolve_versions(rows: DataFrame, dims: Dimensions) -> DataFrame:
    """County death rows that have their state code, with the dates of their week."""
    rows = with_calendar_date(rows, dims, "week_start_calendar_key", "week_start_date")
    rows = with_calendar_date(rows, dims, "week_end_calendar_key", "week_end_date")
    return rows.select(
        "fips_county",
        "week_end_date",
        "week_start_date",
        "state_code",
        "county_name",
        "data_as_of",
        F.col("deaths_involving_covid_19").alias("covid_deaths"),
        F.col("deaths_from_all_causes").alias("all_deaths"),
    )


def _newest(field: str) -> F.Column:
    return F.max(F.struct(F.col("data_as_of"), F.col(field)))[field]


def latest_versions(versions: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row per county-week from its newest publication (on or before ``as_of`` when given)."""
    if as_of is not None:
        versions = versions.where(F.col("data_as_of") <= F.lit(as_of))
    return versions.groupBy(*COUNTY_WEEK).agg(
        _newest("week_start_date").alias("week_start_date"),
        _newest("state_code").alias("state_code"),
        _newest("county_name").alias("county_name"),
        F.max("data_as_of").alias("data_as_of"),
        _newest("covid_deaths").alias("covid_deaths"),
        _newest("all_deaths").alias("all_deaths"),
    ).select(
        "fips_county", "week_end_date", "week_start_date", "state_code", "county_name", "data_as_of",
        "covid_deaths", "all_deaths",
    )


def latest_county_deaths(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each county-week's most recently published counts, so publications are not double-counted."""
    return latest_versions(county_versions(spark, raw_root))


# The publication date that ``county_deaths_as_of`` looks back to.
AS_OF_DATE = dt.date(2021, 3, 3)


def county_deaths_as_of(spark: SparkSession, raw_root: str, as_of: dt.date = AS_OF_DATE) -> DataFrame:
    """County-week counts as they stood on a past publication date (time travel over versions)."""
    return latest_versions(county_versions(spark, raw_root), as_of)


def county_death_revisions(spark: SparkSession, raw_root: str) -> DataFrame:
    """How each county-week's COVID-19 count changed between its first and latest publication."""
    v = county_versions(spark, raw_root)
    c = F.col("covid_deaths")
    # min over (as_of, null-last flag, -value) gives the largest non-null value of the oldest publication
    oldest = F.min(F.struct(F.col("data_as_of"), c.isNull().alias("missing"), (-c).alias("neg")))
    agg = v.groupBy(*COUNTY_WEEK).agg(
        F.min("data_as_of").alias("first_as_of"),
        F.max("data_as_of").alias("last_as_of"),
        F.countDistinct("data_as_of").alias("versions"),
        (-oldest["neg"]).alias("first_covid"),
        _newest("covid_deaths").alias("last_covid"),
    )
    return agg.select(
        "fips_county", "week_end_date", "first_as_of", "last_as_of", "versions",
        F.col("first_covid").cast("int"), F.col("last_covid").cast("int"),
        (F.col("last_covid") - F.col("first_covid")).cast("int").alias("change"),
    )


def revision_completeness_by_lag(spark: SparkSession, raw_root: str) -> DataFrame:
    """How complete early counts are, by days from week end to publication, against the latest counts."""
    per_version = county_versions(spark, raw_root).groupBy(*COUNTY_WEEK, "data_as_of").agg(F.max("covid_deaths").alias("value"))
    newest = F.max(F.struct("data_as_of", "value")).over(Window.partitionBy(*COUNTY_WEEK))  # a few publications each
    joined = per_version.withColumn("final", newest["value"]).where(F.col("value").isNotNull() & F.col("final").isNotNull())
    agg = joined.groupBy(F.datediff("data_as_of", "week_end_date").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("value").cast("bigint").alias("reported"),
        F.sum("final").cast("bigint").alias("final_total"),
    )
    return agg.withColumn(
        "completeness", F.when(F.col("final_total") != 0, F.col("reported") / F.col("final_total"))
    )


# A county-week's count is taken as final once it was published this many days after the week's end.
SETTLED_DAYS = 28


def nowcast_state_deaths(spark: SparkSession, raw_root: str) -> DataFrame:
    """What recent weekly deaths will come to once late records have arrived, per state.

    Settled county-weeks tell which share of the final count was known at each
    lag; the counts of the others are divided by the share of their latest lag.
    Suppressed counts are not estimated.
    """
    lag = F.datediff("data_as_of", "week_end_date")
    versions = county_versions(spark, raw_root).groupBy(*COUNTY_WEEK, "data_as_of").agg(
        F.max("covid_deaths").alias("covid_deaths"), F.max("state_code").alias("state_code"))
    early = F.collect_list(F.when((lag < SETTLED_DAYS) & F.col("covid_deaths").isNotNull(), F.struct(lag.alias("lag"), F.col("covid_deaths").alias("known"))))
    weeks = versions.groupBy(*COUNTY_WEEK).agg(
        _newest("state_code").alias("state_code"), _newest("covid_deaths").alias("deaths"), F.max(lag).alias("lag"), early.alias("early"))
    settled = weeks.where((F.col("lag") >= SETTLED_DAYS) & F.col("deaths").isNotNull()).select("deaths", F.inline("early"))
    shares = settled.groupBy("lag").agg(F.try_divide(F.sum("known"), F.sum("deaths")).alias("share"))
    is_open = F.col("lag") < SETTLED_DAYS
    final = F.when(is_open & (F.col("share") != 0), F.col("deaths") / F.col("share")).otherwise(F.col("deaths"))
    return weeks.join(bounded_broadcast(shares), "lag", "left").groupBy("state_code", "week_end_date").agg(
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("long").alias("reported_deaths"),
        F.coalesce(F.sum(final), F.lit(0.0)).alias("estimated_deaths"), F.count_if(is_open).alias("open_counties"))


def weekly_state_deaths(spark: SparkSession, raw_root: str) -> DataFrame:
    """Latest county counts summed to state and week, with the number of suppressed counties."""
    return state_totals(latest_county_deaths(spark, raw_root))


def state_totals(latest: DataFrame) -> DataFrame:
    """One version per county-week summed to state and week."""
    return latest.groupBy("state_code", "week_end_date").agg(
        F.count(F.lit(1)).alias("counties"),
        F.coalesce(F.sum("covid_deaths"), F.lit(0)).cast("bigint").alias("covid_deaths"),
        F.coalesce(F.sum("all_deaths"), F.lit(0)).cast("bigint").alias("all_deaths"),
        F.count_if(F.col("covid_deaths").isNull()).alias("suppressed_counties"),
    )


def covid_share_of_deaths(spark: SparkSession, raw_root: str) -> DataFrame:
    """Share of all deaths involving COVID-19 per state and week, from latest county counts."""
    latest = latest_county_deaths(spark, raw_root).where(
        F.col("covid_deaths").isNotNull() & F.col("all_deaths").isNotNull()
    )
    agg = latest.groupBy("state_code", "week_end_date").agg(
        F.sum("covid_deaths").cast("bigint").alias("covid_deaths"),
        F.sum("all_deaths").cast("bigint").alias("all_deaths"),
    )
    return agg.withColumn(
        "covid_share", F.when(F.col("all_deaths") != 0, F.col("covid_deaths") / F.col("all_deaths"))
    )


def county_deaths_rolling_4w(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each county-week's COVID-19 deaths over the four weeks ending with it (a 21-day range window)."""
    latest = latest_county_deaths(spark, raw_root).withColumn("__day", F.unix_date("week_end_date"))
    w = Window.partitionBy("fips_county").orderBy("__day").rangeBetween(-21, 0)
    return latest.select(
        "fips_county",
        "week_end_date",
        "covid_deaths",
        F.sum("covid_deaths").over(w).cast("bigint").alias("covid_4w"),
        F.count(F.lit(1)).over(w).alias("weeks_4w"),
    )


def top_counties_by_deaths(spark: SparkSession, raw_root: str, top: int = 5) -> DataFrame:
    """The five counties with the most COVID-19 deaths in each state, from latest counts."""
    latest = latest_county_deaths(spark, raw_root)
    totals = latest.groupBy("fips_county").agg(
        F.max("state_code").alias("state_code"),
        F.max("county_name").alias("county_name"),
        F.coalesce(F.sum("covid_deaths"), F.lit(0)).cast("bigint").alias("total"),
    )
    w = Window.partitionBy("state_code").orderBy(F.desc("total"), F.asc("fips_county"))
    ranked = totals.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "state_code", F.col("rank").cast("int"), "fips_county", "county_name", "total"
    )


def county_death_spikes(spark: SparkSession, raw_root: str, threshold: float = 3.0) -> DataFrame:
    """County-weeks more than three population standard deviations above the county's weekly mean."""
    latest = latest_county_deaths(spark, raw_root).where(F.col("covid_deaths").isNotNull())
    w = Window.partitionBy("fips_county")
    scored = latest.select(
        "fips_county",
        "week_end_date",
        "covid_deaths",
        F.avg("covid_deaths").over(w).alias("mean"),
        F.stddev_pop("covid_deaths").over(w).alias("deviation"),
    )
    scored = scored.where(F.col("deviation") > 0).withColumn(
        "zscore", (F.col("covid_deaths") - F.col("mean")) / F.col("deviation")
    )
    return scored.where(F.col("zscore") > threshold).select("fips_county", "week_end_date", "covid_deaths", "zscore")


def suppressed_cell_share(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per state, the share of latest county-week cells whose COVID-19 count is suppressed or missing."""
    latest = latest_county_deaths(spark, raw_root)
    agg = latest.groupBy("state_code").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("covid_deaths").isNull()).alias("suppressed"),
    )
    return agg.withColumn("share", F.col("suppressed") / F.col("cells"))


# ----- reference SQL (DuckDB, raw tables as views) ------------------------------

FEED_COVID_DEATHS_BY_COUNTY_SQL = f"""WITH {STATES_CTE}, {CALENDAR_CTE},
src AS (
    SELECT {strict_date(nz('data_as_of'), 'M/d/yyyy')} AS data_as_of,
           {lenient_date(nz('start_week'))} AS start_day, {lenient_date(nz('end_week'))} AS end_day,
           {nz('state')} AS state, {nz('county_name')} AS county_name,
           {to_int(nz('fips_code'))} AS fips_county,
           {to_int(nz('covid_19_deaths'))} AS covid, {to_int(nz('total_deaths'))} AS total
    FROM county_deaths
)
SELECT c1.calendar_key AS week_start_calendar_key, c2.calendar_key AS week_end_calendar_key,
       states.state_key, src.data_as_of, src.county_name, src.fips_county,
       src.covid AS deaths_involving_covid_19, src.total AS deaths_from_all_causes,
       {CLOCK_SQL} AS created_datetime
FROM src
JOIN states ON src.state = states.state_code
JOIN cal c1 ON c1.calendar_date = src.start_day
JOIN cal c2 ON c2.calendar_date = src.end_day
WHERE src.data_as_of > DATE '1900-01-01'"""

_VERSIONS_SQL = f"""versions AS (
    SELECT f.fips_county, ce.calendar_date AS week_end_date, cs.calendar_date AS week_start_date,
           s.state_code, f.county_name, f.data_as_of,
           f.deaths_involving_covid_19 AS covid_deaths, f.deaths_from_all_causes AS all_deaths
    FROM ({FEED_COVID_DEATHS_BY_COUNTY_SQL}) f
    JOIN ({STATES_SQL}) s ON s.state_key = f.state_key
    JOIN ({CALENDAR_SQL}) cs ON cs.calendar_key = f.week_start_calendar_key
    JOIN ({CALENDAR_SQL}) ce ON ce.calendar_key = f.week_end_calendar_key
)"""


def _latest_sql(as_of: str | None = None) -> str:
    cond = f"WHERE data_as_of <= DATE '{as_of}'" if as_of else ""
    return f"""WITH {_VERSIONS_SQL},
chosen AS (
    SELECT fips_county, week_end_date, max(data_as_of) AS data_as_of FROM versions {cond}
    GROUP BY fips_county, week_end_date
)
SELECT v.fips_county, v.week_end_date, max(v.week_start_date) AS week_start_date, max(v.state_code) AS state_code,
       max(v.county_name) AS county_name, v.data_as_of,
       max(v.covid_deaths) AS covid_deaths, max(v.all_deaths) AS all_deaths
FROM versions v JOIN chosen c USING (fips_county, week_end_date, data_as_of)
GROUP BY v.fips_county, v.week_end_date, v.data_as_of"""


LATEST_COUNTY_DEATHS_SQL = _latest_sql()
COUNTY_DEATHS_AS_OF_SQL = _latest_sql(AS_OF_DATE.isoformat())

COUNTY_DEATH_REVISIONS_SQL = f"""WITH {_VERSIONS_SQL},
per AS (
    SELECT fips_county, week_end_date, data_as_of, max(covid_deaths) AS covid
    FROM versions GROUP BY fips_county, week_end_date, data_as_of
),
span AS (
    SELECT fips_county, week_end_date, min(data_as_of) AS first_as_of, max(data_as_of) AS last_as_of,
           count(*) AS versions
    FROM per GROUP BY fips_county, week_end_date
)
SELECT s.fips_county, s.week_end_date, s.first_as_of, s.last_as_of, s.versions,
       f.covid AS first_covid, l.covid AS last_covid, CAST(l.covid - f.covid AS INTEGER) AS change
FROM span s
JOIN per f ON f.fips_county = s.fips_county AND f.week_end_date = s.week_end_date AND f.data_as_of = s.first_as_of
JOIN per l ON l.fips_county = s.fips_county AND l.week_end_date = s.week_end_date AND l.data_as_of = s.last_as_of"""

REVISION_COMPLETENESS_BY_LAG_SQL = f"""WITH latest AS ({LATEST_COUNTY_DEATHS_SQL}), {_VERSIONS_SQL},
per AS (
    SELECT fips_county, week_end_date, data_as_of, max(covid_deaths) AS value
    FROM versions GROUP BY fips_county, week_end_date, data_as_of
)
SELECT CAST(p.data_as_of - p.week_end_date AS INTEGER) AS lag_days, count(*) AS versions,
       sum(p.value) AS reported, sum(l.covid_deaths) AS final_total,
       CASE WHEN sum(l.covid_deaths) <> 0 THEN sum(p.value) / sum(l.covid_deaths) END AS completeness
FROM per p JOIN latest l USING (fips_county, week_end_date)
WHERE p.value IS NOT NULL AND l.covid_deaths IS NOT NULL
GROUP BY 1"""

NOWCAST_STATE_DEATHS_SQL = f"""WITH latest AS ({LATEST_COUNTY_DEATHS_SQL}), {_VERSIONS_SQL},
per AS (
    SELECT fips_county, week_end_date, data_as_of - week_end_date AS lag, max(covid_deaths) AS known
    FROM versions GROUP BY fips_county, week_end_date, data_as_of
),
weeks AS (SELECT *, data_as_of - week_end_date AS lag FROM latest),
shares AS (
    SELECT per.lag, sum(known) / nullif(sum(covid_deaths), 0) AS share FROM per JOIN weeks USING (fips_county, week_end_date)
    WHERE weeks.lag >= 28 AND per.lag < 28 AND known IS NOT NULL AND covid_deaths IS NOT NULL GROUP BY per.lag
)
SELECT state_code, week_end_date, CAST(COALESCE(sum(covid_deaths), 0) AS BIGINT) AS reported_deaths,
       COALESCE(sum(CASE WHEN weeks.lag < 28 AND share <> 0 THEN covid_deaths / share ELSE covid_deaths END), 0) AS estimated_deaths,
       count(*) FILTER (WHERE weeks.lag < 28) AS open_counties
FROM weeks LEFT JOIN shares ON weeks.lag = shares.lag GROUP BY state_code, week_end_date"""

WEEKLY_STATE_DEATHS_SQL = f"""WITH latest AS ({LATEST_COUNTY_DEATHS_SQL})
SELECT state_code, week_end_date, count(*) AS counties,
       COALESCE(sum(covid_deaths), 0) AS covid_deaths, COALESCE(sum(all_deaths), 0) AS all_deaths,
       count(*) FILTER (WHERE covid_deaths IS NULL) AS suppressed_counties
FROM latest GROUP BY state_code, week_end_date"""

COVID_SHARE_OF_DEATHS_SQL = f"""WITH latest AS ({LATEST_COUNTY_DEATHS_SQL})
SELECT state_code, week_end_date, sum(covid_deaths) AS covid_deaths, sum(all_deaths) AS all_deaths,
       CASE WHEN sum(all_deaths) <> 0 THEN sum(covid_deaths) / sum(all_deaths) END AS covid_share
FROM latest WHERE covid_deaths IS NOT NULL AND all_deaths IS NOT NULL
GROUP BY state_code, week_end_date"""

COUNTY_DEATHS_ROLLING_4W_SQL = f"""WITH latest AS ({LATEST_COUNTY_DEATHS_SQL})
SELECT a.fips_county, a.week_end_date, a.covid_deaths, sum(b.covid_deaths) AS covid_4w, count(*) AS weeks_4w
FROM latest a JOIN latest b
  ON a.fips_county = b.fips_county AND b.week_end_date BETWEEN a.week_end_date - 21 AND a.week_end_date
GROUP BY a.fips_county, a.week_end_date, a.covid_deaths"""

TOP_COUNTIES_BY_DEATHS_SQL = f"""WITH latest AS ({LATEST_COUNTY_DEATHS_SQL}),
totals AS (
    SELECT fips_county, max(state_code) AS state_code, max(county_name) AS county_name,
           COALESCE(sum(covid_deaths), 0) AS total
    FROM latest GROUP BY fips_county
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY state_code ORDER BY total DESC, fips_county) AS INTEGER) AS rank
    FROM totals
)
SELECT state_code, rank, fips_county, county_name, total FROM ranked WHERE rank <= 5"""

COUNTY_DEATH_SPIKES_SQL = f"""WITH latest AS ({LATEST_COUNTY_DEATHS_SQL}),
stats AS (
    SELECT fips_county, avg(covid_deaths) AS mean, stddev_pop(covid_deaths) AS deviation
    FROM latest WHERE covid_deaths IS NOT NULL GROUP BY fips_county
)
SELECT l.fips_county, l.week_end_date, l.covid_deaths, (l.covid_deaths - s.mean) / s.deviation AS zscore
FROM latest l JOIN stats s USING (fips_county)
WHERE l.covid_deaths IS NOT NULL AND s.deviation > 0 AND (l.covid_deaths - s.mean) / s.deviation > 3"""

SUPPRESSED_CELL_SHARE_SQL = f"""WITH latest AS ({LATEST_COUNTY_DEATHS_SQL})
SELECT state_code, count(*) AS cells, count(*) FILTER (WHERE covid_deaths IS NULL) AS suppressed,
       count(*) FILTER (WHERE covid_deaths IS NULL) / count(*) AS share
FROM latest GROUP BY state_code"""
