"""Analytics over deaths by state, sex and age group.

Each weekly publication re-sends the whole history with recent months revised,
so the loaded table holds many versions of each cell (state, sex, age group,
period).  As for county deaths, a version is chosen with a single mergeable
aggregation over ``struct(data_as_of, value)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiload.functions.dates import month_text
from epiload.plans.inputs import dimensions, feed_rows, with_calendar_date, with_state_code
from epiload.plans.sql_text import (
    CALENDAR_CTE,
    CALENDAR_SQL,
    CLOCK_SQL,
    STATES_CTE,
    STATES_SQL,
    lenient_date,
    nz,
    strict_date,
    to_int,
)

CELL = ["state_name", "sex", "age_group", "period_start", "period_end"]
MEASURES = ["covid_deaths", "total_deaths", "pneumonia_deaths", "influenza_deaths"]
WHOLE_PERIOD_START = dt.date(2020, 1, 1)


def sex_age_versions(spark: SparkSession, raw_root: str) -> DataFrame:
    """Loaded rows with state name and period dates resolved from the dimensions."""
    dims = dimensions(spark, raw_root)
    rows = feed_rows(spark, raw_root, "covid_deaths_by_sex_age_by_state", dims)
    rows = with_state_code(rows, dims)
    rows = with_calendar_date(rows, dims, "week_start_calendar_key", "period_start")
    rows = with_calendar_date(rows, dims, "week_end_calendar_key", "period_end")
    return rows


def _newest(field: str) -> F.Column:
    return F.max(F.struct(F.col("data_as_of"), F.col(field)))[field]


def latest_cells(versions: DataFrame) -> DataFrame:
    """Each cell's newest publication, counts the largest among that publication's rows."""
    return versions.groupBy(*CELL).agg(
        F.max("data_as_of").alias("data_as_of"),
        _newest("covid19_deaths").alias("covid_deaths"),
        _newest("total_deaths").alias("total_deaths"),
        _newest("pneumonia_deaths").alias("pneumonia_deaths"),
        _newest("influenza_deaths").alias("influenza_deaths"),
    )


def latest_sex_age_deaths(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each state, sex, age group and period with its most recently published counts."""
    return latest_cells(sex_age_versions(spark, raw_root))


def sex_age_total_consistency(spark: SparkSession, raw_root: str) -> DataFrame:
    """Published totals against their parts: males plus females vs all sexes, bands vs all ages.

    A comparison is made only when the total and all of its parts are present;
    the age bands are the distinct age groups other than 'All Ages' in the data.
    """
    latest = latest_sex_age_deaths(spark, raw_root).cache()
    bands = latest.where(F.col("age_group") != "All Ages").select("age_group").distinct().count()

    def compare(kind: str, part_col: str, total_value: str, parts: list[str] | None, group: list[str],
                fixed: str) -> DataFrame:
        is_total = F.col(part_col) == total_value
        is_part = F.col(part_col).isin(*parts) if parts else F.col(part_col) != total_value
        # latest rows are one per cell, so counting part rows counts distinct parts
        aggs = [F.count_if(is_total).alias("n_total"), F.count_if(is_part).alias("n_parts")]
        for m in MEASURES:
            aggs.append(F.sum(F.when(is_total, F.col(m))).alias(f"t_{m}"))
            aggs.append(F.sum(F.when(is_part, F.col(m))).alias(f"p_{m}"))
        g = latest.groupBy(*group).agg(*aggs)
        need = len(parts) if parts else bands
        g = g.where((F.col("n_total") == 1) & (F.col("n_parts") == need))
        stacked = g.select(
            *group,
            F.explode(F.array(*[
                F.struct(F.lit(m).alias("measure"), F.col(f"t_{m}").cast("bigint").alias("total"),
                         F.col(f"p_{m}").cast("bigint").alias("parts_sum"))
                for m in MEASURES
            ])).alias("c"),
        ).select(*group, "c.*")
        diff = stacked.where(~F.col("total").eqNullSafe(F.col("parts_sum")))
        return diff.select(
            F.lit(kind).alias("kind"), "state_name",
            (F.lit(fixed) if part_col == "sex" else F.col("sex")).alias("sex"),
            (F.lit(fixed) if part_col == "age_group" else F.col("age_group")).alias("age_group"),
            "period_start", "period_end", "measure", "total", "parts_sum",
        )

    by_sex = compare("sex", "sex", "All Sexes", ["Male", "Female"],
                     ["state_name", "age_group", "period_start", "period_end"], "All Sexes")
    by_age = compare("age", "age_group", "All Ages", None,
                     ["state_name", "sex", "period_start", "period_end"], "All Ages")
    return by_sex.unionByName(by_age)


def _whole_period(latest: DataFrame) -> DataFrame:
    """Rows of each state's longest period that starts on 2020-01-01 (the whole-period totals)."""
    starts = latest.where(F.col("period_start") == F.lit(WHOLE_PERIOD_START))
    longest = F.max("period_end").over(Window.partitionBy("state_name"))  # one version of each sex, age and period
    return starts.withColumn("__end", longest).where(F.col("period_end") == F.col("__end")).drop("__end")


def age_distribution_of_covid_deaths(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each state's share of COVID-19 deaths by age band over the whole period."""
    latest = latest_sex_age_deaths(spark, raw_root)
    rows = _whole_period(latest.where(F.col("sex") == "All Sexes")).where(F.col("age_group") != "All Ages")
    w = Window.partitionBy("state_name")
    total = F.sum("covid_deaths").over(w)
    return rows.select(
        "state_name", "age_group", "covid_deaths",
        F.when(total != 0, F.col("covid_deaths") / total).alias("share"),
    )


def _one_month(df: DataFrame) -> DataFrame:
    return df.where(
        (F.col("period_start") == F.trunc("period_start", "month"))
        & (F.col("period_end") == F.last_day("period_start"))
    )


def monthly_state_deaths_trend(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each state's monthly COVID-19 deaths from the latest publication and the change from last month."""
    latest = latest_sex_age_deaths(spark, raw_root)
    rows = _one_month(latest.where((F.col("sex") == "All Sexes") & (F.col("age_group") == "All Ages")))
    w = Window.partitionBy("state_name").orderBy("period_start")
    prev_start = F.lag("period_start").over(w)
    prev_covid = F.lag("covid_deaths").over(w)
    return rows.select(
        "state_name",
        month_text("period_start").alias("month"),
        "covid_deaths",
        "total_deaths",
        F.when(prev_start == F.add_months("period_start", -1), F.col("covid_deaths") - prev_covid)
        .cast("int").alias("change"),
    )


def state_month_revisions(spark: SparkSession, raw_root: str) -> DataFrame:
    """How each state's monthly COVID-19 deaths rose from their first to their latest publication."""
    v = _one_month(
        sex_age_versions(spark, raw_root).where((F.col("sex") == "All Sexes") & (F.col("age_group") == "All Ages"))
    )
    c = F.col("covid19_deaths")
    oldest = F.min(F.struct(F.col("data_as_of"), c.isNull().alias("missing"), (-c).alias("neg")))
    agg = v.groupBy("state_name", month_text("period_start").alias("month")).agg(
        F.countDistinct("data_as_of").alias("versions"),
        (-oldest["neg"]).cast("int").alias("first_covid"),
        _newest("covid19_deaths").cast("int").alias("last_covid"),
    )
    return agg.withColumn("revision", (F.col("last_covid") - F.col("first_covid")).cast("int"))


def male_female_death_ratio(spark: SparkSession, raw_root: str) -> DataFrame:
    """Ratio of male to female COVID-19 deaths per state and age band over the whole period."""
    rows = _whole_period(latest_sex_age_deaths(spark, raw_root))
    agg = rows.groupBy("state_name", "age_group").agg(
        F.count_if(F.col("sex") == "Male").alias("n_m"),
        F.count_if(F.col("sex") == "Female").alias("n_f"),
        F.max(F.when(F.col("sex") == "Male", F.col("covid_deaths"))).alias("male_deaths"),
        F.max(F.when(F.col("sex") == "Female", F.col("covid_deaths"))).alias("female_deaths"),
    )
    return agg.where((F.col("n_m") > 0) & (F.col("n_f") > 0)).select(
        "state_name", "age_group", "male_deaths", "female_deaths",
        F.when(F.col("female_deaths") != 0, F.col("male_deaths") / F.col("female_deaths")).alias("ratio"),
    )


def pneumonia_overlap_share(spark: SparkSession, raw_root: str) -> DataFrame:
    """Share of COVID-19 deaths that also involve pneumonia, per state, over the whole period."""
    v = sex_age_versions(spark, raw_root).where(
        (F.col("sex") == "All Sexes") & (F.col("age_group") == "All Ages")
        & (F.col("period_start") == F.lit(WHOLE_PERIOD_START))
    )

    def pick(field: str) -> F.Column:
        return F.max(F.struct(F.col("period_end"), F.col("data_as_of"), F.col(field)))[field]

    agg = v.groupBy("state_name").agg(
        pick("covid19_deaths").alias("covid_deaths"),
        pick("pneumonia_and_covid19_deaths").alias("with_pneumonia"),
    )
    return agg.withColumn(
        "share", F.when(F.col("covid_deaths") != 0, F.col("with_pneumonia") / F.col("covid_deaths"))
    )


# ----- reference SQL (DuckDB, raw tables as views) ------------------------------

_SEX_AGE_COUNTS = [
    ("covid19_deaths", "covid_19_deaths"),
    ("total_deaths", "total_deaths"),
    ("pneumonia_deaths", "pneumonia_deaths"),
    ("pneumonia_and_covid19_deaths", "pneumonia_and_covid_19_deaths"),
    ("influenza_deaths", "influenza_deaths"),
    ("pneumonia_influenza_or_covid19_deaths", "pneumonia_influenza_or_covid_19_deaths"),
]

FEED_COVID_DEATHS_BY_SEX_AGE_BY_STATE_SQL = f"""WITH {STATES_CTE}, {CALENDAR_CTE},
src AS (
    SELECT {strict_date(nz('data_as_of'), 'M/d/yyyy')} AS data_as_of,
           {lenient_date(nz('start_week'))} AS start_day, {lenient_date(nz('end_week'))} AS end_day,
           {nz('state')} AS state, {nz('sex')} AS sex, {nz('age_group')} AS age_group, {nz('footnote')} AS footnote,
           """ + ",\n           ".join(f"COALESCE({to_int(nz(src))}, 0) AS {tgt}" for tgt, src in _SEX_AGE_COUNTS) + f"""
    FROM sex_age_deaths
)
SELECT c1.calendar_key AS week_start_calendar_key, c2.calendar_key AS week_end_calendar_key, states.state_key,
       src.data_as_of, src.sex, src.age_group, """ + ", ".join(f"src.{t}" for t, _ in _SEX_AGE_COUNTS) + f""",
       src.footnote, {CLOCK_SQL} AS created_datetime
FROM src
JOIN states ON src.state = states.state_name
JOIN cal c1 ON c1.calendar_date = src.start_day
JOIN cal c2 ON c2.calendar_date = src.end_day
WHERE src.data_as_of > DATE '1900-01-01'"""

_SEX_AGE_VERSIONS_SQL = f"""versions AS (
    SELECT s.state_name, f.sex, f.age_group, cs.calendar_date AS period_start, ce.calendar_date AS period_end,
           f.data_as_of, f.covid19_deaths, f.total_deaths, f.pneumonia_deaths, f.influenza_deaths,
           f.pneumonia_and_covid19_deaths
    FROM ({FEED_COVID_DEATHS_BY_SEX_AGE_BY_STATE_SQL}) f
    JOIN ({STATES_SQL}) s ON s.state_key = f.state_key
    JOIN ({CALENDAR_SQL}) cs ON cs.calendar_key = f.week_start_calendar_key
    JOIN ({CALENDAR_SQL}) ce ON ce.calendar_key = f.week_end_calendar_key
)"""

LATEST_SEX_AGE_DEATHS_SQL = f"""WITH {_SEX_AGE_VERSIONS_SQL},
chosen AS (
    SELECT state_name, sex, age_group, period_start, period_end, max(data_as_of) AS data_as_of
    FROM versions GROUP BY ALL
)
SELECT state_name, sex, age_group, period_start, period_end, data_as_of,
       max(covid19_deaths) AS covid_deaths, max(total_deaths) AS total_deaths,
       max(pneumonia_deaths) AS pneumonia_deaths, max(influenza_deaths) AS influenza_deaths
FROM versions JOIN chosen USING (state_name, sex, age_group, period_start, period_end, data_as_of)
GROUP BY ALL"""

_WHOLE_SQL = """whole AS (
    SELECT l.* FROM latest l
    JOIN (SELECT state_name, max(period_end) AS pe FROM latest WHERE period_start = DATE '2020-01-01'
          GROUP BY state_name) m
      ON l.state_name = m.state_name AND l.period_end = m.pe AND l.period_start = DATE '2020-01-01'
)"""

AGE_DISTRIBUTION_OF_COVID_DEATHS_SQL = f"""WITH latest AS ({LATEST_SEX_AGE_DEATHS_SQL}), {_WHOLE_SQL}
SELECT state_name, age_group, covid_deaths,
       CASE WHEN sum(covid_deaths) OVER (PARTITION BY state_name) <> 0
            THEN covid_deaths / sum(covid_deaths) OVER (PARTITION BY state_name) END AS share
FROM whole WHERE sex = 'All Sexes' AND age_group <> 'All Ages'"""

MONTHLY_STATE_DEATHS_TREND_SQL = f"""WITH latest AS ({LATEST_SEX_AGE_DEATHS_SQL}),
months AS (
    SELECT state_name, period_start, covid_deaths, total_deaths FROM latest
    WHERE sex = 'All Sexes' AND age_group = 'All Ages'
      AND period_start = date_trunc('month', period_start) AND period_end = last_day(period_start)
)
SELECT a.state_name, strftime(a.period_start, '%Y-%m') AS month, a.covid_deaths, a.total_deaths,
       CAST(a.covid_deaths - b.covid_deaths AS INTEGER) AS change
FROM months a LEFT JOIN months b
  ON a.state_name = b.state_name AND b.period_start = CAST(a.period_start - INTERVAL 1 MONTH AS DATE)"""

STATE_MONTH_REVISIONS_SQL = f"""WITH {_SEX_AGE_VERSIONS_SQL},
m AS (
    SELECT state_name, strftime(period_start, '%Y-%m') AS month, data_as_of, max(covid19_deaths) AS covid
    FROM versions
    WHERE sex = 'All Sexes' AND age_group = 'All Ages'
      AND period_start = date_trunc('month', period_start) AND period_end = last_day(period_start)
    GROUP BY ALL
),
span AS (SELECT state_name, month, count(*) AS versions, min(data_as_of) AS f, max(data_as_of) AS l FROM m GROUP BY ALL)
SELECT s.state_name, s.month, s.versions, a.covid AS first_covid, b.covid AS last_covid,
       CAST(b.covid - a.covid AS INTEGER) AS revision
FROM span s
JOIN m a ON a.state_name = s.state_name AND a.month = s.month AND a.data_as_of = s.f
JOIN m b ON b.state_name = s.state_name AND b.month = s.month AND b.data_as_of = s.l"""

MALE_FEMALE_DEATH_RATIO_SQL = f"""WITH latest AS ({LATEST_SEX_AGE_DEATHS_SQL}), {_WHOLE_SQL}
SELECT m.state_name, m.age_group, m.covid_deaths AS male_deaths, f.covid_deaths AS female_deaths,
       CASE WHEN f.covid_deaths <> 0 THEN m.covid_deaths / f.covid_deaths END AS ratio
FROM whole m JOIN whole f ON m.state_name = f.state_name AND m.age_group = f.age_group
WHERE m.sex = 'Male' AND f.sex = 'Female'"""

PNEUMONIA_OVERLAP_SHARE_SQL = f"""WITH {_SEX_AGE_VERSIONS_SQL},
w AS (
    SELECT * FROM versions
    WHERE sex = 'All Sexes' AND age_group = 'All Ages' AND period_start = DATE '2020-01-01'
),
pick AS (
    SELECT w.state_name, w.period_end, max(w.data_as_of) AS data_as_of FROM w
    JOIN (SELECT state_name, max(period_end) AS pe FROM w GROUP BY state_name) m
      ON w.state_name = m.state_name AND w.period_end = m.pe
    GROUP BY ALL
)
SELECT w.state_name, max(w.covid19_deaths) AS covid_deaths, max(w.pneumonia_and_covid19_deaths) AS with_pneumonia,
       CASE WHEN max(w.covid19_deaths) <> 0 THEN max(w.pneumonia_and_covid19_deaths) / max(w.covid19_deaths) END AS share
FROM w JOIN pick USING (state_name, period_end, data_as_of)
GROUP BY w.state_name"""

SEX_AGE_TOTAL_CONSISTENCY_SQL = f"""WITH latest AS ({LATEST_SEX_AGE_DEATHS_SQL}),
bands AS (SELECT count(DISTINCT age_group) AS n FROM latest WHERE age_group <> 'All Ages'),
m AS (
""" + "\nUNION ALL\n".join(
    f"    SELECT state_name, sex, age_group, period_start, period_end, '{x}' AS measure, {x} AS value FROM latest"
    for x in MEASURES
) + """
),
by_sex AS (
    SELECT 'sex' AS kind, state_name, 'All Sexes' AS sex, age_group, period_start, period_end, measure,
           sum(value) FILTER (WHERE sex = 'All Sexes') AS total,
           sum(value) FILTER (WHERE sex IN ('Male', 'Female')) AS parts_sum,
           count(*) FILTER (WHERE sex = 'All Sexes') AS nt, count(*) FILTER (WHERE sex IN ('Male', 'Female')) AS np
    FROM m GROUP BY state_name, age_group, period_start, period_end, measure
),
by_age AS (
    SELECT 'age' AS kind, state_name, sex, 'All Ages' AS age_group, period_start, period_end, measure,
           sum(value) FILTER (WHERE age_group = 'All Ages') AS total,
           sum(value) FILTER (WHERE age_group <> 'All Ages') AS parts_sum,
           count(*) FILTER (WHERE age_group = 'All Ages') AS nt, count(*) FILTER (WHERE age_group <> 'All Ages') AS np
    FROM m GROUP BY state_name, sex, period_start, period_end, measure
)
SELECT kind, state_name, sex, age_group, period_start, period_end, measure,
       CAST(total AS BIGINT) AS total, CAST(parts_sum AS BIGINT) AS parts_sum
FROM by_sex WHERE nt = 1 AND np = 2 AND total IS DISTINCT FROM parts_sum
UNION ALL
SELECT kind, state_name, sex, age_group, period_start, period_end, measure,
       CAST(total AS BIGINT), CAST(parts_sum AS BIGINT)
FROM by_age, bands WHERE nt = 1 AND np = bands.n AND total IS DISTINCT FROM parts_sum"""
