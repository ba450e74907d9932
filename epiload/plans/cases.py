"""Analytics over case-level surveillance records.

One report date (a bulk back-fill day) carries about a tenth of all records, so
the aggregations by date or group rely on partial (map-side) aggregation: each
task reduces its rows to one partial row per key before the shuffle, which keeps
the hot date from landing in a single task.  Whole records hardly repeat, so they
are dealt out first and counted in parts of bounded size.  Quantiles are computed
from per-month lag histograms (one row per month and distinct lag), never by
sorting a month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiload.functions.dates import month_text, parse_date_lenient, parse_date_strict, week_start_sunday
from epiload.plans.inputs import raw_nulls
from epiload.plans.sql_text import lenient_date, nz, strict_date
from epiload.sources.tables import read_raw

CASE_COLUMNS = [
    "cdc_report_dt",
    "pos_spec_dt",
    "onset_dt",
    "current_status",
    "sex",
    "age_group",
    "race_and_ethnicity",
    "hosp_yn",
    "icu_yn",
    "death_yn",
    "medcond_yn",
]

# Records that one task counts when whole records are compared.
RECORDS_PER_TASK = 1_000_000

# Age bands of the case feed and the output column each is counted in.
AGE_BANDS = [
    ("0 - 9 Years", "age_0_9"),
    ("10 - 19 Years", "age_10_19"),
    ("20 - 29 Years", "age_20_29"),
    ("30 - 39 Years", "age_30_39"),
    ("40 - 49 Years", "age_40_49"),
    ("50 - 59 Years", "age_50_59"),
    ("60 - 69 Years", "age_60_69"),
    ("70 - 79 Years", "age_70_79"),
    ("80+ Years", "age_80_plus"),
]


def typed_cases(cases: DataFrame) -> DataFrame:
    """Case records with missing tokens as NULL plus parsed ``report_date`` and ``specimen_date``."""
    return cases.withColumn("report_date", parse_date_strict("cdc_report_dt", "yyyy/M/d")).withColumn(
        "specimen_date", parse_date_strict("pos_spec_dt", "yyyy/M/d")
    )


def counts_by_report_date(cases: DataFrame) -> DataFrame:
    """Records, probable cases, hospitalizations and deaths per report date."""
    return typed_cases(cases).groupBy("report_date").agg(
        F.count(F.lit(1)).alias("cases"),
        F.count_if(F.col("current_status") == "Probable Case").alias("probable"),
        F.count_if(F.col("hosp_yn") == "Yes").alias("hospitalized"),
        F.count_if(F.col("death_yn") == "Yes").alias("deaths"),
    )


def case_counts_by_report_date(spark: SparkSession, raw_root: str) -> DataFrame:
    """Count case records per report date, with probable cases, hospitalizations and deaths."""
    return counts_by_report_date(raw_nulls(spark, raw_root, "case_reports"))


def seven_day_average(daily: DataFrame) -> DataFrame:
    """Every day from the first to the last report date with its cases and trailing 7-day mean.

    The input is one row per report date, so the day series is bounded by the
    calendar span, not by the number of records.
    """
    next_date = F.lead("report_date").over(Window.orderBy("report_date"))
    last_empty = F.coalesce(F.date_sub(next_date, 1), "report_date")
    filled = daily.where(F.col("report_date").isNotNull()).select(
        F.col("report_date").alias("reported"), "cases", last_empty.alias("last_empty")
    ).select(
        F.explode(F.sequence("reported", "last_empty", F.expr("interval 1 day"))).alias("report_date"), "reported", "cases"
    ).withColumn("cases", F.when(F.col("report_date") == F.col("reported"), F.col("cases")).otherwise(F.lit(0)).cast("bigint"))
    w = Window.orderBy("report_date").rowsBetween(-6, 0)
    return filled.select("report_date", "cases", (F.sum("cases").over(w) / F.lit(7.0)).alias("avg_7d"))


def case_reports_7day_average(spark: SparkSession, raw_root: str) -> DataFrame:
    """Trailing seven-day average of daily case records for every day of the reporting span."""
    return seven_day_average(case_counts_by_report_date(spark, raw_root))


def _rate(answer: str) -> F.Column:
    col = F.col(answer)
    yes = F.count_if(col == "Yes")
    known = F.count_if(col.isin("Yes", "No"))
    return F.when(known > 0, yes / known)


def case_outcome_rates_by_age(spark: SparkSession, raw_root: str) -> DataFrame:
    """Hospitalization, ICU and death rates among cases with a known Yes/No answer, per age group."""
    cases = raw_nulls(spark, raw_root, "case_reports")
    return cases.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("cases"),
        _rate("hosp_yn").alias("hosp_rate"),
        _rate("icu_yn").alias("icu_rate"),
        _rate("death_yn").alias("death_rate"),
    )


def _lags(spark: SparkSession, raw_root: str) -> DataFrame:
    cases = typed_cases(raw_nulls(spark, raw_root, "case_reports"))
    return cases.where(F.col("report_date").isNotNull() & F.col("specimen_date").isNotNull()).select(
        month_text("report_date").alias("report_month"),
        F.datediff("report_date", "specimen_date").alias("lag"),
    )


def exact_quantiles(values: DataFrame, group: str, value: str, probs: dict[str, float]) -> DataFrame:
    """Exact lower quantiles per group: the smallest v with at least p of the group's values <= v.

    Values are first reduced to a histogram (group, value, count) with partial
    aggregation; cumulative counts then run over each group's distinct values.
    """
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(group)
    cum = hist.withColumn("cum", F.sum("n").over(w)).withColumn("rows", F.sum("n").over(total))
    aggs = [F.first("rows").alias("rows")]
    for name, p in probs.items():
        # cum / rows >= p, in exact integer arithmetic on percent points
        reached = F.col("cum") * F.lit(100) >= F.lit(round(p * 100)) * F.col("rows")
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs)


def report_lag_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    """Exact median and 90th percentile of specimen-to-report lag per report month."""
    q = exact_quantiles(_lags(spark, raw_root), "report_month", "lag", {"p50": 0.5, "p90": 0.9})
    return q.select("report_month", F.col("rows").cast("bigint"), F.col("p50").cast("int"), F.col("p90").cast("int"))


def approx_report_lag_quantiles(spark: SparkSession, raw_root: str) -> DataFrame:
    """Approximate lag quantiles per month in bounded memory (quantile sketches, rank error 1/10,000)."""
    q = _lags(spark, raw_root).groupBy("report_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag", [0.5, 0.9], 10000).alias("q"),
    )
    return q.select("report_month", "rows", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def approx_distinct_case_profiles(spark: SparkSession, raw_root: str) -> DataFrame:
    """Approximate distinct case records (all eleven columns as given) per report month (HyperLogLog++)."""
    cases = read_raw(spark, raw_root, "case_reports")
    month = month_text(parse_date_strict("cdc_report_dt", "yyyy/M/d"))
    return cases.groupBy(month.alias("report_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.to_json(F.struct(*CASE_COLUMNS)), 0.01).cast("bigint").alias("profiles"),
    )


def cases_by_week_and_age(spark: SparkSession, raw_root: str) -> DataFrame:
    """Weekly case counts pivoted into one column per age band (weeks start on Sunday)."""
    cases = typed_cases(raw_nulls(spark, raw_root, "case_reports"))
    age = F.col("age_group")
    known = [label for label, _ in AGE_BANDS]
    aggs = [F.count_if(age == label).alias(name) for label, name in AGE_BANDS]
    aggs.append(F.count_if(age.isNull() | ~age.isin(*known)).alias("age_unknown"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return cases.groupBy(week_start_sunday("report_date").alias("week_start")).agg(*aggs)


def case_row_multiplicity(spark: SparkSession, raw_root: str) -> DataFrame:
    """For each multiplicity k, how many distinct case records occur exactly k times."""
    cases = read_raw(spark, raw_root, "case_reports")
    parts = -(-cases.count() // RECORDS_PER_TASK) or 1
    per_record = cases.select(CASE_COLUMNS).repartition(parts, *CASE_COLUMNS).groupBy(*CASE_COLUMNS).agg(F.count(F.lit(1)).alias("multiplicity"))
    return per_record.groupBy("multiplicity").agg(F.count(F.lit(1)).alias("distinct_rows"))


def specimen_date_anomalies(spark: SparkSession, raw_root: str) -> DataFrame:
    """Records whose specimen date is after the report date or over 30 days before it, by report month."""
    cases = raw_nulls(spark, raw_root, "case_reports").select(
        parse_date_strict("cdc_report_dt", "yyyy/M/d").alias("report_date"),
        parse_date_lenient("pos_spec_dt").alias("specimen_date"),
    )
    kind = (
        F.when(F.col("specimen_date") > F.col("report_date"), F.lit("after_report"))
        .when(F.datediff("report_date", "specimen_date") > 30, F.lit("over_30_days_before"))
    )
    tagged = cases.where(F.col("specimen_date").isNotNull()).select(
        month_text("report_date").alias("report_month"), kind.alias("kind")
    )
    return tagged.where(F.col("kind").isNotNull()).groupBy("report_month", "kind").agg(
        F.count(F.lit(1)).alias("rows")
    )


# ----- reference SQL (DuckDB, raw tables as views) ------------------------------

_CASES_TYPED_SQL = f"""typed AS (
    SELECT {nz('current_status')} AS current_status, {nz('hosp_yn')} AS hosp_yn, {nz('icu_yn')} AS icu_yn,
           {nz('death_yn')} AS death_yn, {nz('age_group')} AS age_group,
           {strict_date(nz('cdc_report_dt'), 'yyyy/M/d')} AS report_date,
           {strict_date(nz('pos_spec_dt'), 'yyyy/M/d')} AS specimen_date,
           {lenient_date(nz('pos_spec_dt'))} AS specimen_date_lenient
    FROM case_reports
)"""

CASE_COUNTS_BY_REPORT_DATE_SQL = f"""WITH {_CASES_TYPED_SQL}
SELECT report_date, count(*) AS cases,
       count(*) FILTER (WHERE current_status = 'Probable Case') AS probable,
       count(*) FILTER (WHERE hosp_yn = 'Yes') AS hospitalized,
       count(*) FILTER (WHERE death_yn = 'Yes') AS deaths
FROM typed GROUP BY report_date"""

CASE_REPORTS_7DAY_AVERAGE_SQL = f"""WITH {_CASES_TYPED_SQL},
daily AS (SELECT report_date, count(*) AS cases FROM typed GROUP BY report_date),
days AS (
    SELECT CAST(unnest(generate_series(CAST(min(report_date) AS TIMESTAMP), CAST(max(report_date) AS TIMESTAMP),
                                       INTERVAL 1 DAY)) AS DATE) AS report_date
    FROM daily
),
filled AS (SELECT days.report_date, COALESCE(daily.cases, 0) AS cases FROM days LEFT JOIN daily USING (report_date))
SELECT report_date, cases,
       sum(cases) OVER (ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM filled"""

CASE_OUTCOME_RATES_BY_AGE_SQL = f"""WITH {_CASES_TYPED_SQL}
SELECT age_group, count(*) AS cases,
  CASE WHEN count(*) FILTER (WHERE hosp_yn IN ('Yes', 'No')) > 0
       THEN count(*) FILTER (WHERE hosp_yn = 'Yes') / count(*) FILTER (WHERE hosp_yn IN ('Yes', 'No')) END AS hosp_rate,
  CASE WHEN count(*) FILTER (WHERE icu_yn IN ('Yes', 'No')) > 0
       THEN count(*) FILTER (WHERE icu_yn = 'Yes') / count(*) FILTER (WHERE icu_yn IN ('Yes', 'No')) END AS icu_rate,
  CASE WHEN count(*) FILTER (WHERE death_yn IN ('Yes', 'No')) > 0
       THEN count(*) FILTER (WHERE death_yn = 'Yes') / count(*) FILTER (WHERE death_yn IN ('Yes', 'No')) END AS death_rate
FROM typed GROUP BY age_group"""

REPORT_LAG_QUANTILES_SQL = f"""WITH {_CASES_TYPED_SQL},
lags AS (
    SELECT strftime(report_date, '%Y-%m') AS report_month, report_date - specimen_date AS lag
    FROM typed WHERE report_date IS NOT NULL AND specimen_date IS NOT NULL
),
ranked AS (
    SELECT report_month, lag, row_number() OVER (PARTITION BY report_month ORDER BY lag) AS rn,
           count(*) OVER (PARTITION BY report_month) AS n
    FROM lags
)
SELECT report_month, max(n) AS rows,
       CAST(min(lag) FILTER (WHERE rn * 100 >= 50 * n) AS INTEGER) AS p50,
       CAST(min(lag) FILTER (WHERE rn * 100 >= 90 * n) AS INTEGER) AS p90
FROM ranked GROUP BY report_month"""

CASES_BY_WEEK_AND_AGE_SQL = f"""WITH {_CASES_TYPED_SQL}
SELECT report_date - CAST(dayofweek(report_date) AS INTEGER) AS week_start,
""" + ",\n".join(f"       count(*) FILTER (WHERE age_group = '{label}') AS {name}" for label, name in AGE_BANDS) + """,
       count(*) FILTER (WHERE age_group IS NULL OR age_group NOT IN (""" + ", ".join(
    f"'{label}'" for label, _ in AGE_BANDS) + """)) AS age_unknown,
       count(*) AS total
FROM typed GROUP BY 1"""

CASE_ROW_MULTIPLICITY_SQL = f"""SELECT multiplicity, count(*) AS distinct_rows
FROM (SELECT count(*) AS multiplicity FROM case_reports GROUP BY {', '.join(CASE_COLUMNS)})
GROUP BY multiplicity"""

SPECIMEN_DATE_ANOMALIES_SQL = f"""WITH {_CASES_TYPED_SQL},
tagged AS (
    SELECT strftime(report_date, '%Y-%m') AS report_month,
           CASE WHEN specimen_date_lenient > report_date THEN 'after_report'
                WHEN report_date - specimen_date_lenient > 30 THEN 'over_30_days_before' END AS kind
    FROM typed WHERE specimen_date_lenient IS NOT NULL
)
SELECT report_month, kind, count(*) AS rows FROM tagged WHERE kind IS NOT NULL GROUP BY report_month, kind"""
