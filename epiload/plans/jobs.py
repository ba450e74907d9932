"""Warehouse jobs over the raw tables: feed loads, the daily run, recovery and replay.

Every job opens a warehouse under the cluster's shared folder (or the folder
given), builds the dimensions, and loads through ``plans.loads`` so that rows
and watermark are always published together.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiload.operators.dimensions import calendar_dimension, state_dimension, state_dimension_conflicts
from epiload.operators.warehouse import Warehouse, exists
from epiload.plans.csv_feeds import CSV_FEEDS
from epiload.plans.feed_specs import TABLE_FEEDS
from epiload.plans.feeds import build_feed
from epiload.plans.loads import (
    DEFAULT_CLOCK,
    LoadReport,
    Run,
    grow_dimension,
    load_in_slices,
    open_run,
    refresh_all,
    reports_frame,
    run_feed_load,
)
from epiload.plans.specs import FeedSpec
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
from epiload.session import new_work_dir
from epiload.sources.csv import csv_scan
from epiload.sources.deliveries import delivered_rows, partitioned_deliveries
from epiload.sources.tables import read_raw


#: Every feed of the warehouse, by target table.
FEEDS = TABLE_FEEDS | CSV_FEEDS


# ----- dimensions ---------------------------------------------------------------

def build_state_dimension(spark: SparkSession, raw_root: str, out_dir: str | None = None,
                          now: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Build the state dimension, or add new states to the one at ``out_dir``; the build is rejected if a code or name would repeat."""
    out = out_dir or new_work_dir(spark, "states")
    existing = spark.read.parquet(out) if exists(spark, out) else None
    dim = state_dimension(read_raw(spark, raw_root, "jurisdictions"), now, existing)
    conflicts = state_dimension_conflicts(dim).limit(1).collect()
    if conflicts:
        raise ValueError(f"state dimension rejected: repeated {conflicts[0]['column_name']} {conflicts[0]['value']!r}")
    return grow_dimension(spark, out, "state_key", lambda _: dim)


def build_calendar_dimension(spark: SparkSession, raw_root: str, out_dir: str | None = None,
                             now: dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Build and write the calendar dimension: one row per day of 2020-2021 with its week."""
    out = out_dir or new_work_dir(spark, "calendar")
    calendar_dimension(spark, now, dt.date(2020, 1, 1), dt.date(2021, 12, 31)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ----- single feed loads ---------------------------------------------------------

def load_feed(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """First load of one feed's delivered rows into a fresh warehouse; returns the rows the load built.

    The load publishes the rows with their audit row, or - when a row breaks a
    declared limit - quarantines the violations and publishes nothing.  Either
    way the built rows are returned.
    """
    run = open_run(spark, raw_root)
    return first_load(run, FEEDS[table], delivered_rows(spark, raw_root, FEEDS[table]))


def first_load(run: Run, spec: FeedSpec, raw: DataFrame) -> DataFrame:
    """Load ``raw`` and return the feed's table, or the rows that were built if they could not be published."""
    if spec.incremental:
        run.warehouse.seed_watermarks([spec.table])
    if run_feed_load(run, spec, raw).status == "loaded":
        return run.warehouse.read_table(spec.table, spec.target_schema())
    return build_feed(spec, raw, run.dims, run.now)


def feed_covid_case_surveillance_data(spark: SparkSession, raw_root: str) -> DataFrame:
    """Incrementally load case-level surveillance records keyed by report and specimen date."""
    return load_feed(spark, raw_root, "covid_case_surveillance_data")


def feed_covid_deaths_by_county(spark: SparkSession, raw_root: str) -> DataFrame:
    """Incrementally load weekly county death counts by publication date."""
    return load_feed(spark, raw_root, "covid_deaths_by_county")


def feed_covid_policy_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Incrementally load state and county policy orders by order date."""
    return load_feed(spark, raw_root, "covid_policy_orders")


def feed_unitedstates_covid19_cases_deaths_by_state_overtime(spark: SparkSession, raw_root: str) -> DataFrame:
    """Incrementally load daily cumulative and new cases and deaths by state."""
    return load_feed(spark, raw_root, "unitedstates_covid19_cases_deaths_by_state_overtime")


def feed_reimbursement_to_health_care_providers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Fully refresh the table of claims paid to providers."""
    return load_feed(spark, raw_root, "reimbursement_to_health_care_providers")


def feed_us_stateand_territorial_stay_athome_order(spark: SparkSession, raw_root: str) -> DataFrame:
    """Fully refresh the county-by-day stay-at-home order table."""
    return load_feed(spark, raw_root, "us_stateand_territorial_stay_athome_order")


def feed_indicators_based_on_reported_freq_symptoms(spark: SparkSession, raw_root: str) -> DataFrame:
    """Fully refresh the anxiety and depression survey estimates."""
    return load_feed(spark, raw_root, "indicators_based_on_reported_freq_symptoms")


def feed_covid_deaths_by_sex_age_by_state(spark: SparkSession, raw_root: str) -> DataFrame:
    """Incrementally load deaths by state, sex and age group by publication date."""
    return load_feed(spark, raw_root, "covid_deaths_by_sex_age_by_state")


# ----- the daily run -------------------------------------------------------------

def daily_refresh(spark: SparkSession, raw_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Run every feed load once, independently, and write and return the run report."""
    run = open_run(spark, raw_root, warehouse_root)
    return write_report(run, refresh_all(run, list(TABLE_FEEDS.values()), raw_root)).drop("rows_dropped")


def refresh_all_feeds(spark: SparkSession, raw_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Run the loads of all feeds once, independently, and write and return the run report.

    ``rows_dropped`` counts new rows whose state or dates are unknown.  A failed
    feed keeps its table and watermark; ``Warehouse.outcomes()`` has the reason.
    """
    run = open_run(spark, raw_root, warehouse_root)
    return write_report(run, refresh_all(run, list(FEEDS.values()), raw_root, deliveries=partitioned_deliveries(spark, raw_root)))


def write_report(run: Run, reports: list[LoadReport]) -> DataFrame:
    """Write one row per feed beside the warehouse's earlier run reports and return the rows."""
    out = new_work_dir(run.spark, "report").rsplit("/", 1)[-1]
    out = f"{run.warehouse.root}/reports/{out}"
    reports_frame(run.spark, reports).coalesce(1).write.parquet(out)
    return run.spark.read.parquet(out)


def load_history_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Reconcile the audit log of a daily run with its report and with the rows that readers find.

    ``agrees`` is false where a feed's audited, stored and reported row counts differ.
    """
    root = new_work_dir(spark, "warehouse")
    report = daily_refresh(spark, raw_root, root)
    warehouse = Warehouse(spark, root)
    stored = reduce(DataFrame.unionByName, [
        warehouse.read_table(s.table, s.target_schema()).agg(F.count("*").alias("rows_stored")).withColumn("table_name", F.lit(s.table))
        for s in TABLE_FEEDS.values()])
    loads = (warehouse.audit().where("mode <> 'seed'").groupBy("table_name")
             .agg(F.count("*").alias("loads"), F.sum("row_count").alias("rows_loaded")))
    joined = report.withColumnRenamed("rows_loaded", "rows_reported").join(stored, "table_name").join(loads, "table_name", "left")
    summary = joined.select("table_name", F.coalesce("loads", F.lit(0)).cast("long").alias("loads"),
                            F.coalesce("rows_loaded", F.lit(0)).cast("long").alias("rows_loaded"), "rows_stored", "status", "rows_reported")
    return summary.withColumn("agrees", (F.col("rows_loaded") == F.col("rows_stored")) & (F.col("rows_loaded") == F.col("rows_reported")))


def resume_after_failure(spark: SparkSession, raw_root: str) -> DataFrame:
    """Restart a case load that stopped between writing its rows and its audit row.

    The first attempt writes its rows and stops; readers still see the empty
    table.  A new process opens the same warehouse, takes the same load id (no
    audit row holds it), overwrites the unaudited rows and publishes.  A third
    run finds nothing newer than the watermark and adds nothing.
    """
    spec = TABLE_FEEDS["covid_case_surveillance_data"]
    run = open_run(spark, raw_root)
    run.warehouse.seed_watermarks([spec.table])
    raw = read_raw(spark, raw_root, spec.raw_table)
    stopped = run_feed_load(run, spec, raw, publish=False)
    visible = run.warehouse.read_table(spec.table, spec.target_schema()).limit(1).count()
    if visible:
        raise RuntimeError("rows of an unaudited load are visible")
    restarted = open_run(spark, raw_root, run.warehouse.root, write_dimensions=False)
    done = run_feed_load(restarted, spec, raw)
    if done.load_id != stopped.load_id:
        raise RuntimeError("the retry did not reuse the stopped load's id")
    again = run_feed_load(restarted, spec, raw)
    if again.rows_loaded:
        raise RuntimeError("a rerun added rows")
    return restarted.warehouse.read_table(spec.table, spec.target_schema())


REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("data_as_of", T.DateType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("watermark", T.DateType()),
    ]
)


def replay_publications_in_order(spark: SparkSession, raw_root: str) -> DataFrame:
    """Backfill county deaths one publication at a time, oldest first, each as its own audited load.

    Each slice loads only if its publication date is after the watermark the
    previous slice stored; the rows are typed once and each slice is then
    published as its own audited load (see ``plans.loads.load_in_slices``).
    """
    spec = TABLE_FEEDS["covid_deaths_by_county"]
    run = open_run(spark, raw_root)
    run.warehouse.seed_watermarks([spec.table])
    done = load_in_slices(run, spec, read_raw(spark, raw_root, spec.raw_table))
    results = [(day, int(rep.rows_loaded), rep.watermark) for day, rep in done if day is not None]
    out = f"{run.warehouse.root}/reports/replay"
    spark.createDataFrame(results, REPLAY_SCHEMA).coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ----- schema --------------------------------------------------------------------

SCHEMA_LIST = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("max_length", T.IntegerType()),
        T.StructField("nullable", T.BooleanType()),
    ]
)


def warehouse_schema(spark: SparkSession, raw_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Create (or reset) the typed, empty warehouse tables and list every declared column."""
    wh = Warehouse(spark, warehouse_root or new_work_dir(spark, "warehouse"))
    rows = []
    for spec in FEEDS.values():
        schema = spec.target_schema()
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{wh.root}/schema/{spec.table}")
        for i, c in enumerate(spec.columns, start=1):
            rows.append((spec.table, i, c.target, schema[c.target].dataType.simpleString(), c.limit,
                         not (c.not_null or c.kind in ("state_key", "calendar_key"))))
        rows.append((spec.table, len(spec.columns) + 1, spec.stamp_column, "timestamp_ntz", None, True))
    dim_cols = [
        ("states_r", "state_key", "int", None), ("states_r", "state_code", "string", 10),
        ("states_r", "state_name", "string", 50), ("states_r", "created_datetime", "timestamp_ntz", None),
        ("calendar_r", "calendar_key", "int", None), ("calendar_r", "calendar_date", "date", None),
        ("calendar_r", "calendar_month", "int", None), ("calendar_r", "calendar_year", "int", None),
        ("calendar_r", "week_start_date", "date", None), ("calendar_r", "week_end_date", "date", None),
        ("calendar_r", "created_datetime", "timestamp_ntz", None),
    ]
    ordinals: dict[str, int] = {}
    for t, c, ty, n in dim_cols:
        ordinals[t] = ordinals.get(t, 0) + 1
        rows.append((t, ordinals[t], c, ty, n, False))
    return spark.createDataFrame(rows, SCHEMA_LIST)


# ----- reference SQL (DuckDB, raw tables as views) ------------------------------

def _nz_cols(cols: list[str]) -> str:
    return ", ".join(f"{nz(c)} AS {c}" for c in cols)


FEED_COVID_CASE_SURVEILLANCE_DATA_SQL = f"""WITH {CALENDAR_CTE},
src AS (
    SELECT {strict_date(nz('cdc_report_dt'), 'yyyy/M/d')} AS report_day, {lenient_date(nz('pos_spec_dt'))} AS spec_day,
           {_nz_cols(['onset_dt', 'current_status', 'sex', 'age_group', 'race_and_ethnicity', 'hosp_yn', 'icu_yn',
                      'death_yn', 'medcond_yn'])}
    FROM case_reports
)
SELECT c1.calendar_key AS cdc_report_key, c2.calendar_key AS pos_spec_key, onset_dt, current_status, sex, age_group,
       race_and_ethnicity, hosp_yn, icu_yn, death_yn, medcond_yn, {CLOCK_SQL} AS created_datetime
FROM src JOIN cal c1 ON c1.calendar_date = src.report_day JOIN cal c2 ON c2.calendar_date = src.spec_day
WHERE src.report_day > DATE '1900-01-01'"""

_POLICY_TEXT = ["county", "fips_code", "policy_level", "policy_type", "start_stop", "comments", "source", "total_phases"]

FEED_COVID_POLICY_ORDERS_SQL = f"""WITH {STATES_CTE}, {CALENDAR_CTE},
src AS (SELECT {nz('state_id')} AS state_id, {strict_date(nz('date'), 'yyyy-M-d')} AS day, {_nz_cols(_POLICY_TEXT)}
        FROM policy_orders)
SELECT states.state_key, cal.calendar_key, {', '.join(_POLICY_TEXT)}, {CLOCK_SQL} AS created_datetime
FROM src JOIN states ON src.state_id = states.state_code JOIN cal ON cal.calendar_date = src.day
WHERE src.day > DATE '1900-01-01'"""

_DAILY_COUNTS = ["tot_cases", "conf_cases", "prob_cases", "new_case", "pnew_case", "tot_death", "conf_death",
                 "prob_death", "new_death", "pnew_death"]

FEED_UNITEDSTATES_COVID19_CASES_DEATHS_BY_STATE_OVERTIME_SQL = f"""WITH {STATES_CTE}, {CALENDAR_CTE},
src AS (
    SELECT {nz('state')} AS state, {strict_date(nz('submission_date'), 'M/d/yyyy')} AS submission_date,
           {', '.join(f"COALESCE({to_int(nz(c))}, 0) AS {c}" for c in _DAILY_COUNTS)},
           CAST(try_strptime({nz('created_at')}, '%m/%d/%Y %I:%M:%S %p') AS TIMESTAMP) AS created_at,
           {nz('consent_cases')} AS consent_cases, {nz('consent_deaths')} AS consent_deaths
    FROM state_daily_cases
)
SELECT states.state_key, cal.calendar_key, src.submission_date, src.state, {', '.join('src.' + c for c in _DAILY_COUNTS)},
       src.created_at, src.consent_cases, src.consent_deaths, {CLOCK_SQL} AS created_datetime
FROM src JOIN states ON src.state = states.state_code JOIN cal ON cal.calendar_date = src.submission_date
WHERE src.submission_date > DATE '1900-01-01'"""

FEED_REIMBURSEMENT_TO_HEALTH_CARE_PROVIDERS_SQL = f"""WITH {STATES_CTE},
src AS (SELECT {_nz_cols(['provider_name', 'state', 'city', 'claims_paid_for_testing', 'claims_paid_for_treatment',
                          'georeferenced_column'])} FROM provider_claims)
SELECT provider_name, states.state_key, city, claims_paid_for_testing, claims_paid_for_treatment, georeferenced_column,
       {CLOCK_SQL} AS created_datetime
FROM src JOIN states ON src.state = states.state_code"""

_STAY_TEXT = ["county_name", "current_order_status", "issuing_jurisdiction", "stay_at_home_order_recommendation",
              "effective_na_reason", "expiration_na_reason", "express_preemption", "origin_dataset", "county",
              "source_of_action", "url", "citation"]

FEED_US_STATEAND_TERRITORIAL_STAY_ATHOME_ORDER_SQL = f"""WITH {STATES_CTE},
src AS (SELECT {nz('state_tribe_territory')} AS stt, {_nz_cols(_STAY_TEXT)},
               {to_int(nz('fips_state'))} AS fips_state, {to_int(nz('fips_county'))} AS fips_county,
               {to_int(nz('order_code'))} AS order_code, {to_int(nz('flag'))} AS flag,
               {lenient_date(nz('date'))} AS date, {lenient_date(nz('effective_date'))} AS effective_date,
               {lenient_date(nz('expiration_date'))} AS expiration_date, {lenient_date(nz('date_signed'))} AS date_signed
        FROM stay_home_orders)
SELECT states.state_key, county_name, fips_state, fips_county, date, current_order_status, order_code,
       issuing_jurisdiction, stay_at_home_order_recommendation, effective_date, expiration_date, effective_na_reason,
       expiration_na_reason, date_signed, express_preemption, origin_dataset, county, source_of_action, url, citation,
       flag, {CLOCK_SQL} AS created_datetime
FROM src JOIN states ON src.stt = states.state_code"""

FEED_INDICATORS_BASED_ON_REPORTED_FREQ_SYMPTOMS_SQL = f"""WITH {STATES_CTE},
src AS (SELECT {nz('state')} AS state, {to_int(nz('phase'))} AS phase, {nz('indicator')} AS indicator,
               {nz('group_name')} AS "group", {nz('subgroup')} AS subgroup, {to_int(nz('time_period'))} AS time_period,
               {nz('time_period_label')} AS time_period_label,
               COALESCE(try_cast({nz('value')} AS DOUBLE), 0) AS value,
               COALESCE(try_cast({nz('low_ci')} AS DOUBLE), 0) AS low_ci,
               COALESCE(try_cast({nz('high_ci')} AS DOUBLE), 0) AS high_ci,
               {nz('confidence_interval')} AS confidence_interval, {nz('quartile_range')} AS quartile_range
        FROM survey_estimates)
SELECT states.state_key, phase, indicator, "group", subgroup, time_period, time_period_label, value, low_ci, high_ci,
       confidence_interval, quartile_range, {CLOCK_SQL} AS created_datetime
FROM src JOIN states ON src.state = states.state_name"""

BUILD_STATE_DIMENSION_SQL = f"SELECT state_key, state_code, state_name, {CLOCK_SQL} AS created_datetime FROM ({STATES_SQL})"

BUILD_CALENDAR_DIMENSION_SQL = f"""SELECT calendar_key, calendar_date, CAST(month(calendar_date) AS INTEGER) AS calendar_month,
       CAST(year(calendar_date) AS INTEGER) AS calendar_year,
       calendar_date - CAST(dayofweek(calendar_date) AS INTEGER) AS week_start_date,
       calendar_date - CAST(dayofweek(calendar_date) AS INTEGER) + 6 AS week_end_date,
       {CLOCK_SQL} AS created_datetime
FROM ({CALENDAR_SQL})"""

RESUME_AFTER_FAILURE_SQL = FEED_COVID_CASE_SURVEILLANCE_DATA_SQL


# ----- feeds landed as CSV --------------------------------------------------------

def load_landed_feed(spark: SparkSession, raw_root: str, table: str, landed_path: str,
                     warehouse_root: str | None = None) -> DataFrame:
    """First load of a CSV feed from its landed file(s); returns the rows the load built.

    The CSV is read as text by header name (``multiLine`` only for feeds with
    free text), typed by its spec and published like any other load.
    """
    spec = FEEDS[table]
    return first_load(open_run(spark, raw_root, warehouse_root), spec, csv_scan(spark, landed_path, spec.multiline))
