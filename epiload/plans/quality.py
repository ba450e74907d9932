"""Data-quality reports: key integrity, declared limits, unmatched states and reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiload.functions.dates import parse_date_strict
from epiload.functions.missing import na_to_null
from epiload.operators.statistics import key_counts
from epiload.operators.warehouse import SEED_WATERMARK
from epiload.plans.feed_specs import TABLE_FEEDS
from epiload.plans.feeds import breaks_a_limit, published, stage_feed, violating_rows, with_broken_limits
from epiload.plans.inputs import dimensions
from epiload.plans.loads import DEFAULT_CLOCK, Run, open_run, refresh_all, spread_small_input
from epiload.plans.specs import FeedSpec
from epiload.plans.sql_text import nz, strict_date
from epiload.session import new_work_dir
from epiload.sources.catalog import catalog_scan
from epiload.sources.tables import read_raw


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Columns the warehouse declares unique: (table, column).
UNIQUE_COLUMNS = [
    ("jurisdictions", "state_code"),
    ("jurisdictions", "state_name"),
    ("load_audit", "load_id"),
    ("dataset_catalog", "identifier"),
    ("landed_files", "file_name"),
]


def check_unique_keys(spark: SparkSession, raw_root: str) -> DataFrame:
    """Values repeated in columns the warehouse declares unique (exact comparison, nulls ignored)."""
    frames = []
    for table, column in UNIQUE_COLUMNS:
        if table == "dataset_catalog":
            df = catalog_scan(spark, f"{raw_root.rstrip('/')}/dataset_catalog.parquet")
        else:
            df = read_raw(spark, raw_root, table)
        g = df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("occurrences")
        )
        frames.append(g.where(F.col("occurrences") > 1).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences"
        ))
    return _union_all(frames)


def check_column_limits(spark: SparkSession, raw_root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Not-null, length and type violations per target column in the rows each feed would publish.

    One pass per feed writes the violating rows to quarantine, tagged with their
    feed, column and rule; the counts are then read back from the (small)
    quarantine table instead of staging every feed a second time.
    """
    dims = dimensions(spark, raw_root)
    bad = []
    for spec in TABLE_FEEDS.values():
        raw = spread_small_input(read_raw(spark, raw_root, spec.raw_table))
        staged = stage_feed(spec, raw, dims, SEED_WATERMARK, DEFAULT_CLOCK)
        bad.append(violating_rows(spec, with_broken_limits(spec, staged.where(breaks_a_limit(spec)))))
    out = quarantine_dir or new_work_dir(spark, "quarantine")
    _union_all(bad).write.mode("overwrite").parquet(out)
    quarantined = spark.read.parquet(out)
    return quarantined.groupBy(
        F.col("feed").alias("table_name"), "column_name", "rule"
    ).agg(F.count(F.lit(1)).alias("violations"))


def check_foreign_keys(spark: SparkSession, raw_root: str, warehouse_root: str | None = None) -> DataFrame:
    """Non-null state and calendar keys of the published fact tables that are missing from the dimensions."""
    run = open_run(spark, raw_root, warehouse_root)
    reports = refresh_all(run, list(TABLE_FEEDS.values()), raw_root)
    loaded = {r.table_name for r in reports if r.status in ("loaded", "unchanged")}
    return missing_keys(run, [s for s in TABLE_FEEDS.values() if s.table in loaded])


def missing_keys(run: Run, specs: list[FeedSpec]) -> DataFrame:
    """(``table_name``, ``column_name``, ``key_value``, ``rows``) for the keys that published tables use and no dimension has.

    Each load's keys are counted once, so a later check reads new loads only.
    """
    states = run.dims.states_for_join().select(F.col("state_key").alias("__k"))
    days = run.dims.calendar_for_join().select(F.col("calendar_key").alias("__k"))
    frames = []
    for spec in specs:
        of_kind = {kind: [c.target for c in spec.columns if c.kind == kind] for kind in ("state_key", "calendar_key")}
        if not any(of_kind.values()):
            continue
        used = key_counts(run.warehouse, spec.table, spec.target_schema(), sum(of_kind.values(), []))
        for (_, columns), dim in zip(of_kind.items(), (states, days)):
            missing = used.where(F.col("column_name").isin(*columns)).join(dim, F.col("key_value") == F.col("__k"), "left_anti")
            frames.append(missing.select(F.lit(spec.table).alias("table_name"), "column_name", "key_value", "rows"))
    if not frames:
        return run.spark.createDataFrame([], "table_name string, column_name string, key_value int, rows bigint")
    return _union_all(frames)


def unmatched_state_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per feed with a state lookup: raw state values matching no jurisdiction, and rows each drops."""
    dims = dimensions(spark, raw_root)
    frames = []
    for spec in TABLE_FEEDS.values():
        key = next((c for c in spec.columns if c.kind == "state_key"), None)
        if key is None:
            continue
        raw = read_raw(spark, raw_root, spec.raw_table)
        if spec.incremental and spec.watermark_source:
            raw = raw.where(
                parse_date_strict(na_to_null(spec.watermark_source), spec.watermark_fmt) > F.lit(SEED_WATERMARK)
            )
        match_col = "state_code" if key.by == "code" else "state_name"
        right = dims.states_for_join().select(F.col(match_col).alias("__m"))
        value = na_to_null(F.col(key.source))
        misses = raw.join(right, value == F.col("__m"), "left_anti")
        frames.append(misses.groupBy(F.col(key.source).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(spec.table).alias("table_name"), "raw_value", "rows"))
    return _union_all(frames)


# The stored watermark against which the reconciliation accounts for input rows.
RECONCILE_WATERMARK = dt.date(2021, 1, 1)


def load_reconciliation(spark: SparkSession, raw_root: str, since: dt.date = RECONCILE_WATERMARK) -> DataFrame:
    """Every input row of the incremental feeds as already loaded, unmatched or newly loaded.

    Per feed, one aggregation over the raw rows counts input and old rows and one
    over the built rows counts loaded rows; unmatched rows are the newer rows
    the lookups dropped (rows whose watermark date is missing count there too).
    """
    dims = dimensions(spark, raw_root)
    frames = []
    for spec in TABLE_FEEDS.values():
        if not spec.incremental:
            continue
        raw = read_raw(spark, raw_root, spec.raw_table)
        wm = parse_date_strict(na_to_null(spec.watermark_source), spec.watermark_fmt)
        counts = raw.agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(wm <= F.lit(since)).alias("old_rows"),
        ).select(F.lit(spec.table).alias("table_name"), "input_rows", "old_rows", F.lit(0).cast("bigint").alias("loaded_rows"))
        built = published(spec, stage_feed(spec, raw, dims, since, DEFAULT_CLOCK))
        loaded = built.agg(F.count(F.lit(1)).alias("loaded_rows")).select(
            F.lit(spec.table).alias("table_name"), F.lit(0).cast("bigint").alias("input_rows"),
            F.lit(0).cast("bigint").alias("old_rows"), "loaded_rows",
        )
        frames += [counts, loaded]
    total = _union_all(frames).groupBy("table_name").agg(
        F.sum("input_rows").alias("input_rows"), F.sum("old_rows").alias("old_rows"), F.sum("loaded_rows").alias("loaded_rows")
    )
    return total.select(
        "table_name", "input_rows", "old_rows",
        (F.col("input_rows") - F.col("old_rows") - F.col("loaded_rows")).alias("unmatched_rows"),
        "loaded_rows",
    )



# ----- reference SQL (DuckDB, raw tables as views) ------------------------------

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences
FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"""
    for t, c in UNIQUE_COLUMNS
)

_STATE_LOOKUPS = [
    ("covid_deaths_by_county", "county_deaths", "state", "state_code", "data_as_of", "M/d/yyyy"),
    ("covid_policy_orders", "policy_orders", "state_id", "state_code", "date", "yyyy-M-d"),
    ("unitedstates_covid19_cases_deaths_by_state_overtime", "state_daily_cases", "state", "state_code",
     "submission_date", "M/d/yyyy"),
    ("reimbursement_to_health_care_providers", "provider_claims", "state", "state_code", None, None),
    ("us_stateand_territorial_stay_athome_order", "stay_home_orders", "state_tribe_territory", "state_code", None, None),
    ("indicators_based_on_reported_freq_symptoms", "survey_estimates", "state", "state_name", None, None),
    ("covid_deaths_by_sex_age_by_state", "sex_age_deaths", "state", "state_name", "data_as_of", "M/d/yyyy"),
]

UNMATCHED_STATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {col} AS raw_value, count(*) AS rows FROM {raw}
WHERE ({nz(col)} IS NULL OR {nz(col)} NOT IN (SELECT {match} FROM jurisdictions))"""
    + (f" AND {strict_date(nz(wm), fmt)} > DATE '1900-01-01'" if wm else "")
    + f" GROUP BY {col}"
    for t, raw, col, match, wm, fmt in _STATE_LOOKUPS
)


def _reconciliation_sql() -> str:
    from epiload.plans.county_deaths import FEED_COVID_DEATHS_BY_COUNTY_SQL
    from epiload.plans.jobs import (
        FEED_COVID_CASE_SURVEILLANCE_DATA_SQL,
        FEED_COVID_POLICY_ORDERS_SQL,
        FEED_UNITEDSTATES_COVID19_CASES_DEATHS_BY_STATE_OVERTIME_SQL,
    )
    from epiload.plans.sex_age import FEED_COVID_DEATHS_BY_SEX_AGE_BY_STATE_SQL

    since = f"DATE '{RECONCILE_WATERMARK.isoformat()}'"
    feeds = [
        ("covid_case_surveillance_data", "case_reports", "cdc_report_dt", "yyyy/M/d",
         FEED_COVID_CASE_SURVEILLANCE_DATA_SQL),
        ("covid_deaths_by_county", "county_deaths", "data_as_of", "M/d/yyyy", FEED_COVID_DEATHS_BY_COUNTY_SQL),
        ("covid_policy_orders", "policy_orders", "date", "yyyy-M-d", FEED_COVID_POLICY_ORDERS_SQL),
        ("unitedstates_covid19_cases_deaths_by_state_overtime", "state_daily_cases", "submission_date", "M/d/yyyy",
         FEED_UNITEDSTATES_COVID19_CASES_DEATHS_BY_STATE_OVERTIME_SQL),
        ("covid_deaths_by_sex_age_by_state", "sex_age_deaths", "data_as_of", "M/d/yyyy",
         FEED_COVID_DEATHS_BY_SEX_AGE_BY_STATE_SQL),
    ]
    parts = []
    for table, raw, wm, fmt, feed_sql in feeds:
        loaded = feed_sql.replace("DATE '1900-01-01'", since)
        parts.append(f"""SELECT '{table}' AS table_name, i.n AS input_rows, i.old AS old_rows,
       i.n - i.old - l.n AS unmatched_rows, l.n AS loaded_rows
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE {strict_date(nz(wm), fmt)} <= {since}) AS old FROM {raw}) i,
     (SELECT count(*) AS n FROM ({loaded})) l""")
    return "\nUNION ALL\n".join(parts)


LOAD_RECONCILIATION_SQL = _reconciliation_sql()


def _column_limits_sql() -> str:
    from epiload.plans.sql_text import CALENDAR_SQL, STATES_SQL, lenient_date, to_int

    def q(name: str) -> str:
        return '"' + name.replace('"', '""') + '"'

    def converted(c, expr: str) -> str:
        if c.kind in ("int", "bigint"):
            return to_int(expr, "BIGINT")
        if c.kind == "double":
            return f"try_cast({expr} AS DOUBLE)"
        if c.kind == "date":
            return strict_date(expr, c.fmt) if c.fmt else lenient_date(expr)
        if c.kind == "timestamp":
            return f"try_strptime({expr}, '%m/%d/%Y %I:%M:%S %p')"
        raise ValueError(c.kind)

    feeds = []
    for spec in TABLE_FEEDS.values():
        sources = sorted({c.source for c in spec.columns if c.source} | ({spec.watermark_source} - {None}))
        src = ", ".join(f"{nz(q(s))} AS {q(s)}" for s in sources)
        joins, where = [], []
        for c in spec.columns:
            if c.kind == "state_key":
                match = "state_code" if c.by == "code" else "state_name"
                joins.append(f"JOIN ({STATES_SQL}) s ON src.{q(c.source)} = s.{match}")
            elif c.kind == "calendar_key":
                day = strict_date(f"src.{q(c.source)}", c.fmt) if c.fmt else lenient_date(f"src.{q(c.source)}")
                alias = q("cal_" + c.target)
                joins.append(f"JOIN ({CALENDAR_SQL}) {alias} ON {alias}.calendar_date = {day}")
        if spec.incremental:
            where.append(f"{strict_date(f'src.{q(spec.watermark_source)}', spec.watermark_fmt)} > DATE '1900-01-01'")
        built = f"SELECT src.* FROM (SELECT {src} FROM {spec.raw_table}) src {' '.join(joins)}" + (
            f" WHERE {' AND '.join(where)}" if where else "")
        checks = []
        for c in spec.columns:
            if c.kind in ("state_key", "calendar_key", "null"):
                continue
            col = q(c.source)
            if c.not_null:
                checks.append(f"SELECT '{c.target}' AS column_name, 'not_null' AS rule FROM b WHERE {col} IS NULL")
            if c.kind == "text" and c.limit is not None:
                checks.append(f"SELECT '{c.target}' AS column_name, 'max_length' AS rule FROM b WHERE length({col}) > {c.limit}")
            if c.kind in ("int", "bigint", "double", "date", "timestamp"):
                checks.append(f"SELECT '{c.target}' AS column_name, 'type' AS rule FROM b WHERE {col} IS NOT NULL AND {converted(c, col)} IS NULL")
        feeds.append(f"""SELECT '{spec.table}' AS table_name, column_name, rule, count(*) AS violations
FROM (WITH b AS ({built}) {' UNION ALL '.join(checks)}) GROUP BY column_name, rule""")
    return "\nUNION ALL\n".join(feeds)


CHECK_COLUMN_LIMITS_SQL = _column_limits_sql()
