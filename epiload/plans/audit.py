"""Queries over the append-only load audit (watermark) table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiload.functions.dates import month_text
from epiload.operators.warehouse import watermark_regressions
from epiload.operators.warehouse import watermark_state as _watermark_state
from epiload.sources.tables import read_raw


def watermark_state(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each target table's current watermark, last run date and load count."""
    return _watermark_state(read_raw(spark, raw_root, "load_audit"))


def watermark_monotonic(spark: SparkSession, raw_root: str) -> DataFrame:
    """Audit rows whose stored watermark went backwards compared with the table's previous load."""
    return watermark_regressions(read_raw(spark, raw_root, "load_audit"))


def audit_loads_by_month(spark: SparkSession, raw_root: str) -> DataFrame:
    """Load history per target table and run month: loads, rows loaded, appends and replaces."""
    a = read_raw(spark, raw_root, "load_audit").where(F.col("run_date").isNotNull())
    return a.groupBy(F.lower("table_name").alias("table_name"), month_text("run_date").alias("month")).agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("row_count").cast("bigint").alias("rows_loaded"),
        F.count_if(F.col("mode") == "append").alias("appends"),
        F.count_if(F.col("mode") == "replace").alias("replaces"),
    )


# ----- reference SQL (DuckDB, raw tables as views) ------------------------------

WATERMARK_STATE_SQL = """SELECT lower(table_name) AS table_name,
       arg_max(pickup_criteria, load_id) FILTER (WHERE pickup_criteria IS NOT NULL) AS watermark,
       arg_max(run_date, load_id) FILTER (WHERE run_date IS NOT NULL) AS last_run_date,
       count(*) FILTER (WHERE mode <> 'seed') AS loads
FROM load_audit GROUP BY 1"""

WATERMARK_MONOTONIC_SQL = """SELECT table_name, load_id, pickup_criteria, previous_watermark FROM (
    SELECT lower(table_name) AS table_name, load_id, pickup_criteria,
           lag(pickup_criteria) OVER (PARTITION BY lower(table_name) ORDER BY load_id) AS previous_watermark
    FROM load_audit WHERE pickup_criteria IS NOT NULL
) WHERE pickup_criteria < previous_watermark"""

AUDIT_LOADS_BY_MONTH_SQL = """SELECT lower(table_name) AS table_name, strftime(run_date, '%Y-%m') AS month,
       count(*) AS loads, sum(row_count) AS rows_loaded,
       count(*) FILTER (WHERE mode = 'append') AS appends, count(*) FILTER (WHERE mode = 'replace') AS replaces
FROM load_audit WHERE run_date IS NOT NULL GROUP BY 1, 2"""
