"""Raw tables as landed Parquet: one ``<name>.parquet`` per table under a folder.

Feed columns hold the delivered text; dictionary-encoded columns read as plain
strings.  Reading is lazy: Catalyst prunes columns and pushes filters into the
Parquet scan, so a query that needs two columns reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs a warehouse run reads.
RAW_TABLES: tuple[str, ...] = (
    "jurisdictions",
    "dataset_catalog",
    "landed_files",
    "load_audit",
    "case_reports",
    "county_deaths",
    "policy_orders",
    "provider_claims",
    "stay_home_orders",
    "state_daily_cases",
    "survey_estimates",
    "sex_age_deaths",
    "condition_deaths",
    "excess_deaths",
    "feed_deliveries",
)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
