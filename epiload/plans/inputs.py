"""Shared inputs of the analytical queries: dimensions and built feed rows.

Analytical queries read the warehouse's view of a feed - the typed rows a first
load builds - joined back to the dimensions for readable codes and dates.
Everything here is lazy; the dimension joins are broadcast and size-checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiload.functions.missing import na_to_null
from epiload.operators.dimensions import calendar_dimension, state_dimension
from epiload.operators.lookups import Dimensions
from epiload.plans.csv_feeds import CSV_FEEDS
from epiload.plans.feed_specs import TABLE_FEEDS
from epiload.plans.feeds import build_feed
from epiload.plans.loads import DEFAULT_CLOCK
from epiload.sources.deliveries import delivered_rows
from epiload.sources.tables import read_raw


def dimensions(spark: SparkSession, raw_root: str, now: dt.datetime = DEFAULT_CLOCK) -> Dimensions:
    """State dimension from the jurisdictions list and the default calendar."""
    return Dimensions(
        state_dimension(read_raw(spark, raw_root, "jurisdictions"), now),
        calendar_dimension(spark, now),
    )


def feed_rows(spark: SparkSession, raw_root: str, table: str, dims: Dimensions | None = None,
              since: dt.date | None = None) -> DataFrame:
    """The rows a first load of feed ``table`` builds from what was delivered."""
    spec = (TABLE_FEEDS | CSV_FEEDS)[table]
    dims = dims or dimensions(spark, raw_root)
    return build_feed(spec, delivered_rows(spark, raw_root, spec), dims, DEFAULT_CLOCK, since)


def with_state_code(df: DataFrame, dims: Dimensions, key: str = "state_key") -> DataFrame:
    """Add ``state_code`` and ``state_name`` for a state key (broadcast lookup)."""
    right = dims.states_for_join().select(
        F.col("state_key").alias("__sk"), "state_code", "state_name"
    )
    return df.join(right, F.col(key) == F.col("__sk"), "inner").drop("__sk")


def with_calendar_date(df: DataFrame, dims: Dimensions, key: str, name: str) -> DataFrame:
    """Add the calendar date of calendar key column ``key`` as ``name``."""
    right = dims.calendar_for_join().select(F.col("calendar_key").alias(f"__ck_{name}"), F.col("calendar_date").alias(name))
    return df.join(right, F.col(key) == F.col(f"__ck_{name}"), "inner").drop(f"__ck_{name}")


def raw_nulls(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """A raw table with every missing token turned into NULL."""
    df = read_raw(spark, raw_root, table)
    return df.select([na_to_null(F.col(f"`{c}`")).alias(c) for c in df.columns])
