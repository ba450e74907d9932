"""The names of each state over time.

Names are only ever added, each with its first day; it ends the day before the
state's next name begins.  So a state's periods neither overlap nor leave gaps,
and a state keeps its key whatever it is called.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE_NAMES = "state_key int, state_code string, state_name string, valid_from date"

#: First names hold for all days before a rename.
BEGINNING = dt.date(1900, 1, 1)


def name_periods(names: DataFrame) -> DataFrame:
    """``names`` with ``valid_to``, each name's last day; null while it is valid."""
    following = F.lead("valid_from").over(Window.partitionBy("state_key").orderBy("valid_from"))
    return names.withColumn("valid_to", F.date_sub(following, 1))


def new_names(names: DataFrame, states: DataFrame, jurisdictions: DataFrame, day: dt.date) -> DataFrame:
    """The rows to add to ``names``: first names of ``states`` without any, and names that ``jurisdictions`` gives from ``day`` on.

    A code that is listed with several names takes the smallest.  Null codes and names are passed over.
    """
    first = (states.join(names, "state_key", "left_anti").where("state_name is not null")
             .select("state_key", "state_code", "state_name", F.lit(BEGINNING).alias("valid_from")))
    on_day = name_periods(names.unionByName(first)).where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day))))
    listed = jurisdictions.where("state_name is not null").groupBy("state_code").agg(F.min("state_name").alias("new_name"))
    renamed = on_day.join(listed, "state_code").where("new_name <> state_name")
    return first.unionByName(renamed.select("state_key", "state_code", F.col("new_name").alias("state_name"), F.lit(day).alias("valid_from")))


def names_held_twice(periods: DataFrame) -> DataFrame:
    """(``state_name``, ``day``): names that two states hold at once, and a first day on which they do."""
    last = F.coalesce("valid_to", F.lit(dt.date(9999, 12, 31)))
    before = Window.partitionBy("state_name").orderBy("valid_from", "state_key").rowsBetween(Window.unboundedPreceding, -1)
    held = periods.withColumn("held_to", F.max(last).over(before))
    both = held.where("held_to >= valid_from").select("state_name", F.col("valid_from").alias("day"))
    twice = periods.groupBy("state_key", "valid_from").agg(F.count("*").alias("n"), F.min("state_name").alias("state_name")).where("n > 1")
    return both.unionByName(twice.select("state_name", F.col("valid_from").alias("day")))


def rows_by_name(periods: DataFrame, facts: DataFrame, day: str) -> DataFrame:
    """Each name period with ``rows_loaded``, the rows of ``facts`` whose ``day`` lies in it."""
    counts = facts.groupBy(F.col("state_key").alias("fact_key"), F.col(day).alias("day")).agg(F.count("*").alias("rows"))
    inside = (F.col("state_key") == F.col("fact_key")) & (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") <= F.col("valid_to")))
    return periods.join(counts, inside, "left").groupBy(*periods.columns).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_loaded"))
