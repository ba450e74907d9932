"""Key lookups against the dimensions.

A lookup is an inner, many-to-one equi-join: it adds the dimension key and drops
rows whose value has no match (unknown or missing state, date outside the
calendar).  Matching is exact - no trimming or case folding - so a padded or
lower-case code is an unmatched value, reported by the quality checks.

The dimension side is broadcast only when its size is proven small: the row
count is checked against ``BROADCAST_ROW_LIMIT`` first.  Beyond that the hint
is left off and Spark plans a shuffle join (re-planned by AQE at run time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension broadcast to every task must stay far below executor memory:
# one row per state or per calendar day is a few kilobytes.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(dim: DataFrame, limit: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """Broadcast-hint ``dim`` when it holds at most ``limit`` rows; otherwise leave it unhinted."""
    rows = known_rows if known_rows is not None else dim.count()
    return F.broadcast(dim) if rows <= limit else dim


class Dimensions:
    """The state and calendar dimensions of one run, with their checked sizes.

    The two small tables are cached once per run and reused by every feed.
    ``names`` (optional) are the periods in which each state name is valid.
    """

    def __init__(self, states: DataFrame, calendar: DataFrame, names: DataFrame | None = None):
        self.names = names.cache() if names is not None else None
        self.states = states.cache()
        self.calendar = calendar.cache()
        self.state_rows = self.states.count()
        self.calendar_rows = self.calendar.count()

    def states_for_join(self) -> DataFrame:
        return bounded_broadcast(self.states, known_rows=self.state_rows)

    def calendar_for_join(self) -> DataFrame:
        return bounded_broadcast(self.calendar, known_rows=self.calendar_rows)


def state_lookup(df: DataFrame, dims: Dimensions, value: Column, by: str, key_name: str = "state_key", day: Column | None = None) -> DataFrame:
    """Add ``state_key`` where ``value`` equals a state code (``by='code'``) or name (``by='name'``).

    With name periods, a name matches only if it is valid on the row's ``day``.
    """
    if by == "name" and dims.names is not None and day is not None:
        periods = bounded_broadcast(dims.names).select(
            F.col("state_name").alias("__state_match"), F.col("state_key").alias(key_name), F.col("valid_from").alias("__from"), F.col("valid_to").alias("__to"))
        valid = (value == F.col("__state_match")) & (day >= F.col("__from")) & (F.col("__to").isNull() | (day <= F.col("__to")))
        return df.join(periods, valid, "inner").drop("__state_match", "__from", "__to")
    match_col = "state_code" if by == "code" else "state_name"
    right = dims.states_for_join().select(
        F.col(match_col).alias("__state_match"), F.col("state_key").alias(key_name)
    )
    return df.join(right, value == F.col("__state_match"), "inner").drop("__state_match")


def calendar_lookup(df: DataFrame, dims: Dimensions, day: Column, key_name: str) -> DataFrame:
    """Add the calendar key of ``day`` as ``key_name``; rows whose day is null or outside the calendar drop."""
    tag = f"__day_{key_name}"
    right = dims.calendar_for_join().select(
        F.col("calendar_date").alias(tag), F.col("calendar_key").alias(key_name)
    )
    return df.join(right, day == F.col(tag), "inner").drop(tag)
