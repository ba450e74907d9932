"""Date and timestamp parsing.

Feeds write dates in several layouts.  A *strict* parse accepts exactly one
layout (padding optional) and gives NULL otherwise; it is used for the column
that drives a feed's watermark.  A *lenient* parse accepts all layouts the feeds
are known to use.

All parsing is ``try_to_timestamp`` so bad text gives NULL instead of failing
the job under ANSI mode; callers decide whether a NULL is a violation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, fmt: str) -> Column:
    """Parse text with one layout into a zone-less timestamp (NULL when it does not fit)."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("timestamp_ntz")


def parse_date_strict(c: Column | str, fmt: str) -> Column:
    """Parse text with exactly one layout into a date (NULL when it does not fit)."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)).cast("date")


def parse_date_lenient(c: Column | str) -> Column:
    """Parse text in any layout that the feeds use; any time of day is discarded.

    Only one layout can fit a text: where its first slash or dash stands and
    whether it has a time of day tell which, so each value is parsed once.
    """
    col = _col(c)
    slash, dash, has_time = F.instr(col, "/"), F.instr(col, "-"), F.contains(col, F.lit(":"))
    parsed = lambda layout: F.try_to_timestamp(col, F.lit(layout))
    return (
        F.when(slash == 5, parsed("yyyy/M/d"))
        .when((slash > 0) & has_time, parsed("M/d/yyyy h:mm:ss a"))
        .when(slash > 0, parsed("M/d/yyyy"))
        .when((dash == 5) & ~has_time, parsed("yyyy-M-d"))
        .when((dash == 5) & F.contains(col, F.lit("T")), parsed("yyyy-M-d'T'H:m:s"))
        .when(dash == 5, parsed("yyyy-M-d H:m:s"))
        .cast("date")
    )


def week_start_sunday(d: Column | str) -> Column:
    """The Sunday on or before a date (weeks run Sunday to Saturday)."""
    col = _col(d)
    return F.date_sub(col, F.dayofweek(col) - 1)


def month_text(d: Column | str) -> Column:
    """A date's month as ``yyyy-MM`` text."""
    return F.date_format(_col(d), "yyyy-MM")
