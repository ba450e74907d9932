"""Numeric conversions of raw feed text.

Integers follow the warehouse's coercion rule: numeric text is rounded half away
from zero (``12.0`` gives 12, ``2.5`` gives 3, ``-2.5`` gives -3).  Going through
a wide decimal keeps the rounding exact; ``try_cast`` turns text that is not a
number into NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int_rounded(c: Column | str, target: str = "int") -> Column:
    """Numeric text to an integer type, rounded half away from zero; NULL if not numeric."""
    as_decimal = _col(c).try_cast("decimal(38,10)")
    return F.round(as_decimal, 0).try_cast(target)


def to_double(c: Column | str) -> Column:
    """Numeric text to a double; NULL if not numeric."""
    return _col(c).try_cast("double")


def to_money(c: Column | str, precision: int = 20) -> Column:
    """Money text such as ``$1,506.83`` to an exact two-place decimal."""
    cleaned = F.regexp_replace(_col(c), r"[$,]", "")
    return cleaned.try_cast(f"decimal({precision},2)")
