"""Column-level helpers: every function takes and returns Spark Columns."""

from epiload.functions.missing import MISSING_TOKENS, na_to_null, nulls_for_missing
from epiload.functions.dates import (
    parse_date_strict,
    parse_date_lenient,
    parse_timestamp,
    week_start_sunday,
    month_text,
)
from epiload.functions.numbers import to_int_rounded, to_double, to_money
from epiload.functions.text import title_slug, strip_thousands, fold_case, squeeze_spaces

__all__ = [
    "MISSING_TOKENS",
    "na_to_null",
    "nulls_for_missing",
    "parse_date_strict",
    "parse_date_lenient",
    "parse_timestamp",
    "week_start_sunday",
    "month_text",
    "to_int_rounded",
    "to_double",
    "to_money",
    "title_slug",
    "strip_thousands",
    "fold_case",
    "squeeze_spaces",
]
