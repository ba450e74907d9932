"""Text helpers: file-name slugs, comma stripping, case folding, white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from a dataset title to form its landing file name:
# space, hyphen-minus, en dash, comma, opening and closing parenthesis,
# apostrophe, full stop, colon and slash.
SLUG_REMOVED_CHARS = " -–,()'.:/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_slug(c: Column | str) -> Column:
    """The landing CSV file name of a dataset title (case kept, ``.csv`` appended)."""
    return F.concat(F.translate(_col(c), SLUG_REMOVED_CHARS, ""), F.lit(".csv"))


def strip_thousands(c: Column | str) -> Column:
    """Remove thousands separators (commas) from numeric text; the result stays text."""
    return F.translate(_col(c), ",", "")


def fold_case(c: Column | str) -> Column:
    """Unicode-aware lower-casing used for case-insensitive comparisons."""
    return F.lower(_col(c))


def squeeze_spaces(c: Column | str) -> Column:
    """Trim, then collapse inner runs of white space to one space."""
    return F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))
