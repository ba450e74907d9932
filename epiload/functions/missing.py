"""Missing-value tokens.

Raw feeds arrive as CSV text.  A handful of spellings mean "no value"; they are
matched exactly (case as listed) and become SQL NULL.  Any other text, such as
``Unknown`` or ``Missing``, is a real category and stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The spellings that mean "no value" in a raw feed cell (the empty string included).
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "#N/A",
    "-NaN",
    "-nan",
)


def na_to_null(c: Column | str) -> Column:
    """Return ``c`` with every missing token replaced by NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(*MISSING_TOKENS), col)


def nulls_for_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply :func:`na_to_null` to the given string columns (all of them by default)."""
    names = columns if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    ]
    wanted = set(names)
    return df.select(
        [na_to_null(F.col(f"`{n}`")).alias(n) if n in wanted else F.col(f"`{n}`") for n in df.columns]
    )
