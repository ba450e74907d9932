"""Feed specifications: a feed is data, not code.

A :class:`FeedSpec` says where a feed's rows come from, which target table they
fill, how each target column is derived from a source column, and whether the
table is loaded incrementally against a stored watermark or fully refreshed.
One transform (``plans.feeds.stage_feed``) turns any spec plus its raw rows into
the typed target rows, so batch loads, streams and checks share the same logic.

Column kinds:

* ``text``          copied as delivered; ``limit`` is the declared length in characters.
* ``int``/``bigint`` numeric text rounded half away from zero.
* ``double``        numeric text as a double.
* ``date``          parsed with ``fmt`` (strict) or the lenient layouts.
* ``timestamp``     parsed with ``fmt``.
* ``state_key``     inner lookup of the source value on the state code or name.
* ``calendar_key``  inner lookup of the parsed source date in the calendar.
* ``null``          declared but never delivered; always NULL of ``dtype``.

``zero_fill`` replaces a missing value by zero after conversion (``'0'`` for text).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Col:
    target: str
    source: str | None
    kind: str = "text"
    limit: int | None = None
    not_null: bool = False
    zero_fill: bool = False
    fmt: str | None = None
    by: str = "code"
    strip_commas: bool = False
    dtype: str = "string"


@dataclass(frozen=True)
class FeedSpec:
    table: str
    file_name: str
    mode: str  # "append" (incremental) or "replace" (full refresh)
    columns: tuple[Col, ...]
    watermark_source: str | None = None
    watermark_fmt: str | None = None
    multiline: bool = False
    raw_table: str | None = None
    description: str = ""
    stamp_column: str = "created_datetime"
    extra: dict = field(default_factory=dict)

    @property
    def incremental(self) -> bool:
        return self.mode == "append"

    def sources(self) -> list[str]:
        """The source columns that the feed reads."""
        return sorted({c.source for c in self.columns if c.source is not None}
                      | ({self.watermark_source} if self.watermark_source else set()))

    def target_schema(self) -> T.StructType:
        fields = [T.StructField(c.target, _spark_type(c), True) for c in self.columns]
        fields.append(T.StructField(self.stamp_column, T.TimestampNTZType(), True))
        return T.StructType(fields)

    def target_columns(self) -> list[str]:
        return [c.target for c in self.columns] + [self.stamp_column]


_TYPES = {
    "text": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
    "state_key": T.IntegerType(),
    "calendar_key": T.IntegerType(),
}


def _spark_type(c: Col) -> T.DataType:
    if c.kind == "null":
        return _TYPES.get(c.dtype, T.StringType()) if c.dtype != "string" else T.StringType()
    return _TYPES[c.kind]


def text(target, source=None, limit=None, **kw) -> Col:
    return Col(target, source if source is not None else target, "text", limit=limit, **kw)


def integer(target, source=None, **kw) -> Col:
    return Col(target, source if source is not None else target, "int", **kw)


def bigint(target, source=None, **kw) -> Col:
    return Col(target, source if source is not None else target, "bigint", **kw)


def double(target, source=None, **kw) -> Col:
    return Col(target, source if source is not None else target, "double", **kw)


def date(target, source=None, fmt=None, **kw) -> Col:
    return Col(target, source if source is not None else target, "date", fmt=fmt, **kw)


def timestamp(target, source=None, fmt=None, **kw) -> Col:
    return Col(target, source if source is not None else target, "timestamp", fmt=fmt, **kw)


def state_key(source, by="code", target="state_key") -> Col:
    return Col(target, source, "state_key", by=by)


def calendar_key(target, source, fmt=None) -> Col:
    return Col(target, source, "calendar_key", fmt=fmt)


def always_null(target, dtype="string", limit=None) -> Col:
    return Col(target, None, "null", limit=limit, dtype=dtype)
