"""Turn raw feed rows into typed warehouse rows, and check them against declared limits.

``stage_feed`` is the whole feed pattern as one lazy plan::

    missing tokens -> parse watermark date -> keep rows newer than the watermark
    -> state lookup -> calendar lookups -> convert and rename -> zero-fill -> stamp

The watermark filter runs before the joins; the lookups are broadcast hash
joins against size-checked dimensions, so the whole plan is one shuffle-free
stage that scales with the number of input splits.

Next to every converted column the staged rows keep the delivered text
(``__raw__<target>``), so that limit violations (not-null, length, type) are
counted in the same pass that writes the rows (see ``plans.loads``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiload.functions.dates import parse_date_lenient, parse_date_strict, parse_timestamp
from epiload.functions.missing import na_to_null
from epiload.functions.numbers import to_double, to_int_rounded
from epiload.functions.text import strip_thousands
from epiload.operators.lookups import Dimensions, calendar_lookup, state_lookup
from epiload.operators.warehouse import SEED_WATERMARK
from epiload.plans.specs import Col, FeedSpec

WM = "__wm"
RAW_PREFIX = "__raw__"
UNREADABLE = "unreadable_watermark"
BROKEN = "__broken"
CONVERTED_KINDS = ("int", "bigint", "double", "date", "timestamp")


def _src(name: str) -> Column:
    return F.col(f"`{name}`")


def _convert(c: Col, raw: Column) -> Column:
    if c.kind == "text":
        out = strip_thousands(raw) if c.strip_commas else raw
        return F.coalesce(out, F.lit("0")) if c.zero_fill else out
    if c.kind in ("int", "bigint"):
        out = to_int_rounded(raw, c.kind)
    elif c.kind == "double":
        out = to_double(raw)
    elif c.kind == "date":
        out = parse_date_strict(raw, c.fmt) if c.fmt else parse_date_lenient(raw)
    elif c.kind == "timestamp":
        out = parse_timestamp(raw, c.fmt) if c.fmt else parse_date_lenient(raw).cast("timestamp_ntz")
    else:
        raise ValueError(f"cannot convert kind {c.kind}")
    if c.zero_fill:
        out = F.coalesce(out, F.lit(0).cast(out_type(c)))
    return out


def out_type(c: Col) -> str:
    return {"int": "int", "bigint": "bigint", "double": "double"}.get(c.kind, "string")


def _day_of(c: Col) -> Column:
    raw = _src(c.source)
    return parse_date_strict(raw, c.fmt) if c.fmt else parse_date_lenient(raw)


def stage_feed(
    spec: FeedSpec,
    raw: DataFrame,
    dims: Dimensions,
    since: dt.date | None,
    now: dt.datetime,
    observe_lookups: dict | None = None,
) -> DataFrame:
    """The staged rows of one load: target columns, delivered text of converted columns, watermark date.

    ``since`` is the stored watermark (seed date when None) for incremental
    feeds and ignored for full refreshes.  ``observe_lookups`` (optional) is
    filled with one Observation per lookup so a caller can report how many
    rows each lookup dropped, and one of the watermark texts that are no date.
    """
    df = raw.select([na_to_null(_src(s)).alias(s) for s in spec.sources()])

    if spec.incremental and spec.watermark_source:
        df = df.withColumn(WM, parse_date_strict(_src(spec.watermark_source), spec.watermark_fmt))
        df = _observe(df, observe_lookups, UNREADABLE, _src(spec.watermark_source).isNotNull() & F.col(WM).isNull())
        df = df.where(F.col(WM) > F.lit(since or SEED_WATERMARK))
    df = _observe(df, observe_lookups, "after_watermark")

    delivered_on = F.col(WM) if WM in df.columns else F.lit(now.date())
    for c in spec.columns:
        if c.kind == "state_key":
            df = state_lookup(df, dims, _src(c.source), c.by, c.target, delivered_on)
            df = _observe(df, observe_lookups, f"after_{c.target}")
    for c in spec.columns:
        if c.kind == "calendar_key":
            df = calendar_lookup(df, dims, _day_of(c), c.target)
            df = _observe(df, observe_lookups, f"after_{c.target}")

    out = []
    for c in spec.columns:
        if c.kind in ("state_key", "calendar_key"):
            out.append(F.col(c.target))
        elif c.kind == "null":
            out.append(F.lit(None).cast(out_type(c) if c.dtype == "string" else c.dtype).alias(c.target))
        else:
            out.append(_convert(c, _src(c.source)).alias(c.target))
            out.append(_src(c.source).alias(RAW_PREFIX + c.target))
    out.append(F.lit(now).cast("timestamp_ntz").alias(spec.stamp_column))
    if spec.incremental and spec.watermark_source:
        out.append(F.col(WM))
    return df.select(out)


def _observe(df: DataFrame, sink: dict | None, name: str, counted: Column | None = None) -> DataFrame:
    if sink is None:
        return df
    from pyspark.sql import Observation

    obs = Observation(f"{name}_{id(sink)}_{len(sink)}")
    sink[name] = obs
    return df.observe(obs, F.count_if(F.lit(True) if counted is None else counted).alias("rows"))


def published(spec: FeedSpec, staged: DataFrame) -> DataFrame:
    """The target rows of staged rows, in declared column order."""
    return staged.select(spec.target_columns())


def violation_rules(spec: FeedSpec) -> list[tuple[str, str, Column]]:
    """(column, rule, predicate) for every declared limit of the target table.

    * ``not_null``   a null in a not-null column;
    * ``max_length`` text longer than its declared length, in characters;
    * ``type``       delivered text that is not a missing token yet converts to null.
    """
    rules: list[tuple[str, str, Column]] = []
    for c in spec.columns:
        if c.kind in ("state_key", "calendar_key", "null"):
            continue
        value = F.col(c.target)
        rawv = F.col(RAW_PREFIX + c.target)
        if c.not_null:
            rules.append((c.target, "not_null", value.isNull()))
        if c.kind == "text" and c.limit is not None:
            rules.append((c.target, "max_length", F.char_length(value) > F.lit(c.limit)))
        if c.kind in CONVERTED_KINDS:
            converted = _convert(Col(c.target, c.source, c.kind, fmt=c.fmt), rawv)
            rules.append((c.target, "type", rawv.isNotNull() & converted.isNull()))
    return rules


def violation_metrics(spec: FeedSpec) -> list[Column]:
    """One ``count_if`` per rule, usable in ``observe`` or ``agg``."""
    return [
        F.count_if(pred).alias(f"v::{col}::{rule}") for col, rule, pred in violation_rules(spec)
    ]


def violations_by_rule(spec: FeedSpec, staged: DataFrame) -> DataFrame:
    """(table_name, column_name, rule, violations) for every limit with at least one violating row.

    One global aggregation (partial counts per task, a single tiny merge),
    then the counts are unpivoted.
    """
    rules = violation_rules(spec)
    if not rules:
        return staged.sparkSession.createDataFrame(
            [], "table_name string, column_name string, rule string, violations bigint"
        )
    counts = staged.agg(*[F.count_if(p).alias(f"c{i}") for i, (_, _, p) in enumerate(rules)])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                             F.col(f"c{i}").alias("violations"))
                    for i, (col, rule, _) in enumerate(rules)
                ]
            )
        ).alias("v")
    ).select("v.*")
    return stacked.where("violations > 0").select(
        F.lit(spec.table).alias("table_name"), "column_name", "rule", F.col("violations").cast("bigint")
    )


def breaks_a_limit(spec: FeedSpec) -> Column:
    """Whether a staged row breaks any declared limit."""
    broken = F.lit(False)
    for _, _, p in violation_rules(spec):
        broken = broken | F.coalesce(p, F.lit(False))
    return broken


def with_broken_limits(spec: FeedSpec, staged: DataFrame) -> DataFrame:
    """``staged`` with the column and rule of each limit that a row breaks, null if it breaks none."""
    hits = [F.when(p, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"))) for col, rule, p in violation_rules(spec)]
    found = F.when(breaks_a_limit(spec), F.filter(F.array(*hits), lambda hit: hit.isNotNull())) if hits else F.lit(None)
    return staged.withColumn(BROKEN, found.cast("array<struct<column_name:string,rule:string>>"))


def violating_rows(spec: FeedSpec, rows: DataFrame) -> DataFrame:
    """The rows of ``with_broken_limits`` that break a limit, one row per (row, rule), for quarantine."""
    row = F.to_json(F.struct(*[F.col(c) for c in spec.target_columns()])).alias("row")
    return rows.where(F.col(BROKEN).isNotNull()).select(row, F.explode(BROKEN).alias("h")).select(
        F.lit(spec.table).alias("feed"), "h.column_name", "h.rule", "row"
    )


def build_feed(spec: FeedSpec, raw: DataFrame, dims: Dimensions, now: dt.datetime,
               since: dt.date | None = None) -> DataFrame:
    """The rows a load of ``spec`` would publish (first load: seed watermark)."""
    return published(spec, stage_feed(spec, raw, dims, since, now))
