"""Column helpers: missing tokens, dates, numbers and file-name slugs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epiload.functions import (
    na_to_null,
    parse_date_lenient,
    parse_date_strict,
    parse_timestamp,
    title_slug,
    to_int_rounded,
    to_money,
    week_start_sunday,
)
from epiload.functions.text import fold_case, squeeze_spaces


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_missing_tokens_become_null_and_categories_stay(spark):
    got = _one(spark, ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A", "-NaN", "-nan",
                       "Unknown", "Missing", "na", " NA", None], na_to_null)
    assert got[:11] == [None] * 11
    assert got[11:] == ["Unknown", "Missing", "na", " NA", None]


def test_integer_rounding_half_away_from_zero(spark):
    got = _one(spark, ["12.0", "2.5", "-2.5", "7", "1,234", "abc", None, "2.4999"], to_int_rounded)
    assert got == [12, 3, -3, 7, None, None, None, 2]


def test_strict_date_accepts_padding_but_one_layout(spark):
    got = _one(spark, ["4/1/2020", "04/01/2020", "2020-04-01", "13/1/2020", "4/1/2020 12:00:00 AM"],
               lambda c: parse_date_strict(c, "M/d/yyyy"))
    assert got == [dt.date(2020, 4, 1), dt.date(2020, 4, 1), None, None, None]


def test_lenient_date_layouts_and_time_dropped(spark):
    got = _one(spark, ["2020/6/14", "6/14/2020", "2020-06-14", "6/14/2020 12:00:00 AM", "junk", None],
               parse_date_lenient)
    assert got[:4] == [dt.date(2020, 6, 14)] * 4
    assert got[4:] == [None, None]


def test_timestamp_with_meridiem(spark):
    got = _one(spark, ["01/02/2021 03:04:05 PM", "01/02/2021 12:00:00 AM"],
               lambda c: parse_timestamp(c, "MM/dd/yyyy hh:mm:ss a"))
    assert got == [dt.datetime(2021, 1, 2, 15, 4, 5), dt.datetime(2021, 1, 2, 0, 0, 0)]


def test_title_slug_removes_punctuation_keeps_case(spark):
    got = _one(spark, ["A-b (c), d/e: f.g", "Deaths – by State's Week"], title_slug)
    assert got == ["Abcdefg.csv", "DeathsbyStatesWeek.csv"]


def test_money_text(spark):
    got = _one(spark, ["$1,506.83", "$0.00", None, "12"], to_money)
    assert [None if g is None else str(g) for g in got] == ["1506.83", "0.00", None, "12.00"]


def test_week_start_is_sunday(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 6),), (dt.date(2021, 1, 3),), (dt.date(2021, 1, 9),)], "d date")
    got = [r[0] for r in df.select(week_start_sunday("d")).collect()]
    assert got == [dt.date(2021, 1, 3)] * 3


def test_name_normalisation(spark):
    got = _one(spark, ["  Acme   Clinic ", "ACME clinic", "acme\tclinic"], lambda c: fold_case(squeeze_spaces(c)))
    assert got == ["acme clinic"] * 3
