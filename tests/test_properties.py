"""Property checks: number conversion against exact decimal rounding, slugs, dimension key stability."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epiload.functions import title_slug, to_int_rounded
from epiload.functions.dates import parse_date_lenient
from epiload.functions.text import SLUG_REMOVED_CHARS
from epiload.operators.dimensions import state_dimension

NUMBERS = st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False, allow_infinity=False)


@settings(max_examples=1, deadline=None)
@given(st.lists(NUMBERS, min_size=50, max_size=200))
def test_integer_conversion_matches_half_away_from_zero(spark, values):
    texts = [str(v) for v in values]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(to_int_rounded("v")).collect()]
    want = [int(Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for t in texts]
    assert got == want


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ9 -–,()'.:/_é")), max_size=30), min_size=20, max_size=60))
def test_slug_removes_exactly_the_listed_characters(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r[0] for r in df.select(title_slug("t")).collect()]
    want = ["".join(ch for ch in t if ch not in SLUG_REMOVED_CHARS) + ".csv" for t in titles]
    assert got == want


def test_existing_state_keys_are_kept_and_new_codes_numbered_above(spark):
    now = dt.datetime(2024, 2, 1, 6)
    schema = "state_code string, state_name string, fips_state int, hhs_region int, population bigint"
    first = state_dimension(spark.createDataFrame([("MM", "Em", 1, 1, 1), ("BB", "Bee", 2, 2, 2)], schema), now)
    grown = state_dimension(
        spark.createDataFrame([("AA", "Ay", 3, 3, 3), ("MM", "Em", 1, 1, 1), ("ZZ", "Zed", 4, 4, 4)], schema),
        now, existing=first,
    )
    got = {r.state_code: r.state_key for r in grown.collect()}
    assert got == {"BB": 1, "MM": 2, "AA": 3, "ZZ": 4}
    assert grown.select(F.countDistinct("state_key")).first()[0] == 4


def test_lenient_dates_equal_a_trial_of_every_layout(spark):
    layouts = ("yyyy/M/d", "M/d/yyyy", "yyyy-M-d", "M/d/yyyy h:mm:ss a", "yyyy-M-d'T'H:m:s", "yyyy-M-d H:m:s")
    rnd = random.Random(6)
    number = lambda: rnd.choice(["2020", "20", "1", "12", "07", "31", "02", "99", "02021", "", "x"])
    texts = [number() + rnd.choice("/-/-/- ") + number() + rnd.choice("/-/-/-:") + number()
             + rnd.choice(["", "", "", " 12:00:00 AM", " 1:2:3", "T04:05:06", " ", "T", " 13:00:00 PM"]) for _ in range(20_000)]
    days = [dt.date(2020, 1, 1) + dt.timedelta(rnd.randrange(800)) for _ in range(900)]
    texts += [layout.format(d.year, d.month, d.day) for d, layout in zip(days, 150 * [
        "{}/{}/{}", "{1}/{2}/{0}", "{}-{:02}-{:02}", "{1:02}/{2:02}/{0} 12:00:00 AM", "{}-{}-{}T1:02:03", "{}-{}-{} 23:59:59"])]
    rows = spark.createDataFrame([(t,) for t in [*texts, None, "", "NA", "soon"]], "t string")
    trial = F.coalesce(*[F.try_to_timestamp("t", F.lit(layout)) for layout in layouts]).cast("date")
    compared = rows.select("t", parse_date_lenient("t").alias("day"), trial.alias("want"))
    assert compared.where("day is distinct from want").collect() == []
    assert compared.where("want is not null").count() > 900
