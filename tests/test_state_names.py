"""States that change their names; codes, names and feed rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from epiload.plans.feed_specs import SEX_AGE_DEATHS
from epiload.plans.loads import adopt_names, run_feed_load, stored_names
from tests.test_loads import run

APRIL, MAY = dt.date(2020, 4, 1), dt.date(2020, 5, 1)


def listed(spark, *names):
    return spark.createDataFrame(names, "state_code string, state_name string")


def periods(run):
    return [(r.state_key, r.state_name, r.valid_from.year, r.valid_to) for r in stored_names(run.warehouse).orderBy("state_key", "valid_from").collect()]


@pytest.fixture()
def stored(spark, run):
    run.dims.states.write.parquet(run.warehouse.dimension_path("states"))
    return run


def test_rows_match_the_name_of_their_day(spark, stored):
    renamed = adopt_names(stored, listed(spark, ("AA", "New Alpha"), ("AA", "New Alpha"), ("BB", "Beta"), ("CC", None)), MAY)
    last = dt.date(2020, 4, 30)
    assert periods(renamed) == [(1, "Alpha", 1900, last), (1, "New Alpha", 2020, None), (2, "Beta", 1900, None)]
    given = {c: None for c in SEX_AGE_DEATHS.sources()} | {"start_week": "3/1/2020", "end_week": "3/31/2020"}
    rows = [given | {"state": state, "data_as_of": day, "total_deaths": n} for n, (state, day) in enumerate([
        ("Alpha", "4/30/2020"), ("New Alpha", "5/1/2020"), ("Beta", "5/1/2020"), ("Alpha", "5/1/2020"), ("New Alpha", "4/30/2020"), (None, "5/1/2020")])]
    raw = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} string" for c in given))
    report = run_feed_load(renamed, SEX_AGE_DEATHS, raw)
    table = renamed.warehouse.read_table(SEX_AGE_DEATHS.table, SEX_AGE_DEATHS.target_schema())
    assert sorted((r.state_key, r.total_deaths) for r in table.collect()) == [(1, 0), (1, 1), (2, 2)]
    assert report.dropped["state_key"] == 3


def test_names_may_return_and_pass_on_but_not_be_held_twice(spark, stored):
    adopt_names(stored, listed(spark, ("AA", "Gamma")), APRIL)
    before = periods(stored)
    adopt_names(stored, listed(spark, ("AA", "Gamma")), APRIL)
    assert periods(stored) == before
    with pytest.raises(ValueError, match="Gamma"):
        adopt_names(stored, listed(spark, ("BB", "Gamma")), MAY)
    with pytest.raises(ValueError, match="conflict"):
        adopt_names(stored, listed(spark, ("AA", "Delta")), APRIL)
    assert periods(stored) == before
    adopt_names(stored, listed(spark, ("AA", "Alpha"), ("BB", "Gamma")), MAY)
    assert [p[:2] for p in periods(stored)] == [(1, "Alpha"), (1, "Gamma"), (1, "Alpha"), (2, "Beta"), (2, "Gamma")]
