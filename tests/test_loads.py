"""Load lifecycle: first load, rerun, late rows, limits, full refresh, recovery and slices.

The feed rows here are built by the tests; state codes, dates and counts are made up.
"""

from __future__ import annotations

import datetime as dt

import pytest

from epiload.operators.dimensions import calendar_dimension, state_dimension
from epiload.operators.lookups import Dimensions
from epiload.operators.warehouse import Warehouse
from epiload.plans.feed_specs import COUNTY_DEATHS, PROVIDER_CLAIMS
from epiload.plans.loads import DEFAULT_CLOCK, Run, load_in_slices, run_feed_load

RAW_COLUMNS = ["data_as_of", "start_week", "end_week", "state", "county_name", "fips_code", "urban_rural_code",
               "covid_19_deaths", "total_deaths", "footnote"]


def _county_rows(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def _row(as_of, state="AA", fips="1001", covid="5", total="20", start="3/15/2020", end="3/21/2020"):
    return (as_of, start, end, state, "Made-up County", fips, "1", covid, total, None)


@pytest.fixture()
def run(spark, work_dir):
    jur = spark.createDataFrame(
        [("AA", "Alpha", 1, 1, 100), ("BB", "Beta", 2, 2, 200), ("AA", "Alpha", 1, 1, 100)],
        "state_code string, state_name string, fips_state int, hhs_region int, population bigint",
    )
    dims = Dimensions(state_dimension(jur, DEFAULT_CLOCK), calendar_dimension(spark, DEFAULT_CLOCK))
    wh = Warehouse(spark, work_dir)
    wh.seed_watermarks([COUNTY_DEATHS.table])
    return Run(spark, wh, dims, DEFAULT_CLOCK)


def _table(run):
    return run.warehouse.read_table(COUNTY_DEATHS.table, COUNTY_DEATHS.target_schema())


def test_state_dimension_keys_codes_in_binary_order(run):
    rows = run.dims.states.orderBy("state_key").collect()
    assert [(r.state_key, r.state_code) for r in rows] == [(1, "AA"), (2, "BB")]


def test_first_load_rerun_and_newer_publication(spark, run):
    raw = _county_rows(spark, [_row("04/01/2020"), _row("04/01/2020"), _row("4/8/2020", covid="7"),
                               _row("04/01/2020", state="aa"), _row("04/01/2020", state="ZZ")])
    first = run_feed_load(run, COUNTY_DEATHS, raw)
    assert first.status == "loaded"
    assert first.rows_loaded == 3  # identical rows both stay; unknown and lower-case codes drop
    assert first.watermark == dt.date(2020, 4, 8)
    assert first.dropped["state_key"] == 2
    again = run_feed_load(run, COUNTY_DEATHS, raw)
    assert again.status == "unchanged" and again.rows_loaded == 0
    assert _table(run).count() == 3
    newer = _county_rows(spark, [_row("4/8/2020"), _row("4/15/2020", covid="9")])
    third = run_feed_load(run, COUNTY_DEATHS, newer)
    assert third.rows_loaded == 1  # the row equal to the watermark is dropped
    assert _table(run).count() == 4
    assert run.warehouse.watermark(COUNTY_DEATHS.table) == dt.date(2020, 4, 15)


def test_unknown_state_on_newest_row_does_not_advance_watermark(spark, run):
    raw = _county_rows(spark, [_row("04/01/2020"), _row("05/01/2020", state="ZZ")])
    rep = run_feed_load(run, COUNTY_DEATHS, raw)
    assert rep.watermark == dt.date(2020, 4, 1)


def test_rounding_and_type_violation_fails_the_load(spark, run):
    ok = _county_rows(spark, [_row("04/01/2020", covid="12.0", total="2.5")])
    rep = run_feed_load(run, COUNTY_DEATHS, ok)
    assert rep.status == "loaded"
    got = _table(run).select("deaths_involving_covid_19", "deaths_from_all_causes").collect()
    assert [tuple(r) for r in got] == [(12, 3)]
    bad = _county_rows(spark, [_row("05/01/2020", covid="1,234"), _row("05/01/2020")])
    failed = run_feed_load(run, COUNTY_DEATHS, bad)
    assert failed.status == "failed"
    assert failed.violations == {"deaths_involving_covid_19::type": 1}
    assert _table(run).count() == 1  # nothing of the failed load is visible
    assert run.warehouse.watermark(COUNTY_DEATHS.table) == dt.date(2020, 4, 1)


def test_full_refresh_replaces_and_keeps_previous_on_failure(spark, run):
    cols = ["provider_name", "state", "city", "claims_paid_for_testing", "claims_paid_for_treatment",
            "georeferenced_column"]
    schema = ", ".join(f"{c} string" for c in cols)
    first = spark.createDataFrame([("Clinic One", "AA", "X", "$1,000.00", "$0.00", None),
                                   ("Clinic Two", "BB", "Y", None, None, "POINT (-1.5 2.5)")], schema)
    assert run_feed_load(run, PROVIDER_CLAIMS, first).rows_loaded == 2
    second = spark.createDataFrame([("Clinic Three", "AA", "Z", "$5.00", "$1.00", None)], schema)
    assert run_feed_load(run, PROVIDER_CLAIMS, second).status == "loaded"
    table = run.warehouse.read_table(PROVIDER_CLAIMS.table, PROVIDER_CLAIMS.target_schema())
    assert [r.provider_name for r in table.collect()] == ["Clinic Three"]
    broken = spark.createDataFrame([(None, "AA", "Z", None, None, None), ("x" * 101, "AA", None, None, None, None)],
                                   schema)
    rep = run_feed_load(run, PROVIDER_CLAIMS, broken)
    assert rep.status == "failed"
    assert rep.violations == {"provider_name::not_null": 1, "provider_name::max_length": 1}
    table = run.warehouse.read_table(PROVIDER_CLAIMS.table, PROVIDER_CLAIMS.target_schema())
    assert [r.provider_name for r in table.collect()] == ["Clinic Three"]


def test_stopped_load_is_invisible_and_retry_reuses_its_id(spark, run):
    raw = _county_rows(spark, [_row("04/01/2020"), _row("4/8/2020")])
    stopped = run_feed_load(run, COUNTY_DEATHS, raw, publish=False)
    assert _table(run).count() == 0
    restarted = Run(spark, Warehouse(spark, run.warehouse.root), run.dims, run.now)
    done = run_feed_load(restarted, COUNTY_DEATHS, raw)
    assert done.load_id == stopped.load_id
    assert restarted.warehouse.read_table(COUNTY_DEATHS.table, COUNTY_DEATHS.target_schema()).count() == 2
    assert run_feed_load(restarted, COUNTY_DEATHS, raw).rows_loaded == 0


def test_slices_equal_one_load(spark, run, work_dir):
    rows = [_row(f"{m}/{d}/2020", fips=str(1000 + d)) for m in (4, 5) for d in (1, 8, 15)]
    rows.append(_row("6/1/2020", state="ZZ"))
    raw = _county_rows(spark, rows)
    done = load_in_slices(run, COUNTY_DEATHS, raw)
    assert [d for d, _ in done] == sorted(d for d, _ in done)
    assert sum(r.rows_loaded for _, r in done) == 6
    assert done[-1][1].status == "unchanged"  # the slice whose only row has an unknown state
    once = Run(spark, Warehouse(spark, work_dir + "-once"), run.dims, run.now)
    once.warehouse.seed_watermarks([COUNTY_DEATHS.table])
    run_feed_load(once, COUNTY_DEATHS, raw)
    a = _table(run).drop("created_datetime").collect()
    b = once.warehouse.read_table(COUNTY_DEATHS.table, COUNTY_DEATHS.target_schema()).drop("created_datetime").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_feed_load_plan_is_shuffle_free_with_broadcast_lookups(spark, run):
    from epiload.plans.feeds import build_feed

    raw = _county_rows(spark, [_row("04/01/2020")])
    plan = build_feed(COUNTY_DEATHS, raw, run.dims, run.now)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "ShuffleExchange" not in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_missing_tokens_in_every_column(spark, run):
    raw = _county_rows(spark, [("04/01/2020", "3/15/2020", "3/21/2020", "AA", "NA", "1001", "1", "NA", "", "N/A")])
    run_feed_load(run, COUNTY_DEATHS, raw)
    r = _table(run).first()
    assert r.county_name is None and r.deaths_involving_covid_19 is None and r.deaths_from_all_causes is None



def test_csv_delivery_stream_replaces_and_restart_adds_nothing(spark, work_dir):
    from epiload.operators.warehouse import write_text
    from epiload.plans.csv_feeds import CSV_FEEDS
    from epiload.streaming.deliveries import load_delivery_stream

    root = f"{work_dir}/raw"
    jur = spark.createDataFrame([("AA", "Alpha", 1, 1, 100)],
                                "state_code string, state_name string, fips_state int, hhs_region int, population bigint")
    jur.write.parquet(f"{root}/jurisdictions.parquet")
    landing = f"{work_dir}/landing"
    # made-up survey rounds delivered as one CSV file
    write_text(spark, f"{landing}/part-1.csv",
               "Round,Indicator,Group,Subgroup,Sample Size,Response,Percent,Standard Error,Suppression,Significant\n"
               '1,"Any, reduced care",By Age,18-29,120,Yes,12.5,,,1\n2,X,By Sex,Female,NA,No,,0.4,,\n')
    spec = CSV_FEEDS["reduced_access_to_care_rands_during_covid"]
    args = (spark, landing, root, spec.table, f"{work_dir}/wh", f"{work_dir}/ckpt")
    run = load_delivery_stream(*args, fmt="csv")
    rows = run.warehouse.read_table(spec.table, spec.target_schema()).orderBy("round").collect()
    assert [(r["round"], r.indicator, r.sample_size, r.percent, r.suppression) for r in rows] == [
        (1, "Any, reduced care", 120, 12.5, "0"), (2, "X", 0, 0.0, "0")]
    again = load_delivery_stream(*args, fmt="csv")
    assert again.warehouse.read_table(spec.table, spec.target_schema()).count() == 2


def test_many_slices(spark, run):
    rows = [_row(f"{m}/{d}/2020", fips=str(1000 + d)) for m in (4, 5, 6) for d in (1, 8, 15, 22)]
    done = load_in_slices(run, COUNTY_DEATHS, _county_rows(spark, rows))
    assert [r.rows_loaded for _, r in done] == [1] * 12
    assert _table(run).count() == 12


def test_violation_counts_per_rule(spark, run):
    from epiload.plans.feeds import stage_feed, violations_by_rule

    raw = _county_rows(spark, [_row("04/01/2020", covid="1,234"), _row("04/01/2020", total="x"),
                               _row("04/01/2020", covid="9")])
    staged = stage_feed(COUNTY_DEATHS, raw, run.dims, None, run.now)
    got = {(r.column_name, r.rule): r.violations for r in violations_by_rule(COUNTY_DEATHS, staged).collect()}
    assert got == {("deaths_involving_covid_19", "type"): 1, ("deaths_from_all_causes", "type"): 1}
