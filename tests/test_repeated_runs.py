"""What happens after the first clean run: later years, new states, other writers, broken and corrected deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from epiload.operators.warehouse import AuditRow, PublishConflict, Warehouse
from epiload.plans.feed_specs import COUNTY_DEATHS
from epiload.plans.loads import load_in_slices, open_run, run_feed_load
from epiload.streaming.case_counts import stream_case_counts
from epiload.streaming.policy_dedup import stream_policy_orders_dedup
from tests.test_loads import _county_rows, _row


def states(spark, root, codes):
    rows = [(c, f"State {c}", 1, 1, 100) for c in codes]
    frame = spark.createDataFrame(rows, "state_code string, state_name string, fips_state int, hhs_region int, population bigint")
    frame.write.mode("overwrite").parquet(f"{root}/jurisdictions.parquet")


def table(run):
    return run.warehouse.read_table(COUNTY_DEATHS.table, COUNTY_DEATHS.target_schema())


def test_rows_of_other_years_load(spark, work_dir):
    states(spark, work_dir, ["AA"])
    run = open_run(spark, work_dir, f"{work_dir}/wh")
    raw = _county_rows(spark, [_row("04/06/2022")]).withColumn("start_week", F.lit("3/20/2022")).withColumn("end_week", F.lit("3/26/2022"))
    assert run_feed_load(run, COUNTY_DEATHS, raw).rows_loaded == 1


def test_states_keep_their_keys(spark, work_dir):
    keys = []
    for codes in (["AA", "CC"], ["AA", "BB", "CC"]):
        states(spark, work_dir, codes)
        keys.append({r.state_code: r.state_key for r in open_run(spark, work_dir, f"{work_dir}/wh").dims.states.collect()})
    assert keys[1] == keys[0] | {"BB": 3}


def test_two_writers_keep_both_loads(spark, work_dir):
    one, two = (Warehouse(spark, f"{work_dir}/wh") for _ in range(2))
    started = two.next_load_id("a")
    for warehouse, name in ((one, "a"), (two, "b")):
        warehouse.append_audit(AuditRow(warehouse.next_load_id(name), name, None, None, "append", 1, "x"))
    with pytest.raises(PublishConflict):
        two.append_audit(AuditRow(started, "a", None, None, "append", 2, "y"))
    assert {(r.table_name, r.row_count) for r in Warehouse(spark, f"{work_dir}/wh").audit_rows()} == {("a", 1), ("b", 1)}


def test_later_slices_wait_for_a_corrected_one(spark, work_dir):
    states(spark, work_dir, ["AA"])
    run = open_run(spark, work_dir, f"{work_dir}/wh")
    broken = [_row("04/01/2020"), _row("04/08/2020", covid="1,234"), _row("04/15/2020")]
    assert [r.status for _, r in load_in_slices(run, COUNTY_DEATHS, _county_rows(spark, broken))] == ["loaded", "failed", "waiting"]
    mended = [broken[0], _row("04/08/2020", covid="12"), broken[2]]
    assert [r.rows_loaded for _, r in load_in_slices(run, COUNTY_DEATHS, _county_rows(spark, mended))] == [1, 1]
    assert table(run).count() == 3


def test_dropped_rows_are_reported(spark, work_dir):
    states(spark, work_dir, ["AA"])
    run = open_run(spark, work_dir, f"{work_dir}/wh")
    run_feed_load(run, COUNTY_DEATHS, _county_rows(spark, [_row("04/01/2020"), _row("04/01/2020", state="ZZ")]))
    (outcome,) = run.warehouse.outcomes().collect()
    assert (outcome.status, outcome.rows_loaded, sum(outcome.dropped.values())) == ("loaded", 1, 1)


def test_streams_read_tables_of_several_files(spark, data_root, work_dir):
    for name in ("case_reports", "policy_orders"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{work_dir}/{name}.parquet")
    for stream in (stream_case_counts, stream_policy_orders_dedup):
        assert stream(spark, work_dir).exceptAll(stream(spark, f"{data_root}/sf0.001")).isEmpty()
        assert stream(spark, work_dir).count() > 0


def test_clock_sets_the_calendars_end(spark, work_dir):
    states(spark, work_dir, ["AA"])
    days = open_run(spark, work_dir, f"{work_dir}/wh", dt.datetime(2023, 5, 1)).dims.calendar.agg(F.min("calendar_date"), F.max("calendar_date")).first()
    assert tuple(days) == (dt.date(2015, 1, 1), dt.date(2023, 12, 31))
