"""Statistics and key counts kept with each load; the small feed rows are made up."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from epiload.operators.lookups import Dimensions
from epiload.operators.statistics import column_statistics, counted_loads
from epiload.plans.feed_specs import COUNTY_DEATHS, TABLE_FEEDS
from epiload.plans.loads import load_in_slices, merge_loads, publish_load, run_feed_load, stage_load
from epiload.plans.profiles import profile_published_tables, table_profiles
from epiload.plans.quality import missing_keys
from epiload.operators.warehouse import Warehouse
from tests.test_loads import _county_rows, _row, _table, run

A, B, C = (_row(f"4/{d}/2020", covid=c) for d, c in ((1, "1"), (8, "8"), (15, None)))


def profile(run):
    return {r.column_name: (r.rows, r.nulls, r.distinct_values) for r in table_profiles(run, [COUNTY_DEATHS]).collect()}


def counted(table):
    """The same profile by reading all rows."""
    return {c: table.agg(F.count("*"), F.count_if(F.col(c).isNull()), F.count_distinct(c)).first()[:] for c in table.columns}


def test_profile_is_the_same_however_rows_are_split_into_loads(spark, run):
    assert profile(run) == {}
    keeping = replace(run, statistics=True)
    run_feed_load(keeping, COUNTY_DEATHS, _county_rows(spark, [A, A]))
    load_in_slices(keeping, COUNTY_DEATHS, _county_rows(spark, [B, B, C]))
    assert [bool(r.statistics) for r in run.warehouse.published_loads(COUNTY_DEATHS.table)] == [True] * 3
    want = counted(_table(run))
    assert profile(run) == want and want["deaths_involving_covid_19"] == (5, 1, 2)
    merge_loads(run, COUNTY_DEATHS, lambda day: day.year)
    run_feed_load(keeping, COUNTY_DEATHS, _county_rows(spark, [A, B, C]))
    assert profile(run) == want
    run_feed_load(run, COUNTY_DEATHS, _county_rows(spark, [_row("5/6/2020", covid="3")]))  # keeps no statistics, so its rows are read
    assert profile(run) == counted(_table(run))


def test_statistics_follow_the_rows_that_a_late_writer_keeps(spark, run):
    keeping = replace(run, statistics=True)
    late = stage_load(keeping, COUNTY_DEATHS, _county_rows(spark, [A, B]))
    run_feed_load(keeping, COUNTY_DEATHS, _county_rows(spark, [A]))
    publish_load(keeping, late)
    assert profile(run) == counted(_table(run)) and _table(run).count() == 2


def test_distinct_values_of_many_rows_are_within_two_percent(spark):
    rows = spark.range(300_000).select(F.col("id").alias("n"), F.format_string("a%d ", F.col("id") % 50).alias("few"), F.when(F.col("id") < 0, "").alias("none"))
    rows = rows.unionByName(spark.createDataFrame([(None, "", None), (-1, "A1 ", None)], "n bigint, few string, none string"))
    found = {r.column_name: r for r in column_statistics(rows, rows.columns).withColumn("d", F.hll_sketch_estimate("sketch")).collect()}
    assert abs(found["n"].d - 300_001) <= 6_000 and found["n"].nulls == 1
    assert (found["few"].d, found["few"].nulls) == (52, 0)
    assert (found["none"].d, found["none"].rows) == (0, 300_002) and found["none"].nulls == 300_002


def test_tables_are_profiled_from_what_their_loads_kept(spark, data_root, work_dir):
    found = profile_published_tables(spark, f"{data_root}/sf0.001", work_dir).collect()
    warehouse = Warehouse(spark, work_dir)
    assert len(warehouse.published_loads(COUNTY_DEATHS.table)) > 1
    for spec in TABLE_FEEDS.values():
        own = {r.column_name: r for r in found if r.table_name == spec.table}
        if not warehouse.published_loads(spec.table):
            assert not own
            continue
        table = warehouse.read_table(spec.table, spec.target_schema())
        for column, (rows, nulls, distinct) in counted(table).items():
            assert (own[column].rows, own[column].nulls) == (rows, nulls)
            assert abs(own[column].distinct_values - distinct) <= (0 if distinct <= 50 else 0.02 * distinct)


def test_a_second_key_check_reads_new_loads_only(spark, run, monkeypatch):
    run_feed_load(run, COUNTY_DEATHS, _county_rows(spark, [A, _row("4/1/2020", state="BB")]))
    assert missing_keys(run, [COUNTY_DEATHS]).isEmpty()
    old = counted_loads(run.warehouse, COUNTY_DEATHS.table)
    run_feed_load(run, COUNTY_DEATHS, _county_rows(spark, [B, B]))
    read = []
    read_loads = Warehouse.read_loads
    monkeypatch.setattr(Warehouse, "read_loads", lambda self, loads, schema: read.extend(loads) or read_loads(self, loads, schema))
    fewer = replace(run, dims=Dimensions(run.dims.states.where("state_code <> 'AA'"), run.dims.calendar))
    assert [tuple(r) for r in missing_keys(fewer, [COUNTY_DEATHS]).collect()] == [(COUNTY_DEATHS.table, "state_key", 1, 3)]
    assert read and not {r.load_id for r in read} & old
    read.clear()
    assert missing_keys(fewer, [COUNTY_DEATHS]).count() == 1 and not read
