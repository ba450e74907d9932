"""Several writers of one table, merged loads and unchanged snapshots; the rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from epiload.operators.lookups import Dimensions
from epiload.operators.warehouse import PublishConflict, Warehouse
from epiload.plans.feed_specs import COUNTY_DEATHS, PROVIDER_CLAIMS
from epiload.plans.loads import Run, load_in_slices, load_together, merge_loads, publish_load, run_feed_load, stage_load
from epiload.plans.quality import missing_keys
from tests.test_loads import _county_rows, _row, _table, run

A, B, C = (_row(f"4/{d}/2020", covid=str(d)) for d in (1, 8, 15))


def deaths(run):
    return sorted(r.deaths_involving_covid_19 for r in _table(run).collect())


def another(run):
    return Run(run.spark, Warehouse(run.spark, run.warehouse.root), run.dims, run.now)


@pytest.mark.parametrize("first", [0, 1])
def test_two_writers_store_every_row_once(spark, run, first):
    writers = [run, another(run)]
    deliveries = [_county_rows(spark, [A, A, B]), _county_rows(spark, [A, A, B, C])]
    staged = [stage_load(w, COUNTY_DEATHS, raw) for w, raw in zip(writers, deliveries)]
    order = [first, 1 - first]
    reports = {i: publish_load(writers[i], staged[i]) for i in order}
    assert deaths(run) == [1, 1, 8, 15]
    assert [reports[i].rows_loaded for i in order] == ([3, 1] if first == 0 else [4, 0])
    assert [run_feed_load(w, COUNTY_DEATHS, raw).status for w, raw in zip(writers, deliveries)] == ["unchanged"] * 2


def test_writers_at_the_same_time(spark, run):
    writers = [run, *(another(run) for _ in range(3))]
    load_together(writers, COUNTY_DEATHS, [_county_rows(spark, rows) for rows in ([A], [A, B], [A, B, C], [B, C])])
    assert deaths(run)[-2:] == [8, 15] and deaths(run) in ([1, 8, 15], [8, 15])
    ids = [r.load_id for r in run.warehouse.rows_of(COUNTY_DEATHS.table)]
    assert ids == list(range(1, len(ids) + 1))


def test_a_retry_after_another_writer_sees_its_load(spark, run):
    late = another(run)
    late.warehouse.audit_rows()
    run_feed_load(run, COUNTY_DEATHS, _county_rows(spark, [A]))
    assert run_feed_load(late, COUNTY_DEATHS, _county_rows(spark, [A])).status == "unchanged"
    assert deaths(run) == [1]


def test_slices_and_whole_loads_reject_unreadable_dates_alike(spark, run):
    rows = _county_rows(spark, [A, _row("soon"), _row("soon"), _row("NA")])
    whole = run_feed_load(run, COUNTY_DEATHS, rows)
    ((_, slices),) = load_in_slices(run, COUNTY_DEATHS, rows)
    assert whole.status == slices.status == "failed" and whole.violations == slices.violations == {"data_as_of::date": 2}
    assert deaths(run) == []


def test_merged_loads_read_as_before(spark, run):
    days = [f"{m}/{d}/{y}" for y in (2020, 2021) for m in (4, 5) for d in (1, 8)]
    load_in_slices(run, COUNTY_DEATHS, _county_rows(spark, [_row(day, covid=str(i)) for i, day in enumerate(days)] + [_row(days[0], covid="0")]))
    before, reader = sorted(_table(run).collect()), _table(run)
    merged = merge_loads(run, COUNTY_DEATHS, lambda day: day.year)
    assert [(len(m.merged), m.row_count) for m in merged] == [(4, 5), (4, 4)]
    assert sorted(_table(run).collect()) == sorted(reader.collect()) == before
    assert len(run.warehouse.published_loads(COUNTY_DEATHS.table)) == 2
    assert merge_loads(run, COUNTY_DEATHS, lambda day: day.year) == []
    assert run.warehouse.watermark(COUNTY_DEATHS.table) == dt.date(2021, 5, 8)
    assert run_feed_load(another(run), COUNTY_DEATHS, _county_rows(spark, [_row("5/8/2021"), _row("5/9/2021")])).rows_loaded == 1
    assert [len(m.merged) for m in merge_loads(run, COUNTY_DEATHS, lambda day: day.year)] == [2]
    assert _table(run).count() == 10


def test_a_stopped_merge_changes_nothing(spark, run, monkeypatch):
    load_in_slices(run, COUNTY_DEATHS, _county_rows(spark, [A, B, C]))
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "append_audit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_loads(run, COUNTY_DEATHS, lambda day: day.year)
    assert deaths(run) == [1, 8, 15] and len(run.warehouse.published_loads(COUNTY_DEATHS.table)) == 3


def test_two_merges_at_once_keep_one(spark, run, monkeypatch):
    load_in_slices(run, COUNTY_DEATHS, _county_rows(spark, [A, B, C]))
    append = Warehouse.append_audit
    other = another(run)

    def after_another(warehouse, row):
        monkeypatch.setattr(Warehouse, "append_audit", append)
        merge_loads(other, COUNTY_DEATHS, lambda day: day.year)
        append(warehouse, row)

    monkeypatch.setattr(Warehouse, "append_audit", after_another)
    assert merge_loads(run, COUNTY_DEATHS, lambda day: day.year) == []
    assert deaths(run) == [1, 8, 15] and len(run.warehouse.published_loads(COUNTY_DEATHS.table)) == 1


def test_only_changed_snapshots_are_published(spark, run):
    schema = "provider_name string, state string, city string, claims_paid_for_testing string, claims_paid_for_treatment string, georeferenced_column string"
    rows = [("One", "AA", "X", None, "$1.00", None), ("Two", "BB", None, "Y", None, None), ("Two", "BB", None, "Y", None, None)]
    load = lambda rows: run_feed_load(run, PROVIDER_CLAIMS, spark.createDataFrame(rows, schema)).status
    moved = [("One", "AA", "X", "$1.00", None, None), *rows[1:]]  # a value in another column
    assert [load(r) for r in (rows, rows[::-1], rows[:2], rows[:2], rows, moved, moved[::-1])] == [
        "loaded", "unchanged", "loaded", "unchanged", "loaded", "loaded", "unchanged"]


def test_an_audit_row_is_never_replaced(spark, run):
    staged = stage_load(run, COUNTY_DEATHS, _county_rows(spark, [A]))
    publish_load(run, staged)
    row = run.warehouse.rows_of(COUNTY_DEATHS.table)[-1]
    with pytest.raises(PublishConflict):
        run.warehouse.append_audit(row)


def test_a_key_without_its_dimension_row_is_found(spark, run):
    run_feed_load(run, COUNTY_DEATHS, _county_rows(spark, [A, A, _row("4/2/2020", state="BB")]))
    assert missing_keys(run, [COUNTY_DEATHS]).isEmpty()
    fewer = Dimensions(run.dims.states.where("state_code <> 'AA'"), run.dims.calendar)
    found = missing_keys(Run(spark, run.warehouse, fewer, run.now), [COUNTY_DEATHS]).collect()
    assert [tuple(r) for r in found] == [(COUNTY_DEATHS.table, "state_key", 1, 2)]
