"""Recovery of rows with misspelt states; the small feed rows are made up."""

from __future__ import annotations

from threading import Barrier

from epiload.plans import recovery
from epiload.plans.feed_specs import COUNTY_DEATHS, TABLE_FEEDS
from epiload.plans.loads import run_feed_load
from epiload.plans.recovery import recovery_report
from tests.test_loads import _county_rows, _row, _table, run


def test_misspelt_states_load_once_and_the_rest_is_kept_with_its_reason(spark, run):
    raw = _county_rows(spark, [
        _row("4/1/2020"), _row("4/1/2020", state=" aa"), _row("4/1/2020", state=" aa"), _row("4/8/2020", state="bB ", covid="7"), _row("4/1/2020", state="A A"),
        _row("4/1/2020", state="NA"), _row("4/1/2020", state=None), _row("4/1/2020", state="aa", end="soon"), _row("4/1/2020", state="aa", covid="many"), _row("NA", state="aa")])
    first = run_feed_load(run, COUNTY_DEATHS, raw)
    recover = lambda rows: [tuple(r)[1:] for r in recovery_report(run, [COUNTY_DEATHS], lambda _: rows).collect()]
    assert recover(raw) == [(8, 3, 5, 4, first.watermark)]
    assert sorted(r.state_key for r in _table(run).collect()) == [1, 1, 1, 2]
    left = spark.read.parquet(f"{run.warehouse.root}/quarantine/{COUNTY_DEATHS.table}/*")
    assert sorted((r.column_name, r.rule) for r in left.collect()) == [("deaths_involving_covid_19", "type"), ("end_week", "lookup")] + [("state", "lookup")] * 3
    assert recover(raw) == [(0, 0, 0, 4, first.watermark)]
    assert run_feed_load(run, COUNTY_DEATHS, raw).status == "unchanged"
    assert recover(_county_rows(spark, [_row("4/15/2020", state="Aa")])) == [(1, 1, 0, 5, first.watermark)]


def test_feeds_recover_at_the_same_time(run, monkeypatch):
    both = Barrier(2, timeout=20)  # breaks if the second feed waits for the first

    def recover(_run, _spec, rows):
        both.wait()
        return rows, 1

    monkeypatch.setattr(recovery, "recover_unmatched", recover)
    specs = list(TABLE_FEEDS.values())[:2]
    got = recovery_report(run, specs, lambda spec: 3 + specs.index(spec)).collect()
    assert [tuple(r)[:4] for r in got] == [(specs[0].table, 3, 1, 2), (specs[1].table, 4, 1, 3)]
