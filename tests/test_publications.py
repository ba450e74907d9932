"""Publications whose files arrive over several runs load once and whole; the rows are made up."""

from __future__ import annotations

import datetime as dt

from epiload.plans.feed_specs import COUNTY_DEATHS
from epiload.streaming.publications import PublicationStream
from tests.test_loads import _county_rows, _row, _table, run

#: Each file lies in a folder of its name.
FOLDER = "regexp_extract(_metadata.file_path, '([^/]*)/[^/]*$', 1)"
APRIL, MAY, JUNE = (dt.date(2020, m, 1) for m in (4, 5, 6))


def test_files_of_several_runs(spark, run, work_dir):
    landing = f"{work_dir}/landing"
    expected = spark.createDataFrame([(APRIL, 2), (MAY, 2), (JUNE, 1)], "published date, files int")

    def land(folder, name, *rows):
        _county_rows(spark, rows).coalesce(1).write.parquet(f"{landing}/{folder}/{name}")

    def drain():
        """Another process each time."""
        stream = PublicationStream(run, COUNTY_DEATHS, _county_rows(spark, []).schema, f"{work_dir}/stream", FOLDER)
        loaded = [(day, r.rows_loaded) for day, r in stream.drain(landing, expected) if r.status == "loaded"]
        return loaded, stream

    land("1", "may-a", _row("5/1/2020", covid="51"), _row("5/1/2020", covid="51"))
    land("1", "june", _row("06/01/2020", state="ZZ"))
    land("1", "april-a", _row("4/1/2020", covid="41"))
    assert drain()[0] == [] and _table(run).count() == 0
    land("2", "april-a", _row("4/1/2020", covid="41"))  # again
    land("2", "may-b", _row("05/01/2020", covid="52"))
    assert drain()[0] == []
    land("3", "april-b", _row("4/1/2020", covid="42"), _row("4/1/2020", state="ZZ"))
    loaded, stream = drain()
    assert loaded == [(APRIL, 2), (MAY, 3)]
    assert sorted(r.deaths_involving_covid_19 for r in _table(run).collect()) == [41, 42, 51, 51, 52]
    assert sorted(map(tuple, stream.report().collect())) == [(APRIL, 2, 3, 2, 1), (MAY, 2, 3, 3, 1), (JUNE, 1, 1, 0, 0)]
    assert drain()[0] == [] and _table(run).count() == 5


def test_a_corrected_file_takes_the_place_of_a_broken_one(spark, run, work_dir):
    expected = spark.createDataFrame([(APRIL, 1), (MAY, 1)], "published date, files int")
    stream = PublicationStream(run, COUNTY_DEATHS, _county_rows(spark, []).schema, f"{work_dir}/stream", FOLDER)
    assert stream.report().count() == 0
    for folder, count in (("1", "1,234"), ("2", "1234")):
        _county_rows(spark, [_row("4/1/2020", covid=count)]).write.parquet(f"{work_dir}/landing/{folder}/april")
        if folder == "1":
            _county_rows(spark, [_row("5/1/2020", covid="5")]).write.parquet(f"{work_dir}/landing/{folder}/may")
        statuses = [r.status for _, r in stream.drain(f"{work_dir}/landing", expected)]
        assert statuses == (["failed", "waiting"] if folder == "1" else ["loaded", "loaded"])
    assert sorted(r.deaths_involving_covid_19 for r in _table(run).collect()) == [5, 1234]
