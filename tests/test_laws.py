"""Laws stated for the queries, checked on the test tables and on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epiload.plans import cases, county_deaths
from epiload.plans.catalog import pending_files


def test_as_of_after_every_publication_equals_latest(spark, data_root):
    root = f"{data_root}/sf0.001"
    versions = county_deaths.county_versions(spark, root)
    far = county_deaths.latest_versions(versions, dt.date(2100, 1, 1))
    latest = county_deaths.latest_county_deaths(spark, root)
    assert far.exceptAll(latest).count() == 0 and latest.exceptAll(far).count() == 0


def test_case_counts_sum_to_input_and_multiplicities_too(spark, data_root):
    root = f"{data_root}/odd"
    total = spark.read.parquet(f"{root}/case_reports.parquet").count()
    assert cases.case_counts_by_report_date(spark, root).agg(F.sum("cases")).first()[0] == total
    mult = cases.case_row_multiplicity(spark, root)
    assert mult.agg(F.sum(F.col("multiplicity") * F.col("distinct_rows"))).first()[0] == total


def test_records_are_counted_in_parts_that_grow_in_number_not_in_size(spark, data_root, monkeypatch, capsys):
    root = f"{data_root}/odd"
    whole = sorted(map(tuple, cases.case_row_multiplicity(spark, root).collect()))
    rows = spark.read.parquet(f"{root}/case_reports.parquet").count()
    monkeypatch.setattr(cases, "RECORDS_PER_TASK", -(-rows // 13))
    parted = cases.case_row_multiplicity(spark, root)
    parted.explain()
    assert ", 13), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert sorted(map(tuple, parted.collect())) == whole


def test_week_pivot_columns_sum_to_total(spark, data_root):
    df = cases.cases_by_week_and_age(spark, f"{data_root}/odd")
    bands = [c for c in df.columns if c.startswith("age_")]
    assert df.where(sum(F.col(c) for c in bands) != F.col("total")).count() == 0


def test_pending_files_skip_landed_and_keep_smallest_identifier(spark):
    # made-up manifest and landing listing
    manifest = spark.createDataFrame(
        [("b2", "T", "u2", "T.csv"), ("a1", "T", "u1", "T.csv"), ("c3", "L", "u3", "L.csv"), ("d4", "E", "u4", "E.csv")],
        "identifier string, title string, url string, file_name string",
    )
    landed = spark.createDataFrame([("L.csv", 10), ("E.csv", 0), ("orphan.csv", 5)], "file_name string, size_bytes long")
    got = [tuple(r) for r in pending_files(manifest, landed).collect()]
    assert got == [("T.csv", "a1", "T", "u1")]


def test_age_shares_of_a_state_sum_to_one(spark, data_root):
    from epiload.plans.sex_age import age_distribution_of_covid_deaths

    df = age_distribution_of_covid_deaths(spark, f"{data_root}/sf0.001").where(F.col("share").isNotNull())
    sums = df.groupBy("state_name").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_replayed_slices_add_up_to_one_load(spark, data_root):
    from epiload.plans.jobs import feed_covid_deaths_by_county, replay_publications_in_order

    root = f"{data_root}/sf0.001"
    replay = replay_publications_in_order(spark, root).orderBy("data_as_of").collect()
    assert sum(r.rows_loaded for r in replay) == feed_covid_deaths_by_county(spark, root).count()
    marks = [r.watermark for r in replay]
    assert marks == sorted(marks)
