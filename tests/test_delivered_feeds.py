"""Feeds loaded from the shared table of deliveries: every column, row counts, failures and repeated runs."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from epiload.plans.inputs import dimensions, feed_rows
from epiload.plans.jobs import FEEDS, refresh_all_feeds
from epiload.sources.deliveries import column_name

DAY_FORMATS = {"M/d/yyyy": "%m/%d/%Y", "d/M/yyyy": "%d/%m/%Y", "yyyy-M-d": "%Y-%m-%d", "yyyy/M/d": "%Y/%m/%d"}
#: Warehouse columns whose names do not begin like their delivered header.
RENAMED = {"date_as_of": "data_as_of", "supression": "suppression", "supression_flag": "suppression_flag"}
MISSING = {None, "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "#N/A", "-NaN", "-nan"}


def header_of(target: str, headers: list[str]) -> str:
    """The delivered header that a warehouse column is named after."""
    plain = RENAMED.get(target, target).replace("_", "")
    return min((h for h in headers if h.replace("_", "").startswith(plain)), key=len)


def is_day(text: str | None, layout: str) -> dt.date | None:
    try:
        return None if text in MISSING else dt.datetime.strptime(text, DAY_FORMATS[layout]).date()
    except ValueError:
        return None


def test_headers_become_column_names():
    assert [column_name(h) for h in ("Group", "Diabetes.uc", "Distribution of deaths (%)")] == ["group_name", "diabetes_uc", "distribution_of_deaths"]


def test_every_column_takes_the_value_under_its_own_header(spark, data_root, work_dir):
    """Each made-up cell holds its own position, so a column read from a wrong header shows."""
    root = f"{data_root}/sf0.001"
    headers = {r.table_name: r.headers for r in spark.read.parquet(f"{root}/feed_deliveries.parquet")
               .groupBy("table_name").agg(F.first("cells.header").alias("headers")).collect()}
    wanted, delivered = {}, []
    for r in spark.read.parquet(f"{root}/feed_registry.parquet").where("delivered_table = 'feed_deliveries'").collect():
        names, day = headers[r.table_name], lambda i: dt.date(2020, 1, 1) + dt.timedelta(i)
        layouts = dict(zip(r.date_columns, r.date_formats)) | ({r.watermark_column: r.watermark_format} if r.mode == "append" else {})
        cells, expected = {h: str(i) for i, h in enumerate(names)}, {}
        for field in FEEDS[r.table_name].target_schema():
            if field.name.endswith("_key") or field.name == "created_datetime" or (field.name, r.table_name) == ("state", "indicators_reduced_access_care_dueto_covid"):
                continue
            at = names.index(header_of(field.name, names))
            is_date = field.dataType.typeName() == "date"
            if is_date:
                layouts.setdefault(names[at], "M/d/yyyy")
            expected[field.name] = day(at) if is_date else str(at) if field.dataType.typeName() == "string" else at
        cells |= {h: day(names.index(h)).strftime(DAY_FORMATS[layout]) for h, layout in layouts.items()}
        if r.state_column != "-":
            cells[r.state_column] = "AA" if r.state_match == "code" else "Alpha"
        expected["keys"] = [int(day(names.index(h)).strftime("%Y%m%d")) for h in r.date_columns]
        wanted[r.table_name] = expected
        delivered.append((r.table_name, list(cells.items())))
    spark.createDataFrame(delivered, "table_name string, cells array<struct<header string, value string>>").write.parquet(f"{work_dir}/feed_deliveries.parquet")
    spark.createDataFrame([("AA", "Alpha")], "state_code string, state_name string").write.parquet(f"{work_dir}/jurisdictions.parquet")
    assert len(wanted) == 27
    dims = dimensions(spark, work_dir)
    with ThreadPoolExecutor(8) as pool:
        built = dict(zip(wanted, pool.map(lambda table: feed_rows(spark, work_dir, table, dims).collect(), wanted)))
    for table, expected in wanted.items():
        (row,) = (r.asDict() for r in built[table])
        assert [v for k, v in row.items() if k.endswith("calendar_key")] == expected.pop("keys"), table
        assert {k: row[k] for k in expected} == expected, table


def test_report_of_all_feeds_accounts_for_every_new_row(spark, data_root, work_dir):
    root = f"{data_root}/odd"
    report = {r.table_name: r for r in refresh_all_feeds(spark, root, f"{work_dir}/wh").collect()}
    states = spark.read.parquet(f"{root}/jurisdictions.parquet").collect()
    known = {"code": {s.state_code for s in states}, "name": {s.state_name for s in states}}
    registry = spark.read.parquet(f"{root}/feed_registry.parquet").collect()
    assert set(report) == {r.table_name for r in registry}
    for r in registry:
        raw = spark.read.parquet(f"{root}/{r.delivered_table}.parquet")
        needed = sorted({*r.date_columns, r.state_column, r.watermark_column} - {"-"})
        if r.delivered_table == "feed_deliveries":
            cells = F.map_from_entries("cells")
            raw = raw.where(F.col("table_name") == r.table_name).select(*(cells[c].alias(c) for c in needed))
        rows = [x.asDict() for x in raw.groupBy(*needed).agg(F.count("*").alias("copies")).collect()]
        if r.mode == "append":
            rows = [x for x in rows if is_day(x.get(r.watermark_column), r.watermark_format)]
        fits = [x["copies"] * ((r.state_column == "-" or x.get(r.state_column) in known[r.state_match])
                and all(is_day(x.get(c), layout) for c, layout in zip(r.date_columns, r.date_formats))) for x in rows]
        got = report[r.table_name]
        assert (got.mode, got.rows_dropped) == (r.mode, sum(x["copies"] for x in rows) - sum(fits)), r.table_name
        assert got.rows_loaded == (0 if got.status == "failed" else sum(fits)), r.table_name
    again = refresh_all_feeds(spark, root, f"{work_dir}/wh").collect()
    assert all(r.status == "unchanged" for r in again if r.mode == "append" and report[r.table_name].status == "loaded")


def test_unreadable_watermark_fails_its_feed(spark, work_dir):
    from epiload.plans.loads import open_run, run_feed_load

    spark.createDataFrame([("AA", "Alpha")], "state_code string, state_name string").write.parquet(f"{work_dir}/jurisdictions.parquet")
    spec = FEEDS["covid_deaths_by_age_in_years"]
    # made-up rows; the second one's publication date is no date
    rows = spark.createDataFrame([tuple("04/01/2020" for _ in spec.sources()), tuple("soon" for _ in spec.sources())], spec.sources())
    report = run_feed_load(open_run(spark, work_dir, f"{work_dir}/wh"), spec, rows)
    assert report.status == "failed" and report.violations["Data as of::date"] == 1
