"""Forecasts of weekly cases: their error, and that they know nothing of later days."""

from __future__ import annotations

import datetime as dt

from epiload.plans.forecasts import forecast_state_cases, forecast_weeks


def test_no_and_few_rows(spark, work_dir):
    schema = "state string, submission_date date, new_case bigint"
    assert forecast_weeks(spark.createDataFrame([], schema), f"{work_dir}/none").isEmpty()
    few = spark.createDataFrame([("AA", dt.date(2020, 7, 4), None), ("BB", dt.date(2020, 7, 3), -5), (None, None, 1)], schema)
    rows = forecast_weeks(few, f"{work_dir}/few").orderBy("state", "week_end_date").collect()
    assert [(r.state, r.week_end_date.day, r.actual, r.predicted) for r in rows] == [
        ("AA", 4, None, 0), ("AA", 11, None, 0), ("AA", 18, None, 0), ("BB", 4, -5, 0), ("BB", 11, None, 0), ("BB", 18, None, 0)]
