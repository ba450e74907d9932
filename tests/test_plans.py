"""Physical plans: partial aggregation before shuffles, top-k without a global sort, pruned scans."""

from __future__ import annotations

from epiload.plans import cases, county_deaths, surveys


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_case_counts_combine_partially_and_read_only_needed_columns(spark, data_root):
    plan = _plan(cases.case_counts_by_report_date(spark, f"{data_root}/sf0.001"))
    assert "partial_count" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "onset_dt" not in plan.split("ReadSchema")[-1]


def test_latest_version_is_one_mergeable_aggregation(spark, data_root):
    plan = _plan(county_deaths.latest_county_deaths(spark, f"{data_root}/sf0.001"))
    assert "partial_max" in plan
    assert "SortMergeJoin" not in plan and "Python" not in plan


def test_survey_filter_reaches_the_scan(spark, data_root):
    plan = _plan(surveys.survey_latest_by_state(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(group_name,By State)" in plan
