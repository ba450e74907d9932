"""Every query with reference SQL returns what DuckDB returns over the same raw tables.

Run over the smallest scale and over the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pytest

from epiload.plans import (
    audit,
    cases,
    catalog,
    county_deaths,
    jobs,
    laboratory,
    quality,
    sex_age,
    stay_home,
    surveys,
)
from epiload.plans.reference_sql import REFERENCE_SQL
from epiload.streaming.case_counts import stream_case_counts
from epiload.streaming.policy_dedup import stream_policy_orders_dedup

QUERIES = {
    "case_counts_by_report_date": cases.case_counts_by_report_date,
    "stream_case_counts": stream_case_counts,
    "case_reports_7day_average": cases.case_reports_7day_average,
    "case_outcome_rates_by_age": cases.case_outcome_rates_by_age,
    "report_lag_quantiles": cases.report_lag_quantiles,
    "cases_by_week_and_age": cases.cases_by_week_and_age,
    "case_row_multiplicity": cases.case_row_multiplicity,
    "specimen_date_anomalies": cases.specimen_date_anomalies,
    "feed_covid_deaths_by_county": jobs.feed_covid_deaths_by_county,
    "latest_county_deaths": county_deaths.latest_county_deaths,
    "county_deaths_as_of": county_deaths.county_deaths_as_of,
    "county_death_revisions": county_deaths.county_death_revisions,
    "revision_completeness_by_lag": county_deaths.revision_completeness_by_lag,
    "weekly_state_deaths": county_deaths.weekly_state_deaths,
    "nowcast_state_deaths": county_deaths.nowcast_state_deaths,
    "weekly_test_positivity": laboratory.weekly_test_positivity,
    "covid_share_of_deaths": county_deaths.covid_share_of_deaths,
    "county_deaths_rolling_4w": county_deaths.county_deaths_rolling_4w,
    "top_counties_by_deaths": county_deaths.top_counties_by_deaths,
    "county_death_spikes": county_deaths.county_death_spikes,
    "suppressed_cell_share": county_deaths.suppressed_cell_share,
    "feed_covid_deaths_by_sex_age_by_state": jobs.feed_covid_deaths_by_sex_age_by_state,
    "latest_sex_age_deaths": sex_age.latest_sex_age_deaths,
    "sex_age_total_consistency": sex_age.sex_age_total_consistency,
    "age_distribution_of_covid_deaths": sex_age.age_distribution_of_covid_deaths,
    "monthly_state_deaths_trend": sex_age.monthly_state_deaths_trend,
    "state_month_revisions": sex_age.state_month_revisions,
    "male_female_death_ratio": sex_age.male_female_death_ratio,
    "pneumonia_overlap_share": sex_age.pneumonia_overlap_share,
    "survey_ci_consistency": surveys.survey_ci_consistency,
    "survey_latest_by_state": surveys.survey_latest_by_state,
    "survey_state_quartiles": surveys.survey_state_quartiles,
    "survey_national_trend": surveys.survey_national_trend,
    "stay_home_order_days": stay_home.stay_home_order_days,
    "stay_home_order_spells": stay_home.stay_home_order_spells,
    "order_coverage_by_state_day": stay_home.order_coverage_by_state_day,
    "stream_policy_orders_dedup": stream_policy_orders_dedup,
    "discover_feeds": catalog.discover_feeds,
    "pending_downloads": catalog.pending_downloads,
    "slug_collisions": catalog.slug_collisions,
    "catalog_keyword_stats": catalog.catalog_keyword_stats,
    "landed_file_inventory": catalog.landed_file_inventory,
    "watermark_state": audit.watermark_state,
    "watermark_monotonic": audit.watermark_monotonic,
    "audit_loads_by_month": audit.audit_loads_by_month,
    "check_unique_keys": quality.check_unique_keys,
    "unmatched_state_report": quality.unmatched_state_report,
    "load_reconciliation": quality.load_reconciliation,
    "check_column_limits": quality.check_column_limits,
    "feed_covid_case_surveillance_data": jobs.feed_covid_case_surveillance_data,
    "resume_after_failure": jobs.resume_after_failure,
    "feed_covid_policy_orders": jobs.feed_covid_policy_orders,
    "feed_unitedstates_covid19_cases_deaths_by_state_overtime":
        jobs.feed_unitedstates_covid19_cases_deaths_by_state_overtime,
    "feed_reimbursement_to_health_care_providers": jobs.feed_reimbursement_to_health_care_providers,
    "feed_us_stateand_territorial_stay_athome_order": jobs.feed_us_stateand_territorial_stay_athome_order,
    "feed_indicators_based_on_reported_freq_symptoms": jobs.feed_indicators_based_on_reported_freq_symptoms,
    "build_state_dimension": jobs.build_state_dimension,
    "build_calendar_dimension": jobs.build_calendar_dimension,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    cons = {}

    def get(folder: str):
        if folder not in cons:
            con = duckdb.connect()
            path = f"{data_root}/{folder}"
            for f in sorted(os.listdir(path)):
                if f.endswith(".parquet"):
                    con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{path}/{f}')")
            cons[folder] = con
        return cons[folder]

    return get


def test_every_reference_statement_has_a_query():
    assert set(REFERENCE_SQL) <= set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, duck, data_root, folder, name):
    got_df = QUERIES[name](spark, f"{data_root}/{folder}")
    rel = duck(folder).execute(REFERENCE_SQL[name])
    assert got_df.columns == [d[0] for d in rel.description]
    got = _rows(got_df.collect())
    want = _rows(rel.fetchall())
    assert len(got) == len(want)
    assert got == want
