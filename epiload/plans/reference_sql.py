"""Registry of reference SQL by query name; each statement lives beside its query's code."""

from __future__ import annotations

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

REFERENCE_SQL: dict[str, str] = {
    "case_counts_by_report_date": cases.CASE_COUNTS_BY_REPORT_DATE_SQL,
    "stream_case_counts": cases.CASE_COUNTS_BY_REPORT_DATE_SQL,
    "case_reports_7day_average": cases.CASE_REPORTS_7DAY_AVERAGE_SQL,
    "case_outcome_rates_by_age": cases.CASE_OUTCOME_RATES_BY_AGE_SQL,
    "report_lag_quantiles": cases.REPORT_LAG_QUANTILES_SQL,
    "cases_by_week_and_age": cases.CASES_BY_WEEK_AND_AGE_SQL,
    "case_row_multiplicity": cases.CASE_ROW_MULTIPLICITY_SQL,
    "specimen_date_anomalies": cases.SPECIMEN_DATE_ANOMALIES_SQL,
    "feed_covid_deaths_by_county": county_deaths.FEED_COVID_DEATHS_BY_COUNTY_SQL,
    "latest_county_deaths": county_deaths.LATEST_COUNTY_DEATHS_SQL,
    "county_deaths_as_of": county_deaths.COUNTY_DEATHS_AS_OF_SQL,
    "county_death_revisions": county_deaths.COUNTY_DEATH_REVISIONS_SQL,
    "revision_completeness_by_lag": county_deaths.REVISION_COMPLETENESS_BY_LAG_SQL,
    "weekly_state_deaths": county_deaths.WEEKLY_STATE_DEATHS_SQL,
    "nowcast_state_deaths": county_deaths.NOWCAST_STATE_DEATHS_SQL,
    "weekly_test_positivity": laboratory.WEEKLY_TEST_POSITIVITY_SQL,
    "covid_share_of_deaths": county_deaths.COVID_SHARE_OF_DEATHS_SQL,
    "county_deaths_rolling_4w": county_deaths.COUNTY_DEATHS_ROLLING_4W_SQL,
    "top_counties_by_deaths": county_deaths.TOP_COUNTIES_BY_DEATHS_SQL,
    "county_death_spikes": county_deaths.COUNTY_DEATH_SPIKES_SQL,
    "suppressed_cell_share": county_deaths.SUPPRESSED_CELL_SHARE_SQL,
    "feed_covid_deaths_by_sex_age_by_state": sex_age.FEED_COVID_DEATHS_BY_SEX_AGE_BY_STATE_SQL,
    "latest_sex_age_deaths": sex_age.LATEST_SEX_AGE_DEATHS_SQL,
    "sex_age_total_consistency": sex_age.SEX_AGE_TOTAL_CONSISTENCY_SQL,
    "age_distribution_of_covid_deaths": sex_age.AGE_DISTRIBUTION_OF_COVID_DEATHS_SQL,
    "monthly_state_deaths_trend": sex_age.MONTHLY_STATE_DEATHS_TREND_SQL,
    "state_month_revisions": sex_age.STATE_MONTH_REVISIONS_SQL,
    "male_female_death_ratio": sex_age.MALE_FEMALE_DEATH_RATIO_SQL,
    "pneumonia_overlap_share": sex_age.PNEUMONIA_OVERLAP_SHARE_SQL,
    "survey_ci_consistency": surveys.SURVEY_CI_CONSISTENCY_SQL,
    "survey_latest_by_state": surveys.SURVEY_LATEST_BY_STATE_SQL,
    "survey_state_quartiles": surveys.SURVEY_STATE_QUARTILES_SQL,
    "survey_national_trend": surveys.SURVEY_NATIONAL_TREND_SQL,
    "stay_home_order_days": stay_home.STAY_HOME_ORDER_DAYS_SQL,
    "stay_home_order_spells": stay_home.STAY_HOME_ORDER_SPELLS_SQL,
    "order_coverage_by_state_day": stay_home.ORDER_COVERAGE_BY_STATE_DAY_SQL,
    "discover_feeds": catalog.DISCOVER_FEEDS_SQL,
    "pending_downloads": catalog.PENDING_DOWNLOADS_SQL,
    "slug_collisions": catalog.SLUG_COLLISIONS_SQL,
    "catalog_keyword_stats": catalog.CATALOG_KEYWORD_STATS_SQL,
    "landed_file_inventory": catalog.LANDED_FILE_INVENTORY_SQL,
    "watermark_state": audit.WATERMARK_STATE_SQL,
    "watermark_monotonic": audit.WATERMARK_MONOTONIC_SQL,
    "audit_loads_by_month": audit.AUDIT_LOADS_BY_MONTH_SQL,
    "check_unique_keys": quality.CHECK_UNIQUE_KEYS_SQL,
    "unmatched_state_report": quality.UNMATCHED_STATE_REPORT_SQL,
    "load_reconciliation": quality.LOAD_RECONCILIATION_SQL,
    "check_column_limits": quality.CHECK_COLUMN_LIMITS_SQL,
    "feed_covid_case_surveillance_data": jobs.FEED_COVID_CASE_SURVEILLANCE_DATA_SQL,
    "resume_after_failure": jobs.RESUME_AFTER_FAILURE_SQL,
    "feed_covid_policy_orders": jobs.FEED_COVID_POLICY_ORDERS_SQL,
    "feed_unitedstates_covid19_cases_deaths_by_state_overtime":
        jobs.FEED_UNITEDSTATES_COVID19_CASES_DEATHS_BY_STATE_OVERTIME_SQL,
    "feed_reimbursement_to_health_care_providers": jobs.FEED_REIMBURSEMENT_TO_HEALTH_CARE_PROVIDERS_SQL,
    "feed_us_stateand_territorial_stay_athome_order": jobs.FEED_US_STATEAND_TERRITORIAL_STAY_ATHOME_ORDER_SQL,
    "feed_indicators_based_on_reported_freq_symptoms": jobs.FEED_INDICATORS_BASED_ON_REPORTED_FREQ_SYMPTOMS_SQL,
    "build_state_dimension": jobs.BUILD_STATE_DIMENSION_SQL,
    "build_calendar_dimension": jobs.BUILD_CALENDAR_DIMENSION_SQL,
}
