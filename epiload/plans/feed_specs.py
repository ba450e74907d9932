"""The warehouse's feeds, one :class:`FeedSpec` each.

Source names are the columns of the raw table a feed is read from.  Target
names, types and declared lengths are those of the warehouse tables (declared
names are kept, misspellings included).  ``FEEDS`` maps target table to spec.
"""

from __future__ import annotations

from epiload.plans.specs import (
    FeedSpec,
    calendar_key,
    date,
    double,
    integer,
    state_key,
    text,
    timestamp,
)

CASE_SURVEILLANCE = FeedSpec(
    table="covid_case_surveillance_data",
    file_name="COVID19CaseSurveillancePublicUseData.csv",
    mode="append",
    raw_table="case_reports",
    watermark_source="cdc_report_dt",
    watermark_fmt="yyyy/M/d",
    description="Case-level surveillance records keyed to the calendar by report and specimen date.",
    columns=(
        calendar_key("cdc_report_key", "cdc_report_dt", fmt="yyyy/M/d"),
        calendar_key("pos_spec_key", "pos_spec_dt"),
        text("onset_dt", limit=30),
        text("current_status", limit=200),
        text("sex", limit=20),
        text("age_group", limit=200),
        text("race_and_ethnicity", limit=200),
        text("hosp_yn", limit=50),
        text("icu_yn", limit=50),
        text("death_yn", limit=50),
        text("medcond_yn", limit=50),
    ),
)

COUNTY_DEATHS = FeedSpec(
    table="covid_deaths_by_county",
    file_name="ProvisionalCOVID19DeathCountsintheUnitedStatesbyCounty.csv",
    mode="append",
    raw_table="county_deaths",
    watermark_source="data_as_of",
    watermark_fmt="M/d/yyyy",
    description="Weekly county death counts; every weekly publication is appended as a version.",
    columns=(
        calendar_key("week_start_calendar_key", "start_week"),
        calendar_key("week_end_calendar_key", "end_week"),
        state_key("state", by="code"),
        date("data_as_of", fmt="M/d/yyyy"),
        text("county_name", limit=100),
        integer("fips_county", "fips_code"),
        integer("deaths_involving_covid_19", "covid_19_deaths"),
        integer("deaths_from_all_causes", "total_deaths"),
    ),
)

POLICY_ORDERS = FeedSpec(
    table="covid_policy_orders",
    file_name="COVID19StateandCountyPolicyOrders.csv",
    mode="append",
    raw_table="policy_orders",
    watermark_source="date",
    watermark_fmt="yyyy-M-d",
    multiline=True,
    description="State and county policy orders with free-text comments kept intact.",
    columns=(
        state_key("state_id", by="code"),
        calendar_key("calendar_key", "date", fmt="yyyy-M-d"),
        text("county", limit=50),
        text("fips_code", limit=100),
        text("policy_level", limit=100),
        text("policy_type", limit=2000),
        text("start_stop", limit=200),
        text("comments", limit=10000),
        text("source", limit=10000),
        text("total_phases", limit=50),
    ),
)

_STATE_DAILY_COUNTS = (
    "tot_cases",
    "conf_cases",
    "prob_cases",
    "new_case",
    "pnew_case",
    "tot_death",
    "conf_death",
    "prob_death",
    "new_death",
    "pnew_death",
)

STATE_DAILY_CASES = FeedSpec(
    table="unitedstates_covid19_cases_deaths_by_state_overtime",
    file_name="UnitedStatesCOVID19CasesandDeathsbyStateoverTime.csv",
    mode="append",
    raw_table="state_daily_cases",
    watermark_source="submission_date",
    watermark_fmt="M/d/yyyy",
    description="Daily cumulative and new cases and deaths by state, count columns zero-filled.",
    columns=(
        state_key("state", by="code"),
        calendar_key("calendar_key", "submission_date", fmt="M/d/yyyy"),
        date("submission_date", fmt="M/d/yyyy"),
        text("state", limit=20),
        *[integer(c, zero_fill=True) for c in _STATE_DAILY_COUNTS],
        timestamp("created_at", fmt="MM/dd/yyyy hh:mm:ss a"),
        text("consent_cases", limit=20),
        text("consent_deaths", limit=20),
    ),
)

PROVIDER_CLAIMS = FeedSpec(
    table="reimbursement_to_health_care_providers",
    file_name="ClaimsReimbursementtoHealthCareProvidersandFacilitiesforTestingandTreatmentoftheUninsured.csv",
    mode="replace",
    raw_table="provider_claims",
    description="Snapshot of claims paid to providers for testing and treatment of the uninsured.",
    columns=(
        text("provider_name", limit=100, not_null=True),
        state_key("state", by="code"),
        text("city", limit=100),
        text("claims_paid_for_testing", limit=100),
        text("claims_paid_for_treatment", limit=100),
        text("georeferenced_column", limit=100),
    ),
)

_STAY_HOME_COLUMNS = (
    state_key("state_tribe_territory", by="code"),
    text("county_name", limit=100),
    integer("fips_state"),
    integer("fips_county"),
    date("date"),
    text("current_order_status", limit=100),
    integer("order_code"),
    text("issuing_jurisdiction", limit=100),
    text("stay_at_home_order_recommendation", limit=100),
    date("effective_date"),
    date("expiration_date"),
    text("effective_na_reason", limit=100),
    text("expiration_na_reason", limit=100),
    date("date_signed"),
    text("express_preemption", limit=100),
    text("origin_dataset", limit=100),
    text("county", limit=100),
    text("source_of_action", limit=100),
    text("url", limit=500),
    text("citation", limit=300),
    integer("flag"),
)

STAY_HOME_ORDERS = FeedSpec(
    table="us_stateand_territorial_stay_athome_order",
    file_name="USStateandTerritorialStayAtHomeOrdersMarch15July7byCountybyDay.csv",
    mode="replace",
    raw_table="stay_home_orders",
    description="County-by-day stay-at-home order status, keyed to state.",
    columns=_STAY_HOME_COLUMNS,
)

SURVEY_SYMPTOMS = FeedSpec(
    table="indicators_based_on_reported_freq_symptoms",
    file_name="IndicatorsofAnxietyorDepressionBasedonReportedFrequencyofSymptomsDuringLast7Days.csv",
    mode="replace",
    raw_table="survey_estimates",
    description="Survey estimates of anxiety and depression symptoms keyed to state by name.",
    columns=(
        state_key("state", by="name"),
        integer("phase"),
        text("indicator", limit=100),
        text("group", "group_name", limit=100),
        text("subgroup", limit=100),
        integer("time_period"),
        text("time_period_label", limit=100),
        double("value", zero_fill=True),
        double("low_ci", zero_fill=True),
        double("high_ci", zero_fill=True),
        text("confidence_interval", limit=100),
        text("quartile_range", limit=100),
    ),
)

SEX_AGE_DEATHS = FeedSpec(
    table="covid_deaths_by_sex_age_by_state",
    file_name="ProvisionalCOVID19DeathCountsbySexAgeandState.csv",
    mode="append",
    raw_table="sex_age_deaths",
    watermark_source="data_as_of",
    watermark_fmt="M/d/yyyy",
    description="Deaths by state, sex and age group; every publication is appended as a version.",
    columns=(
        calendar_key("week_start_calendar_key", "start_week"),
        calendar_key("week_end_calendar_key", "end_week"),
        state_key("state", by="name"),
        date("data_as_of", fmt="M/d/yyyy"),
        text("sex", limit=100),
        text("age_group", limit=100),
        integer("covid19_deaths", "covid_19_deaths", zero_fill=True),
        integer("total_deaths", zero_fill=True),
        integer("pneumonia_deaths", zero_fill=True),
        integer("pneumonia_and_covid19_deaths", "pneumonia_and_covid_19_deaths", zero_fill=True),
        integer("influenza_deaths", zero_fill=True),
        integer(
            "pneumonia_influenza_or_covid19_deaths", "pneumonia_influenza_or_covid_19_deaths", zero_fill=True
        ),
        text("footnote", limit=1000),
    ),
)

# Feeds whose raw rows are the warehouse's own raw tables, by target table.
TABLE_FEEDS: dict[str, FeedSpec] = {
    s.table: s
    for s in (
        CASE_SURVEILLANCE,
        COUNTY_DEATHS,
        POLICY_ORDERS,
        STATE_DAILY_CASES,
        PROVIDER_CLAIMS,
        STAY_HOME_ORDERS,
        SURVEY_SYMPTOMS,
        SEX_AGE_DEATHS,
    )
}
