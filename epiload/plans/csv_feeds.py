"""Feeds delivered as landed CSV files, one :class:`FeedSpec` each, keyed by target table.

Source names are the CSV headers exactly as delivered (spaces, dots and commas
included; headers are addressed by name, never by position).  Target names,
types and declared lengths are those of the warehouse tables, misspellings kept.
The eight feeds in ``feed_specs`` are named by the columns of their raw tables.
``sources.deliveries`` reads the delivered rows of both.
"""

from __future__ import annotations

from epiload.plans.specs import (
    FeedSpec,
    always_null,
    bigint,
    calendar_key,
    date,
    double,
    integer,
    state_key,
    text,
)


def _ints(pairs, zero_fill=False):
    return tuple(integer(t, s, zero_fill=zero_fill) for s, t in pairs)


def _survey_state_columns(quartile_header: str, low: str, high: str, with_flag: bool) -> tuple:
    cols = (
        state_key("State", by="name"),
        integer("phase", "Phase"),
        text("indicator", "Indicator", limit=100),
        text("group", "Group", limit=100),
        text("subgroup", "Subgroup", limit=100),
        integer("time_period", "Time Period"),
        text("time_period_label", "Time Period Label", limit=100),
        double("value", "Value", zero_fill=True),
        double("low_ci", low, zero_fill=True),
        double("high_ci", high, zero_fill=True),
        text("confidence_interval", "Confidence Interval", limit=100),
        text("quartile_range", quartile_header, limit=100),
    )
    if with_flag:
        cols += (integer("supression_flag", "Suppression Flag", zero_fill=True),)
    return cols


def _panel_columns(suppression_limit: int) -> tuple:
    return (
        integer("round", "Round", zero_fill=True),
        text("indicator", "Indicator", limit=100),
        text("group", "Group", limit=100),
        text("subgroup", "Subgroup", limit=100),
        integer("sample_size", "Sample Size", zero_fill=True),
        text("response", "Response", limit=100),
        double("percent", "Percent", zero_fill=True),
        double("standard_error", "Standard Error", zero_fill=True),
        text("suppression", "Suppression", limit=suppression_limit, zero_fill=True),
        integer("significant", "Significant", zero_fill=True),
    )


_CAUSES = (
    ("Year", "year"),
    ("MMWRWeek", "mmwrweek"),
    ("AllCause", "allcause"),
    ("NaturalCause", "naturalcause"),
    ("Septicemia (A40-A41)", "septicemia"),
    ("Malignant neoplasms (C00-C97)", "malignant_neoplasms"),
    ("Diabetes mellitus (E10-E14)", "diabetes_mellitus"),
    ("Alzheimer disease (G30)", "alzheimer_disease"),
    ("Influenza and pneumonia (J09-J18)", "influenza_and_pneumonia"),
    ("Chronic lower respiratory diseases (J40-J47)", "chronic_lower_respiratory_diseases"),
    ("Other diseases of respiratory system (J00-J06,J30-J39,J67,J70-J98)", "other_diseases_of_respiratory_system"),
    ("Nephritis, nephrotic syndrome and nephrosis (N00-N07,N17-N19,N25-N27)",
     "nephritis__nephrotic_syndrome_and_nephrosis"),
    ("Symptoms, signs and abnormal clinical and laboratory findings, not elsewhere classified (R00-R99)",
     "symptoms_signs_and_abnormal_clinical_and_laboratory_findings_not_elsewhere_classified"),
    ("Diseases of heart (I00-I09,I11,I13,I20-I51)", "diseases_of_heart"),
    ("Cerebrovascular diseases (I60-I69)", "cerebrovascular_diseases"),
    ("COVID-19 (U071, Multiple Cause of Death)", "covid_19_u071_multiple_cause_of_death"),
    ("COVID-19 (U071, Underlying Cause of Death)", "covid_19_u071_underlying_cause_of_death"),
)


def _cumulative(table: str, file_name: str) -> FeedSpec:
    return FeedSpec(
        table=table,
        file_name=file_name,
        mode="append",
        watermark_source="Data as of",
        watermark_fmt="M/d/yyyy",
        description="Cumulative deaths by cause, sex, race and age; 17 count columns zero-filled.",
        columns=(
            calendar_key("week_start_calendar_key", "Analysis Period Start Date"),
            calendar_key("week_end_calendar_key", "Analysis Period End Date"),
            date("data_as_of", "Data as of", fmt="M/d/yyyy"),
            text("sex", "Sex", limit=20),
            text("race_ethnicity", "Race/Ethnicity", limit=100),
            text("age_group", "Age group", limit=100),
            *_ints(_CAUSES, zero_fill=True),
        ),
    )


_SIX_DEATHS = (
    ("COVID-19 Deaths", "covid19_deaths"),
    ("Total Deaths", "total_deaths"),
    ("Pneumonia Deaths", "pneumonia_deaths"),
    ("Pneumonia and COVID-19 Deaths", "pneumonia_and_covid19_deaths"),
    ("Influenza Deaths", "influenza_deaths"),
    ("Pneumonia, Influenza, or COVID-19 Deaths", "pneumonia_influenza_or_covid19_deaths"),
)

_CAPACITY_INTS = [
    "hospital_onset_covid", "hospital_onset_covid_coverage", "inpatient_beds", "inpatient_beds_coverage",
    "inpatient_beds_used", "inpatient_beds_used_coverage", "inpatient_beds_used_covid",
    "inpatient_beds_used_covid_coverage", "staffed_adult_icu_bed_occupancy",
    "staffed_adult_icu_bed_occupancy_coverage", "staffed_icu_adult_patients_confirmed_and_suspected_covid",
    "staffed_icu_adult_patients_confirmed_and_suspected_covid_coverage",
    "staffed_icu_adult_patients_confirmed_covid", "staffed_icu_adult_patients_confirmed_covid_coverage",
    "total_adult_patients_hospitalized_confirmed_and_suspected_covid",
    "total_adult_patients_hospitalized_confirmed_covid",
    "total_adult_patients_hospitalized_confirmed_covid_coverage",
    "total_pediatric_patients_hospitalized_confirmed_and_suspected_covid",
    "total_pediatric_patients_hospitalized_confirmed_covid",
    "total_pediatric_patients_hospitalized_confirmed_covid_coverage", "total_staffed_adult_icu_beds",
    "total_staffed_adult_icu_beds_coverage",
]
_UTILIZATION = ["inpatient_beds_utilization", "percent_of_inpatients_with_covid", "inpatient_bed_covid_utilization",
                "adult_icu_bed_covid_utilization", "adult_icu_bed_utilization"]


def _capacity_columns() -> tuple:
    cols = [state_key("state", by="code")]
    cols += [integer(c, c) for c in _CAPACITY_INTS]
    for u in _UTILIZATION:
        cols.append(double(u, u))
        cols += [integer(f"{u}_{part}", f"{u}_{part}") for part in ("coverage", "numerator", "denominator")]
    cols.append(date("reporting_cutoff_start", "reporting_cutoff_start"))
    return tuple(cols)


_STAY_HOME_CSV = (
    state_key("State_Tribe_Territory", by="code"),
    text("county_name", "County_Name", limit=100),
    integer("fips_state", "FIPS_State"),
    integer("fips_county", "FIPS_County"),
    date("date", "date"),
    text("current_order_status", "Current_order_status", limit=100),
    integer("order_code", "Order_code"),
    text("issuing_jurisdiction", "Issuing_Jurisdiction", limit=100),
    text("stay_at_home_order_recommendation", "Stay_at_Home_Order_Recommendation", limit=100),
    date("effective_date", "Effective_date"),
    date("expiration_date", "Expiration_date"),
    text("effective_na_reason", "Effective_NA_Reason", limit=100),
    text("expiration_na_reason", "Expiration_NA_Reason", limit=100),
    date("date_signed", "Date_Signed"),
    text("express_preemption", "Express_Preemption", limit=100),
    text("origin_dataset", "origin_dataset", limit=100),
    text("county", "County", limit=100),
    text("source_of_action", "Source_of_Action", limit=100),
    text("url", "URL", limit=500),
    text("citation", "Citation", limit=300),
    integer("flag", "flag"),
)

CSV_FEEDS: dict[str, FeedSpec] = {s.table: s for s in (
    FeedSpec(
        table="provisional_covid_deaths_by_county",
        file_name="AHCountylevelProvisionalCOVID19DeathsCounts.csv",
        mode="append", watermark_source="EndWeek", watermark_fmt="d/M/yyyy",
        description="Weekly COVID-19 and total deaths by county, by week end date (day-first dates).",
        columns=(
            calendar_key("week_start_calendar_key", "StartWeek", fmt="d/M/yyyy"),
            calendar_key("week_end_calendar_key", "EndWeek", fmt="d/M/yyyy"),
            state_key("State", by="code"),
            text("county", "County", limit=100),
            integer("fips_code", "Fips Code"),
            integer("covid_19_deaths", "COVID-19 Deaths"),
            integer("total_deaths", "Total Deaths"),
        ),
    ),
    FeedSpec(
        table="provisional_diabetes_deaths",
        file_name="AHProvisionalDiabetesDeathCounts2020.csv",
        mode="append", watermark_source="Data as of", watermark_fmt="M/d/yyyy",
        description="Monthly diabetes and comorbidity deaths by age and sex.",
        columns=(
            calendar_key("calendar_key", "Data as of", fmt="M/d/yyyy"),
            integer("date_of_death_year", "Date_Of_Death_Year"),
            integer("date_of_death_month", "Date_Of_Death_Month"),
            text("agegroup", "AgeGroup", limit=20),
            text("sex", "Sex", limit=20),
            *_ints([("COVID19", "covid19"), ("Diabetes.uc", "diabetes_uc"), ("Diabetes.mc", "diabetes_mc"),
                    ("C19PlusDiabetes", "c19plusdiabetes"),
                    ("C19PlusHypertensiveDiseases", "c19plushypertensivediseases"),
                    ("C19PlusMajorCardiovascularDiseases", "c19plusmajorcardiovasculardiseases"),
                    ("C19PlusHypertensiveDiseasesAndMCVD", "c19plushypertensivediseasesandmcvd"),
                    ("C19PlusChronicLowerRespiratoryDisease", "c19pluschroniclowerrespiratorydisease"),
                    ("C19PlusKidneyDisease", "c19pluskidneydisease"),
                    ("C19PlusChronicLiverDiseaseAndCirrhosis", "c19pluschronicliverdiseaseandcirrhosis"),
                    ("C19PlusObesity", "c19plusobesity")]),
        ),
    ),
    FeedSpec(
        table="sickle_cell_provisional_deaths",
        file_name="AHSickleCellDiseaseProvisionalDeathCounts20192020.csv",
        mode="append", watermark_source="Data as of", watermark_fmt="M/d/yyyy",
        description="Quarterly sickle-cell deaths by race and age.",
        columns=(
            calendar_key("calendar_key", "Data as of", fmt="M/d/yyyy"),
            integer("date_of_death_year", "Date of Death Year"),
            integer("quarter", "Quarter"),
            text("race_or_hispanic_origin", "Race or Hispanic Origin", limit=50),
            text("age_group", "Age Group", limit=50),
            *_ints([("SCD_Underlying", "scd_underlying"), ("SCD_Multi", "scd_multi"),
                    ("SCD and COVID-19", "scd_and_covid_19")]),
        ),
    ),
    FeedSpec(
        table="covid_deaths_by_condition_by_agegroup_by_state",
        raw_table="condition_deaths",
        file_name="Conditionscontributingtodeathsinvolvingcoronavirusdisease2019COVID19byagegroupandstateUnitedStates.csv",
        mode="append", watermark_source="Data as of", watermark_fmt="M/d/yyyy",
        description="COVID-19 deaths by contributing condition, age group and state.",
        columns=(
            calendar_key("week_start_calendar_key", "Start Week"),
            calendar_key("week_end_calendar_key", "End Week"),
            state_key("State", by="code"),
            date("date_as_of", "Data as of", fmt="M/d/yyyy"),
            text("condition_group", "Condition Group", limit=200),
            text("condition", "Condition", limit=200),
            text("icd10_codes", "ICD10_codes", limit=200),
            text("age_group", "Age Group", limit=50),
            integer("number_of_covid_19_deaths", "Number of COVID-19 Deaths", zero_fill=True),
            text("flag", "Flag", limit=200),
        ),
    ),
    FeedSpec(
        table="covid_impact_on_hospital_capacity",
        file_name="COVID19EstimatedPatientImpactandHospitalCapacitybyState.csv",
        mode="append", watermark_source="collection_date", watermark_fmt="yyyy-M-d",
        description="Estimated inpatient bed occupancy with bounds by state and day; commas removed from bed counts.",
        columns=(
            state_key("state", by="code"),
            calendar_key("calendar_key", "collection_date", fmt="yyyy-M-d"),
            text("inpatient_beds_occupied_estimated", "Inpatient Beds Occupied Estimated", limit=20, strip_commas=True),
            text("count_ll", "Count LL", limit=20, strip_commas=True),
            text("count_ul", "Count UL", limit=20, strip_commas=True),
            double("percentage_of_inpatient_beds_occupied_estimated", "Percentage of Inpatient Beds Occupied Estimated"),
            double("percentage_ll", "Percentage LL"),
            double("percentage_ul", "Percentage UL"),
            text("total_inpatient_beds", "Total Inpatient Beds", limit=20, strip_commas=True),
            text("total_ll", "Total LL", limit=20, strip_commas=True),
            text("total_ul", "Total UL", limit=20, strip_commas=True),
        ),
    ),
    FeedSpec(
        table="covid_diagnostic_lab_testing",
        file_name="COVID19DiagnosticLaboratoryTestingPCRTestingTimeSeries.csv",
        mode="append", watermark_source="date", watermark_fmt="yyyy-M-d",
        description="Daily PCR test results by state and outcome.",
        columns=(
            state_key("state", by="code"),
            calendar_key("calendar_key", "date", fmt="yyyy-M-d"),
            integer("state_fips", "state_fips"),
            text("fema_region", "fema_region", limit=50),
            text("overall_outcome", "overall_outcome", limit=50),
            integer("new_results_reported", "new_results_reported"),
            integer("total_results_reported", "total_results_reported"),
        ),
    ),
    FeedSpec(
        table="covid_impact_on_hospital_capacity_reported",
        file_name="COVID19ReportedPatientImpactandHospitalCapacitybyState.csv",
        mode="replace",
        description="Reported hospital and ICU capacity by state, 45 columns.",
        columns=_capacity_columns(),
    ),
    _cumulative("cumulative_provisional_countsof_deathsby_sex_race_age",
                "CumulativeProvisionalCountsofDeathsbySexRaceandAge.csv"),
    _cumulative("cumulative_provisional_countsof_deathsby_sex_race_age_7_4_2020",
                "CumulativeProvisionalDeathCountsbySexRaceandAgethrough742020.csv"),
    FeedSpec(
        table="deaths_involving_covid_by_race_hispanic_group_age_by_state",
        file_name="Deathsinvolvingcoronavirusdisease2019COVID19byraceandHispanicorigingroupandagebystate.csv",
        mode="append", watermark_source="Data as of", watermark_fmt="M/d/yyyy",
        description="Deaths by race and Hispanic origin group, age and state.",
        columns=(
            calendar_key("week_start_calendar_key", "Start week"),
            calendar_key("week_end_calendar_key", "End Week"),
            state_key("State", by="name"),
            date("data_as_of", "Data as of", fmt="M/d/yyyy"),
            text("age_group", "Age group", limit=100),
            text("race_and_hispanic_origin_group", "Race and Hispanic Origin Group", limit=100),
            *_ints(_SIX_DEATHS, zero_fill=True),
            text("footnote", "Footnote", limit=1000),
        ),
    ),
    FeedSpec(
        table="distribution_of_covid_deaths_by_juristriction_by_age",
        file_name="DistributionofCOVID19deathsandpopulationsbyjurisdictionageandraceandHispanicorigin.csv",
        mode="append", watermark_source="Data as of", watermark_fmt="M/d/yyyy",
        description="Shares of deaths against shares of population by race and jurisdiction.",
        columns=(
            calendar_key("week_start_calendar_key", "Start week"),
            calendar_key("week_end_calendar_key", "End Week"),
            state_key("State", by="name"),
            date("data_as_of", "Data as of", fmt="M/d/yyyy"),
            text("race_hispanic_origin", "Race/Hispanic origin", limit=1000),
            integer("count_of_covid19_deaths", "Count of COVID-19 deaths", zero_fill=True),
            double("distribution_of_covid19_deaths", "Distribution of COVID-19 deaths (%)", zero_fill=True),
            double("unweighted_distribution_of_population", "Unweighted distribution of population (%)", zero_fill=True),
            double("weighted_distribution_of_population", "Weighted distribution of population (%)", zero_fill=True),
            double("difference_between_covid19_and_unweighted_population",
                   "Difference between COVID-19 and unweighted population %", zero_fill=True),
            double("difference_between_covid19_and_weighted_population",
                   "Difference between COVID-19 and weighted population %", zero_fill=True),
            text("agegroup", "AgeGroup", limit=1000),
            text("suppression", "Suppression", limit=1000),
        ),
    ),
    FeedSpec(
        table="excess_deaths_associated_with_covid",
        raw_table="excess_deaths",
        file_name="ExcessDeathsAssociatedwithCOVID19.csv",
        mode="append", watermark_source="Week Ending Date", watermark_fmt="yyyy-M-d",
        description="Weekly observed, expected and excess deaths by state.",
        columns=(
            calendar_key("week_end_calendar_key", "Week Ending Date", fmt="yyyy-M-d"),
            state_key("State", by="name"),
            integer("observed_number", "Observed Number", zero_fill=True),
            integer("upper_bound_threshold", "Upper Bound Threshold", zero_fill=True),
            text("exceeds_threshold", "Exceeds Threshold", limit=100),
            integer("average_expected_count", "Average Expected Count", zero_fill=True),
            integer("excess_lower_estimate", "Excess Lower Estimate", zero_fill=True),
            integer("excess_higher_estimate", "Excess Higher Estimate", zero_fill=True),
            integer("year", "Year"),
            integer("total_excess_lower_estimate_in_2020", "Total Excess Lower Estimate in 2020", zero_fill=True),
            integer("total_excess_higher_estimate_in_2020", "Total Excess Higher Estimate in 2020", zero_fill=True),
            double("percent_excess_lower_estimate", "Percent Excess Lower Estimate", zero_fill=True),
            double("percent_excess_higher_estimate", "Percent Excess Higher Estimate", zero_fill=True),
            text("type", "Type", limit=100),
            text("outcome", "Outcome", limit=100),
            text("suppress", "Suppress", limit=100),
            text("note", "Note", limit=1000),
        ),
    ),
    FeedSpec(
        table="indicators_of_health_insurance_coverage",
        file_name="IndicatorsofHealthInsuranceCoverageattheTimeofInterview.csv",
        mode="replace",
        description="Health insurance survey estimates by state.",
        columns=_survey_state_columns("Quartile Range", "Low CI", "High CI", with_flag=True),
    ),
    FeedSpec(
        table="indicators_reduced_access_care_dueto_covid",
        file_name="IndicatorsofReducedAccesstoCareDuetotheCoronavirusPandemicDuringLast4Weeks.csv",
        mode="replace",
        description="Reduced access to care survey estimates by state; the declared state column stays empty.",
        columns=(
            state_key("State", by="name"),
            integer("phase", "Phase"),
            text("indicator", "Indicator", limit=100),
            text("group", "Group", limit=100),
            always_null("state", limit=100),
            text("subgroup", "Subgroup", limit=100),
            integer("week", "Week"),
            text("week_label", "Week Label", limit=100),
            double("value", "Value", zero_fill=True),
            double("low_ci", "Low CI", zero_fill=True),
            double("high_ci", "High CI", zero_fill=True),
            text("confidence_interval", "Confidence Interval", limit=100),
            text("quartile_range", "Quartile Range", limit=100),
        ),
    ),
    FeedSpec(
        table="loss_of_work_due_to_illness",
        file_name="LossofWorkDuetoIllnessRANDSduringCOVID19.csv",
        mode="replace",
        description="Work loss survey estimates by round.",
        columns=(
            integer("round", "Round"),
            text("indicator", "Indicator", limit=100),
            text("group", "Group", limit=100),
            text("subgroup", "Subgroup", limit=100),
            integer("sample_size", "Sample Size", zero_fill=True),
            double("percent", "Percent", zero_fill=True),
            double("standard_error", "Standard Error", zero_fill=True),
            double("supression", "Suppression", zero_fill=True),
            double("significant", "Significant", zero_fill=True),
        ),
    ),
    FeedSpec(
        table="mental_healthcare",
        file_name="MentalHealthCareintheLast4Weeks.csv",
        mode="replace",
        description="Mental health care survey estimates by state.",
        columns=_survey_state_columns("Quartile Range", "LowCI", "HighCI", with_flag=True),
    ),
    FeedSpec(
        table="monthly_covid_deaths_by_reagion_age_race",
        file_name="MonthlycountsofCOVID19deathsbyregionageandraceandHispanicorigin.csv",
        mode="append", watermark_source="Data as of", watermark_fmt="M/d/yyyy",
        description="Monthly deaths by region, age and race.",
        columns=(
            date("data_as_of", "Data as of", fmt="M/d/yyyy"),
            integer("date_of_death_year", "Date Of Death Year"),
            text("date_of_death_month", "Date Of Death Month", limit=100),
            text("region", "Region", limit=100),
            text("agegroup", "AgeGroup", limit=100),
            text("raceethnicity", "RaceEthnicity", limit=100),
            integer("covid_19_u071_multiple_cause_of_death", "COVID-19 (U071, Multiple Cause of Death)", zero_fill=True),
            text("sex", "Sex", limit=100),
            text("place_of_death", "Place Of Death", limit=100),
            text("note1", "Note1", limit=1000),
            text("note2", "Note2", limit=1000),
        ),
    ),
    FeedSpec(
        table="monthly_covid_deaths_by_region_age_race_place",
        file_name="MonthlycountsofCOVID19deathsbyregionageplaceandraceandHispanicorigin.csv",
        mode="append", watermark_source="AnalysisDate", watermark_fmt="yyyy-M-d",
        description="Monthly deaths by region, age, race and place of death.",
        columns=(
            date("analysisdate", "AnalysisDate", fmt="yyyy-M-d", not_null=True),
            integer("date_of_death_year", "Date Of Death Year"),
            text("date_of_death_month", "Date Of Death Month", limit=100),
            text("region", "Region", limit=100),
            text("agegroup", "AgeGroup", limit=100),
            text("raceethnicity", "RaceEthnicity", limit=100),
            integer("covid_19_u071_multiple_cause_of_death", "COVID-19 (U071, Multiple Cause of Death)", zero_fill=True),
            text("sex", "Sex", limit=100),
            text("place_of_death", "Place Of Death", limit=100),
            text("note", "Note", limit=1000),
            text("flag_cov19mcod", "flag_cov19mcod", limit=1000),
        ),
    ),
    FeedSpec(
        table="covid_deaths_by_county_and_race",
        file_name="ProvisionalCOVID19DeathCountsbyCountyandRace.csv",
        mode="append", watermark_source="Data as of", watermark_fmt="M/d/yyyy",
        description="County deaths with race shares.",
        columns=(
            calendar_key("week_start_calendar_key", "Start week"),
            calendar_key("week_end_calendar_key", "End Week"),
            state_key("State", by="code"),
            date("data_as_of", "Data as of", fmt="M/d/yyyy"),
            text("county_name", "County Name", limit=100),
            integer("urban_rural_code", "Urban Rural Code"),
            integer("fips_state", "FIPS State"),
            integer("fips_county", "FIPS County"),
            integer("fips_code", "FIPS Code"),
            text("indicator", "Indicator", limit=100),
            integer("total_deaths", "Total deaths"),
            integer("covid_19_deaths", "COVID-19 Deaths"),
            double("non_hispanic_white", "Non-Hispanic White"),
            double("non_hispanic_black", "Non-Hispanic Black"),
            double("non_hispanic_american_indian_or_alaska_native", "Non-Hispanic American Indian or Alaska Native"),
            double("non_hispanic_asian", "Non-Hispanic Asian"),
            double("other", "Other"),
            double("hispanic", "Hispanic"),
            text("urban_rural_description", "Urban Rural Description", limit=100),
            text("footnote", "Footnote", limit=100),
        ),
    ),
    FeedSpec(
        table="covid_deaths_by_deathplace_by_state",
        file_name="ProvisionalCOVID19DeathCountsbyPlaceofDeathandState.csv",
        mode="append", watermark_source="Data as of", watermark_fmt="M/d/yyyy",
        description="Deaths by place of death and state.",
        columns=(
            calendar_key("week_start_calendar_key", "Start week"),
            calendar_key("week_end_calendar_key", "End Week"),
            state_key("State", by="name"),
            date("data_as_of", "Data as of", fmt="M/d/yyyy"),
            text("place_of_death", "Place of Death", limit=100),
            *(bigint(t, s.replace("COVID-19", "COVID19"), zero_fill=True) for s, t in _SIX_DEATHS),
            text("footnote", "Footnote", limit=1000),
        ),
    ),
    FeedSpec(
        table="covid_deaths_by_sex_age_by_week",
        file_name="ProvisionalCOVID19DeathCountsbySexAgeandWeek.csv",
        mode="append", watermark_source="Data as of", watermark_fmt="M/d/yyyy",
        description="Weekly deaths by sex and age.",
        columns=(
            calendar_key("week_end_calendar_key", "End Week"),
            state_key("State", by="name"),
            date("data_as_of", "Data as of", fmt="M/d/yyyy"),
            text("sex", "Sex", limit=100),
            text("age_group", "Age Group", limit=100),
            integer("covid19_deaths", "COVID-19 Deaths"),
            integer("total_deaths", "Total Deaths"),
        ),
    ),
    FeedSpec(
        table="covid_deaths_by_weekend_by_state",
        file_name="ProvisionalCOVID19DeathCountsbyWeekEndingDateandState.csv",
        mode="append", watermark_source="Data as of", watermark_fmt="M/d/yyyy",
        description="Deaths by week ending date and state.",
        columns=(
            calendar_key("week_start_calendar_key", "Start week"),
            calendar_key("week_end_calendar_key", "End Week"),
            state_key("State", by="name"),
            date("data_as_of", "Data as of", fmt="M/d/yyyy"),
            text("group", "Group", limit=100),
            text("indicator", "Indicator", limit=100),
            *(bigint(t, s, zero_fill=True) for s, t in _SIX_DEATHS),
            text("footnote", "Footnote", limit=1000),
        ),
    ),
    FeedSpec(
        table="covid_deaths_by_age_in_years",
        file_name="ProvisionalCOVID19DeathsCountsbyAgeinYears.csv",
        mode="append", watermark_source="Data as of", watermark_fmt="M/d/yyyy",
        description="Deaths by single year of age and sex.",
        columns=(
            calendar_key("week_start_calendar_key", "Start Week"),
            calendar_key("week_end_calendar_key", "End Week"),
            date("data_as_of", "Data as of", fmt="M/d/yyyy"),
            text("sex", "Sex", limit=100),
            text("age_years", "Age Years", limit=100),
            integer("total_deaths", "Total deaths"),
            integer("covid19_deaths", "COVID-19 Deaths"),
        ),
    ),
    FeedSpec(
        table="provisional_deaths_coronavirus",
        file_name="ProvisionalDeathCountsforCoronavirusDiseaseCOVID19DistributionofDeathsbyRaceandHispanicOrigin.csv",
        mode="append", watermark_source="End week", watermark_fmt="d/M/yyyy",
        description="Deaths by state with percent of expected deaths (day-first week end dates).",
        columns=(
            calendar_key("week_start_calendar_key", "Start week"),
            calendar_key("week_end_calendar_key", "End week", fmt="d/M/yyyy"),
            state_key("State", by="code"),
            date("data_as_of", "Data as of"),
            text("group", "Group", limit=100),
            text("indicator", "Indicator", limit=100),
            integer("all_covid_19_deaths_u07_1", "All COVID-19 Deaths (U07.1)"),
            integer("deaths_from_all_causes", "Deaths from All Causes"),
            integer("percent_of_expected_deaths", "Percent of Expected Deaths"),
            integer("all_pneumonia_deaths_j12_0_j18_9", "All Pneumonia Deaths (J12.0-J18.9)"),
            integer("deaths_with_pneumonia_and_covid_19_j120_j189_and_u071",
                    "Deaths with Pneumonia and COVID-19 (J12.0-J18.9 and U07.1)"),
            integer("all_influenza_deaths_j09_j11", "All Influenza Deaths (J09-J11)"),
            integer("pneumonia_influenza_and_covid_19_deaths", "Pneumonia, Influenza, and COVID-19 Deaths"),
            text("footnote", "Footnote", limit=1000),
        ),
    ),
    FeedSpec(
        table="provisional_death_counts_influenza_pneumonia_and_covid",
        file_name="ProvisionalDeathCountsforInfluenzaPneumoniaandCOVID19.csv",
        mode="append", watermark_source="End Week", watermark_fmt="M/d/yyyy",
        description="Weekly influenza, pneumonia and COVID-19 deaths.",
        columns=(
            calendar_key("week_start_calendar_key", "Start Week"),
            calendar_key("week_end_calendar_key", "End Week", fmt="M/d/yyyy"),
            date("data_as_of", "Data As Of"),
            integer("mmwryear", "MMWRyear"),
            integer("mmwrweek", "MMWRweek"),
            text("group", "Group", limit=100),
            text("indicator", "Indicator", limit=100),
            text("jurisdiction", "Jurisdiction", limit=100),
            text("age_group", "Age Group", limit=100),
            *_ints([("COVID-19 Deaths", "covid_19_deaths"), ("Total Deaths", "total_deaths"),
                    ("Pneumonia Deaths", "pneumonia_deaths"), ("Influenza Deaths", "influenza_deaths"),
                    ("Pneumonia or Influenza", "pneumonia_or_influenza"),
                    ("Pneumonia, Influenza, or COVID-19 Deaths", "pneumonia_influenza_or_covid_19_deaths")],
                   zero_fill=True),
            text("footnote", "Footnote", limit=1000),
        ),
    ),
    FeedSpec(
        table="reduced_access_to_care_rands_during_covid",
        file_name="ReducedAccesstoCareRANDSduringCOVID19.csv",
        mode="replace",
        description="Reduced access to care panel survey estimates by round.",
        columns=_panel_columns(20),
    ),
    FeedSpec(
        table="telemedicine_rands_during_covid19",
        file_name="TelemedicineRANDSduringCOVID19.csv",
        mode="replace",
        description="Telemedicine panel survey estimates by round.",
        columns=_panel_columns(100),
    ),
    FeedSpec(
        table="deaths_by_jurisdiction_race_hispanic_weekly",
        file_name="WeeklycountsofdeathsbyjurisdictionandraceandHispanicorigin.csv",
        mode="replace",
        description="Weekly deaths by race and Hispanic origin against the 2015-2019 average.",
        columns=(
            state_key("State Abbreviation", by="code"),
            date("week_ending_date", "Week Ending Date"),
            text("race_ethnicity", "Race/Ethnicity", limit=100),
            text("time_period", "Time Period", limit=100),
            text("suppress", "Suppress", limit=1000),
            text("note", "Note", limit=10000),
            text("outcome", "Outcome", limit=1000),
            integer("number_of_deaths", "Number of Deaths", zero_fill=True),
            integer("average_number_of_deaths_in_time_period", "Average Number of Deaths in Time Period",
                    zero_fill=True),
            integer("difference_from_2015_2019_to_2020", "Difference from 2015-2019 to 2020", zero_fill=True),
            double("percent_difference_from_2015_2019_to_2020", "Percent Difference from 2015-2019 to 2020",
                   zero_fill=True),
            text("type", "Type", limit=100),
        ),
    ),
    FeedSpec(
        table="us_stateand_territorial_stay_athome_order1",
        file_name="USStateTerritorialandCountyStayAtHomeOrdersMarch15May5CountyandJuly7StatebyCountybyDay.csv",
        mode="replace",
        description="State and county stay-at-home orders by county and day.",
        columns=_STAY_HOME_CSV,
    ),
)}
