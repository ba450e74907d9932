"""First loads of the feeds that ``csv_feeds`` specifies, one query each.

Every query loads the feed's delivered rows into a fresh warehouse and returns
its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epiload.plans.jobs import load_feed


def feed_provisional_covid_deaths_by_county(spark: SparkSession, raw_root: str) -> DataFrame:
    """Weekly COVID-19 and total deaths by county, by week end date (day-first dates)."""
    return load_feed(spark, raw_root, "provisional_covid_deaths_by_county")


def feed_provisional_diabetes_deaths(spark: SparkSession, raw_root: str) -> DataFrame:
    """Monthly diabetes and comorbidity deaths by age and sex."""
    return load_feed(spark, raw_root, "provisional_diabetes_deaths")


def feed_sickle_cell_provisional_deaths(spark: SparkSession, raw_root: str) -> DataFrame:
    """Quarterly sickle-cell deaths by race and age."""
    return load_feed(spark, raw_root, "sickle_cell_provisional_deaths")


def feed_covid_deaths_by_condition_by_agegroup_by_state(spark: SparkSession, raw_root: str) -> DataFrame:
    """COVID-19 deaths by contributing condition, age group and state."""
    return load_feed(spark, raw_root, "covid_deaths_by_condition_by_agegroup_by_state")


def feed_covid_impact_on_hospital_capacity(spark: SparkSession, raw_root: str) -> DataFrame:
    """Estimated inpatient bed occupancy with bounds by state and day; commas removed from bed counts."""
    return load_feed(spark, raw_root, "covid_impact_on_hospital_capacity")


def feed_covid_diagnostic_lab_testing(spark: SparkSession, raw_root: str) -> DataFrame:
    """Daily PCR test results by state and outcome."""
    return load_feed(spark, raw_root, "covid_diagnostic_lab_testing")


def feed_covid_impact_on_hospital_capacity_reported(spark: SparkSession, raw_root: str) -> DataFrame:
    """Reported hospital and ICU capacity by state, 45 columns."""
    return load_feed(spark, raw_root, "covid_impact_on_hospital_capacity_reported")


def feed_cumulative_provisional_countsof_deathsby_sex_race_age(spark: SparkSession, raw_root: str) -> DataFrame:
    """Cumulative deaths by cause, sex, race and age; 17 count columns zero-filled."""
    return load_feed(spark, raw_root, "cumulative_provisional_countsof_deathsby_sex_race_age")


def feed_cumulative_provisional_countsof_deathsby_sex_race_age_7_4_2020(spark: SparkSession, raw_root: str) -> DataFrame:
    """Cumulative deaths by cause, sex, race and age; 17 count columns zero-filled."""
    return load_feed(spark, raw_root, "cumulative_provisional_countsof_deathsby_sex_race_age_7_4_2020")


def feed_deaths_involving_covid_by_race_hispanic_group_age_by_state(spark: SparkSession, raw_root: str) -> DataFrame:
    """Deaths by race and Hispanic origin group, age and state."""
    return load_feed(spark, raw_root, "deaths_involving_covid_by_race_hispanic_group_age_by_state")


def feed_distribution_of_covid_deaths_by_juristriction_by_age(spark: SparkSession, raw_root: str) -> DataFrame:
    """Shares of deaths against shares of population by race and jurisdiction."""
    return load_feed(spark, raw_root, "distribution_of_covid_deaths_by_juristriction_by_age")


def feed_excess_deaths_associated_with_covid(spark: SparkSession, raw_root: str) -> DataFrame:
    """Weekly observed, expected and excess deaths by state."""
    return load_feed(spark, raw_root, "excess_deaths_associated_with_covid")


def feed_indicators_of_health_insurance_coverage(spark: SparkSession, raw_root: str) -> DataFrame:
    """Health insurance survey estimates by state."""
    return load_feed(spark, raw_root, "indicators_of_health_insurance_coverage")


def feed_indicators_reduced_access_care_dueto_covid(spark: SparkSession, raw_root: str) -> DataFrame:
    """Reduced access to care survey estimates by state; the declared state column stays empty."""
    return load_feed(spark, raw_root, "indicators_reduced_access_care_dueto_covid")


def feed_loss_of_work_due_to_illness(spark: SparkSession, raw_root: str) -> DataFrame:
    """Work loss survey estimates by round."""
    return load_feed(spark, raw_root, "loss_of_work_due_to_illness")


def feed_mental_healthcare(spark: SparkSession, raw_root: str) -> DataFrame:
    """Mental health care survey estimates by state."""
    return load_feed(spark, raw_root, "mental_healthcare")


def feed_monthly_covid_deaths_by_reagion_age_race(spark: SparkSession, raw_root: str) -> DataFrame:
    """Monthly deaths by region, age and race."""
    return load_feed(spark, raw_root, "monthly_covid_deaths_by_reagion_age_race")


def feed_monthly_covid_deaths_by_region_age_race_place(spark: SparkSession, raw_root: str) -> DataFrame:
    """Monthly deaths by region, age, race and place of death."""
    return load_feed(spark, raw_root, "monthly_covid_deaths_by_region_age_race_place")


def feed_covid_deaths_by_county_and_race(spark: SparkSession, raw_root: str) -> DataFrame:
    """County deaths with race shares."""
    return load_feed(spark, raw_root, "covid_deaths_by_county_and_race")


def feed_covid_deaths_by_deathplace_by_state(spark: SparkSession, raw_root: str) -> DataFrame:
    """Deaths by place of death and state."""
    return load_feed(spark, raw_root, "covid_deaths_by_deathplace_by_state")


def feed_covid_deaths_by_sex_age_by_week(spark: SparkSession, raw_root: str) -> DataFrame:
    """Weekly deaths by sex and age."""
    return load_feed(spark, raw_root, "covid_deaths_by_sex_age_by_week")


def feed_covid_deaths_by_weekend_by_state(spark: SparkSession, raw_root: str) -> DataFrame:
    """Deaths by week ending date and state."""
    return load_feed(spark, raw_root, "covid_deaths_by_weekend_by_state")


def feed_covid_deaths_by_age_in_years(spark: SparkSession, raw_root: str) -> DataFrame:
    """Deaths by single year of age and sex."""
    return load_feed(spark, raw_root, "covid_deaths_by_age_in_years")


def feed_provisional_deaths_coronavirus(spark: SparkSession, raw_root: str) -> DataFrame:
    """Deaths by state with percent of expected deaths (day-first week end dates)."""
    return load_feed(spark, raw_root, "provisional_deaths_coronavirus")


def feed_provisional_death_counts_influenza_pneumonia_and_covid(spark: SparkSession, raw_root: str) -> DataFrame:
    """Weekly influenza, pneumonia and COVID-19 deaths."""
    return load_feed(spark, raw_root, "provisional_death_counts_influenza_pneumonia_and_covid")


def feed_reduced_access_to_care_rands_during_covid(spark: SparkSession, raw_root: str) -> DataFrame:
    """Reduced access to care panel survey estimates by round."""
    return load_feed(spark, raw_root, "reduced_access_to_care_rands_during_covid")


def feed_telemedicine_rands_during_covid19(spark: SparkSession, raw_root: str) -> DataFrame:
    """Telemedicine panel survey estimates by round."""
    return load_feed(spark, raw_root, "telemedicine_rands_during_covid19")


def feed_deaths_by_jurisdiction_race_hispanic_weekly(spark: SparkSession, raw_root: str) -> DataFrame:
    """Weekly deaths by race and Hispanic origin against the 2015-2019 average."""
    return load_feed(spark, raw_root, "deaths_by_jurisdiction_race_hispanic_weekly")


def feed_us_stateand_territorial_stay_athome_order1(spark: SparkSession, raw_root: str) -> DataFrame:
    """State and county stay-at-home orders by county and day."""
    return load_feed(spark, raw_root, "us_stateand_territorial_stay_athome_order1")
