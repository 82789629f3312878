"""Report jobs over a folder of stored tables.

Each job takes a session and the folder holding ``facility_daily``,
``facility_region``, ``region_shapes``, ``donor_visits`` and
``region_population`` (one Parquet dataset each) and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hemaflow.plans import (
    comparisons,
    donor_trends,
    facility,
    flows,
    forecast,
    geography,
    labels,
    name_matches,
    neighbours,
    outliers,
    profiles,
    propensity,
    regions,
    report,
    retention,
    returns,
    trends,
)
from hemaflow.session import output_folder, shared_folder
from hemaflow.sources import tables


def _facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.facility_daily(spark, base_dir)


def _lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.facility_region(spark, base_dir)


def _shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.region_shapes(spark, base_dir)


def _visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.donor_visits(spark, base_dir)


# --- regional ---------------------------------------------------------------

def trailing_region_totals(spark, base_dir):
    return regions.trailing_region_totals(_facts(spark, base_dir), _lookup(spark, base_dir))


def as_of_trailing_region_totals(spark, base_dir, cutoff="2024-06-01 00:00:00"):
    return regions.as_of_trailing_region_totals(_facts(spark, base_dir), _lookup(spark, base_dir), cutoff)


def trailing_region_type_totals(spark, base_dir):
    return regions.trailing_region_type_totals(_facts(spark, base_dir), _lookup(spark, base_dir))


def trailing_facility_totals(spark, base_dir):
    return regions.trailing_facility_totals(_facts(spark, base_dir), _lookup(spark, base_dir))


def top_facilities_per_region(spark, base_dir):
    return regions.top_facilities_per_region(_facts(spark, base_dir), _lookup(spark, base_dir))


def region_daily_series(spark, base_dir):
    return regions.region_daily_series(_facts(spark, base_dir), _lookup(spark, base_dir))


def rolling_region_totals(spark, base_dir):
    return regions.rolling_region_totals(_facts(spark, base_dir), _lookup(spark, base_dir))


def facility_reporting_gaps_by_region(spark, base_dir):
    return regions.facility_reporting_gaps_by_region(_facts(spark, base_dir), _lookup(spark, base_dir))


def monthly_region_average(spark, base_dir):
    return regions.monthly_region_average(_facts(spark, base_dir), _lookup(spark, base_dir))


def yearly_region_totals(spark, base_dir):
    return regions.yearly_region_totals(_facts(spark, base_dir), _lookup(spark, base_dir))


def region_monthly_share(spark, base_dir):
    return regions.region_monthly_share(_facts(spark, base_dir), _lookup(spark, base_dir))


# --- national trends ----------------------------------------------------------

def daily_national_totals(spark, base_dir):
    return trends.daily_national_totals(_facts(spark, base_dir))


def monthly_national_totals(spark, base_dir):
    return trends.monthly_national_totals(_facts(spark, base_dir))


def monthly_daily_average(spark, base_dir):
    return trends.monthly_daily_average(_facts(spark, base_dir))


def month_over_month_change(spark, base_dir):
    return trends.month_over_month_change(_facts(spark, base_dir))


def blood_type_mix_trailing(spark, base_dir):
    return trends.blood_type_mix_trailing(_facts(spark, base_dir))


# --- facility checks ----------------------------------------------------------

def facility_list(spark, base_dir):
    return facility.facility_list(_facts(spark, base_dir), _lookup(spark, base_dir))


def data_freshness(spark, base_dir):
    return facility.data_freshness(_facts(spark, base_dir))


def newest_facility_rows(spark, base_dir):
    return facility.newest_facility_rows(_facts(spark, base_dir))


def facility_missing_days(spark, base_dir):
    return facility.facility_missing_days(_facts(spark, base_dir))


def inconsistent_facility_rows(spark, base_dir):
    return facility.inconsistent_facility_rows(_facts(spark, base_dir))


def repeated_facility_keys(spark, base_dir):
    return facility.repeated_facility_keys(_facts(spark, base_dir))


def invalid_facility_dates(spark, base_dir):
    return facility.invalid_facility_dates(_facts(spark, base_dir))


def unmapped_facilities(spark, base_dir):
    return facility.unmapped_facilities(_facts(spark, base_dir), _lookup(spark, base_dir))


def facility_type_long(spark, base_dir):
    return facility.facility_type_long(_facts(spark, base_dir), _lookup(spark, base_dir))


def approx_median_daily_per_facility(spark, base_dir):
    return facility.approx_median_daily_per_facility(_facts(spark, base_dir))


def facility_daily_profile(spark, base_dir):
    return profiles.facility_daily_profile(_facts(spark, base_dir))


# --- boundaries and map -------------------------------------------------------

def region_shapes_clean(spark, base_dir):
    return geography.region_shapes_clean(_shapes(spark, base_dir))


def region_centroids(spark, base_dir):
    return geography.region_centroids(_shapes(spark, base_dir))


def panel_bounds(spark, base_dir):
    return geography.panel_bounds(_shapes(spark, base_dir))


def region_map_table(spark, base_dir):
    return geography.region_map_table(_facts(spark, base_dir), _lookup(spark, base_dir), _shapes(spark, base_dir))


def regions_without_data(spark, base_dir):
    return geography.regions_without_data(
        _facts(spark, base_dir), _lookup(spark, base_dir), _shapes(spark, base_dir)
    )


def ingest_region_shapes(spark, base_dir):
    """Write the boundary table and the quarantine of invalid features; returns the boundary table."""
    good, quarantine = geography.ingest_region_shapes(_shapes(spark, base_dir))
    folder = output_folder(spark, "boundaries")
    quarantine.write.parquet(f"{folder}/quarantine")
    good.write.parquet(f"{folder}/region_boundaries")
    return spark.read.parquet(f"{folder}/region_boundaries")


# --- flow graph ---------------------------------------------------------------

def flow_graph_nodes(spark, base_dir):
    return flows.flow_graph_nodes(_facts(spark, base_dir), _lookup(spark, base_dir))


def flow_graph_edges(spark, base_dir):
    return flows.flow_graph_edges(_facts(spark, base_dir), _lookup(spark, base_dir))


# --- donors and retention -----------------------------------------------------

def eligible_visits(spark, base_dir):
    return retention.eligible_visits(_visits(spark, base_dir))


def ineligible_visits(spark, base_dir):
    return retention.ineligible_visits(_visits(spark, base_dir))


def visits_per_donor(spark, base_dir):
    return retention.visits_per_donor(_visits(spark, base_dir))


def retention_breakdown(spark, base_dir):
    return retention.retention_breakdown(_visits(spark, base_dir))


def latest_day_crosstab(spark, base_dir):
    return retention.latest_day_crosstab(_visits(spark, base_dir))


def all_time_age_frequency_crosstab(spark, base_dir):
    return retention.all_time_age_frequency_crosstab(_visits(spark, base_dir))


def age_frequency_pairs(spark, base_dir):
    return retention.age_frequency_pairs(_visits(spark, base_dir))


def age_band_visit_counts(spark, base_dir):
    return retention.age_band_visit_counts(_visits(spark, base_dir))


def visit_count_histogram(spark, base_dir):
    return retention.visit_count_histogram(_visits(spark, base_dir))


def donor_first_last_visit(spark, base_dir):
    return retention.donor_first_last_visit(_visits(spark, base_dir))


def cohort_return_rates(spark, base_dir):
    return retention.cohort_return_rates(_visits(spark, base_dir))


def monthly_new_and_returning(spark, base_dir):
    return retention.monthly_new_and_returning(_visits(spark, base_dir))


def inter_visit_gap_bands(spark, base_dir):
    return retention.inter_visit_gap_bands(_visits(spark, base_dir))


def lapsed_donors(spark, base_dir):
    return retention.lapsed_donors(_visits(spark, base_dir))


def donor_year_streaks(spark, base_dir):
    return retention.donor_year_streaks(_visits(spark, base_dir))


def yearly_visits_and_donors(spark, base_dir):
    return retention.yearly_visits_and_donors(_visits(spark, base_dir))


def distinct_donor_count(spark, base_dir):
    return retention.distinct_donor_count(_visits(spark, base_dir))


def repeated_visit_rows(spark, base_dir):
    return retention.repeated_visit_rows(_visits(spark, base_dir))


def same_day_repeat_visits(spark, base_dir):
    return retention.same_day_repeat_visits(_visits(spark, base_dir))


def birth_year_conflicts(spark, base_dir):
    return retention.birth_year_conflicts(_visits(spark, base_dir))


def approx_distinct_donors_by_year(spark, base_dir):
    return retention.approx_distinct_donors_by_year(_visits(spark, base_dir))


def approx_visit_count_quantiles(spark, base_dir):
    return retention.approx_visit_count_quantiles(_visits(spark, base_dir))


def donor_visits_profile(spark, base_dir):
    return profiles.donor_visits_profile(_visits(spark, base_dir))


def retention_trend(spark, base_dir):
    return donor_trends.retention_trend(_visits(spark, base_dir))


def new_donor_age_trend(spark, base_dir):
    return donor_trends.new_donor_age_trend(_visits(spark, base_dir))


# --- comparisons --------------------------------------------------------------

def region_donation_rates(spark, base_dir):
    return comparisons.region_donation_rates(
        _facts(spark, base_dir), _lookup(spark, base_dir), tables.region_population(spark, base_dir)
    )


def region_returning_share(spark, base_dir):
    return comparisons.region_returning_share(_facts(spark, base_dir), _lookup(spark, base_dir))


def source_reconciliation(spark, base_dir):
    return comparisons.source_reconciliation(_facts(spark, base_dir), _visits(spark, base_dir))


def count_completeness(spark, base_dir):
    return comparisons.count_completeness(_facts(spark, base_dir))


def chart_texts(spark, base_dir):
    return labels.chart_texts(_facts(spark, base_dir), _visits(spark, base_dir))


# --- daily report -------------------------------------------------------------

def daily_report(spark, base_dir):
    """Run the daily report into its folder on shared storage, in place of the run before; returns the manifest."""
    run = report.daily_report(
        spark,
        _facts(spark, base_dir),
        _visits(spark, base_dir),
        _lookup(spark, base_dir),
        _shapes(spark, base_dir),
        f"{shared_folder(spark)}/daily-report",
    )
    return run.manifest


# --- models -------------------------------------------------------------------

def monthly_donation_forecast(spark, base_dir):
    return forecast.monthly_donation_forecast(_facts(spark, base_dir), _lookup(spark, base_dir))


def donor_return_propensity(spark, base_dir):
    return propensity.donor_return_propensity(_visits(spark, base_dir))


def forecast_backtest(spark, base_dir):
    return forecast.forecast_backtest(_facts(spark, base_dir), _lookup(spark, base_dir))


def forecast_errors(spark, base_dir):
    return forecast.forecast_errors(forecast_backtest(spark, base_dir))


def return_score_backtest(spark, base_dir):
    return propensity.return_score_backtest(_visits(spark, base_dir))


def return_score_quality(spark, base_dir):
    return propensity.return_score_quality(return_score_backtest(spark, base_dir))


# --- further analyses -----------------------------------------------------------

def time_to_next_donation(spark, base_dir):
    return returns.time_to_next_donation(_visits(spark, base_dir))


def distinct_donors_by_span(spark, base_dir):
    """Write the daily donor summary to shared storage and answer every span of months from it."""
    daily = returns.write_daily_donors(_visits(spark, base_dir), output_folder(spark, "daily-donors"))
    return returns.distinct_donors_by_span(daily)


def unusual_daily_counts(spark, base_dir):
    return outliers.unusual_daily_counts(_facts(spark, base_dir))


def facility_region_suggestions(spark, base_dir):
    return name_matches.facility_region_suggestions(_facts(spark, base_dir), _lookup(spark, base_dir))


def neighbouring_regions(spark, base_dir):
    return neighbours.neighbouring_regions(_shapes(spark, base_dir))
