"""Every report with an exact definition agrees with its DuckDB statement on the stored tables."""

import os

import pytest

from hemaflow import jobs
from hemaflow.plans import comparisons, donor_trends, facility, flows, geography, outliers, profiles, regions, retention, returns, trends
from tests.compare import assert_same_rows, duck

CASES = {
    "trailing_region_totals": regions.TRAILING_REGION_TOTALS_SQL,
    "as_of_trailing_region_totals": regions.AS_OF_TRAILING_REGION_TOTALS_SQL,
    "trailing_region_type_totals": regions.TRAILING_REGION_TYPE_TOTALS_SQL,
    "trailing_facility_totals": regions.TRAILING_FACILITY_TOTALS_SQL,
    "top_facilities_per_region": regions.TOP_FACILITIES_PER_REGION_SQL,
    "region_daily_series": regions.REGION_DAILY_SERIES_SQL,
    "rolling_region_totals": regions.ROLLING_REGION_TOTALS_SQL,
    "monthly_region_average": regions.MONTHLY_REGION_AVERAGE_SQL,
    "facility_reporting_gaps_by_region": regions.FACILITY_REPORTING_GAPS_BY_REGION_SQL,
    "yearly_region_totals": regions.YEARLY_REGION_TOTALS_SQL,
    "region_monthly_share": regions.REGION_MONTHLY_SHARE_SQL,
    "daily_national_totals": trends.DAILY_NATIONAL_TOTALS_SQL,
    "monthly_national_totals": trends.MONTHLY_NATIONAL_TOTALS_SQL,
    "monthly_daily_average": trends.MONTHLY_DAILY_AVERAGE_SQL,
    "month_over_month_change": trends.MONTH_OVER_MONTH_CHANGE_SQL,
    "blood_type_mix_trailing": trends.BLOOD_TYPE_MIX_TRAILING_SQL,
    "facility_list": facility.FACILITY_LIST_SQL,
    "data_freshness": facility.DATA_FRESHNESS_SQL,
    "newest_facility_rows": facility.NEWEST_FACILITY_ROWS_SQL,
    "facility_missing_days": facility.FACILITY_MISSING_DAYS_SQL,
    "inconsistent_facility_rows": facility.INCONSISTENT_FACILITY_ROWS_SQL,
    "repeated_facility_keys": facility.REPEATED_FACILITY_KEYS_SQL,
    "invalid_facility_dates": facility.INVALID_FACILITY_DATES_SQL,
    "unmapped_facilities": facility.UNMAPPED_FACILITIES_SQL,
    "facility_type_long": facility.FACILITY_TYPE_LONG_SQL,
    "facility_daily_profile": profiles.FACILITY_DAILY_PROFILE_SQL,
    "donor_visits_profile": profiles.DONOR_VISITS_PROFILE_SQL,
    "region_shapes_clean": geography.REGION_SHAPES_CLEAN_SQL,
    "regions_without_data": geography.REGIONS_WITHOUT_DATA_SQL,
    "flow_graph_nodes": flows.FLOW_GRAPH_NODES_SQL,
    "flow_graph_edges": flows.FLOW_GRAPH_EDGES_SQL,
    "eligible_visits": retention.ELIGIBLE_VISITS_SQL,
    "ineligible_visits": retention.INELIGIBLE_VISITS_SQL,
    "visits_per_donor": retention.VISITS_PER_DONOR_SQL,
    "retention_breakdown": retention.RETENTION_BREAKDOWN_SQL,
    "latest_day_crosstab": retention.LATEST_DAY_CROSSTAB_SQL,
    "all_time_age_frequency_crosstab": retention.ALL_TIME_AGE_FREQUENCY_CROSSTAB_SQL,
    "age_frequency_pairs": retention.AGE_FREQUENCY_PAIRS_SQL,
    "age_band_visit_counts": retention.AGE_BAND_VISIT_COUNTS_SQL,
    "visit_count_histogram": retention.VISIT_COUNT_HISTOGRAM_SQL,
    "donor_first_last_visit": retention.DONOR_FIRST_LAST_VISIT_SQL,
    "cohort_return_rates": retention.COHORT_RETURN_RATES_SQL,
    "monthly_new_and_returning": retention.MONTHLY_NEW_AND_RETURNING_SQL,
    "inter_visit_gap_bands": retention.INTER_VISIT_GAP_BANDS_SQL,
    "lapsed_donors": retention.LAPSED_DONORS_SQL,
    "donor_year_streaks": retention.DONOR_YEAR_STREAKS_SQL,
    "yearly_visits_and_donors": retention.YEARLY_VISITS_AND_DONORS_SQL,
    "distinct_donor_count": retention.DISTINCT_DONOR_COUNT_SQL,
    "repeated_visit_rows": retention.REPEATED_VISIT_ROWS_SQL,
    "same_day_repeat_visits": retention.SAME_DAY_REPEAT_VISITS_SQL,
    "birth_year_conflicts": retention.BIRTH_YEAR_CONFLICTS_SQL,
    "time_to_next_donation": returns.TIME_TO_NEXT_DONATION_SQL,
    "unusual_daily_counts": outliers.UNUSUAL_DAILY_COUNTS_SQL,
    "region_donation_rates": comparisons.REGION_DONATION_RATES_SQL,
    "region_returning_share": comparisons.REGION_RETURNING_SHARE_SQL,
    "source_reconciliation": comparisons.SOURCE_RECONCILIATION_SQL,
    "count_completeness": comparisons.COUNT_COMPLETENESS_SQL,
    "retention_trend": donor_trends.RETENTION_TREND_SQL,
    "new_donor_age_trend": donor_trends.NEW_DONOR_AGE_TREND_SQL,
}

# sf0.01 is a regular scale; the odd sample adds nulls, copies, repeated keys
# and rows tied on landing time.
FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_statement(spark, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    actual = getattr(jobs, name)(spark, base).collect()
    expected = duck(base).execute(CASES[name]).fetchall()
    assert_same_rows(actual, expected)
