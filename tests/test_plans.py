"""Physical plans keep the properties the reports rely on at scale."""

import os
import re

import pytest

from hemaflow import jobs

BATCH_JOBS = [
    "trailing_region_totals", "trailing_region_type_totals", "trailing_facility_totals", "top_facilities_per_region",
    "region_daily_series", "rolling_region_totals", "monthly_region_average", "yearly_region_totals",
    "region_monthly_share", "facility_reporting_gaps_by_region", "daily_national_totals", "monthly_national_totals",
    "monthly_daily_average",
    "month_over_month_change", "blood_type_mix_trailing", "facility_list", "data_freshness", "newest_facility_rows",
    "facility_missing_days", "inconsistent_facility_rows", "repeated_facility_keys", "invalid_facility_dates",
    "unmapped_facilities", "facility_type_long", "approx_median_daily_per_facility", "facility_daily_profile",
    "region_shapes_clean", "region_centroids", "panel_bounds", "region_map_table", "regions_without_data",
    "flow_graph_nodes", "flow_graph_edges", "eligible_visits", "ineligible_visits", "visits_per_donor",
    "retention_breakdown", "latest_day_crosstab", "all_time_age_frequency_crosstab", "age_frequency_pairs",
    "age_band_visit_counts", "visit_count_histogram", "donor_first_last_visit", "cohort_return_rates",
    "monthly_new_and_returning", "inter_visit_gap_bands", "lapsed_donors", "donor_year_streaks",
    "yearly_visits_and_donors", "distinct_donor_count", "repeated_visit_rows", "same_day_repeat_visits",
    "birth_year_conflicts", "approx_distinct_donors_by_year", "approx_visit_count_quantiles", "donor_visits_profile",
]

# Windows without a partition are allowed only over tables whose size does not
# grow with the data: band rows, boundaries, calendar months, partition sizes.
UNPARTITIONED_WINDOW_OK = {
    "retention_breakdown", "blood_type_mix_trailing", "month_over_month_change", "region_map_table",
    "region_shapes_clean", "flow_graph_nodes", "flow_graph_edges",
}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_report_plans(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)


@pytest.mark.parametrize("name", sorted(set(BATCH_JOBS) - UNPARTITIONED_WINDOW_OK))
def test_windows_over_facts_are_partitioned(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            # The list after the window expressions holds the partition keys.
            keys = re.search(r" AS [^,\]]+\], \[([^\]]*)\]", line)
            assert keys and keys.group(1).strip(), line


def test_trailing_window_reaches_the_scan(spark, data_dir):
    plan = plan_text(jobs.trailing_region_totals(spark, os.path.join(data_dir, "sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,\d{4}-\d{2}-\d{2}\)", plan)
    assert re.search(r"ReadSchema: struct<date:string,hospital:string,daily:bigint,loaded_at:timestamp_ntz>", plan)


def test_deduplication_limits_before_the_shuffle(spark, data_dir):
    plan = plan_text(jobs.region_daily_series(spark, os.path.join(data_dir, "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_as_of_cutoff_reaches_the_scan(spark, data_dir):
    plan = plan_text(jobs.as_of_trailing_region_totals(spark, os.path.join(data_dir, "sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(loaded_at,", plan)


@pytest.mark.parametrize("name", ["region_daily_series", "donor_first_last_visit", "latest_day_crosstab", "cohort_return_rates"])
def test_results_do_not_depend_on_partitioning(spark, data_dir, name):
    base = os.path.join(data_dir, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(tuple(r) for r in getattr(jobs, name)(spark, base).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = sorted(tuple(r) for r in getattr(jobs, name)(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_reporting_gaps_shuffle_only_facility_months(spark, data_dir):
    plan = plan_text(jobs.facility_reporting_gaps_by_region(spark, os.path.join(data_dir, "sf0.01")))
    lines = plan.splitlines()
    # The deepest exchange over the facts sits on a partial aggregate per facility and month.
    first_exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(hospital" in line)
    assert "partial_min(date" in lines[first_exchange + 1]
    assert "ReadSchema: struct<date:string,hospital:string>" in plan
