"""Reports over an already deduplicated current table equal the reports over the landed rows."""

import os

import pytest

from hemaflow.plans import facility, flows, geography, regions, trends
from hemaflow.sources import tables
from tests.compare import assert_same_rows

REPORTS = {
    "trailing_region_totals": lambda f, l, s: regions.trailing_region_totals(f, l),
    "rolling_region_totals": lambda f, l, s: regions.rolling_region_totals(f, l),
    "region_monthly_share": lambda f, l, s: regions.region_monthly_share(f, l),
    "facility_reporting_gaps_by_region": lambda f, l, s: regions.facility_reporting_gaps_by_region(f, l),
    "monthly_daily_average": lambda f, l, s: trends.monthly_daily_average(f),
    "month_over_month_change": lambda f, l, s: trends.month_over_month_change(f),
    "facility_list": lambda f, l, s: facility.facility_list(f, l),
    "data_freshness": lambda f, l, s: facility.data_freshness(f).drop("last_loaded_at"),
    "facility_missing_days": lambda f, l, s: facility.facility_missing_days(f),
    "newest_facility_rows": lambda f, l, s: facility.newest_facility_rows(f),
    "flow_graph_edges": lambda f, l, s: flows.flow_graph_edges(f, l),
    "region_map_table": lambda f, l, s: geography.region_map_table(f, l, s),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_current_table_gives_the_same_report(spark, data_dir, name):
    base = os.path.join(data_dir, "odd")
    raw, lookup, shapes = tables.facility_daily(spark, base), tables.facility_region(spark, base), tables.region_shapes(spark, base)
    current = facility.current_rows(raw).cache()
    assert facility.is_current_table(current) and not facility.is_current_table(raw)
    assert_same_rows(REPORTS[name](current, lookup, shapes).collect(), REPORTS[name](raw, lookup, shapes).collect())
    current.unpersist()
