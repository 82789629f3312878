"""Approximate reports stay within their stated error of the exact answer."""

import os

import pytest
from pyspark.sql import functions as F

from hemaflow.plans import facility, retention
from hemaflow.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_donor_estimates_within_three_percent(spark, data_dir, folder):
    visits = tables.donor_visits(spark, os.path.join(data_dir, folder))
    exact = {
        r.year: (r.visits, r.donors)
        for r in visits.groupBy(F.year("visit_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("donor_id").alias("donors"))
        .collect()
    }
    for r in retention.approx_distinct_donors_by_year(visits).collect():
        visits_n, donors = exact[r.year]
        assert r.visits == visits_n
        assert abs(r.donors_estimate - donors) <= 0.03 * donors


def _check_quantile(values, q, v, slack):
    n = len(values)
    assert v in values
    assert sum(x < v for x in values) / n <= q + slack
    assert sum(x <= v for x in values) / n >= q - slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_visit_count_quantiles(spark, data_dir, folder):
    visits = tables.donor_visits(spark, os.path.join(data_dir, folder))
    counts = [r.donation_count for r in retention.visits_per_donor(visits).collect()]
    out = retention.approx_visit_count_quantiles(visits).collect()
    assert sorted(r.quantile for r in out) == [0.5, 0.75, 0.9, 0.99]
    for r in out:
        _check_quantile(counts, r.quantile, r.donation_count, 0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_daily_per_facility(spark, data_dir, folder):
    raw = tables.facility_daily(spark, os.path.join(data_dir, folder))
    values = {}
    for r in facility.current_rows(raw, ("daily",)).collect():
        values.setdefault(r.hospital, []).append(r.daily)
    out = facility.approx_median_daily_per_facility(raw).collect()
    assert {r.hospital for r in out} == set(values)
    for r in out:
        present = [v for v in values[r.hospital] if v is not None]
        assert r.rows == len(present)
        if present:
            _check_quantile(present, 0.5, r.median_daily, 0.01)
        else:
            assert r.median_daily is None
