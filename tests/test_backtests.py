"""Back-tests: no sight of what they are judged on, whole results, and measures equal to brute force."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from hemaflow.operators.ranking import ranking_quality
from hemaflow.plans import forecast, propensity, retention
from hemaflow.sources import tables
from tests.fixtures import VISITS_SCHEMA, facility_rows, visits


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_do_not_see_the_held_out_months(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    facts, lookup = tables.facility_daily(spark, base), tables.facility_region(spark, base)
    rows = {(r.state, r.month_end): r for r in forecast.forecast_backtest(facts, lookup).collect()}
    months = sorted({m for _, m in rows})
    assert len(months) == 12 and months[-1] == dt.date(2024, 6, 30)
    assert len(rows) == 12 * len({s for s, _ in rows}) and None in {s for s, _ in rows}
    changed = facts.withColumn("daily", F.when(F.col("date") > "2023-06-30", F.col("daily") * 3 + 1).otherwise(F.col("daily")))
    for r in forecast.forecast_backtest(changed, lookup).collect():
        before = rows[r.state, r.month_end]
        assert abs(r.forecast - before.forecast) <= 1e-9 * before.forecast and r.last_year == before.last_year
        assert r.actual > before.actual or before.actual == 0
    for key in random.Random(1).sample(sorted(rows, key=str), 4):
        assert rows[key].actual == actual(spark, facts, lookup, *key)


def actual(spark, facts, lookup, state, month_end):
    """A month's sum over the latest landings, row by row."""
    regions = {r.hospital: r.state for r in lookup.collect()}
    newest = {}
    for r in facts.where(F.col("date").startswith(month_end.strftime("%Y-%m-"))).collect():
        try:
            dt.date.fromisoformat(r.date)
        except ValueError:
            continue
        key = (r.date, r.hospital)
        if len(r.date) == 10 and (state is None or regions.get(r.hospital) == state):
            rank = (r.loaded_at, r.daily is not None, r.daily or 0)
            if key not in newest or rank > newest[key]:
                newest[key] = rank
    return sum(rank[2] for rank in newest.values())


def test_forecast_errors_and_silent_regions(spark):
    days = [(f"{2020 + m // 12}-{m % 12 + 1:02}-01", "A", 10 + m % 12, 0, 0, 0, 0) for m in range(48)]
    days += [("2020-01-05", "B", 5, 0, 0, 0, 0), ("2023-12-31", "A", 0, 0, 0, 0, 0), ("2023-05-05", "New", 9, 0, 0, 0, 0)]
    lookup = spark.createDataFrame([("A", "North"), ("B", "South"), ("New", "East")], "hospital string, state string")
    rows = forecast.forecast_backtest(facility_rows(spark, days), lookup)
    assert {(r.state, r.actual, r.last_year) for r in rows.where("month_end = '2023-05-31'").collect()} == {
        (None, 23, 14), ("North", 14, 14), ("South", 0, 0)
    }
    assert {r.forecast for r in rows.where("state = 'South'").collect()} == {0.0}
    errors = {r.state: r for r in forecast.forecast_errors(rows).collect()}
    assert errors[None].last_year_error == 9 and errors["North"].forecast_error < 12


def test_scores_do_not_see_visits_after_the_cutoff(spark, data_dir):
    log = tables.donor_visits(spark, os.path.join(data_dir, "sf0.01"))
    newest = retention.newest_eligible_day(log)
    cutoff = propensity.add_months(newest, -12)
    rows = {r.donor_id: r for r in propensity.return_score_backtest(log).collect()}
    last, back = {}, set()
    for r in retention.eligible_visits(log).select("donor_id", "visit_date").distinct().collect():
        if r.visit_date > cutoff:
            back.add(r.donor_id)
        else:
            last[r.donor_id] = max(last.get(r.donor_id, r.visit_date), r.visit_date)
    active = {d: day for d, day in last.items() if day >= propensity.add_months(cutoff, -12)}
    assert {d: (r.days_since, r.returned) for d, r in rows.items()} == {d: ((cutoff - day).days, d in back) for d, day in active.items()}
    assert all(0 <= r.score <= 1 for r in rows.values())
    # Only the newest day's visits stay after the cutoff.
    fewer = log.where((F.col("visit_date") <= F.lit(cutoff)) | (F.col("visit_date") == F.lit(newest)))
    again = {r.donor_id: r.score for r in propensity.return_score_backtest(fewer).collect()}
    assert again.keys() == rows.keys() and all(abs(again[d] - r.score) < 1e-8 for d, r in rows.items())


def test_every_donor_is_scored_where_nobody_returned(spark):
    day = dt.date(2024, 1, 31)
    log = visits(spark, [("a", 1990, dt.date(2023, 1, 31)), ("b", 1990, dt.date(2022, 1, 31)), ("c", 1990, dt.date(2022, 1, 30)), ("n", 1990, day)])
    rows = {r.donor_id: (r.days_since, r.returned, r.score) for r in propensity.return_score_backtest(log).collect()}
    assert rows.keys() == {"a", "b"} and rows["a"][:2] == (0, False) and 0 < rows["a"][2] < 1
    assert propensity.return_score_backtest(spark.createDataFrame([], VISITS_SCHEMA)).count() == 0


def test_ranking_quality_equals_all_pairs(spark):
    rnd = random.Random(4)
    rows = [(rnd.randrange(40) / 7, rnd.random() < 0.3) for _ in range(400)]
    hits, misses = [s for s, h in rows if h], [s for s, h in rows if not h]
    expected = sum((a > b) + (a == b) / 2 for a in hits for b in misses) / len(hits) / len(misses)
    table = spark.createDataFrame(rows, "score double, hit boolean")
    assert abs(ranking_quality(table, "score", "hit") - expected) < 1e-12
    assert ranking_quality(table.where("hit"), "score", "hit") is None


def test_score_ranks_better_than_chance(spark, data_dir):
    log = tables.donor_visits(spark, os.path.join(data_dir, "sf0.01"))
    quality = {r.ranking: r.quality for r in propensity.return_score_quality(propensity.return_score_backtest(log)).collect()}
    assert quality["score"] > 0.65 and quality["days_since"] > 0.5
