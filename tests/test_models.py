"""The forecast and the propensity model, judged on data held out from their fit."""

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from hemaflow.plans import forecast, propensity, retention
from hemaflow.sources import tables


def test_forecast_back_test_on_held_out_months(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    raw, lookup = tables.facility_daily(spark, base), tables.facility_region(spark, base)
    held_out = forecast.monthly_donation_forecast(raw, lookup, horizon=6, history_end=dt.date(2023, 12, 31))
    assert held_out.count() == 6 * held_out.select("series_type", "series").distinct().count()
    actual = forecast.monthly_series(raw, lookup).where("series_type = 'national'")
    actual = actual.select(
        F.last_day(F.make_date((F.col("month_index") / 12).cast("int"), (F.col("month_index") % 12 + 1).cast("int"), F.lit(1))).alias("month_end"),
        "donations",
    )
    national = held_out.where("series_type = 'national'").join(actual, "month_end")
    errors = [abs(r.forecast - r.donations) / r.donations for r in national.collect()]
    assert len(errors) == 6
    # Monthly national totals are forecast within 10% on average for six unseen months.
    assert sum(errors) / len(errors) < 0.10


def test_forecast_is_empty_without_history(spark):
    empty_facts = spark.createDataFrame([], tables_schema())
    lookup = spark.createDataFrame([], "hospital string, state string")
    assert forecast.monthly_donation_forecast(empty_facts, lookup).count() == 0


def tables_schema():
    from tests.fixtures import FACILITY_SCHEMA

    return FACILITY_SCHEMA


def test_propensity_ranks_held_out_donors(spark, data_dir):
    visits = tables.donor_visits(spark, os.path.join(data_dir, "sf0.01"))
    newest = retention.newest_eligible_day(visits)
    earlier = propensity.add_months(newest, -12)
    # Fit on histories a year older, judge on the later histories and outcomes it never saw.
    train = propensity.training_set(visits.where(F.col("visit_date") <= F.lit(earlier)), earlier)
    test = propensity.training_set(visits, newest)
    model = propensity.fit_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(propensity.score(model, test))
    assert auc > 0.65


def test_propensity_scores_every_active_donor_once(spark, data_dir):
    visits = tables.donor_visits(spark, os.path.join(data_dir, "sf0.01"))
    out = propensity.donor_return_propensity(visits)
    rows = out.collect()
    assert len({r.donor_id for r in rows}) == len(rows) > 0
    assert all(0.0 <= r.propensity <= 1.0 for r in rows)
    assert "00000000" not in {r.donor_id for r in rows}
