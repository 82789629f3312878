"""Propensity of active donors to give again within 12 months.

Features describe each donor's eligible history up to a cutoff day: days
since the last visit, visits in the last 12 and 36 months, all visits,
distinct visit days, days since the first visit and age. A logistic
regression (Spark ML, trained on the cluster) learns from histories cut 12
months before the newest visit day, labelled by whether the donor gave again
in the following 12 months; it then scores histories cut at the newest day.

Only donors who gave within ``active_months`` before a cutoff are trained on
or scored. The placeholder token of unregistered walk-ins is not a person and
is left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemaflow.functions.donors import PLACEHOLDER_DONOR
from hemaflow.operators.frames import empty_like, parts_for
from hemaflow.operators.ranking import ranking_quality
from hemaflow.plans.retention import eligible_visits, newest_eligible_day
from hemaflow.session import cut_lineage

FEATURES = ("recency_days", "visits_12m", "visits_36m", "visits", "visit_days", "tenure_days", "age")
SCORE_SCHEMA = (
    "donor_id string, last_visit date, recency_days int, visits_12m bigint, visits_36m bigint, "
    "visits bigint, propensity double"
)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar months added to a day, clamped to the month's last day (as Spark's add_months)."""
    y, m = divmod(day.year * 12 + day.month - 1 + months, 12)
    last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    return dt.date(y, m + 1, min(day.day, last[m]))


def donor_histories(eligible: DataFrame, cutoffs: dict[str, dt.date], label_window=None, back_after: dt.date | None = None) -> DataFrame:
    """One row per donor with history features as of each named cutoff, from one pass over the visits.

    Visits are first counted per donor and day, so that copies and busy donors
    shrink; every feature is then a conditional aggregate relative to its cutoff
    literal, so any number of cutoffs costs the same two shuffles. Both deal the
    rows out to parts of bounded size before grouping them. With
    ``label_window=(start, end)``, ``label`` is 1.0 when the donor has a visit
    after ``start`` and on or before ``end``. With ``back_after``, ``back`` tells whether
    the donor has a visit after that day; visits without a donor's id are nobody's return.
    """
    parts = parts_for(eligible)
    days = (
        eligible.select("donor_id", "visit_date", "birth_date")
        .repartition(parts, "donor_id", "visit_date")
        .groupBy("donor_id", "visit_date")
        .agg(F.count(F.lit(1)).alias("n"), F.max("birth_date").alias("birth_year"))
    )
    d = F.col("visit_date")
    aggs = []
    for name, cutoff in cutoffs.items():
        c = F.lit(cutoff)
        upto = d <= c
        aggs += [
            F.max(F.when(upto, d)).alias(f"{name}_last_visit"),
            F.min(F.when(upto, d)).alias(f"{name}_first_visit"),
            F.sum(F.when(upto, F.col("n"))).alias(f"{name}_visits"),
            F.count_if(upto).alias(f"{name}_visit_days"),
            F.sum(F.when(upto & (d > F.add_months(c, -12)), F.col("n")).otherwise(0)).alias(f"{name}_visits_12m"),
            F.sum(F.when(upto & (d > F.add_months(c, -36)), F.col("n")).otherwise(0)).alias(f"{name}_visits_36m"),
            F.max(F.when(upto, F.col("birth_year"))).alias(f"{name}_birth_year"),
        ]
    if label_window is not None:
        start, end = label_window
        back = (d > F.lit(start)) & (d <= F.lit(end))
        aggs.append(F.when(F.count_if(back) > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"))
    if back_after is not None:
        aggs.append((F.count_if((d > F.lit(back_after)) & F.col("donor_id").isNotNull()) > 0).alias("back"))
    return days.repartition(parts, "donor_id").groupBy("donor_id").agg(*aggs)


def features_at(histories: DataFrame, name: str, cutoff: dt.date, active_months: int = 24) -> DataFrame:
    """Donors active at the named cutoff (a visit within ``active_months`` before it) with their features."""
    c = F.lit(cutoff)
    def col(field: str):
        return F.col(f"{name}_{field}")

    keep = [field for field in ("label", "back") if field in histories.columns]
    return histories.where(col("last_visit") > F.add_months(c, -active_months)).select(
        "donor_id",
        col("last_visit").alias("last_visit"),
        F.datediff(c, col("last_visit")).cast("int").alias("recency_days"),
        col("visits_12m").cast("bigint").alias("visits_12m"),
        col("visits_36m").cast("bigint").alias("visits_36m"),
        col("visits").cast("bigint").alias("visits"),
        col("visit_days").alias("visit_days"),
        F.datediff(c, col("first_visit")).cast("int").alias("tenure_days"),
        (F.lit(cutoff.year) - col("birth_year")).cast("int").alias("age"),
        *keep,
    )


def _eligible_people(visits: DataFrame) -> DataFrame:
    return eligible_visits(visits).where(F.col("donor_id") != PLACEHOLDER_DONOR)


def training_set(visits: DataFrame, newest: dt.date, horizon_months: int = 12, active_months: int = 24) -> DataFrame:
    """Features at ``newest`` minus the horizon, labelled 1 when the donor gave again within the horizon."""
    cutoff = add_months(newest, -horizon_months)
    histories = donor_histories(_eligible_people(visits), {"train": cutoff}, (cutoff, newest))
    return features_at(histories, "train", cutoff, active_months)


def fit_model(train: DataFrame, max_iter: int = 30, reg: float = 0.01) -> PipelineModel:
    """Features assembled into an L2-regularised logistic regression.

    The regression standardises features internally, so no separate scaling
    pass over the training set is needed.
    """
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg),
    ]
    return Pipeline(stages=stages).fit(train.fillna(0, subset=list(FEATURES)))


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    scored = model.transform(feats.fillna(0, subset=list(FEATURES)))
    return scored.withColumn("propensity", vector_to_array("probability")[1])


def donor_return_propensity(visits: DataFrame, horizon_months: int = 12, active_months: int = 24) -> DataFrame:
    """Score every active donor's chance of giving again within ``horizon_months``.

    One per-donor aggregation yields the training features (as of the newest
    day minus the horizon), their labels and the scoring features (as of the
    newest day).
    """
    spark = visits.sparkSession
    newest = newest_eligible_day(visits)
    if newest is None:
        return empty_like(spark, SCORE_SCHEMA)
    cutoff = add_months(newest, -horizon_months)
    histories = cut_lineage(
        donor_histories(_eligible_people(visits), {"train": cutoff, "now": newest}, (cutoff, newest))
    )
    current = features_at(histories.drop("label"), "now", newest, active_months)
    return scored_by_history(features_at(histories, "train", cutoff, active_months), current).select(
        "donor_id", "last_visit", "recency_days", "visits_12m", "visits_36m", "visits", "propensity"
    )


def scored_by_history(train: DataFrame, current: DataFrame) -> DataFrame:
    """``current`` donors with the ``propensity`` that a model of the labelled ``train`` donors gives them."""
    # Every optimiser iteration passes over the training set: keep it for the fit.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        seen = train.agg(F.count("*").alias("donors"), F.coalesce(F.sum("label"), F.lit(0)).alias("returned")).first()
        if 0 < seen["returned"] < seen["donors"]:
            scored = score(fit_model(train), current)
        else:
            # All or none returned, so histories tell donors apart in nothing: everyone gets the smoothed share.
            scored = current.withColumn("propensity", F.lit((seen["returned"] + 1) / (seen["donors"] + 2)))
    finally:
        train.unpersist()
    return scored


def return_score_backtest(visits: DataFrame, horizon_months: int = 12) -> DataFrame:
    """The score as it would have been a year ago, beside who really came back since.

    One row per donor with an eligible visit in the ``horizon_months`` up to the cutoff, which lies as
    many months before the newest eligible day: ``donor_id``, ``days_since`` the last visit up to the cutoff, ``returned``
    and ``score``. Training and scoring only see visits up to the cutoff. The placeholder donor is
    scored like any donor, but the model doesn't learn from it.
    """
    newest = newest_eligible_day(visits)
    if newest is None:
        return empty_like(visits.sparkSession, "donor_id string, days_since int, returned boolean, score double")
    cutoff = add_months(newest, -horizon_months)
    earlier = add_months(cutoff, -horizon_months)
    # Who came back is counted with the histories: a join of all donors would sort them in ever larger tasks.
    histories = cut_lineage(donor_histories(eligible_visits(visits), {"train": earlier, "now": cutoff}, (earlier, cutoff), cutoff))
    train = features_at(histories.drop("back").where(F.col("donor_id") != PLACEHOLDER_DONOR), "train", earlier)
    current = features_at(histories.drop("label"), "now", cutoff).where(F.col("last_visit") >= F.lit(earlier))
    return scored_by_history(train, current).select(
        "donor_id",
        F.col("recency_days").alias("days_since"),
        F.col("back").alias("returned"),
        # Sums in another order change the last digits, which say nothing.
        F.round("propensity", 9).alias("score"),
    )


def return_score_quality(backtest: DataFrame) -> DataFrame:
    """How well the score, and the days since the last visit alone, rank the donors who returned: one row each.

    ``quality`` is the chance that a returned donor ranks above another one; more recent visits rank higher.
    """
    backtest = cut_lineage(backtest)
    rankings = {"score": F.col("score"), "days_since": -F.col("days_since")}
    rows = [(name, ranking_quality(backtest, ranking, "returned")) for name, ranking in rankings.items()]
    return backtest.sparkSession.createDataFrame(rows, "ranking string, quality double")
