"""How long donors take to come back, and how many different donors any span of days had."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemaflow.plans.retention import ELIGIBLE_SQL, donor_days

#: Size of the donor sketches: 2^14 counters of a byte, for a standard error of 0.8%.
SKETCH_SIZE = 14


def time_to_next_donation(visits: DataFrame) -> DataFrame:
    """The estimated share of donors back so many days after a donation, for first and for later ones.

    Donors who haven't come back count as waiting until the newest day, so recent donations don't make
    the return look slower than it is (a Kaplan-Meier estimate). One row per group and length at which a
    wait ended: ``waiting`` of at least that length, ``returned`` after exactly that length, and
    ``returned_pct``. Waits are counted by length first; the windows run over one row per length.
    """
    donor = Window.partitionBy("donor_id").orderBy("visit_date")
    waits = donor_days(visits).select(
        "visit_date",
        F.lead("visit_date").over(donor).alias("next"),
        F.when(F.row_number().over(donor) == 1, "first").otherwise("later").alias("visit_group"),
    )
    ended = F.count("next")
    newest = donor_days(visits).agg(F.max("visit_date").alias("newest"))
    open_ = waits.where("next is null").groupBy("visit_group", "visit_date").agg(F.count("*").alias("open"))
    by_length = (
        waits.where("next is not null")
        .groupBy("visit_group", F.datediff("next", "visit_date").alias("days"))
        .agg(ended.alias("returned"), F.lit(0).cast("bigint").alias("open"))
        # One row holds the newest day.
        .unionByName(
            open_.join(F.broadcast(newest), F.col("visit_date") <= F.col("newest")).select(
                "visit_group", F.datediff("newest", "visit_date").alias("days"), F.lit(0).cast("bigint").alias("returned"), "open"
            )
        )
        .groupBy("visit_group", "days")
        .agg(F.sum("returned").alias("returned"), F.sum("open").alias("open"))
    )
    group = Window.partitionBy("visit_group")
    at_least = group.orderBy(F.desc("days"))
    counted = by_length.withColumn("waiting", F.sum(F.col("returned") + F.col("open")).over(at_least)).where("returned > 0")
    still_away = F.product(1 - F.col("returned") / F.col("waiting")).over(group.orderBy("days"))
    return counted.select("visit_group", "days", "waiting", "returned", (100 * (1 - still_away)).alias("returned_pct"))


def write_daily_donors(visits: DataFrame, path: str) -> DataFrame:
    """Write one row per day with its visits and a sketch of its donors, and return that table.

    A sketch takes 16 KB at most however many donors a day has, and sketches can be merged: the table
    answers any span of days. Columns: ``visit_date``, ``visits`` and ``donors``.
    """
    daily = visits.groupBy("visit_date").agg(
        F.count("*").alias("visits"), F.hll_sketch_agg("donor_id", F.lit(SKETCH_SIZE)).alias("donors")
    )
    daily.write.mode("overwrite").parquet(path)
    return visits.sparkSession.read.parquet(path)


def donors_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Visits and estimated distinct donors from ``first`` to ``last``, from the daily table: one row."""
    span = daily.where(F.col("visit_date").between(F.lit(first), F.lit(last)))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("donors")).cast("double")
    return span.agg(F.coalesce(F.sum("visits"), F.lit(0)).alias("visits"), F.coalesce(estimate, F.lit(0.0)).alias("donors_estimate"))


def distinct_donors_by_span(daily: DataFrame) -> DataFrame:
    """Visits and estimated distinct donors of every span of whole months, from the daily table.

    Days are merged into months first. Each month then adds the months after it one by one, so a span costs
    one merge. The calendar bounds the rows.
    """
    month = F.trunc("visit_date", "month").alias("month")
    merged = F.hll_union_agg("donors").alias("donors")
    months = daily.groupBy(month).agg(F.sum("visits").alias("visits"), merged)
    ends = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    spine = ends.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    later = Window.orderBy("month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    from_month = spine.join(months, "month", "left").select(
        F.col("month").alias("from_month"), F.collect_list(F.struct("month", "visits", "donors")).over(later).alias("months")
    )
    nothing = F.struct(F.lit(0).cast("bigint").alias("visits"), F.lit(None).cast("binary").alias("donors"))
    spans = F.array().cast("array<struct<to_month: date, visits: bigint, donors_estimate: double>>")

    def add(state, month):
        visits = state["sum"]["visits"] + F.coalesce(month["visits"], F.lit(0))
        donors = F.coalesce(F.hll_union(state["sum"]["donors"], month["donors"]), state["sum"]["donors"], month["donors"])
        estimate = F.coalesce(F.hll_sketch_estimate(donors).cast("double"), F.lit(0.0))
        span = F.struct(month["month"].alias("to_month"), visits.alias("visits"), estimate.alias("donors_estimate"))
        return F.struct(F.struct(visits.alias("visits"), donors.alias("donors")).alias("sum"), F.concat(state["spans"], F.array(span)).alias("spans"))

    found = F.aggregate("months", F.struct(nothing.alias("sum"), spans.alias("spans")), add, lambda state: state["spans"])
    return from_month.select("from_month", F.inline(found))


TIME_TO_NEXT_DONATION_SQL = f"""WITH {ELIGIBLE_SQL},
days AS (SELECT DISTINCT donor_id, visit_date FROM eligible),
waits AS (SELECT lead(visit_date) OVER d AS next, visit_date,
                 CASE WHEN row_number() OVER d = 1 THEN 'first' ELSE 'later' END AS visit_group
          FROM days WINDOW d AS (PARTITION BY donor_id ORDER BY visit_date)),
lengths AS (SELECT visit_group, next IS NOT NULL AS ended,
                   date_diff('day', visit_date, coalesce(next, (SELECT max(visit_date) FROM days))) AS days FROM waits),
ends AS (SELECT visit_group, days, count(*) AS returned FROM lengths WHERE ended GROUP BY ALL),
risk AS (SELECT e.visit_group, e.days, e.returned,
                (SELECT count(*) FROM lengths l WHERE l.visit_group = e.visit_group AND l.days >= e.days) AS waiting FROM ends e)
SELECT visit_group, CAST(days AS INTEGER) AS days, waiting, returned,
       100 * (1 - product(1 - returned / waiting) OVER (PARTITION BY visit_group ORDER BY days)) AS returned_pct
FROM risk"""
