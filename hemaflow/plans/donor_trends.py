"""How the donor base develops: repeat donors month by month, and the ages of new donors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemaflow.functions.bands import AGE_BANDS, FREQUENCY_BANDS, FREQUENCY_COLUMNS
from hemaflow.functions.numbers import percent
from hemaflow.operators.frames import empty_like, parts_for
from hemaflow.plans.retention import ELIGIBLE_SQL, eligible_visits
from hemaflow.plans.trends import month_spine

RETENTION_TREND_SCHEMA = (
    "month_end date, " + ", ".join(f"{c} bigint" for c in FREQUENCY_COLUMNS) + ", donors bigint, repeater_pct double"
)


def retention_trend(visits: DataFrame) -> DataFrame:
    """Donors by frequency band at the end of every month, counting the visits up to then.

    A donor enters a band in the month in which its running count reaches the
    band's lower edge. Those entries are summed per month, so the running
    totals pass over one row per calendar month.
    """
    eligible = eligible_visits(visits)
    span = eligible.agg(F.min("visit_date").alias("first"), F.max("visit_date").alias("last")).first()
    if span["first"] is None:
        return empty_like(visits.sparkSession, RETENTION_TREND_SCHEMA)
    per_month = eligible.groupBy("donor_id", F.last_day("visit_date").alias("month_end")).agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("donor_id").orderBy("month_end"))
    counted = per_month.withColumn("total", so_far).withColumn("before", F.col("total") - F.col("n"))
    edges = FREQUENCY_BANDS.edges
    entries = counted.groupBy("month_end").agg(
        *[F.count_if((F.col("before") < e) & (F.col("total") >= e)).alias(f"from_{e}") for e in edges]
    )
    by_month = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    months = month_spine(visits.sparkSession, span["first"].replace(day=1), span["last"].replace(day=1))
    reached = months.join(entries, "month_end", "left").select(
        "month_end", *[F.coalesce(F.sum(f"from_{e}").over(by_month), F.lit(0)).alias(f"from_{e}") for e in edges]
    )
    above = [*(F.col(f"from_{e}") for e in edges[1:]), F.lit(0)]
    return reached.select(
        "month_end",
        *[(F.col(f"from_{e}") - more).cast("bigint").alias(c) for e, more, c in zip(edges, above, FREQUENCY_COLUMNS, strict=True)],
        F.col(f"from_{edges[0]}").alias("donors"),
        percent(f"from_{edges[1]}", f"from_{edges[0]}").alias("repeater_pct"),
    )


def first_visits(visits: DataFrame) -> DataFrame:
    """Per donor the ``day`` of the first eligible visit and the smallest ``age`` recorded on it."""
    eligible = eligible_visits(visits).select("donor_id", "visit_date", "donor_age")
    parts = parts_for(eligible)
    by_day = eligible.repartition(parts, "donor_id", "visit_date")
    # Copies and busy donors shrink to one row per day before the first day is picked.
    days = by_day.groupBy("donor_id", "visit_date").agg(F.min("donor_age").alias("age"))
    by_donor = days.repartition(parts, "donor_id").groupBy("donor_id")
    return by_donor.agg(F.min("visit_date").alias("day"), F.min_by("age", "visit_date").alias("age"))


def new_donor_age_trend(visits: DataFrame) -> DataFrame:
    """First-time donors per calendar year and age band, by their age at the first eligible visit."""
    counts = (
        first_visits(visits)
        .select(F.year("day").alias("year"), AGE_BANDS.ordinal("age").alias("age_order"))
        .where("age_order is not null")
        .groupBy("year", "age_order")
        .agg(F.count(F.lit(1)).alias("new_donors"))
    )
    orders = F.explode(F.sequence(F.lit(1), F.lit(len(AGE_BANDS.labels))))
    all_bands = counts.select("year").distinct().select("year", orders.alias("age_order"))
    return (
        all_bands.join(counts, ["year", "age_order"], "left")
        .fillna(0, subset=["new_donors"])
        .select(
            "year",
            AGE_BANDS.label("age_order").alias("age_band"),
            "age_order",
            "new_donors",
            percent("new_donors", F.sum("new_donors").over(Window.partitionBy("year"))).alias("pct_of_year"),
        )
    )


# --- DuckDB statements of the same reports, checked by the tests ---------------

RETENTION_TREND_SQL = f"""WITH {ELIGIBLE_SQL},
m AS (
    SELECT last_day(CAST(s AS DATE)) AS month_end FROM (
        SELECT unnest(generate_series(date_trunc('month', min(visit_date)), date_trunc('month', max(visit_date)), INTERVAL 1 MONTH)) AS s
        FROM eligible
    )
),
v AS (SELECT donor_id, last_day(visit_date) AS month, count(*) AS n FROM eligible GROUP BY 1, 2),
c AS (SELECT m.month_end, v.donor_id, sum(v.n) AS n FROM m JOIN v ON v.month <= m.month_end GROUP BY 1, 2)
SELECT month_end, count(*) FILTER (n = 1), count(*) FILTER (n BETWEEN 2 AND 3), count(*) FILTER (n BETWEEN 4 AND 6),
       count(*) FILTER (n >= 7), count(*) AS donors, count(*) FILTER (n >= 2) / count(*) * 100 AS repeater_pct
FROM c GROUP BY month_end"""

_BANDS_SQL = ", ".join(f"({i}, '{label}')" for i, label in enumerate(AGE_BANDS.labels, start=1))
_EDGES_SQL = ", ".join(str(e) for e in AGE_BANDS.edges[:-1])

NEW_DONOR_AGE_TREND_SQL = f"""WITH {ELIGIBLE_SQL},
f AS (
    SELECT year(visit_date) AS year, len(list_filter([{_EDGES_SQL}], lambda x: x < donor_age)) AS age_order FROM (
        SELECT *, row_number() OVER (PARTITION BY donor_id ORDER BY visit_date, donor_age) AS r FROM eligible
    ) WHERE r = 1
),
b(age_order, age_band) AS (VALUES {_BANDS_SQL}),
y AS (SELECT year, count(*) AS total FROM f WHERE age_order > 0 GROUP BY year)
SELECT CAST(y.year AS INTEGER), b.age_band, b.age_order, count(f.year) AS new_donors, count(f.year) / y.total * 100 AS pct_of_year
FROM y CROSS JOIN b LEFT JOIN f ON f.year = y.year AND f.age_order = b.age_order GROUP BY y.year, b.age_band, b.age_order, y.total"""
