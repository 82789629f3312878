"""Comparisons of the counts: with residents, with returning donors, with the visit log and with their own revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemaflow.functions.numbers import percent
from hemaflow.operators.latest import latest_per_key
from hemaflow.operators.lookup import attach_region
from hemaflow.plans.facility import CURRENT_ROWS_SQL, add0, current_rows, valid_rows
from hemaflow.plans.regions import yearly_region_totals

DONOR_KINDS = ("donations_new", "donations_regular", "donations_irregular")


def region_donation_rates(raw: DataFrame, lookup: DataFrame, population: DataFrame) -> DataFrame:
    """Donations per 1,000 residents per region and calendar year.

    The residents are those of the newest estimate for that year or the last
    one before it. A region without an estimate keeps its row with null rates.
    """
    totals = yearly_region_totals(raw, lookup).select("state", "year", "total_donation")
    estimates = population.where("population > 0").select(
        F.col("state").alias("_state"), F.struct("year", "estimate_id", "population").alias("estimate")
    )
    fits = (F.col("state") == F.col("_state")) & (F.col("estimate.year") <= F.col("year"))
    return (
        totals.join(estimates, fits, "left")
        .groupBy("state", "year", "total_donation")
        .agg(F.max("estimate").alias("estimate"))
        .select(
            "state",
            "year",
            "total_donation",
            F.col("estimate.population").alias("population"),
            F.col("estimate.year").alias("population_year"),
            (F.col("total_donation") / F.col("estimate.population") * 1000).alias("rate_per_1000"),
        )
    )


def region_returning_share(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Share of each region's monthly donations that came from returning donors, where their kinds were counted."""
    counted = current_rows(raw, DONOR_KINDS).where(F.coalesce(*DONOR_KINDS).isNotNull())
    per_facility = counted.groupBy("hospital", F.last_day("date").alias("month_end")).agg(
        *[add0(c).alias(c) for c in DONOR_KINDS]
    )
    returning = F.col("donations_regular") + F.col("donations_irregular")
    return (
        attach_region(per_facility, lookup, "inner")
        .groupBy("state", "month_end")
        .agg(*[F.sum(c).alias(c) for c in DONOR_KINDS])
        .withColumn("returning_pct", percent(returning, returning + F.col("donations_new")))
    )


def source_reconciliation(raw: DataFrame, visits: DataFrame) -> DataFrame:
    """National facility counts beside the number of logged visits, for every day that either source has."""
    counted = current_rows(raw, ("daily",)).groupBy("date").agg(add0("daily").alias("facility_total"))
    logged = visits.groupBy(F.col("visit_date").alias("date")).agg(F.count(F.lit(1)).alias("visits"))
    return counted.join(logged, "date", "full").select(
        "date", "facility_total", "visits", (F.col("visits") - F.col("facility_total")).alias("difference")
    )


def count_completeness(raw: DataFrame) -> DataFrame:
    """How much of a day's final count is known so many days later, over the days old enough to tell.

    Every landing changes the known total from its delay on, and every day
    leaves both totals at delays that it has not reached yet. The changes are
    summed per delay first, so the running totals pass over one row per delay.
    """
    landed = valid_rows(raw, ("daily",)).withColumn("landed", F.to_date("loaded_at"))
    landed = landed.withColumn("delay", F.datediff("landed", "date"))
    newest = landed.agg(F.max("landed")).first()[0]
    versions = latest_per_key(landed, ("date", "hospital", "delay"), "loaded_at", tie_break=("daily",))
    by_landing = Window.partitionBy("date", "hospital").orderBy("delay")
    count = F.coalesce("daily", F.lit(0))
    steps = versions.select(
        "delay",
        (count - F.coalesce(F.lag(count).over(by_landing), F.lit(0))).alias("step"),
        F.when(F.lead("delay").over(by_landing).isNull(), count).otherwise(0).alias("final"),
        # The first delay that this day has not reached.
        (F.datediff(F.lit(newest), "date") + 1).alias("unreached"),
    )

    def change(days_after: str, known, gone):
        return F.struct(F.col(days_after).alias("days_after"), known.alias("known"), gone.alias("gone"))

    nothing = F.lit(0).cast("bigint")
    both = F.array(change("delay", F.col("step"), nothing), change("unreached", -F.col("final"), F.col("final")))
    changes = steps.select("delay", F.inline(both)).withColumn("occurs", F.col("days_after") == F.col("delay"))
    per_delay = changes.groupBy("days_after").agg(
        F.sum("known").alias("known"), F.sum("gone").alias("gone"), F.max("occurs").alias("occurs")
    )
    by_delay = Window.orderBy("days_after")
    return (
        per_delay.select(
            "days_after",
            F.sum("known").over(by_delay).alias("known_total"),
            F.coalesce(F.sum("gone").over(by_delay.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("final_total"),
            "occurs",
        )
        .where("occurs")
        .select("days_after", "known_total", "final_total", percent("known_total", "final_total").alias("known_pct"))
    )


# --- DuckDB statements of the same reports, checked by the tests ---------------

REGION_DONATION_RATES_SQL = f"""WITH {CURRENT_ROWS_SQL},
t AS (
    SELECT l.state, CAST(year(c.date) AS INTEGER) AS year, CAST(sum(coalesce(c.daily, 0)) AS BIGINT) AS total_donation
    FROM current_rows c JOIN facility_region l ON c.hospital = l.hospital GROUP BY 1, 2
)
SELECT t.*, p.population, p.year AS population_year, t.total_donation / p.population * 1000 AS rate_per_1000
FROM t LEFT JOIN LATERAL (
    SELECT population, year FROM region_population p
    WHERE p.state = t.state AND p.year <= t.year AND p.population > 0 ORDER BY p.year DESC, p.estimate_id DESC LIMIT 1
) p ON true"""

REGION_RETURNING_SHARE_SQL = f"""WITH {CURRENT_ROWS_SQL},
t AS (
    SELECT l.state, last_day(c.date) AS month_end, CAST(sum(coalesce(donations_new, 0)) AS BIGINT) AS a,
           CAST(sum(coalesce(donations_regular, 0)) AS BIGINT) AS b, CAST(sum(coalesce(donations_irregular, 0)) AS BIGINT) AS c
    FROM current_rows c JOIN facility_region l ON c.hospital = l.hospital
    WHERE NOT (donations_new IS NULL AND donations_regular IS NULL AND donations_irregular IS NULL) GROUP BY 1, 2
)
SELECT *, CASE WHEN a + b + c <> 0 THEN (b + c) / (a + b + c) * 100 END AS returning_pct FROM t"""

SOURCE_RECONCILIATION_SQL = f"""WITH {CURRENT_ROWS_SQL},
f AS (SELECT date, CAST(sum(coalesce(daily, 0)) AS BIGINT) AS facility_total FROM current_rows GROUP BY date),
v AS (SELECT visit_date AS date, count(*) AS visits FROM donor_visits GROUP BY 1)
SELECT coalesce(f.date, v.date) AS date, facility_total, visits, visits - facility_total AS difference
FROM f FULL JOIN v ON f.date = v.date"""

COUNT_COMPLETENESS_SQL = f"""WITH {CURRENT_ROWS_SQL},
r AS (
    SELECT day, hospital, loaded_at, coalesce(daily, 0) AS n, date_diff('day', day, CAST(loaded_at AS DATE)) AS delay
    FROM valid WHERE day IS NOT NULL
),
d AS (SELECT DISTINCT delay, (SELECT max(CAST(loaded_at AS DATE)) FROM r) AS newest FROM r),
k AS (
    SELECT d.delay AS days_after, r.day, r.hospital, arg_max(n, (loaded_at, n)) AS final,
           coalesce(arg_max(n, (loaded_at, n)) FILTER (r.delay <= d.delay), 0) AS known
    FROM d JOIN r ON r.day <= d.newest - CAST(d.delay AS INTEGER) GROUP BY 1, 2, 3
)
SELECT CAST(days_after AS INTEGER), CAST(sum(known) AS BIGINT) AS known_total, CAST(sum(final) AS BIGINT) AS final_total,
       CASE WHEN sum(final) <> 0 THEN sum(known) / sum(final) * 100 END AS known_pct
FROM k GROUP BY days_after"""
