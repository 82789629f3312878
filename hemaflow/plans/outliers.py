"""Daily facility counts that neither the facility's habits nor the day explain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemaflow.plans.facility import CURRENT_ROWS_SQL, current_rows
from hemaflow.session import cut_lineage


def _median(values: Column) -> Column:
    """The median of a short array."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def unusual_daily_counts(
    raw: DataFrame, around_days: int = 28, least_days: int = 5, limit: float = 8.0, least_spread: float = 1.0
) -> DataFrame:
    """Current counts further from the expected one than ``limit`` times the facility's usual distance.

    A day is first compared with the same weekday in the weeks around it (``typical``). What all facilities share
    on a date, such as a holiday's low counts, is taken out by the date's median share of the typical
    count. Medians keep the errors that are looked for out of what is expected. Days with fewer than ``least_days``
    such weekdays, or with nothing typical, can't be judged.
    """
    rows = current_rows(raw, ("daily",)).where("daily is not null").select("date", "hospital", "daily")
    # A window holds one row a week.
    weeks = (
        Window.partitionBy("hospital", F.dayofweek("date"))
        .orderBy(F.datediff("date", F.lit("1970-01-01").cast("date")))
        .rangeBetween(-around_days, around_days)
    )
    near = rows.withColumn("near", F.collect_list("daily").over(weeks)).where(F.size("near") >= least_days)
    judged = cut_lineage(near.select("date", "hospital", "daily", _median(F.col("near")).alias("typical")).where("typical > 0"))
    levels = judged.groupBy("date").agg(F.median(F.col("daily") / F.col("typical")).alias("level"))
    expected = judged.join(levels, "date").select("date", "hospital", "daily", (F.col("typical") * F.col("level")).alias("expected"))
    distance = F.abs(F.col("daily") - F.col("expected"))
    spreads = expected.groupBy("hospital").agg(F.greatest(F.median(distance), F.lit(least_spread)).alias("spread"))
    return expected.join(spreads, "hospital").where(distance > limit * F.col("spread")).select("date", "hospital", "daily", "expected", "spread")


UNUSUAL_DAILY_COUNTS_SQL = f"""WITH {CURRENT_ROWS_SQL},
near AS (SELECT date, hospital, daily, count(*) OVER w AS weeks, median(daily) OVER w AS typical
         FROM current_rows WHERE daily IS NOT NULL
         WINDOW w AS (PARTITION BY hospital, dayofweek(date) ORDER BY date
                      RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 28 DAYS FOLLOWING)),
judged AS (SELECT * FROM near WHERE weeks >= 5 AND typical > 0),
expected AS (SELECT date, hospital, daily, typical * median(daily / typical) OVER (PARTITION BY date) AS expected FROM judged),
spread AS (SELECT *, greatest(1.0, median(abs(daily - expected)) OVER (PARTITION BY hospital)) AS spread FROM expected)
SELECT date, hospital, daily, expected, CAST(spread AS DOUBLE) AS spread FROM spread WHERE abs(daily - expected) > 8 * spread"""
