"""Monthly donation forecast, national and per region, from the daily history.

Each series (the nation and every mapped region) is summed per calendar month
over current facility rows. The newest month is left out unless the history
reaches its last day, so a partial month does not drag the forecast down. The
model is classical decomposition written as aggregations:

* seasonal index of each calendar month: the series' mean in that month over
  the last ``season_years`` years, divided by its overall mean there;
* level: mean of the deseasonalised series over the last 12 months, centred
  5.5 months before the last month;
* trend: least-squares slope (``regr_slope``) of the deseasonalised series
  over the last ``trend_months`` months, damped by ``damping`` per month.

The forecast for ``h`` months ahead is ``(level + trend * sum(damping^k, k=1..h+5.5)) * index``,
never below zero. All work is on one row per series and month, which the
calendar and the number of regions bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemaflow.operators.frames import empty_like
from hemaflow.operators.lookup import attach_region
from hemaflow.plans.facility import add0, current_rows, newest_day
from hemaflow.session import cut_lineage

FORECAST_SCHEMA = (
    "series_type string, series string, month_end date, horizon int, forecast double, "
    "level double, trend double, seasonal_index double"
)


def monthly_series(raw: DataFrame, lookup: DataFrame, last_day: dt.date | None = None) -> DataFrame:
    """Monthly donation totals per series: ``series_type``, ``series``, ``month_index``, ``donations``.

    ``last_day`` limits the history (for back-testing); months after it are dropped.
    """
    rows = current_rows(raw, ("daily",), last=last_day)
    per_facility = rows.groupBy("hospital", F.trunc("date", "month").alias("month")).agg(add0("daily").alias("d"))
    mapped = attach_region(per_facility, lookup, "left")
    regional = mapped.where(F.col("state").isNotNull()).groupBy("state", "month").agg(F.sum("d").alias("donations"))
    national = mapped.groupBy("month").agg(F.sum("d").alias("donations"))
    both = regional.select(F.lit("region").alias("series_type"), F.col("state").alias("series"), "month", "donations").unionByName(
        national.select(F.lit("national").alias("series_type"), F.lit(None).cast("string").alias("series"), "month", "donations")
    )
    return both.withColumn("month_index", F.year("month") * 12 + F.month("month") - 1).select(
        "series_type", "series", "month_index", F.col("donations").cast("double").alias("donations")
    )


def monthly_donation_forecast(
    raw: DataFrame,
    lookup: DataFrame,
    horizon: int = 6,
    history_end: dt.date | None = None,
    season_years: int = 3,
    trend_months: int = 24,
    damping: float = 0.95,
) -> DataFrame:
    """Forecast monthly donations ``horizon`` months past the history, nationally and per region."""
    spark = raw.sparkSession
    newest = newest_day(raw) if history_end is None else history_end
    if newest is None:
        return empty_like(spark, FORECAST_SCHEMA)
    month_end = (newest.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    last_full = newest.year * 12 + newest.month - 1 - (0 if newest == month_end else 1)
    series = monthly_series(raw, lookup, newest).where(F.col("month_index") <= last_full)
    # The national series has a null name, so series are joined on one non-null key.
    series = series.withColumn("_key", F.concat_ws(":", "series_type", F.coalesce("series", F.lit(""))))
    recent = series.where(F.col("month_index") > last_full - 12 * season_years)
    overall = recent.groupBy("_key").agg(F.avg("donations").alias("mean"))
    season = (
        recent.groupBy("_key", (F.col("month_index") % 12).alias("calendar_month"))
        .agg(F.avg("donations").alias("m"))
        .join(overall, "_key")
        .select("_key", "calendar_month", F.coalesce(F.try_divide("m", "mean"), F.lit(1.0)).alias("seasonal_index"))
    )
    deseason = (
        series.where(F.col("month_index") > last_full - trend_months)
        .withColumn("calendar_month", F.col("month_index") % 12)
        .join(season, ["_key", "calendar_month"], "left")
        .select(
            "_key",
            "series_type",
            "series",
            "month_index",
            F.coalesce(F.try_divide("donations", "seasonal_index"), F.col("donations")).alias("d"),
        )
    )
    fit = deseason.groupBy("_key", "series_type", "series").agg(
        F.avg(F.when(F.col("month_index") > last_full - 12, F.col("d"))).alias("level"),
        F.coalesce(F.regr_slope("d", "month_index"), F.lit(0.0)).alias("trend"),
    )
    ahead = (
        fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("month_index", F.lit(last_full) + F.col("horizon"))
        .withColumn("calendar_month", F.col("month_index") % 12)
    )
    # Damped trend from the level's centre (5.5 months back) to h months ahead.
    reach = F.aggregate(
        F.sequence(F.lit(1), F.col("horizon") + F.lit(5)),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(damping), k),
    ) + F.lit(0.5) * F.pow(F.lit(damping), F.col("horizon") + F.lit(6))
    out = ahead.join(season, ["_key", "calendar_month"], "left").withColumn(
        "seasonal_index", F.coalesce(F.col("seasonal_index"), F.lit(1.0))
    )
    month_start = F.make_date((F.col("month_index") / 12).cast("int"), (F.col("month_index") % 12 + 1).cast("int"), F.lit(1))
    return out.select(
        "series_type",
        "series",
        F.last_day(month_start).alias("month_end"),
        "horizon",
        F.greatest(F.lit(0.0), (F.col("level") + F.col("trend") * reach) * F.col("seasonal_index")).alias("forecast"),
        "level",
        "trend",
        "seasonal_index",
    )


BACKTEST_SCHEMA = "state string, month_end date, actual bigint, last_year bigint, forecast double"


def forecast_backtest(raw: DataFrame, lookup: DataFrame, months: int = 12) -> DataFrame:
    """The forecast of the newest complete months, made without them, beside the counts and those a year earlier.

    One row per series and month, for the nation (null ``state``) and every region with counts before
    those months. Months without counts are 0, and so is the forecast of a region long silent.
    """
    spark = raw.sparkSession
    newest = newest_day(raw)
    if newest is None:
        return empty_like(spark, BACKTEST_SCHEMA)
    complete = (newest + dt.timedelta(days=1)).replace(day=1)  # the day after the newest complete month
    first = complete.year * 12 + complete.month - 1 - months
    history_end = dt.date(first // 12, first % 12 + 1, 1) - dt.timedelta(days=1)

    sums = cut_lineage(monthly_series(raw, lookup).withColumnRenamed("series", "state"))
    series = sums.where(F.col("month_index") < first).select("series_type", "state").distinct()
    held_out = series.withColumn("month_index", F.explode(F.sequence(F.lit(first), F.lit(first + months - 1))))
    predicted = monthly_donation_forecast(raw, lookup, months, history_end).select(
        "series_type", F.col("series").alias("state"), (F.lit(first - 1) + F.col("horizon")).alias("month_index"), "forecast"
    )

    def counted(months_later: int, name: str) -> DataFrame:
        return sums.select("series_type", "state", (F.col("month_index") + months_later).alias("month_index"), F.col("donations").alias(name))

    rows = held_out
    for part in (counted(0, "actual"), counted(12, "last_year"), predicted):
        part = part.withColumnsRenamed({"series_type": "_type", "state": "_state", "month_index": "_month"})
        same = (F.col("series_type") == F.col("_type")) & (F.col("month_index") == F.col("_month")) & F.col("state").eqNullSafe(F.col("_state"))
        rows = rows.join(part, same, "left").drop("_type", "_state", "_month")
    month_start = F.make_date((F.col("month_index") / 12).cast("int"), (F.col("month_index") % 12 + 1).cast("int"), F.lit(1))
    return rows.select(
        "state",
        F.last_day(month_start).alias("month_end"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"),
        F.coalesce("last_year", F.lit(0)).cast("bigint").alias("last_year"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
    )


def forecast_errors(backtest: DataFrame) -> DataFrame:
    """Per series the summed absolute errors of the forecast and of last year's counts, and the counts themselves."""
    return backtest.groupBy("state").agg(
        F.sum("actual").alias("actual"),
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.sum(F.abs(F.col("last_year") - F.col("actual"))).cast("bigint").alias("last_year_error"),
    )
