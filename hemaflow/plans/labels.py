"""Value labels and dated titles of the published charts, as text for any drawing tool."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemaflow.functions.numbers import one_decimal_text
from hemaflow.plans.facility import newest_day
from hemaflow.plans.regions import TRAILING_DAYS
from hemaflow.plans.retention import newest_eligible_day, retention_breakdown
from hemaflow.plans.trends import AVERAGED_MEASURES, recent_monthly_sums


def _titles(raw: DataFrame, visits: DataFrame) -> DataFrame:
    """The map's window and the cross-tab's title; a source without days has none."""
    rows, counted, visited = [], newest_day(raw), newest_eligible_day(visits)
    if counted:
        rows.append(("region_map_table", "window", f"({counted - dt.timedelta(days=TRAILING_DAYS)}) - ({counted})"))
    if visited:
        rows.append(("latest_day_crosstab", "title", f"{visited:%d-%m-%Y} Donation Frequency by Age & Donor Group"))
    return raw.sparkSession.createDataFrame(rows, "chart string, item string, text string")


def _monthly_means(raw: DataFrame) -> DataFrame:
    texts = [
        F.struct(F.concat_ws(" ", "month_end", F.lit(c)).alias("item"), one_decimal_text(c, "dates").alias("text"))
        for c in AVERAGED_MEASURES
    ]
    return recent_monthly_sums(raw).select(F.lit("monthly_daily_average").alias("chart"), F.inline(F.array(*texts)))


def _retention_labels(visits: DataFrame) -> DataFrame:
    """Every band and segment with its percentage; the band of one-time donors stays blank."""
    breakdown = retention_breakdown(visits)
    everyone = F.sum("donors").over(Window.partitionBy())
    bands = breakdown.withColumn("everyone", everyone)

    def label(name, part: str, whole: str):
        return F.concat(name, F.lit(" ("), one_decimal_text(part, whole, 100), F.lit("%)"))

    once, band = F.col("band_order") == 1, F.regexp_replace("band", " Donations$", "")
    by_band = bands.select(
        F.when(once, "1").otherwise(band).alias("item"),
        F.when(once, "").otherwise(label(band, "donors", "segment_donors")).alias("text"),
    )
    by_segment = bands.where("band_order <= 2").select(
        F.col("segment").alias("item"), label(F.col("segment"), "segment_donors", "everyone").alias("text")
    )
    return by_band.union(by_segment).select(F.lit("retention_breakdown").alias("chart"), "item", "text")


def chart_texts(raw: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per text (chart, item, text); a number that is missing gives a null text."""
    return reduce(DataFrame.unionByName, [_titles(raw, visits), _monthly_means(raw), _retention_labels(visits)])
