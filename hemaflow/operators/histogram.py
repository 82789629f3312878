"""Equal-width histograms over a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTOGRAM_SCHEMA = "bin int, lower double, upper double, rows bigint"


def equal_width_histogram(df: DataFrame, column: str, bins: int, count_name: str = "rows") -> DataFrame:
    """Count rows of ``column`` in ``bins`` equal-width bins spanning its observed range.

    Bin ``i`` (1-based) covers ``[lo + (i - 1) w, lo + i w)`` with
    ``w = (hi - lo) / bins``; the last bin also takes ``hi``. When every value
    is equal the range is widened by 0.5 on each side. Nulls are not counted.
    Every bin is returned, empty ones with 0; no rows when there is no value.
    The range is one aggregate; binning is a per-row expression and one
    grouped count, so only ``bins`` rows are shuffled per task.
    """
    spark = df.sparkSession
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA.replace(" rows ", f" {count_name} "))
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    lo_lit, w_lit = F.lit(lo), F.lit(width)
    v = F.col("v")
    guess = F.least(F.greatest(F.floor((v - lo_lit) / w_lit) + 1, F.lit(1)), F.lit(bins))
    # Floating-point division can land a value next to an edge; compare with the edges themselves.
    exact = (
        F.when((guess > 1) & (v < lo_lit + (guess - 1) * w_lit), guess - 1)
        .when((guess < bins) & (v >= lo_lit + guess * w_lit), guess + 1)
        .otherwise(guess)
    )
    counts = values.groupBy(exact.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    # At most ``bins`` rows: a broadcast of fixed size.
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        spine.join(F.broadcast(counts), "bin", "left")
        .fillna(0, subset=[count_name])
        .select(
            "bin",
            (lo_lit + (F.col("bin") - 1) * w_lit).alias("lower"),
            (lo_lit + F.col("bin") * w_lit).alias("upper"),
            F.col(count_name).cast("bigint"),
        )
    )
