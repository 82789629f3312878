"""Ordered bands for counts, ages and gaps.

A band is addressed by its 1-based ordinal; labels are looked up from the
ordinal so the spine of all bands can be produced for empty-band rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemaflow.functions.dates import col


@dataclass(frozen=True)
class Bands:
    """Band edges and labels.

    ``edges`` has one more entry than ``labels`` when the last band is closed,
    or the same number when it is open-ended. ``right_closed`` selects
    ``lo < x <= hi`` instead of ``lo <= x < hi``.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    right_closed: bool = False

    def ordinal(self, value: str | Column) -> Column:
        """1-based band of ``value``; null when it falls in no band."""
        x = col(value)
        expr = None
        bounds = list(self.edges)
        if len(bounds) == len(self.labels):
            bounds.append(None)
        for i, label in enumerate(self.labels):
            lo, hi = bounds[i], bounds[i + 1]
            if self.right_closed:
                cond = x > F.lit(lo)
                if hi is not None:
                    cond = cond & (x <= F.lit(hi))
            else:
                cond = x >= F.lit(lo)
                if hi is not None:
                    cond = cond & (x < F.lit(hi))
            expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
        return expr.cast("int")

    def label(self, ordinal: str | Column) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in self.labels]), col(ordinal))

    def spine(self, spark: SparkSession, label_name: str, order_name: str) -> DataFrame:
        """One row per band: its label and ordinal."""
        rows = [(label, i + 1) for i, label in enumerate(self.labels)]
        return spark.createDataFrame(rows, f"{label_name} string, {order_name} int")


# Visit-count bands: 1, 2-3, 4-6 and 7 or more, lower edge included. The two
# upper labels are the published ones and do not match their edges.
FREQUENCY_BANDS = Bands(
    edges=(1, 2, 4, 7),
    labels=("New Donor", "2-3 Donations", "4-7 Donations", "8+ Donations"),
)

# Age bands, upper edge included and lower excluded, so age 17 has no band.
AGE_BANDS = Bands(
    edges=(17, 24, 29, 34, 39, 44, 49, 54, 59, 65),
    labels=("17-24", "25-29", "30-34", "35-39", "40-44", "45-49", "50-54", "55-59", "60-65"),
    right_closed=True,
)

# Days between consecutive visit days, lower edge included.
GAP_BANDS = Bands(
    edges=(0, 56, 90, 180, 365, 730),
    labels=("under 56", "56-89", "90-179", "180-364", "365-729", "730 and over"),
)

# Output column names of the frequency bands in wide cross-tabs.
FREQUENCY_COLUMNS = ("new_donor", "donations_2_3", "donations_4_7", "donations_8_plus")
