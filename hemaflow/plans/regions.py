"""Regional donation totals: the trailing window, daily and monthly series.

Facts are reduced to one row per facility (or per facility and day) before the
region lookup is joined, so the join never sees more rows than facilities per
grain, and a hot facility is already collapsed by partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemaflow.functions.numbers import percent
from hemaflow.operators.frames import empty_like
from hemaflow.operators.lookup import attach_region
from hemaflow.plans.facility import (
    CURRENT_ROWS_SQL,
    add0,
    current_rows,
    current_rows_sql,
    newest_day,
    trailing_rows,
    valid_rows,
)
from hemaflow.sources.tables import BLOOD_TYPE_COLUMNS

# Days before the newest day that the trailing window reaches back: 50 dates.
TRAILING_DAYS = 49

TRAILING_REGION_SCHEMA = "state string, total_donation bigint, window_start date, window_end date"


def trailing_region_totals(raw: DataFrame, lookup: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Donations per region over the dates from the newest day minus ``days`` to it.

    The newest day is taken over all current rows, mapped or not; unmapped
    facilities are then left out.
    """
    rows, start, end = trailing_rows(raw, days, ("daily",))
    if rows is None:
        return empty_like(raw.sparkSession, TRAILING_REGION_SCHEMA)
    per_facility = rows.groupBy("hospital").agg(add0("daily").alias("total"))
    return (
        attach_region(per_facility, lookup, "inner")
        .groupBy("state")
        .agg(F.sum("total").cast("bigint").alias("total_donation"))
        .select("state", "total_donation", F.lit(start).alias("window_start"), F.lit(end).alias("window_end"))
    )


def as_of_trailing_region_totals(
    raw: DataFrame,
    lookup: DataFrame,
    cutoff: str | dt.datetime = "2024-06-01 00:00:00",
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Trailing regional totals as known at ``cutoff``: later landings are ignored.

    The cutoff is a literal on ``loaded_at``, so it reaches the scan as a pushed
    filter; everything else is :func:`trailing_region_totals`.
    """
    text = cutoff.isoformat(sep=" ") if isinstance(cutoff, dt.datetime) else str(cutoff)
    known = raw.where(F.col("loaded_at") <= F.lit(text).cast(raw.schema["loaded_at"].dataType))
    return trailing_region_totals(known, lookup, days)


def trailing_region_type_totals(raw: DataFrame, lookup: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Donations per region and blood type over the trailing window."""
    rows, _, _ = trailing_rows(raw, days, BLOOD_TYPE_COLUMNS)
    if rows is None:
        return empty_like(raw.sparkSession, "state string, blood_type string, donations bigint")
    per_facility = rows.groupBy("hospital").agg(*[add0(c).alias(c) for c in BLOOD_TYPE_COLUMNS])
    per_region = (
        attach_region(per_facility, lookup, "inner")
        .groupBy("state")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in BLOOD_TYPE_COLUMNS])
    )
    return per_region.unpivot(["state"], list(BLOOD_TYPE_COLUMNS), "blood_type", "donations").select(
        "state", F.regexp_replace("blood_type", "^blood_", "").alias("blood_type"), "donations"
    )


def trailing_facility_totals(raw: DataFrame, lookup: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Donations and days reported per facility over the trailing window, with its region."""
    rows, _, _ = trailing_rows(raw, days, ("daily",))
    if rows is None:
        return empty_like(raw.sparkSession, "hospital string, state string, total_donation bigint, days_reported bigint")
    per_facility = rows.groupBy("hospital").agg(
        add0("daily").alias("total_donation"), F.count(F.lit(1)).alias("days_reported")
    )
    return attach_region(per_facility, lookup, "left").select("hospital", "state", "total_donation", "days_reported")


def top_facilities_per_region(raw: DataFrame, lookup: DataFrame, top: int = 3, days: int = TRAILING_DAYS) -> DataFrame:
    """The ``top`` facilities by trailing-window donations within each region.

    Ties are broken by facility name. The ``row_number() <= top`` filter is
    planned as a window group limit, so each region is cut to ``top`` rows
    before and after the shuffle, however many facilities it has.
    """
    totals = trailing_facility_totals(raw, lookup, days).where(F.col("state").isNotNull())
    w = Window.partitionBy("state").orderBy(F.col("total_donation").desc(), F.col("hospital").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("state", F.col("rank").cast("int"), "hospital", "total_donation")
    )


def region_day_totals(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mapped current rows summed per region and day, with reporting facilities."""
    rows = attach_region(current_rows(raw, ("daily",)), lookup, "inner")
    return rows.groupBy("state", "date").agg(
        add0("daily").alias("total_donation"), F.count(F.lit(1)).alias("facilities")
    )


def region_daily_series(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Donations and reporting facilities per region and day over the whole history."""
    return region_day_totals(raw, lookup).select("state", "date", "total_donation", "facilities")


def rolling_region_totals(raw: DataFrame, lookup: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """For every calendar day, each region's donations over the window ending that day.

    Each region-day total is spread to the ``days + 1`` window ends it belongs
    to and summed there; the work grows with regions times calendar days, not
    with rows, and no region's history has to sit in one task.
    """
    end = newest_day(raw)
    if end is None:
        return empty_like(raw.sparkSession, "state string, window_end date, total_donation bigint")
    per_day = region_day_totals(raw, lookup)
    spread = per_day.select(
        "state",
        F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), days))).alias("window_end"),
        "total_donation",
    ).where(F.col("window_end") <= F.lit(end))
    return spread.groupBy("state", "window_end").agg(F.sum("total_donation").cast("bigint").alias("total_donation"))


def monthly_region_average(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mean daily donations per region and month, over the days the region reported."""
    return (
        region_day_totals(raw, lookup)
        .groupBy("state", F.last_day("date").alias("month_end"))
        .agg(F.avg("total_donation").alias("avg_daily"), F.count(F.lit(1)).alias("dates"))
    )


def yearly_region_totals(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Donations and reporting days per region and calendar year."""
    return (
        region_day_totals(raw, lookup)
        .groupBy("state", F.year("date").alias("year"))
        .agg(F.sum("total_donation").cast("bigint").alias("total_donation"), F.count(F.lit(1)).alias("dates"))
        .select("state", F.col("year").cast("int"), "total_donation", "dates")
    )


def region_monthly_share(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each region's share of national donations per month, unmapped facilities in the national total.

    Facts are summed per facility and month before the lookup join; the window
    that spreads the national total runs per month over region rows only.
    """
    per_facility = (
        current_rows(raw, ("daily",))
        .groupBy("hospital", F.last_day("date").alias("month_end"))
        .agg(add0("daily").alias("total"))
    )
    per_region = (
        attach_region(per_facility, lookup, "left")
        .groupBy("state", "month_end")
        .agg(F.sum("total").cast("bigint").alias("total_donation"))
    )
    national = F.sum("total_donation").over(Window.partitionBy("month_end")).cast("bigint")
    return (
        per_region.withColumn("national_total", national)
        .where(F.col("state").isNotNull())
        .select(
            "state",
            "month_end",
            "total_donation",
            "national_total",
            percent("total_donation", "national_total").alias("share_pct"),
        )
    )


REPORTING_GAPS_SCHEMA = "state string, month_end date, hospital string, last_reported date, next_reported date"


def facility_reporting_gaps_by_region(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per region and month, the mapped facilities that reported in the month before but not in this one.

    ``last_reported`` is the facility's last day in the month before;
    ``next_reported`` is its first day after the gap, null while it has not
    come back. The month of the newest reported day counts as reported so far;
    later months are not counted as gaps.

    Rows are first reduced to one per facility and month (first and last day)
    by a partial aggregation, so a facility that landed a third of all rows
    still costs one row per month; the window then runs per facility over at
    most one row per calendar month, and only gap rows meet the lookup.
    """
    end = newest_day(raw)
    if end is None:
        return empty_like(raw.sparkSession, REPORTING_GAPS_SCHEMA)
    months = (
        valid_rows(raw, ())
        .groupBy("hospital", F.last_day("date").alias("month_end"))
        .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"))
    )
    by_facility = Window.partitionBy("hospital").orderBy("month_end")
    following = months.select(
        "hospital",
        F.last_day(F.date_add("month_end", 1)).alias("missed"),
        F.col("last_day").alias("last_reported"),
        F.lead("month_end").over(by_facility).alias("next_month"),
        F.lead("first_day").over(by_facility).alias("next_reported"),
    )
    gaps = following.where(
        (F.col("missed") <= F.last_day(F.lit(end)))
        & (F.col("next_month").isNull() | (F.col("next_month") > F.col("missed")))
    )
    return attach_region(gaps, lookup, "inner").select(
        "state", F.col("missed").alias("month_end"), "hospital", "last_reported", "next_reported"
    )


# --- DuckDB statements of the same reports, checked by the tests ---------------

_WINDOW_SQL = "n AS (SELECT max(date) AS n FROM current_rows)"


def _trailing_region_totals_sql(rows_cte: str) -> str:
    return f"""WITH {rows_cte}, {_WINDOW_SQL}
SELECT l.state, CAST(sum(coalesce(c.daily, 0)) AS BIGINT) AS total_donation,
       n.n - 49 AS window_start, n.n AS window_end
FROM current_rows c JOIN facility_region l ON c.hospital = l.hospital, n
WHERE c.date >= n.n - 49
GROUP BY l.state, n.n"""


TRAILING_REGION_TOTALS_SQL = _trailing_region_totals_sql(CURRENT_ROWS_SQL)

AS_OF_TRAILING_REGION_TOTALS_SQL = _trailing_region_totals_sql(
    current_rows_sql("(SELECT * FROM facility_daily WHERE loaded_at <= TIMESTAMP '2024-06-01 00:00:00')")
)

TRAILING_REGION_TYPE_TOTALS_SQL = f"""WITH {CURRENT_ROWS_SQL}, {_WINDOW_SQL},
w AS (
    SELECT l.state, sum(coalesce(blood_a, 0)) AS a, sum(coalesce(blood_b, 0)) AS b,
           sum(coalesce(blood_o, 0)) AS o, sum(coalesce(blood_ab, 0)) AS ab
    FROM current_rows c JOIN facility_region l ON c.hospital = l.hospital, n
    WHERE c.date >= n.n - 49 GROUP BY l.state
)
SELECT state, 'a' AS blood_type, CAST(a AS BIGINT) AS donations FROM w
UNION ALL SELECT state, 'b', CAST(b AS BIGINT) FROM w
UNION ALL SELECT state, 'o', CAST(o AS BIGINT) FROM w
UNION ALL SELECT state, 'ab', CAST(ab AS BIGINT) FROM w"""

_FACILITY_WINDOW_SQL = f"""WITH {CURRENT_ROWS_SQL}, {_WINDOW_SQL},
ft AS (
    SELECT c.hospital, l.state, CAST(sum(coalesce(c.daily, 0)) AS BIGINT) AS total_donation,
           count(DISTINCT c.date) AS days_reported
    FROM current_rows c LEFT JOIN facility_region l ON c.hospital = l.hospital, n
    WHERE c.date >= n.n - 49 GROUP BY c.hospital, l.state
)"""

TRAILING_FACILITY_TOTALS_SQL = f"""{_FACILITY_WINDOW_SQL}
SELECT hospital, state, total_donation, days_reported FROM ft"""

TOP_FACILITIES_PER_REGION_SQL = f"""{_FACILITY_WINDOW_SQL}
SELECT state, CAST(rank AS INTEGER) AS rank, hospital, total_donation FROM (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY total_donation DESC, hospital) AS rank
    FROM ft WHERE state IS NOT NULL
) WHERE rank <= 3"""

_REGION_DAY_SQL = f"""WITH {CURRENT_ROWS_SQL},
rd AS (
    SELECT l.state, c.date, sum(coalesce(c.daily, 0)) AS t, count(DISTINCT c.hospital) AS facilities
    FROM current_rows c JOIN facility_region l ON c.hospital = l.hospital
    GROUP BY l.state, c.date
)"""

REGION_DAILY_SERIES_SQL = f"""{_REGION_DAY_SQL}
SELECT state, date, CAST(t AS BIGINT) AS total_donation, facilities FROM rd"""

ROLLING_REGION_TOTALS_SQL = f"""{_REGION_DAY_SQL},
span AS (SELECT min(date) AS lo, max(date) AS hi FROM current_rows),
ends AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS e
         FROM span)
SELECT rd.state, ends.e AS window_end, CAST(sum(rd.t) AS BIGINT) AS total_donation
FROM ends JOIN rd ON rd.date BETWEEN ends.e - 49 AND ends.e
GROUP BY rd.state, ends.e"""

MONTHLY_REGION_AVERAGE_SQL = f"""{_REGION_DAY_SQL}
SELECT state, last_day(date) AS month_end, avg(t) AS avg_daily, count(*) AS dates FROM rd GROUP BY 1, 2"""

YEARLY_REGION_TOTALS_SQL = f"""{_REGION_DAY_SQL}
SELECT state, CAST(year(date) AS INTEGER) AS year, CAST(sum(t) AS BIGINT) AS total_donation, count(*) AS dates
FROM rd GROUP BY 1, 2"""

REGION_MONTHLY_SHARE_SQL = f"""WITH {CURRENT_ROWS_SQL},
m AS (
    SELECT l.state, last_day(c.date) AS month_end, sum(coalesce(c.daily, 0)) AS t
    FROM current_rows c LEFT JOIN facility_region l ON c.hospital = l.hospital GROUP BY 1, 2
),
nat AS (SELECT month_end, sum(t) AS nt FROM m GROUP BY month_end)
SELECT m.state, m.month_end, CAST(m.t AS BIGINT) AS total_donation, CAST(nat.nt AS BIGINT) AS national_total,
       CASE WHEN nat.nt = 0 THEN NULL ELSE CAST(m.t AS DOUBLE) / CAST(nat.nt AS DOUBLE) * 100 END AS share_pct
FROM m JOIN nat ON m.month_end = nat.month_end WHERE m.state IS NOT NULL"""

FACILITY_REPORTING_GAPS_BY_REGION_SQL = f"""WITH {CURRENT_ROWS_SQL},
m AS (SELECT hospital, last_day(date) AS month_end, max(date) AS last_reported FROM current_rows GROUP BY 1, 2),
n AS (SELECT max(date) AS n FROM current_rows),
missed AS (SELECT hospital, last_day(CAST(month_end + INTERVAL 1 DAY AS DATE)) AS month_end, last_reported FROM m)
SELECT l.state, x.month_end, x.hospital, x.last_reported,
       (SELECT min(c.date) FROM current_rows c WHERE c.hospital = x.hospital AND c.date > x.month_end) AS next_reported
FROM missed x JOIN facility_region l ON x.hospital = l.hospital, n
WHERE x.month_end <= last_day(n.n)
  AND NOT EXISTS (SELECT 1 FROM m WHERE m.hospital = x.hospital AND m.month_end = x.month_end)"""
