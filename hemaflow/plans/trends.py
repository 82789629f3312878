"""National trends: daily and monthly totals, monthly means, changes and the blood-type mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemaflow.functions.numbers import percent
from hemaflow.operators.frames import empty_like
from hemaflow.plans.facility import CURRENT_ROWS_SQL, REPORT_MEASURES, add0, current_rows, newest_day, oldest_day, trailing_rows
from hemaflow.sources.tables import BLOOD_TYPE_COLUMNS

# Months shown by the monthly-average report, the newest included.
TREND_MONTHS = 15


def daily_national(raw: DataFrame) -> DataFrame:
    """Per day: the five measures summed over all current rows (null as 0) and reporting facilities."""
    return current_rows(raw, REPORT_MEASURES).groupBy("date").agg(
        *[add0(c).alias(c) for c in REPORT_MEASURES], F.count(F.lit(1)).alias("facilities")
    )


def daily_national_totals(raw: DataFrame) -> DataFrame:
    return daily_national(raw).select("date", *REPORT_MEASURES, "facilities")


def monthly_national_totals(raw: DataFrame) -> DataFrame:
    """Per month: the five measures summed and the number of days present."""
    return (
        daily_national(raw)
        .groupBy(F.last_day("date").alias("month_end"))
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in REPORT_MEASURES], F.count(F.lit(1)).alias("dates"))
    )


def month_spine(spark, first_month_end, last_month_end) -> DataFrame:
    """Every month end from ``first_month_end`` to ``last_month_end``."""
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first_month_end), F.lit(last_month_end), F.expr("INTERVAL 1 MONTH"))
        ).alias("month_start")
    ).select(F.last_day("month_start").alias("month_end"))


def _month_start(day):
    return day.replace(day=1)


AVERAGED_MEASURES = ("blood_a", "blood_b", "blood_ab", "blood_o", "daily")


def recent_monthly_sums(raw: DataFrame, months: int = TREND_MONTHS) -> DataFrame:
    """National sums per month and the ``dates`` present, for the last ``months`` months.

    Months run from the later of the oldest month and ``months - 1`` months
    before the newest one; months without days have nulls. Only the
    days of that span are read and deduplicated.
    """
    spark = raw.sparkSession
    newest, oldest = newest_day(raw), oldest_day(raw)
    if newest is None:
        return empty_like(spark, "month_end date, dates bigint, " + ", ".join(f"{c} bigint" for c in AVERAGED_MEASURES))
    last = _month_start(newest)
    y, m = divmod(last.year * 12 + last.month - 1 - (months - 1), 12)
    first = max(_month_start(oldest), last.replace(year=y, month=m + 1))
    per_day = current_rows(raw, REPORT_MEASURES, first=first).groupBy("date").agg(
        *[add0(c).alias(c) for c in REPORT_MEASURES]
    )
    per_month = per_day.groupBy(F.last_day("date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("dates"), *[F.sum(c).alias(c) for c in AVERAGED_MEASURES]
    )
    return month_spine(spark, first, last).join(per_month, "month_end", "left")


def monthly_daily_average(raw: DataFrame, months: int = TREND_MONTHS) -> DataFrame:
    """Mean of daily national sums per month, over days present, for the last ``months`` months."""
    return recent_monthly_sums(raw, months).select(
        "month_end", *[(F.col(c) / F.col("dates")).alias(c) for c in AVERAGED_MEASURES]
    )


def month_over_month_change(raw: DataFrame) -> DataFrame:
    """Mean daily national donations per month and its change from the previous calendar month.

    The month spine and the lag run over one row per calendar month, a table
    bounded by the calendar rather than by the data.
    """
    spark = raw.sparkSession
    newest, oldest = newest_day(raw), oldest_day(raw)
    if newest is None:
        return empty_like(
            spark, "month_end date, avg_daily double, prev_avg_daily double, change double, change_pct double"
        )
    per_day = current_rows(raw, ("daily",)).groupBy("date").agg(add0("daily").alias("daily"))
    per_month = per_day.groupBy(F.last_day("date").alias("month_end")).agg(F.avg("daily").alias("avg_daily"))
    spine = month_spine(spark, _month_start(oldest), _month_start(newest))
    w = Window.orderBy("month_end")
    return (
        spine.join(per_month, "month_end", "left")
        .withColumn("prev_avg_daily", F.lag("avg_daily").over(w))
        .withColumn("change", F.col("avg_daily") - F.col("prev_avg_daily"))
        .withColumn("change_pct", F.try_divide(F.col("change"), F.col("prev_avg_daily")) * F.lit(100.0))
        .select("month_end", "avg_daily", "prev_avg_daily", "change", "change_pct")
    )


def blood_type_mix_trailing(raw: DataFrame, days: int = 49) -> DataFrame:
    """National share of each blood type over the trailing window, mapped or not."""
    rows, _, _ = trailing_rows(raw, days, BLOOD_TYPE_COLUMNS)
    if rows is None:
        return empty_like(raw.sparkSession, "blood_type string, donations bigint, share_pct double")
    totals = rows.agg(*[add0(c).alias(c) for c in BLOOD_TYPE_COLUMNS])
    long = totals.unpivot([], list(BLOOD_TYPE_COLUMNS), "blood_type", "donations")
    all_types = F.sum("donations").over(Window.partitionBy())
    return long.select(
        F.regexp_replace("blood_type", "^blood_", "").alias("blood_type"),
        F.col("donations").cast("bigint").alias("donations"),
        percent(F.col("donations"), all_types).alias("share_pct"),
    )


# --- DuckDB statements of the same reports, checked by the tests ---------------

_DAY_SUMS_SQL = f"""WITH {CURRENT_ROWS_SQL},
d AS (
    SELECT date, sum(coalesce(daily, 0)) AS daily, sum(coalesce(blood_a, 0)) AS blood_a,
           sum(coalesce(blood_b, 0)) AS blood_b, sum(coalesce(blood_o, 0)) AS blood_o,
           sum(coalesce(blood_ab, 0)) AS blood_ab, count(DISTINCT hospital) AS facilities
    FROM current_rows GROUP BY date
)"""

DAILY_NATIONAL_TOTALS_SQL = f"""{_DAY_SUMS_SQL}
SELECT date, CAST(daily AS BIGINT) AS daily, CAST(blood_a AS BIGINT) AS blood_a, CAST(blood_b AS BIGINT) AS blood_b,
       CAST(blood_o AS BIGINT) AS blood_o, CAST(blood_ab AS BIGINT) AS blood_ab, facilities
FROM d"""

MONTHLY_NATIONAL_TOTALS_SQL = f"""{_DAY_SUMS_SQL}
SELECT last_day(date) AS month_end, CAST(sum(daily) AS BIGINT) AS daily, CAST(sum(blood_a) AS BIGINT) AS blood_a,
       CAST(sum(blood_b) AS BIGINT) AS blood_b, CAST(sum(blood_o) AS BIGINT) AS blood_o,
       CAST(sum(blood_ab) AS BIGINT) AS blood_ab, count(*) AS dates
FROM d GROUP BY 1"""

MONTHLY_DAILY_AVERAGE_SQL = f"""{_DAY_SUMS_SQL},
b AS (SELECT date_trunc('month', min(date)) AS f, date_trunc('month', max(date)) AS l FROM d),
months AS (
    SELECT last_day(CAST(unnest(generate_series(CAST(greatest(f, l - INTERVAL 14 MONTH) AS TIMESTAMP),
                                                CAST(l AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE)) AS month_end
    FROM b WHERE l IS NOT NULL
),
m AS (
    SELECT last_day(date) AS month_end, avg(blood_a) AS blood_a, avg(blood_b) AS blood_b,
           avg(blood_ab) AS blood_ab, avg(blood_o) AS blood_o, avg(daily) AS daily
    FROM d GROUP BY 1
)
SELECT months.month_end, m.blood_a, m.blood_b, m.blood_ab, m.blood_o, m.daily
FROM months LEFT JOIN m ON months.month_end = m.month_end"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""{_DAY_SUMS_SQL},
b AS (SELECT date_trunc('month', min(date)) AS f, date_trunc('month', max(date)) AS l FROM d),
months AS (
    SELECT last_day(CAST(unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE))
           AS month_end
    FROM b WHERE l IS NOT NULL
),
m AS (SELECT last_day(date) AS month_end, avg(daily) AS avg_daily FROM d GROUP BY 1),
j AS (
    SELECT months.month_end, m.avg_daily, lag(m.avg_daily) OVER (ORDER BY months.month_end) AS prev_avg_daily
    FROM months LEFT JOIN m ON months.month_end = m.month_end
)
SELECT month_end, avg_daily, prev_avg_daily, avg_daily - prev_avg_daily AS change,
       CASE WHEN prev_avg_daily = 0 THEN NULL ELSE (avg_daily - prev_avg_daily) / prev_avg_daily * 100 END
           AS change_pct
FROM j"""

BLOOD_TYPE_MIX_TRAILING_SQL = f"""WITH {CURRENT_ROWS_SQL},
n AS (SELECT max(date) AS n FROM current_rows),
w AS (
    SELECT sum(coalesce(blood_a, 0)) AS a, sum(coalesce(blood_b, 0)) AS b,
           sum(coalesce(blood_o, 0)) AS o, sum(coalesce(blood_ab, 0)) AS ab
    FROM current_rows, n WHERE date >= n.n - 49
),
u AS (
    SELECT 'a' AS blood_type, a AS donations FROM w UNION ALL SELECT 'b', b FROM w
    UNION ALL SELECT 'o', o FROM w UNION ALL SELECT 'ab', ab FROM w
)
SELECT blood_type, CAST(donations AS BIGINT) AS donations,
       CASE WHEN sum(donations) OVER () = 0 THEN NULL
            ELSE CAST(donations AS DOUBLE) / CAST(sum(donations) OVER () AS DOUBLE) * 100 END AS share_pct
FROM u WHERE (SELECT count(*) FROM current_rows) > 0"""
