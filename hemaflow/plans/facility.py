"""Current facility rows and facility-level checks.

Facility counts land as rows that may repeat, be revised later or carry an
unreadable date. The *current* table keeps, for every valid day and exact
facility name, the row that landed last. Every facility report starts here.

Reports accept either the landed rows (``date`` as text) or a current table
already kept up to date, such as the one maintained by the incremental upsert
(``date`` as a date, one row per day and facility); the latter skips the
deduplicating shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from hemaflow.functions.dates import is_iso_day, iso_day
from hemaflow.operators.frames import empty_like
from hemaflow.operators.latest import latest_per_key
from hemaflow.operators.lookup import attach_region
from hemaflow.operators.scalars import scalar
from hemaflow.sources.tables import BLOOD_TYPE_COLUMNS, FACILITY_MEASURES

# The five measures the reports add up, in their published order.
REPORT_MEASURES = ("daily", *BLOOD_TYPE_COLUMNS)


def is_current_table(df: DataFrame) -> bool:
    """True when ``df`` is an already deduplicated current table (its ``date`` is a date)."""
    return isinstance(df.schema["date"].dataType, DateType)


def day_of(df: DataFrame):
    """The day of each row: parsed from the landed text, or the current table's date."""
    return F.col("date") if is_current_table(df) else iso_day("date")


def valid_rows(raw: DataFrame, columns: Sequence[str] = FACILITY_MEASURES) -> DataFrame:
    """Landed rows with a valid day, date parsed, other columns as landed."""
    return raw.select(day_of(raw).alias("date"), "hospital", *columns, "loaded_at").where(
        F.col("date").isNotNull()
    )


def day_range_filter(raw: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Restrict landed rows to days in ``[first, last]`` by their date text.

    Valid ``yyyy-MM-dd`` text sorts like the day it names, so comparing the raw
    text with literal bounds is exact for valid rows and reaches the Parquet
    scan as a pushed filter that skips row groups outside the range.
    """
    as_text = not is_current_table(raw)
    if first is not None:
        raw = raw.where(F.col("date") >= F.lit(first.isoformat() if as_text else first))
    if last is not None:
        raw = raw.where(F.col("date") <= F.lit(last.isoformat() if as_text else last))
    return raw


def current_rows(
    raw: DataFrame,
    columns: Sequence[str] = FACILITY_MEASURES,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """One row per valid day and exact facility name: the latest landing.

    Only ``daily`` and ``columns`` are carried, so the scan reads no other
    measure. Rows tied on ``loaded_at`` are resolved by the greatest counts in
    published column order (nulls last), so reruns keep the same row.
    """
    wanted = set(columns) | {"daily"}
    columns = [c for c in FACILITY_MEASURES if c in wanted]
    rows = valid_rows(day_range_filter(raw, first, last), columns)
    if first is not None:
        rows = rows.where(F.col("date") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col("date") <= F.lit(last))
    if is_current_table(raw):
        return rows
    return latest_per_key(rows, ("date", "hospital"), "loaded_at", tie_break=columns)


def newest_day(raw: DataFrame) -> dt.date | None:
    """Newest valid day among landed rows, which is also the newest current day."""
    return scalar(raw, F.max(day_of(raw)))


def oldest_day(raw: DataFrame) -> dt.date | None:
    return scalar(raw, F.min(day_of(raw)))


def trailing_rows(raw: DataFrame, days: int = 49, columns: Sequence[str] = REPORT_MEASURES):
    """Current rows of the window ``[N - days, N]`` with N the newest day.

    Returns ``(rows, window_start, window_end)``; ``rows`` is None when there is
    no valid day at all. The window filter runs before the deduplication, so
    only the window's rows are shuffled.
    """
    end = newest_day(raw)
    if end is None:
        return None, None, None
    start = end - dt.timedelta(days=days)
    return current_rows(raw, columns, start, end), start, end


def loose_name(c):
    """Facility name compared without case and surrounding white space."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def add0(column: str):
    """Sum that treats null as 0, so an all-null group sums to 0."""
    return F.sum(F.coalesce(F.col(column), F.lit(0))).cast("bigint")


# --- facility listings -------------------------------------------------------

def facility_list(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every facility name with its region, first and last day, days reported and total."""
    per_facility = (
        current_rows(raw, ("daily",))
        .groupBy("hospital")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("dates_reported"),
            add0("daily").alias("total_donation"),
        )
    )
    return attach_region(per_facility, lookup, "left").select(
        "hospital", "state", "first_date", "last_date", "dates_reported", "total_donation"
    )


def data_freshness(raw: DataFrame) -> DataFrame:
    """Per facility: last reported day, last landing and days behind the newest day.

    The set of (day, facility) keys does not change under deduplication, so one
    aggregation over the landed rows answers it without a deduplicating shuffle.
    Over a current table, the last landing is the newest one that table kept.
    """
    end = newest_day(raw)
    if end is None:
        return empty_like(raw.sparkSession, "hospital string, last_date date, last_loaded_at timestamp_ntz, days_behind int")
    per_facility = raw.groupBy("hospital").agg(
        F.max(day_of(raw)).alias("last_date"), F.max("loaded_at").alias("last_loaded_at")
    )
    return per_facility.where(F.col("last_date").isNotNull()).select(
        "hospital",
        "last_date",
        "last_loaded_at",
        F.datediff(F.lit(end), F.col("last_date")).cast("int").alias("days_behind"),
    )


def newest_facility_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The last ``n`` current rows by day and facility name.

    The ``n`` newest distinct days bound the answer, so only their rows are
    deduplicated; the days themselves come from a per-day aggregation that is
    bounded by the calendar.
    """
    days = valid_rows(raw, ()).groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    top_days = days.orderBy(F.col("date").desc()).limit(n).agg(F.min("date").alias("d")).first()
    columns = ("daily", *BLOOD_TYPE_COLUMNS)
    if top_days is None or top_days["d"] is None:
        return empty_like(
            raw.sparkSession,
            "date date, hospital string, daily bigint, blood_a bigint, blood_b bigint, blood_o bigint, "
            "blood_ab bigint, loaded_at timestamp_ntz",
        )
    rows = current_rows(raw, columns, first=top_days["d"])
    return rows.orderBy(F.col("date").desc(), F.col("hospital").desc()).limit(n).select(
        "date", "hospital", *columns, "loaded_at"
    )


def facility_missing_days(raw: DataFrame) -> DataFrame:
    """Facilities with days missing inside their reporting span.

    A facility's current days are at most one per calendar day, so the window
    over a facility is bounded by the calendar, however many rows it landed.
    """
    days = valid_rows(raw, ()).select("hospital", "date").distinct()
    w = Window.partitionBy("hospital").orderBy("date")
    gaps = days.withColumn("gap", F.datediff("date", F.lag("date").over(w)) - 1)
    return (
        gaps.groupBy("hospital")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("present"),
            F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"),
        )
        .withColumn("missing_days", F.datediff("last_date", "first_date") + 1 - F.col("present"))
        .where(F.col("missing_days") > 0)
        .select(
            "hospital",
            "first_date",
            "last_date",
            F.col("missing_days").cast("bigint"),
            F.col("longest_gap").cast("bigint"),
        )
    )


def inconsistent_facility_rows(raw: DataFrame) -> DataFrame:
    """Current rows whose total differs from the sum of the four blood types."""
    rows = current_rows(raw, REPORT_MEASURES)
    type_sum = F.col("blood_a") + F.col("blood_b") + F.col("blood_o") + F.col("blood_ab")
    complete = F.col("daily").isNotNull()
    for c in BLOOD_TYPE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return (
        rows.where(complete)
        .withColumn("type_sum", type_sum.cast("bigint"))
        .where(F.col("daily") != F.col("type_sum"))
        .select("date", "hospital", "daily", "type_sum", (F.col("daily") - F.col("type_sum")).alias("difference"))
    )


def repeated_facility_keys(raw: DataFrame) -> DataFrame:
    """Days and facilities that landed more than once, with landings and distinct versions."""
    version = F.struct(*[F.col(c) for c in FACILITY_MEASURES])
    return (
        valid_rows(raw)
        .groupBy("date", "hospital")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.count_distinct(version).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("landings") > 1)
    )


def invalid_facility_dates(raw: DataFrame) -> DataFrame:
    """Landed rows whose date text is not a valid day, grouped by that text."""
    return (
        raw.where(~is_iso_day("date"))
        .groupBy(F.col("date").alias("date_text"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("hospital").alias("facilities"))
    )


def unmapped_facilities(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Facility names without a lookup row, with span, total and a likely lookup match.

    The likely match ignores case and surrounding white space. Facts are first
    reduced to one row per name, so both joins see only distinct names.
    """
    per_facility = (
        current_rows(raw, ("daily",))
        .groupBy("hospital")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("days"),
            add0("daily").alias("total_donation"),
        )
    )
    dim = lookup.select("hospital")
    unmapped = per_facility.join(dim, "hospital", "left_anti")
    candidates = lookup.select(loose_name(F.col("hospital")).alias("_key"), F.col("hospital").alias("_match"))
    matched = unmapped.withColumn("_key", loose_name(F.col("hospital"))).join(
        candidates, "_key", "left"
    )
    return matched.groupBy("hospital", "first_date", "last_date", "days", "total_donation").agg(
        F.min("_match").alias("lookalike")
    )


def facility_type_long(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Blood-type columns of the current rows as rows: one per day, facility and type."""
    rows = attach_region(current_rows(raw, BLOOD_TYPE_COLUMNS), lookup, "left")
    long = rows.unpivot(
        ["date", "hospital", "state"], list(BLOOD_TYPE_COLUMNS), "blood_type", "donations"
    )
    return long.select(
        "date",
        "hospital",
        "state",
        F.regexp_replace("blood_type", "^blood_", "").alias("blood_type"),
        F.col("donations").cast("bigint"),
    )


def approx_median_daily_per_facility(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per facility: current rows with a total, and an approximate median of the totals.

    ``percentile_approx`` keeps a bounded summary per facility and returns one
    of the observed values, with rank error at most ``1 / accuracy``.
    """
    return (
        current_rows(raw, ("daily",))
        .groupBy("hospital")
        .agg(
            F.count("daily").alias("rows"),
            F.percentile_approx("daily", 0.5, accuracy).cast("bigint").alias("median_daily"),
        )
    )


# --- DuckDB statements of the same reports, checked by the tests ---------------
# Independent statements of the reports above, over views named like the
# tables; the tests compare each report with its statement.


_TIE_BREAK_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in FACILITY_MEASURES)


def current_rows_sql(source: str = "facility_daily") -> str:
    """``valid`` and ``current_rows`` common table expressions over ``source``."""
    return f"""valid AS (
    SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day, * EXCLUDE (date)
    FROM {source}
    WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
), current_rows AS (
    SELECT day AS date, * EXCLUDE (day, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY day, hospital ORDER BY loaded_at DESC, {_TIE_BREAK_SQL}) AS rn
        FROM valid WHERE day IS NOT NULL
    ) WHERE rn = 1
)"""


CURRENT_ROWS_SQL = current_rows_sql()

FACILITY_LIST_SQL = f"""WITH {CURRENT_ROWS_SQL}
SELECT c.hospital, l.state, min(c.date) AS first_date, max(c.date) AS last_date,
       count(*) AS dates_reported, CAST(sum(coalesce(c.daily, 0)) AS BIGINT) AS total_donation
FROM current_rows c LEFT JOIN facility_region l ON c.hospital = l.hospital
GROUP BY c.hospital, l.state"""

DATA_FRESHNESS_SQL = f"""WITH {CURRENT_ROWS_SQL},
n AS (SELECT max(date) AS n FROM current_rows),
landed AS (SELECT hospital, max(loaded_at) AS last_loaded_at FROM facility_daily GROUP BY hospital)
SELECT c.hospital, max(c.date) AS last_date, landed.last_loaded_at,
       CAST(date_diff('day', max(c.date), n.n) AS INTEGER) AS days_behind
FROM current_rows c JOIN landed ON c.hospital = landed.hospital, n
GROUP BY c.hospital, landed.last_loaded_at, n.n"""

NEWEST_FACILITY_ROWS_SQL = f"""WITH {CURRENT_ROWS_SQL}
SELECT date, hospital, daily, blood_a, blood_b, blood_o, blood_ab, loaded_at
FROM current_rows ORDER BY date DESC, hospital DESC LIMIT 5"""

FACILITY_MISSING_DAYS_SQL = f"""WITH {CURRENT_ROWS_SQL},
span AS (SELECT hospital, min(date) AS first_date, max(date) AS last_date, count(*) AS present
         FROM current_rows GROUP BY hospital),
gaps AS (SELECT hospital,
                date_diff('day', lag(date) OVER (PARTITION BY hospital ORDER BY date), date) - 1 AS gap
         FROM current_rows)
SELECT * FROM (
    SELECT s.hospital, s.first_date, s.last_date,
           CAST(date_diff('day', s.first_date, s.last_date) + 1 - s.present AS BIGINT) AS missing_days,
           CAST(coalesce(max(g.gap), 0) AS BIGINT) AS longest_gap
    FROM span s JOIN gaps g ON s.hospital = g.hospital
    GROUP BY s.hospital, s.first_date, s.last_date, s.present
) WHERE missing_days > 0"""

INCONSISTENT_FACILITY_ROWS_SQL = f"""WITH {CURRENT_ROWS_SQL}
SELECT date, hospital, daily, blood_a + blood_b + blood_o + blood_ab AS type_sum,
       daily - (blood_a + blood_b + blood_o + blood_ab) AS difference
FROM current_rows
WHERE daily IS NOT NULL AND blood_a IS NOT NULL AND blood_b IS NOT NULL AND blood_o IS NOT NULL
  AND blood_ab IS NOT NULL AND daily <> blood_a + blood_b + blood_o + blood_ab"""

_VERSION_TEXT = " || '|' || ".join(
    f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in FACILITY_MEASURES
)

REPEATED_FACILITY_KEYS_SQL = f"""WITH {CURRENT_ROWS_SQL}
SELECT day AS date, hospital, count(*) AS landings, count(DISTINCT {_VERSION_TEXT}) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM valid WHERE day IS NOT NULL
GROUP BY day, hospital HAVING count(*) > 1"""

INVALID_FACILITY_DATES_SQL = """SELECT date AS date_text, count(*) AS rows, count(DISTINCT hospital) AS facilities
FROM facility_daily
WHERE date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(date, '%Y-%m-%d') IS NULL
GROUP BY date"""

UNMAPPED_FACILITIES_SQL = f"""WITH {CURRENT_ROWS_SQL},
unmapped AS (
    SELECT hospital, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
           CAST(sum(coalesce(daily, 0)) AS BIGINT) AS total_donation
    FROM current_rows WHERE hospital NOT IN (SELECT hospital FROM facility_region)
    GROUP BY hospital
)
SELECT u.*, (SELECT min(l.hospital) FROM facility_region l
             WHERE lower(regexp_replace(l.hospital, '^\\s+|\\s+$', '', 'g'))
                 = lower(regexp_replace(u.hospital, '^\\s+|\\s+$', '', 'g'))) AS lookalike
FROM unmapped u"""

FACILITY_TYPE_LONG_SQL = f"""WITH {CURRENT_ROWS_SQL},
mapped AS (SELECT c.*, l.state FROM current_rows c LEFT JOIN facility_region l ON c.hospital = l.hospital)
SELECT date, hospital, state, 'a' AS blood_type, blood_a AS donations FROM mapped
UNION ALL SELECT date, hospital, state, 'b', blood_b FROM mapped
UNION ALL SELECT date, hospital, state, 'o', blood_o FROM mapped
UNION ALL SELECT date, hospital, state, 'ab', blood_ab FROM mapped"""
