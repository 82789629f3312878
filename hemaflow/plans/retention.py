"""Donor retention: eligible visits, visit counts per donor, bands, cross-tabs and cohorts.

Visits are never deduplicated: copies count. The placeholder donor of
unregistered walk-ins counts like any donor, and may hold a large share of all
rows, so per-donor work is done by aggregations with map-side combining, and
per-donor windows only run over distinct days or years, which the calendar
bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemaflow.functions.bands import AGE_BANDS, FREQUENCY_BANDS, FREQUENCY_COLUMNS, GAP_BANDS
from hemaflow.functions.donors import MAX_DONOR_AGE, PLACEHOLDER_DONOR, donor_age, is_eligible
from hemaflow.functions.numbers import percent
from hemaflow.operators.frames import empty_like
from hemaflow.operators.histogram import equal_width_histogram
from hemaflow.operators.scalars import scalar

VISIT_COLUMNS = ("donor_id", "visit_date", "birth_date", "recorded_at")


def with_age(visits: DataFrame) -> DataFrame:
    return visits.withColumn("donor_age", donor_age("visit_date", "birth_date"))


def eligible_visits(visits: DataFrame, max_age: int = MAX_DONOR_AGE, min_age: int | None = None) -> DataFrame:
    """Visits with the donor's age at the visit, kept when the age is known and at most ``max_age``."""
    return with_age(visits).where(is_eligible("donor_age", max_age, min_age)).select(*VISIT_COLUMNS, "donor_age")


def ineligible_visits(visits: DataFrame, max_age: int = MAX_DONOR_AGE) -> DataFrame:
    """Visits failing the age rule, with the reason, for reviewing birth years."""
    return (
        with_age(visits)
        .where(~is_eligible("donor_age", max_age))
        .withColumn(
            "reason", F.when(F.col("birth_date").isNull(), F.lit("null_birth_year")).otherwise(F.lit("over_65"))
        )
        .select(*VISIT_COLUMNS, "donor_age", "reason")
    )


def visits_per_donor(visits: DataFrame) -> DataFrame:
    """Eligible visits per donor, copies counted."""
    return eligible_visits(visits).groupBy("donor_id").agg(F.count(F.lit(1)).alias("donation_count"))


def newest_eligible_day(visits: DataFrame) -> dt.date | None:
    return scalar(eligible_visits(visits), F.max("visit_date"))


# --- bands ----------------------------------------------------------------------

def retention_from_counts(counts: DataFrame) -> DataFrame:
    """One-time versus repeat donors and repeaters by frequency band, from per-donor counts.

    Always four rows; empty bands are zero and a share with a zero denominator
    is null. The windows run over the four band rows only.
    """
    spark = counts.sparkSession
    per_band = counts.groupBy(FREQUENCY_BANDS.ordinal("donation_count").alias("band_order")).agg(
        F.count(F.lit(1)).alias("donors")
    )
    spine = FREQUENCY_BANDS.spine(spark, "band", "band_order")
    # At most one row per band: a broadcast of fixed size.
    bands = spine.join(F.broadcast(per_band), "band_order", "left").fillna(0, subset=["donors"])
    segment = F.when(F.col("band_order") == 1, F.lit("One Time")).otherwise(F.lit("Repeater"))
    everyone = Window.partitionBy()
    by_segment = Window.partitionBy("segment")
    all_donors = F.sum("donors").over(everyone)
    repeaters = F.sum(F.when(F.col("band_order") > 1, F.col("donors")).otherwise(0)).over(everyone)
    return (
        bands.withColumn("segment", segment)
        .withColumn("segment_donors", F.sum("donors").over(by_segment).cast("bigint"))
        .select(
            "segment",
            "band",
            F.col("band_order").cast("int"),
            F.col("donors").cast("bigint"),
            percent("donors", all_donors).alias("pct_of_all"),
            "segment_donors",
            percent("segment_donors", all_donors).alias("segment_pct"),
            F.when(F.col("band_order") > 1, percent("donors", repeaters)).alias("pct_of_repeaters"),
        )
    )


def retention_breakdown(visits: DataFrame) -> DataFrame:
    return retention_from_counts(visits_per_donor(visits))


def _age_frequency_cells(per_donor: DataFrame, prefix: str) -> DataFrame:
    """Sum per-donor age-band visit columns ``{prefix}1..9`` by the donor's frequency band.

    Returns one row per age band with the four frequency-band columns.
    """
    long = per_donor.select(
        FREQUENCY_BANDS.ordinal("lifetime").alias("band_order"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("age_order"), F.col(f"{prefix}{i}").alias("visits"))
                    for i in range(1, len(AGE_BANDS.labels) + 1)
                ]
            )
        ).alias("cell"),
    ).select("band_order", "cell.age_order", "cell.visits")
    return long.groupBy("age_order").agg(
        *[
            F.sum(F.when(F.col("band_order") == b, F.col("visits")).otherwise(0)).cast("bigint").alias(name)
            for b, name in enumerate(FREQUENCY_COLUMNS, start=1)
        ]
    )


def _age_rows(spark, cells: DataFrame) -> DataFrame:
    spine = AGE_BANDS.spine(spark, "age_band", "age_order")
    # At most one row per age band: a broadcast of fixed size.
    return spine.join(F.broadcast(cells), "age_order", "left").fillna(0, subset=list(FREQUENCY_COLUMNS))


def _per_donor_band_counts(eligible: DataFrame, on_day: dt.date | None = None) -> DataFrame:
    """One row per donor: lifetime eligible count and visits per age band (optionally on one day).

    The age band is computed once per row in a projection, so the nine
    per-band counts compare a small integer instead of re-evaluating the band.
    A row stands for one visit, or for as many as its column ``visits`` says.
    """
    band = AGE_BANDS.ordinal("donor_age")
    if on_day is not None:
        band = F.when(F.col("visit_date") == F.lit(on_day), band)
    visits = F.col("visits") if "visits" in eligible.columns else F.lit(1)
    banded = eligible.select("donor_id", band.alias("_band"), visits.cast("bigint").alias("_visits"))
    aggs = [F.sum("_visits").alias("lifetime")]
    aggs += [F.sum(F.when(F.col("_band") == i, F.col("_visits")).otherwise(0)).alias(f"age{i}") for i in range(1, len(AGE_BANDS.labels) + 1)]
    return banded.groupBy("donor_id").agg(*aggs)


LATEST_CROSSTAB_SCHEMA = (
    "visit_date date, age_band string, age_order int, new_donor bigint, donations_2_3 bigint, "
    "donations_4_7 bigint, donations_8_plus bigint"
)


def latest_day_crosstab(visits: DataFrame) -> DataFrame:
    """The newest day's eligible visits by age band and by the donor's lifetime frequency band.

    One aggregation by donor yields both the lifetime count and the donor's
    newest-day visits per age band, so the newest day never has to be joined
    back to the counts.
    """
    day = newest_eligible_day(visits)
    if day is None:
        return empty_like(visits.sparkSession, LATEST_CROSSTAB_SCHEMA)
    return latest_day_crosstab_from(donor_day_summary(visits, day), day)


def donor_day_summary(visits: DataFrame, day: dt.date) -> DataFrame:
    """One row per donor: ``lifetime`` eligible visits and ``age1``..``age9``, its visits on ``day`` per age band."""
    return _per_donor_band_counts(eligible_visits(visits), on_day=day)


def donor_day_summary_of(counted: DataFrame, day: dt.date) -> DataFrame:
    """The same from eligible visits already counted: ``donor_id``, ``visit_date``, ``donor_age`` and ``visits``."""
    return _per_donor_band_counts(counted, on_day=day)


def latest_day_crosstab_from(summary: DataFrame, day: dt.date) -> DataFrame:
    """The cross-tab of ``day`` from a :func:`donor_day_summary` table."""
    spark = summary.sparkSession
    active = summary.where(sum((F.col(f"age{i}") for i in range(1, 10)), F.lit(0)) > 0)
    cells = _age_frequency_cells(active, "age")
    return _age_rows(spark, cells).select(
        F.lit(day).alias("visit_date"), "age_band", F.col("age_order").cast("int"), *FREQUENCY_COLUMNS
    )


def all_time_age_frequency_crosstab(visits: DataFrame) -> DataFrame:
    """All eligible visits by age band and by the donor's lifetime frequency band."""
    spark = visits.sparkSession
    cells = _age_frequency_cells(_per_donor_band_counts(eligible_visits(visits)), "age")
    return _age_rows(spark, cells).select("age_band", F.col("age_order").cast("int"), *FREQUENCY_COLUMNS)


def age_frequency_pairs(visits: DataFrame) -> DataFrame:
    """The newest day's cross-tab in long form: 36 rows, empty pairs included."""
    wide = latest_day_crosstab(visits)
    long = wide.unpivot(["visit_date", "age_band", "age_order"], list(FREQUENCY_COLUMNS), "_col", "visits")
    names = F.create_map(*[x for i, c in enumerate(FREQUENCY_COLUMNS, 1) for x in (F.lit(c), F.lit(i))])
    return long.select(
        "visit_date",
        "age_band",
        "age_order",
        FREQUENCY_BANDS.label(names[F.col("_col")]).alias("count_band"),
        names[F.col("_col")].cast("int").alias("band_order"),
        F.col("visits").cast("bigint"),
    )


def age_band_visit_counts(visits: DataFrame) -> DataFrame:
    """Eligible visits and distinct donors per age band over the whole history; nine rows."""
    spark = visits.sparkSession
    per_band = (
        eligible_visits(visits)
        .select(AGE_BANDS.ordinal("donor_age").alias("age_order"), "donor_id")
        .where(F.col("age_order").isNotNull())
        .groupBy("age_order")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("donor_id").alias("donors"))
    )
    spine = AGE_BANDS.spine(spark, "age_band", "age_order")
    return (
        spine.join(F.broadcast(per_band), "age_order", "left")
        .fillna(0, subset=["visits", "donors"])
        .select("age_band", F.col("age_order").cast("int"), F.col("visits").cast("bigint"), F.col("donors").cast("bigint"))
    )


def visit_count_histogram(visits: DataFrame, max_count: int = 20, bins: int = 21) -> DataFrame:
    """Per-donor eligible visit counts up to ``max_count`` in ``bins`` equal-width bins.

    The range is the observed minimum to maximum (widened by 0.5 each way when
    they are equal); a count falls in a bin when ``lower <= count < upper`` and
    the last bin also takes the maximum.
    """
    counts = visits_per_donor(visits).where(F.col("donation_count") <= max_count)
    return equal_width_histogram(counts, "donation_count", bins, "donors")


# --- per-donor histories ------------------------------------------------------


def donor_days(visits: DataFrame) -> DataFrame:
    """Distinct eligible visit days per donor with their visit counts.

    Partial aggregation collapses copies before the shuffle, and a donor's rows
    here are bounded by the number of calendar days.
    """
    return eligible_visits(visits).groupBy("donor_id", "visit_date").agg(F.count(F.lit(1)).alias("visits"))


def donor_first_last_visit(visits: DataFrame) -> DataFrame:
    """Per donor: first and last eligible visit, visits, distinct days, span and usual birth year.

    Visits are first counted per donor, day and birth year, which collapses
    copies map-side. Days and birth years are then rolled up per donor by hash
    aggregations only: the usual birth year is the most frequent, the smaller
    on a tie.
    """
    base = eligible_visits(visits).groupBy("donor_id", "visit_date", "birth_date").agg(
        F.count(F.lit(1)).alias("n")
    )
    days = (
        base.groupBy("donor_id", "visit_date")
        .agg(F.sum("n").alias("n"))
        .groupBy("donor_id")
        .agg(
            F.min("visit_date").alias("first_visit"),
            F.max("visit_date").alias("last_visit"),
            F.sum("n").cast("bigint").alias("donation_count"),
            F.count(F.lit(1)).alias("visit_days"),
        )
    )
    usual = (
        base.groupBy("donor_id", "birth_date")
        .agg(F.sum("n").alias("n"))
        .groupBy("donor_id")
        .agg(F.max_by("birth_date", F.struct("n", -F.col("birth_date"))).alias("birth_year"))
    )
    return days.join(usual, "donor_id").select(
        "donor_id",
        "first_visit",
        "last_visit",
        "donation_count",
        "visit_days",
        F.datediff("last_visit", "first_visit").cast("int").alias("span_days"),
        F.col("birth_year").cast("int"),
    )


def cohort_return_rates(visits: DataFrame, months: int = 12) -> DataFrame:
    """Share of each year's first-time donors who gave again within ``months`` of their first visit.

    Only each donor's first two distinct visit days matter. Visits are first
    reduced to one row per donor and day, so no donor brings more rows to the
    ranking than there are days.
    """
    spark = visits.sparkSession
    newest = newest_eligible_day(visits)
    if newest is None:
        return empty_like(spark, "cohort_year int, new_donors bigint, returned bigint, censored bigint, return_pct double")
    w = Window.partitionBy("donor_id").orderBy("visit_date")
    first_two = donor_days(visits).withColumn("_day_rank", F.row_number().over(w)).where(F.col("_day_rank") <= 2)
    per_donor = first_two.groupBy("donor_id").agg(
        F.min("visit_date").alias("first"), F.max("visit_date").alias("second")
    )
    horizon = F.add_months(F.col("first"), months)
    flagged = per_donor.select(
        F.year("first").cast("int").alias("cohort_year"),
        ((F.col("second") > F.col("first")) & (F.col("second") <= horizon)).alias("returned"),
        (horizon > F.lit(newest)).alias("censored"),
    )
    return (
        flagged.groupBy("cohort_year")
        .agg(
            F.count(F.lit(1)).alias("new_donors"),
            F.count_if("returned").alias("returned"),
            F.count_if("censored").alias("censored"),
        )
        .withColumn("return_pct", percent("returned", "new_donors"))
    )


def monthly_new_and_returning(visits: DataFrame) -> DataFrame:
    """Per month: eligible visits, donors, first-time donors and returning donors."""
    per_donor_month = (
        eligible_visits(visits)
        .groupBy("donor_id", F.last_day("visit_date").alias("month_end"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    first_month = F.min("month_end").over(Window.partitionBy("donor_id"))
    flagged = per_donor_month.withColumn("is_new", F.col("month_end") == first_month)
    return (
        flagged.groupBy("month_end")
        .agg(
            F.sum("visits").cast("bigint").alias("visits"),
            F.count(F.lit(1)).alias("donors"),
            F.count_if("is_new").alias("new_donors"),
        )
        .withColumn("returning_donors", F.col("donors") - F.col("new_donors"))
    )


def inter_visit_gap_bands(visits: DataFrame) -> DataFrame:
    """Gaps in days between a donor's consecutive distinct visit days, by band; six rows."""
    spark = visits.sparkSession
    days = donor_days(visits).select("donor_id", "visit_date")
    w = Window.partitionBy("donor_id").orderBy("visit_date")
    gaps = days.withColumn("gap", F.datediff("visit_date", F.lag("visit_date").over(w))).where(
        F.col("gap").isNotNull()
    )
    per_band = gaps.groupBy(GAP_BANDS.ordinal("gap").alias("band_order")).agg(
        F.count(F.lit(1)).alias("gaps"), F.count_distinct("donor_id").alias("donors")
    )
    spine = GAP_BANDS.spine(spark, "band", "band_order")
    return (
        spine.join(F.broadcast(per_band), "band_order", "left")
        .fillna(0, subset=["gaps", "donors"])
        .select("band", F.col("band_order").cast("int"), F.col("gaps").cast("bigint"), F.col("donors").cast("bigint"))
    )


def lapsed_donors(visits: DataFrame, months: int = 12) -> DataFrame:
    """Donors whose last eligible visit is more than ``months`` before the newest visit day."""
    spark = visits.sparkSession
    newest = newest_eligible_day(visits)
    if newest is None:
        return empty_like(spark, "donor_id string, last_visit date, donation_count bigint, days_since int")
    per_donor = eligible_visits(visits).groupBy("donor_id").agg(
        F.max("visit_date").alias("last_visit"), F.count(F.lit(1)).alias("donation_count")
    )
    return per_donor.where(F.col("last_visit") < F.add_months(F.lit(newest), -months)).select(
        "donor_id",
        "last_visit",
        "donation_count",
        F.datediff(F.lit(newest), F.col("last_visit")).cast("int").alias("days_since"),
    )


def donor_year_streaks(visits: DataFrame) -> DataFrame:
    """Per donor: years with an eligible visit, the longest run of consecutive years, and the current run.

    Runs are found by the gaps-and-islands rule (year minus its rank is
    constant within a run) over distinct donor years, which the calendar bounds.
    """
    spark = visits.sparkSession
    newest = newest_eligible_day(visits)
    if newest is None:
        return empty_like(spark, "donor_id string, years int, longest_streak int, streak_end int, current_streak int")
    years = eligible_visits(visits).select("donor_id", F.year("visit_date").alias("year")).distinct()
    w = Window.partitionBy("donor_id").orderBy("year")
    runs = (
        years.withColumn("_run", F.col("year") - F.row_number().over(w))
        .groupBy("donor_id", "_run")
        .agg(F.count(F.lit(1)).alias("length"), F.max("year").alias("end"))
    )
    current_year = newest.year
    return runs.groupBy("donor_id").agg(
        F.sum("length").cast("int").alias("years"),
        F.max("length").cast("int").alias("longest_streak"),
        # Latest end among the longest runs; packing (length, end) into one number keeps hash aggregation.
        (F.max(F.col("length") * 100000 + F.col("end")) % 100000).cast("int").alias("streak_end"),
        F.coalesce(F.max(F.when(F.col("end") == current_year, F.col("length"))), F.lit(0)).cast("int").alias(
            "current_streak"
        ),
    )


# --- visit-log facts ----------------------------------------------------------


def yearly_visits_and_donors(visits: DataFrame) -> DataFrame:
    """Per calendar year: visits, distinct donors, eligible visits and placeholder visits."""
    return (
        with_age(visits)
        .groupBy(F.year("visit_date").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("donor_id").alias("donors"),
            F.count_if(is_eligible("donor_age")).alias("eligible_visits"),
            F.count_if(F.col("donor_id") == PLACEHOLDER_DONOR).alias("placeholder_visits"),
        )
    )


def distinct_donor_count(visits: DataFrame) -> DataFrame:
    """Rows and exact distinct donors, overall and among eligible visits.

    Distinct donors are counted by a grouping on donor first, so each donor is
    one row in the final one-row aggregate.
    """
    per_donor = with_age(visits).groupBy("donor_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_eligible("donor_age")).alias("eligible_rows")
    )
    return per_donor.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("donors"),
        F.coalesce(F.sum("eligible_rows"), F.lit(0)).cast("bigint").alias("eligible_rows"),
        F.count_if(F.col("eligible_rows") > 0).alias("eligible_donors"),
    )


def repeated_visit_rows(visits: DataFrame) -> DataFrame:
    """Visit records identical in every column that occur more than once."""
    return (
        visits.groupBy(*VISIT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def same_day_repeat_visits(visits: DataFrame) -> DataFrame:
    """Donors recorded more than once on one day, with rows and distinct entry times."""
    return (
        visits.groupBy("donor_id", "visit_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("recorded_at").alias("entries"))
        .where(F.col("rows") > 1)
    )


def birth_year_conflicts(visits: DataFrame) -> DataFrame:
    """Donors whose records disagree on the birth year."""
    return (
        visits.groupBy("donor_id")
        .agg(
            F.count_distinct("birth_date").alias("birth_years"),
            F.min("birth_date").alias("min_birth_year"),
            F.max("birth_date").alias("max_birth_year"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("birth_years") >= 2)
    )


def approx_distinct_donors_by_year(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per year: exact visits and a HyperLogLog++ estimate of distinct donors (relative error ``rsd``)."""
    return visits.groupBy(F.year("visit_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("donor_id", rsd).cast("double").alias("donors_estimate"),
    )


def approx_visit_count_quantiles(visits: DataFrame, quantiles=(0.5, 0.75, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of eligible visits per donor from a bounded-size summary."""
    q = visits_per_donor(visits).agg(
        F.percentile_approx("donation_count", list(quantiles), accuracy).alias("values")
    )
    return q.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"), F.col("values").alias("donation_count"))
        ).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.donation_count").cast("bigint").alias("donation_count"))


# --- DuckDB statements of the same reports, checked by the tests ---------------


def _band_case(column: str, bands) -> str:
    """SQL CASE giving the 1-based band of ``column``."""
    bounds = list(bands.edges)
    if len(bounds) == len(bands.labels):
        bounds.append(None)
    parts = []
    for i in range(len(bands.labels)):
        lo, hi = bounds[i], bounds[i + 1]
        if bands.right_closed:
            cond = f"{column} > {lo}" + (f" AND {column} <= {hi}" if hi is not None else "")
        else:
            cond = f"{column} >= {lo}" + (f" AND {column} < {hi}" if hi is not None else "")
        parts.append(f"WHEN {cond} THEN {i + 1}")
    return "CASE " + " ".join(parts) + " END"


def _spine_sql(bands, label: str, order: str) -> str:
    values = ", ".join(f"({i + 1}, '{name}')" for i, name in enumerate(bands.labels))
    return f"(SELECT * FROM (VALUES {values}) AS t({order}, {label}))"


ELIGIBLE_SQL = """eligible AS (
    SELECT donor_id, visit_date, birth_date, recorded_at, CAST(year(visit_date) - birth_date AS INTEGER) AS donor_age
    FROM donor_visits WHERE year(visit_date) - birth_date <= 65
)"""

_AGE_CASE = _band_case("donor_age", AGE_BANDS)
_FREQ_CASE = _band_case("n", FREQUENCY_BANDS)
_AGE_SPINE = _spine_sql(AGE_BANDS, "age_band", "age_order")
_FREQ_SPINE = _spine_sql(FREQUENCY_BANDS, "band", "band_order")
_GAP_SPINE = _spine_sql(GAP_BANDS, "band", "band_order")

ELIGIBLE_VISITS_SQL = f"""WITH {ELIGIBLE_SQL} SELECT * FROM eligible"""

INELIGIBLE_VISITS_SQL = """SELECT donor_id, visit_date, birth_date, recorded_at,
       CAST(year(visit_date) - birth_date AS INTEGER) AS donor_age,
       CASE WHEN birth_date IS NULL THEN 'null_birth_year' ELSE 'over_65' END AS reason
FROM donor_visits WHERE birth_date IS NULL OR year(visit_date) - birth_date > 65"""

VISITS_PER_DONOR_SQL = f"""WITH {ELIGIBLE_SQL}
SELECT donor_id, count(*) AS donation_count FROM eligible GROUP BY donor_id"""

RETENTION_BREAKDOWN_SQL = f"""WITH {ELIGIBLE_SQL},
c AS (SELECT donor_id, count(*) AS n FROM eligible GROUP BY donor_id),
b AS (SELECT {_FREQ_CASE} AS band_order, count(*) AS donors FROM c GROUP BY 1),
j AS (
    SELECT s.band_order, s.band, coalesce(b.donors, 0) AS donors,
           CASE WHEN s.band_order = 1 THEN 'One Time' ELSE 'Repeater' END AS segment
    FROM {_FREQ_SPINE} s LEFT JOIN b ON s.band_order = b.band_order
),
t AS (
    SELECT *, sum(donors) OVER () AS all_donors, sum(donors) OVER (PARTITION BY segment) AS segment_donors,
           sum(CASE WHEN band_order > 1 THEN donors ELSE 0 END) OVER () AS repeaters
    FROM j
)
SELECT segment, band, CAST(band_order AS INTEGER) AS band_order, CAST(donors AS BIGINT) AS donors,
       CASE WHEN all_donors = 0 THEN NULL ELSE donors / all_donors * 100 END AS pct_of_all,
       CAST(segment_donors AS BIGINT) AS segment_donors,
       CASE WHEN all_donors = 0 THEN NULL ELSE segment_donors / all_donors * 100 END AS segment_pct,
       CASE WHEN band_order = 1 OR repeaters = 0 THEN NULL ELSE donors / repeaters * 100 END AS pct_of_repeaters
FROM t"""

_LIFETIME_SQL = f"""WITH {ELIGIBLE_SQL},
c AS (SELECT donor_id, count(*) AS n FROM eligible GROUP BY donor_id),
d AS (SELECT max(visit_date) AS d FROM eligible),
v AS (
    SELECT e.visit_date, {_AGE_CASE} AS age_order, {_band_case("c.n", FREQUENCY_BANDS)} AS band_order
    FROM eligible e JOIN c ON e.donor_id = c.donor_id
)"""

_CELLS = """count(*) FILTER (WHERE band_order = 1) AS new_donor,
           count(*) FILTER (WHERE band_order = 2) AS donations_2_3,
           count(*) FILTER (WHERE band_order = 3) AS donations_4_7,
           count(*) FILTER (WHERE band_order = 4) AS donations_8_plus"""

LATEST_DAY_CROSSTAB_SQL = f"""{_LIFETIME_SQL},
cells AS (SELECT age_order, {_CELLS} FROM v, d WHERE v.visit_date = d.d AND age_order IS NOT NULL GROUP BY 1)
SELECT d.d AS visit_date, s.age_band, CAST(s.age_order AS INTEGER) AS age_order,
       coalesce(new_donor, 0) AS new_donor, coalesce(donations_2_3, 0) AS donations_2_3,
       coalesce(donations_4_7, 0) AS donations_4_7, coalesce(donations_8_plus, 0) AS donations_8_plus
FROM {_AGE_SPINE} s LEFT JOIN cells ON s.age_order = cells.age_order, d WHERE d.d IS NOT NULL"""

ALL_TIME_AGE_FREQUENCY_CROSSTAB_SQL = f"""{_LIFETIME_SQL},
cells AS (SELECT age_order, {_CELLS} FROM v WHERE age_order IS NOT NULL GROUP BY 1)
SELECT s.age_band, CAST(s.age_order AS INTEGER) AS age_order,
       coalesce(new_donor, 0) AS new_donor, coalesce(donations_2_3, 0) AS donations_2_3,
       coalesce(donations_4_7, 0) AS donations_4_7, coalesce(donations_8_plus, 0) AS donations_8_plus
FROM {_AGE_SPINE} s LEFT JOIN cells ON s.age_order = cells.age_order"""

AGE_FREQUENCY_PAIRS_SQL = f"""{_LIFETIME_SQL},
cells AS (SELECT age_order, band_order, count(*) AS visits FROM v, d
          WHERE v.visit_date = d.d AND age_order IS NOT NULL GROUP BY 1, 2)
SELECT d.d AS visit_date, a.age_band, CAST(a.age_order AS INTEGER) AS age_order, f.band AS count_band,
       CAST(f.band_order AS INTEGER) AS band_order, coalesce(cells.visits, 0) AS visits
FROM {_AGE_SPINE} a CROSS JOIN {_FREQ_SPINE} f
LEFT JOIN cells ON a.age_order = cells.age_order AND f.band_order = cells.band_order, d
WHERE d.d IS NOT NULL"""

AGE_BAND_VISIT_COUNTS_SQL = f"""WITH {ELIGIBLE_SQL},
b AS (SELECT {_AGE_CASE} AS age_order, count(*) AS visits, count(DISTINCT donor_id) AS donors
      FROM eligible GROUP BY 1)
SELECT s.age_band, CAST(s.age_order AS INTEGER) AS age_order, coalesce(b.visits, 0) AS visits,
       coalesce(b.donors, 0) AS donors
FROM {_AGE_SPINE} s LEFT JOIN b ON s.age_order = b.age_order"""

VISIT_COUNT_HISTOGRAM_SQL = f"""WITH {ELIGIBLE_SQL},
c AS (SELECT count(*) AS n FROM eligible GROUP BY donor_id HAVING count(*) <= 20),
r AS (
    SELECT CASE WHEN min(n) = max(n) THEN min(n) - 0.5 ELSE CAST(min(n) AS DOUBLE) END AS lo,
           CASE WHEN min(n) = max(n) THEN max(n) + 0.5 ELSE CAST(max(n) AS DOUBLE) END AS hi,
           max(n) AS top
    FROM c
),
e AS (
    SELECT bin, lo + (bin - 1) * ((hi - lo) / 21) AS lower, lo + bin * ((hi - lo) / 21) AS upper, top
    FROM (SELECT unnest(range(1, 22)) AS bin), r WHERE lo IS NOT NULL
)
SELECT CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       (SELECT count(*) FROM c WHERE c.n >= e.lower AND (c.n < e.upper OR (e.bin = 21 AND c.n = e.top))) AS donors
FROM e"""

DONOR_FIRST_LAST_VISIT_SQL = f"""WITH {ELIGIBLE_SQL},
by_year AS (SELECT donor_id, birth_date, count(*) AS k FROM eligible GROUP BY 1, 2),
usual AS (
    SELECT donor_id, birth_date FROM (
        SELECT *, row_number() OVER (PARTITION BY donor_id ORDER BY k DESC, birth_date) AS rn FROM by_year
    ) WHERE rn = 1
)
SELECT e.donor_id, min(visit_date) AS first_visit, max(visit_date) AS last_visit, count(*) AS donation_count,
       count(DISTINCT visit_date) AS visit_days,
       CAST(date_diff('day', min(visit_date), max(visit_date)) AS INTEGER) AS span_days,
       any_value(u.birth_date) AS birth_year
FROM eligible e JOIN usual u ON e.donor_id = u.donor_id GROUP BY e.donor_id"""

COHORT_RETURN_RATES_SQL = f"""WITH {ELIGIBLE_SQL},
f AS (SELECT donor_id, min(visit_date) AS f FROM eligible GROUP BY donor_id),
back AS (
    SELECT DISTINCT f.donor_id FROM f JOIN eligible e ON e.donor_id = f.donor_id
    WHERE e.visit_date > f.f AND e.visit_date <= f.f + INTERVAL 12 MONTH
),
d AS (SELECT max(visit_date) AS d FROM eligible)
SELECT CAST(year(f.f) AS INTEGER) AS cohort_year, count(*) AS new_donors,
       count(back.donor_id) AS returned,
       count(*) FILTER (WHERE f.f + INTERVAL 12 MONTH > d.d) AS censored,
       count(back.donor_id) / count(*) * 100 AS return_pct
FROM f LEFT JOIN back ON f.donor_id = back.donor_id, d
GROUP BY 1"""

MONTHLY_NEW_AND_RETURNING_SQL = f"""WITH {ELIGIBLE_SQL},
f AS (SELECT donor_id, last_day(min(visit_date)) AS fm FROM eligible GROUP BY donor_id),
m AS (
    SELECT last_day(e.visit_date) AS month_end, count(*) AS visits, count(DISTINCT e.donor_id) AS donors,
           count(DISTINCT CASE WHEN f.fm = last_day(e.visit_date) THEN e.donor_id END) AS new_donors
    FROM eligible e JOIN f ON e.donor_id = f.donor_id GROUP BY 1
)
SELECT month_end, visits, donors, new_donors, donors - new_donors AS returning_donors FROM m"""

INTER_VISIT_GAP_BANDS_SQL = f"""WITH {ELIGIBLE_SQL},
dd AS (SELECT DISTINCT donor_id, visit_date FROM eligible),
g AS (SELECT donor_id,
             date_diff('day', lag(visit_date) OVER (PARTITION BY donor_id ORDER BY visit_date), visit_date) AS gap
      FROM dd),
b AS (SELECT {_band_case("gap", GAP_BANDS)} AS band_order, count(*) AS gaps, count(DISTINCT donor_id) AS donors
      FROM g WHERE gap IS NOT NULL GROUP BY 1)
SELECT s.band, CAST(s.band_order AS INTEGER) AS band_order, coalesce(b.gaps, 0) AS gaps,
       coalesce(b.donors, 0) AS donors
FROM {_GAP_SPINE} s LEFT JOIN b ON s.band_order = b.band_order"""

LAPSED_DONORS_SQL = f"""WITH {ELIGIBLE_SQL},
d AS (SELECT max(visit_date) AS d FROM eligible)
SELECT donor_id, max(visit_date) AS last_visit, count(*) AS donation_count,
       CAST(date_diff('day', max(visit_date), d.d) AS INTEGER) AS days_since
FROM eligible, d GROUP BY donor_id, d.d HAVING max(visit_date) < d.d - INTERVAL 12 MONTH"""

DONOR_YEAR_STREAKS_SQL = f"""WITH {ELIGIBLE_SQL},
y AS (SELECT DISTINCT donor_id, year(visit_date) AS yr FROM eligible),
g AS (SELECT donor_id, yr, yr - row_number() OVER (PARTITION BY donor_id ORDER BY yr) AS grp FROM y),
runs AS (SELECT donor_id, grp, count(*) AS len, max(yr) AS e FROM g GROUP BY 1, 2),
cy AS (SELECT year(max(visit_date)) AS cy FROM eligible)
SELECT donor_id, CAST(sum(len) AS INTEGER) AS years, CAST(max(len) AS INTEGER) AS longest_streak,
       CAST(arg_max(e, len * 100000 + e) AS INTEGER) AS streak_end,
       CAST(coalesce(max(CASE WHEN e = cy.cy THEN len END), 0) AS INTEGER) AS current_streak
FROM runs, cy GROUP BY donor_id, cy.cy"""

YEARLY_VISITS_AND_DONORS_SQL = """SELECT CAST(year(visit_date) AS INTEGER) AS year, count(*) AS visits,
       count(DISTINCT donor_id) AS donors,
       count(*) FILTER (WHERE year(visit_date) - birth_date <= 65) AS eligible_visits,
       count(*) FILTER (WHERE donor_id = '00000000') AS placeholder_visits
FROM donor_visits GROUP BY 1"""

DISTINCT_DONOR_COUNT_SQL = """SELECT count(*) AS rows, count(DISTINCT donor_id) AS donors,
       count(*) FILTER (WHERE year(visit_date) - birth_date <= 65) AS eligible_rows,
       count(DISTINCT donor_id) FILTER (WHERE year(visit_date) - birth_date <= 65) AS eligible_donors
FROM donor_visits"""

REPEATED_VISIT_ROWS_SQL = """SELECT donor_id, visit_date, birth_date, recorded_at, count(*) AS copies
FROM donor_visits GROUP BY ALL HAVING count(*) > 1"""

SAME_DAY_REPEAT_VISITS_SQL = """SELECT donor_id, visit_date, count(*) AS rows, count(DISTINCT recorded_at) AS entries
FROM donor_visits GROUP BY 1, 2 HAVING count(*) > 1"""

BIRTH_YEAR_CONFLICTS_SQL = """SELECT donor_id, count(DISTINCT birth_date) AS birth_years, min(birth_date) AS min_birth_year,
       max(birth_date) AS max_birth_year, count(*) AS rows
FROM donor_visits GROUP BY donor_id HAVING count(DISTINCT birth_date) >= 2"""
