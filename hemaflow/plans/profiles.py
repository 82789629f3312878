"""Profiles of the stored tables, as they landed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hemaflow.operators.profile import column_profile


def facility_daily_profile(raw: DataFrame) -> DataFrame:
    """Null and distinct counts for every column of the landed facility counts."""
    return column_profile(raw)


def donor_visits_profile(visits: DataFrame) -> DataFrame:
    """Null and distinct counts for every column of the visit log."""
    return column_profile(visits)


def profile_sql(table: str, columns) -> str:
    """DuckDB statement of a column profile."""
    parts = [
        f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL ".join(parts)


FACILITY_DAILY_PROFILE_SQL = profile_sql(
    "facility_daily",
    ("date", "hospital", "daily", "blood_a", "blood_b", "blood_o", "blood_ab", "location_centre",
     "location_mobile", "donations_new", "donations_regular", "donations_irregular", "loaded_at"),
)
DONOR_VISITS_PROFILE_SQL = profile_sql("donor_visits", ("donor_id", "visit_date", "birth_date", "recorded_at"))
