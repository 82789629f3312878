"""Donor age and the eligibility rule used by every retention measure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemaflow.functions.dates import col

# Donor token the visit log uses for unregistered walk-ins.
PLACEHOLDER_DONOR = "00000000"
# Oldest age, in whole years, at which a visit still counts.
MAX_DONOR_AGE = 65


def donor_age(visit_date: str | Column = "visit_date", birth_year: str | Column = "birth_date") -> Column:
    """Age at the visit as the visit's year minus the birth year (the column holds a year)."""
    return (F.year(col(visit_date)) - col(birth_year)).cast("int")


def is_eligible(age: str | Column = "donor_age", max_age: int = MAX_DONOR_AGE, min_age: int | None = None) -> Column:
    """A visit counts when its age is known and at most ``max_age``; null ages never count."""
    age = col(age)
    cond = age.isNotNull() & (age <= F.lit(max_age))
    if min_age is not None:
        cond = cond & (age >= F.lit(min_age))
    return cond
