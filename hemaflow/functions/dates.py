"""Date parsing and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A published day is valid only as exactly four, two and two ASCII digits.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_day(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; null for any other text or an impossible day.

    The strict pattern check rejects surrounding spaces and other layouts, and
    ``try_to_date`` rejects days such as February 30th without failing the job.
    """
    text = col(text)
    return F.when(text.rlike(ISO_DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def is_iso_day(text: str | Column) -> Column:
    """True when the text is a valid ``yyyy-MM-dd`` day, false otherwise (never null)."""
    return F.coalesce(iso_day(text).isNotNull(), F.lit(False))


def month_end(day: str | Column) -> Column:
    return F.last_day(col(day))

