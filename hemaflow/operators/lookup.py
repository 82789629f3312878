"""Lookups of facility attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_region(facts: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Add ``state`` to ``facts`` by exact ``hospital`` match.

    ``how='left'`` keeps unmapped rows with a null state; ``how='inner'`` drops
    them. The lookup's hospital column is unique, so no row is multiplied.
    Adaptive execution broadcasts the lookup where its measured size allows it.
    """
    return facts.join(lookup.select("hospital", "state"), "hospital", how)
