"""Null and distinct-value counts for every column of a table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``null_count`` and exact ``distinct_count``.

    Each column is profiled by its own aggregate over its own typed values, and
    the per-column rows are unioned into one plan: every branch scans a single
    Parquet column and shuffles only that column's distinct values, without
    turning every cell into text or multiplying the rows. Empty text is a
    value, not a null.
    """
    columns = list(columns or df.columns)
    parts = [
        df.agg(
            F.lit(c).alias("column_name"),
            F.count_if(F.col(c).isNull()).alias("null_count"),
            F.count_distinct(F.col(c)).alias("distinct_count"),
        )
        for c in columns
    ]
    return reduce(DataFrame.unionByName, parts)
