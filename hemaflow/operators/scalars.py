"""Whole-table values used as constants in a later plan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def scalar(df: DataFrame, expr: Column):
    """Evaluate one aggregate over ``df`` and return it as a Python value.

    The aggregate runs as a partial-then-final aggregation, so only one row per
    task reaches Spark's driver. Returning a Python value lets the caller use it
    as a literal, which Spark can push into Parquet scans as a row-group filter.
    """
    row = df.agg(expr.alias("v")).first()
    return None if row is None else row["v"]
