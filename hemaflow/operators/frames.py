"""Small DataFrame utilities: empty results, fixed spines, dense ordinals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hemaflow.session import cut_lineage

#: Rows that one task groups, about, when they were dealt out to ``parts_for`` parts.
GROUPED_ROWS = 500_000


def parts_for(df: DataFrame) -> int:
    """How many parts to deal ``df`` out to before it is grouped by a key with few rows each.

    Such groups hardly shrink before the shuffle, so a task that groups what it reads needs memory for
    all of it. Dealt out by the key first, no task groups more rows as the table grows.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / GROUPED_ROWS))


def empty_like(spark: SparkSession, schema: str) -> DataFrame:
    """An empty result with the given DDL schema."""
    return spark.createDataFrame([], schema)


def dense_ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal") -> DataFrame:
    """Number rows from 0 in ``order`` without gathering them in one task.

    Rows are range-partitioned on the ordering, numbered within their range,
    and offset by the sizes of the ranges before them; only the per-range
    counts (one row per partition) are combined in a single task. The ranges
    are dealt once and written to the shared checkpoint folder, because range
    bounds come from a sample and may differ when they are drawn again.
    """
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        F.col("_part").alias("_range"),
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per partition: the broadcast is bounded by the partition count.
    return (
        local.join(F.broadcast(offsets), F.col("_part") == F.col("_range"))
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_range", "_local", "_offset")
    )
