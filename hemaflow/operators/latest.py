"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by``.

    Rows tied on ``order_by`` are resolved by ``tie_break`` (descending, nulls
    last) so reruns pick the same row. Spark plans the ``row_number() = 1``
    filter as a window group limit, which also trims each key to one row before
    the shuffle, so copies and revisions cost little network traffic.
    """
    order = [F.col(order_by).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_latest_rank", F.row_number().over(w)).where("_latest_rank = 1").drop("_latest_rank")
