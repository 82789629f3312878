"""How well a score ranks the rows that matter above the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemaflow.operators.frames import parts_for
from hemaflow.session import cut_lineage


def ranking_quality(rows: DataFrame, score: str | Column, hit: str | Column) -> float | None:
    """The chance that a random hit has a higher score than a random other row, where ties count half.

    1 is a perfect ranking, 0.5 one by chance; None without hits or without other rows. Scores are dealt
    out by ranges. Each range counts the misses below every score of its own; only the ranges' totals, one row for each
    partition, come together in one task. The ranges are stored, as their bounds may differ when drawn again.
    """
    hit = hit if isinstance(hit, Column) else F.col(hit)
    hits = F.count_if("hit")
    score = score if isinstance(score, Column) else F.col(score)
    parts = parts_for(rows)
    dealt = rows.select(score.alias("score"), hit.alias("hit")).repartition(parts, "score")
    values = dealt.groupBy("score").agg(hits.alias("hits"), (F.count("*") - hits).alias("misses"))
    ranged = cut_lineage(values.repartitionByRange(parts, "score").withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("misses").alias("size")).select("part", F.sum("size").over(before).alias("offset"))
    lower = Window.partitionBy("part").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce("offset", F.lit(0)) + F.coalesce(F.sum("misses").over(lower), F.lit(0))
    wins = (
        ranged.repartition(parts, "part")
        .join(F.broadcast(totals), "part")
        .withColumn("below", below)
        .agg(F.sum(F.col("hits") * (F.col("below") + F.col("misses") / 2)), F.sum("hits"), F.sum("misses"))
        .first()
    )
    return wins[0] / wins[1] / wins[2] if wins[1] and wins[2] else None
