"""Likely regions of facilities that the lookup lacks, found by names that are almost the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most single-character changes between two spellings of a name.
CHANGES = 2


def compared_name(name: Column) -> Column:
    """Lower case, with one space for each run of white space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def _part(length: Column, number: int) -> tuple[Column, Column]:
    """Start (from 0) and size of one of the parts that a name of some length is cut into."""
    start = F.floor(length * number / (CHANGES + 1))
    return start, F.floor(length * (number + 1) / (CHANGES + 1)) - start


def facility_region_suggestions(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Facility names without a lookup row, with the lookup names fewest changes away and their region.

    Of a lookup name cut into one part more than the changes allowed, one part stays whole and moves by no more
    places than there are changes. So names are joined on their parts, near the places where they belong, and only
    those with a part in common are compared. No pair within reach is missed.
    """
    length, shifts = F.length("name"), range(-CHANGES, CHANGES + 1)
    known = lookup.select("hospital", "state").distinct().withColumn("name", compared_name(F.col("hospital")))
    parts = [F.struct(length.alias("length"), F.lit(i).alias("number"), F.substr("name", (start + 1).cast("int"), size.cast("int")).alias("part"))
             for i in range(CHANGES + 1) for start, size in [_part(length, i)]]
    keys = known.select(F.col("hospital").alias("match"), "state", F.col("name").alias("match_name"), F.inline(F.array(*parts)))

    unknown = raw.select("hospital").distinct().join(lookup.select("hospital"), "hospital", "left_anti")
    places = []
    for longer in shifts:
        for i in range(CHANGES + 1):
            start, size = _part(length + longer, i)
            for shift in shifts:
                at = start + shift
                inside = (at >= 0) & (at + size <= length) & (length + longer >= 0)
                part = F.substr("name", (at + 1).cast("int"), size.cast("int"))
                places.append(F.when(inside, F.struct((length + longer).alias("length"), F.lit(i).alias("number"), part.alias("part"))))
    wanted = unknown.withColumn("name", compared_name(F.col("hospital"))).select(
        "hospital", "name", F.inline(F.array_distinct(F.array_compact(F.array(*places))))
    )
    pairs = wanted.join(keys, ["length", "number", "part"]).select("hospital", "name", "match", "match_name", "state").distinct()
    near = pairs.withColumn("distance", F.levenshtein("name", "match_name")).where(F.col("distance") <= CHANGES)
    rank = F.rank().over(Window.partitionBy("hospital").orderBy("distance"))
    return near.withColumn("rank", rank).where("rank = 1").select("hospital", "match", "state", "distance")
