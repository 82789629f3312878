"""Which regions border each other, and along what length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemaflow.plans.geography import DEFAULT_LAYOUT, MapLayout, map_boundaries
from hemaflow.session import cut_lineage
from hemaflow.sources.geojson import valid_features


def ring_segments(features: DataFrame) -> DataFrame:
    """The straight segments of all rings: (feature_pos, part, ax, ay, bx, by), the smaller end point first."""
    rings = features.select("feature_pos", F.posexplode("polygons").alias("part", "rings")).select(
        "feature_pos", "part", F.explode("rings").alias("ring")
    )
    ends = F.zip_with(F.slice("ring", 1, F.size("ring") - 1), F.slice("ring", 2, F.size("ring") - 1), lambda p, q: F.sort_array(F.array(p, q)))
    segments = rings.select("feature_pos", "part", F.explode(ends).alias("s"))
    return segments.select(
        "feature_pos", "part", *[F.col("s")[i][k].alias(name) for i, k, name in ((0, 0, "ax"), (0, 1, "ay"), (1, 0, "bx"), (1, 1, "by"))]
    )


def _side(ax, ay, bx, by, x, y) -> Column:
    """On which side of the line from a to b a point lies: positive, negative or 0 on the line."""
    return F.signum((F.col(bx) - F.col(ax)) * (F.col(y) - F.col(ay)) - (F.col(by) - F.col(ay)) * (F.col(x) - F.col(ax)))


def _cells(low: Column, high: Column, cell: float) -> Column:
    return F.sequence(F.floor(low / cell), F.floor(high / cell))


def neighbouring_regions(shapes: DataFrame, layout: MapLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Ordered pairs of map boundaries whose areas touch or overlap, with the length of the border they share.

    Segments are dealt out by the cells of a grid, and only segments in one cell are tested for a common point. An area
    inside another one touches no border; it is found by counting the borders to the right of one of its
    points in the same row of cells. ``shared_border`` adds up the segments with the same end points.
    """
    features = map_boundaries(shapes, layout).join(valid_features(shapes).select("feature_pos", "polygons"), "feature_pos")
    features = cut_lineage(features.select("feature_pos", "name", "polygons"))
    segments = cut_lineage(ring_segments(features))
    width, height = F.col("bx") - F.col("ax"), F.abs(F.col("by") - F.col("ay"))
    sizes = segments.agg(F.avg(width + height), F.max(width + height)).first()
    # A cell holds a few segments, and no segment crosses more than 65 rows or columns.
    cell = max(4 * (sizes[0] or 0), (sizes[1] or 0) / 64) or 1.0

    low, high = F.least("ay", "by"), F.greatest("ay", "by")
    rows = segments.withColumn("row", F.explode(_cells(low, high, cell)))
    cells = rows.withColumn("column", F.explode(_cells(F.col("ax"), F.col("bx"), cell)))
    other = cells.toDF(*[c if c in ("row", "column") else f"o_{c}" for c in cells.columns])
    o_low, o_high = F.least("o_ay", "o_by"), F.greatest("o_ay", "o_by")
    near = (F.col("ax") <= F.col("o_bx")) & (F.col("o_ax") <= F.col("bx")) & (low <= o_high) & (o_low <= high)
    this, that = ("ax", "ay", "bx", "by"), ("o_ax", "o_ay", "o_bx", "o_by")
    meet = (_side(*this, *that[:2]) * _side(*this, *that[2:]) <= 0) & (_side(*that, *this[:2]) * _side(*that, *this[2:]) <= 0)
    touching = (
        cells.join(other, ["row", "column"]).where((F.col("feature_pos") < F.col("o_feature_pos")) & near & meet).select("feature_pos", "o_feature_pos")
    )

    points = segments.groupBy("feature_pos", "part").agg(F.min(F.struct("ax", "ay")).alias("p"))
    points = points.select("feature_pos", "part", F.col("p.ax").alias("x"), F.col("p.ay").alias("y"), F.floor(F.col("p.ay") / cell).alias("row"))
    borders = rows.toDF(*[c if c == "row" else f"o_{c}" for c in rows.columns])
    # The border at the height of the point, where it crosses that height upwards or downwards.
    crosses = (o_low <= F.col("y")) & (F.col("y") < o_high)
    slope = F.try_divide(F.col("o_bx") - F.col("o_ax"), F.col("o_by") - F.col("o_ay"))
    crossing_x = F.col("o_ax") + (F.col("y") - F.col("o_ay")) * slope
    inside = (
        points.join(borders, "row")
        .where((F.col("feature_pos") != F.col("o_feature_pos")) & crosses)
        .where(crossing_x > F.col("x"))
        .groupBy("feature_pos", "part", "o_feature_pos")
        .agg(F.count("*").alias("borders"))
        .where("borders % 2 = 1")
        .select("feature_pos", "o_feature_pos")
    )

    ends = ["ax", "ay", "bx", "by"]
    distinct = segments.select("feature_pos", *ends).distinct()
    shared = (
        distinct.join(distinct.withColumnRenamed("feature_pos", "o_feature_pos"), ends)
        .where("feature_pos < o_feature_pos")
        .groupBy("feature_pos", "o_feature_pos")
        .agg(F.sum(F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))).alias("shared_border"))
    )
    ordered = inside.select(F.least("feature_pos", "o_feature_pos").alias("feature_pos"), F.greatest("feature_pos", "o_feature_pos").alias("o_feature_pos"))
    pairs = touching.union(ordered).distinct().join(shared, ["feature_pos", "o_feature_pos"], "left")
    both = pairs.union(pairs.select("o_feature_pos", "feature_pos", "shared_border"))
    names = features.select("feature_pos", "name")
    return (
        both.join(names, "feature_pos")
        .join(names.select(F.col("feature_pos").alias("o_feature_pos"), F.col("name").alias("neighbour")), "o_feature_pos")
        .select("feature_pos", "name", F.col("o_feature_pos").alias("neighbour_pos"), "neighbour", F.coalesce("shared_border", F.lit(0.0)).alias("shared_border"))
    )
