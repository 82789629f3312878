"""Boundary features: GeoJSON geometry text to nested coordinate arrays, with validation.

Parsing runs inside Spark (``get_json_object`` and ``from_json``), one feature
per row, so any number of features is parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemaflow.functions.dates import col

POLYGON_SCHEMA = "array<array<array<double>>>"
MULTIPOLYGON_SCHEMA = "array<array<array<array<double>>>>"


def polygons_of(geometry: str | Column) -> Column:
    """List of polygons (each a list of rings of [x, y] positions); a Polygon becomes one polygon.

    Null when the type is not Polygon or MultiPolygon or the coordinates do not
    parse as numbers nested to the type's depth.
    """
    text = col(geometry)
    kind = F.get_json_object(text, "$.type")
    coords = F.get_json_object(text, "$.coordinates")
    return (
        F.when(kind == "Polygon", F.array(F.from_json(coords, POLYGON_SCHEMA)))
        .when(kind == "MultiPolygon", F.from_json(coords, MULTIPOLYGON_SCHEMA))
    )


def _finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def geometry_problem(geometry: str | Column, polygons: str | Column) -> Column:
    """Why a geometry is invalid, or null when it is valid.

    Valid: a Polygon or MultiPolygon whose every ring has at least four
    positions with the last equal to the first, every position two finite numbers.
    """
    text, polys = col(geometry), col(polygons)
    kind = F.get_json_object(text, "$.type")
    rings = F.flatten(polys)
    positions = F.flatten(rings)
    bad_position = F.exists(positions, lambda p: (p.isNull()) | (F.size(p) != 2) | ~F.forall(p, _finite))
    short_ring = F.exists(rings, lambda r: r.isNull() | (F.size(r) < 4))
    open_ring = F.exists(rings, lambda r: F.element_at(r, 1) != F.element_at(r, -1))
    return (
        F.when(kind.isNull() | ~kind.isin("Polygon", "MultiPolygon"), F.lit("unsupported geometry type"))
        .when(polys.isNull() | F.exists(polys, lambda p: p.isNull()), F.lit("unreadable coordinates"))
        .when(bad_position, F.lit("position is not two finite numbers"))
        .when(short_ring, F.lit("ring has fewer than four positions"))
        .when(open_ring, F.lit("ring is not closed"))
    )


def parse_features(shapes: DataFrame) -> DataFrame:
    """Add ``polygons`` and ``problem`` (null for a valid geometry) to boundary features."""
    parsed = shapes.withColumn("polygons", polygons_of("geometry"))
    return parsed.withColumn("problem", geometry_problem("geometry", "polygons"))


def valid_features(shapes: DataFrame) -> DataFrame:
    """Valid features: ``feature_pos``, ``name`` unchanged and ``polygons``."""
    return parse_features(shapes).where(F.col("problem").isNull()).select("feature_pos", "name", "polygons")


def quarantined_features(shapes: DataFrame) -> DataFrame:
    """Invalid features with the geometry text and the reason."""
    return parse_features(shapes).where(F.col("problem").isNotNull()).select(
        "feature_pos", "name", "geometry", F.col("problem").alias("reason")
    )
