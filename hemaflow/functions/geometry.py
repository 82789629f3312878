"""Planar area, area-weighted centroid and extent of polygon lists.

Geometry is ``array<array<array<array<double>>>>``: polygons, rings (shell
first, then holes), positions, [x, y]. All sums run as Spark higher-order
functions inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hemaflow.functions.dates import col


def _ring_sums(ring: Column) -> Column:
    """Shoelace sums of one closed ring: twice the signed area and the first moments times six."""
    n = F.size(ring)
    edges = F.zip_with(
        F.slice(ring, 1, n - 1),
        F.slice(ring, 2, n - 1),
        lambda p, q: F.struct(
            (p[0] * q[1] - q[0] * p[1]).alias("cross"),
            (p[0] + q[0]).alias("sx"),
            (p[1] + q[1]).alias("sy"),
        ),
    )
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.aggregate(
        edges,
        zero,
        lambda acc, e: F.struct(
            (acc["a2"] + e["cross"]).alias("a2"),
            (acc["mx"] + e["sx"] * e["cross"]).alias("mx"),
            (acc["my"] + e["sy"] * e["cross"]).alias("my"),
        ),
    )


def _ring_contributions(polygons: Column) -> Column:
    """Per ring: area and first moments with shells added and holes subtracted, whatever the winding."""
    return F.flatten(
        F.transform(
            polygons,
            lambda poly: F.transform(
                poly,
                lambda ring, i: F.struct(
                    F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("w"),
                    _ring_sums(ring).alias("s"),
                ),
            ),
        )
    )


def area_and_centroid(polygons: str | Column) -> Column:
    """Struct of ``area``, ``centroid_x`` and ``centroid_y`` (null centroid for zero area)."""
    parts = _ring_contributions(col(polygons))
    zero = F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    totals = F.aggregate(
        parts,
        zero,
        lambda acc, r: F.struct(
            (acc["area"] + r["w"] * F.abs(r["s"]["a2"]) / F.lit(2.0)).alias("area"),
            (acc["mx"] + r["w"] * F.signum(r["s"]["a2"]) * r["s"]["mx"] / F.lit(6.0)).alias("mx"),
            (acc["my"] + r["w"] * F.signum(r["s"]["a2"]) * r["s"]["my"] / F.lit(6.0)).alias("my"),
        ),
    )
    return F.struct(
        totals["area"].alias("area"),
        F.try_divide(totals["mx"], totals["area"]).alias("centroid_x"),
        F.try_divide(totals["my"], totals["area"]).alias("centroid_y"),
    )


def extent(polygons: str | Column) -> Column:
    """Struct of ``min_x``, ``min_y``, ``max_x``, ``max_y`` over every position."""
    positions = F.flatten(F.flatten(col(polygons)))
    xs = F.transform(positions, lambda p: p[0])
    ys = F.transform(positions, lambda p: p[1])
    return F.struct(
        F.array_min(xs).alias("min_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(xs).alias("max_x"),
        F.array_max(ys).alias("max_y"),
    )
