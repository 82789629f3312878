"""Boundary tables for the regional map: cleaned shapes, centroids, panel extents, the map table and coverage gaps."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemaflow.functions.geometry import area_and_centroid, extent
from hemaflow.functions.numbers import percent, round_half_even, two_decimal_text
from hemaflow.operators.frames import dense_ordinal
from hemaflow.plans.regions import TRAILING_DAYS, TRAILING_REGION_TOTALS_SQL, trailing_region_totals
from hemaflow.sources.geojson import polygons_of, quarantined_features, valid_features


@dataclass(frozen=True)
class MapLayout:
    """Which boundaries the map shows, how they are named, and which panel draws them."""

    # Boundaries the regional map leaves out: a region without facilities and a territory.
    excluded: tuple[str, ...] = ("Hulu Gelam", "Putra Seroja")
    # Source names replaced by the region names the lookup uses.
    renames: dict[str, str] = field(default_factory=lambda: {"Wilayah Persekutuan Kota Merbau": "Kota Merbau"})
    # Inset panels; every other boundary is drawn on the main panel.
    panels: dict[str, str] = field(
        default_factory=lambda: {"Kota Merbau": "capital", "Teluk Delima": "east", "Lembah Cendana": "east"}
    )
    default_panel: str = "main"

    def renamed(self, name: Column) -> Column:
        expr = name
        for old, new in self.renames.items():
            expr = F.when(name == F.lit(old), F.lit(new)).otherwise(expr)
        return expr

    def panel(self, name: Column) -> Column:
        expr = F.lit(self.default_panel)
        for region, panel in self.panels.items():
            expr = F.when(name == F.lit(region), F.lit(panel)).otherwise(expr)
        return expr


DEFAULT_LAYOUT = MapLayout()


def map_boundaries(shapes: DataFrame, layout: MapLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Features the map keeps, renamed; the table does not grow with the data."""
    kept = shapes.where(~F.col("name").isin(*layout.excluded))
    return kept.select("feature_pos", layout.renamed(F.col("name")).alias("name"), "geometry")


def region_shapes_clean(shapes: DataFrame, layout: MapLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Kept and renamed boundaries numbered from 0 in name order, unused attributes dropped."""
    numbered = dense_ordinal(
        map_boundaries(shapes, layout), [F.col("name").asc(), F.col("feature_pos").asc()], "ordinal"
    )
    return numbered.select("ordinal", "name", "feature_pos", "geometry")


def region_centroids(shapes: DataFrame) -> DataFrame:
    """Planar area, area-weighted centroid (holes subtracted) and extent of every feature."""
    parsed = shapes.select("feature_pos", "name", polygons_of("geometry").alias("polygons"))
    stats = parsed.select(
        "feature_pos", "name", area_and_centroid("polygons").alias("c"), extent("polygons").alias("e")
    )
    return stats.select(
        "feature_pos", "name", "c.area", "c.centroid_x", "c.centroid_y", "e.min_x", "e.min_y", "e.max_x", "e.max_y"
    )


def _boundary_stats(shapes: DataFrame, layout: MapLayout) -> DataFrame:
    kept = map_boundaries(shapes, layout).withColumn("polygons", polygons_of("geometry"))
    return kept.select(
        "feature_pos",
        "name",
        layout.panel(F.col("name")).alias("panel"),
        area_and_centroid("polygons").alias("c"),
        extent("polygons").alias("e"),
    )


def panel_bounds(shapes: DataFrame, layout: MapLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Bounding box and number of boundaries of each map panel."""
    return (
        _boundary_stats(shapes, layout)
        .groupBy("panel")
        .agg(
            F.count(F.lit(1)).alias("regions"),
            F.min("e.min_x").alias("min_x"),
            F.min("e.min_y").alias("min_y"),
            F.max("e.max_x").alias("max_x"),
            F.max("e.max_y").alias("max_y"),
        )
    )


MAP_COLUMNS = (
    "name", "total_donation", "share_pct", "intensity", "panel", "centroid_x", "centroid_y",
    "min_x", "min_y", "max_x", "max_y", "label",
)


def map_table_from_totals(totals: DataFrame, shapes: DataFrame, layout: MapLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Join regional totals onto the kept boundaries and derive share, intensity, panel, centroid and label.

    Shares and scaling are over boundaries only: a region without a boundary
    is outside the denominator. The windows here run over the boundary table,
    whose size is fixed by the map, not by the data.
    """
    stats = _boundary_stats(shapes, layout)
    extents = panel_bounds(shapes, layout).drop("regions")
    # Panels are fixed by the layout, so their extents are few.
    joined = stats.join(
        totals.select(F.col("state").alias("name"), "total_donation"), "name", "left"
    ).join(F.broadcast(extents), "panel", "left")
    everyone = Window.partitionBy()
    total = F.col("total_donation")
    lo, hi = F.min(total).over(everyone), F.max(total).over(everyone)
    share = round_half_even(percent(total, F.sum(total).over(everyone)), 2)
    intensity = F.when(total.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
        (total - lo).cast("double") / (hi - lo).cast("double")
    )
    out = joined.select(
        "name",
        "total_donation",
        share.alias("share_pct"),
        intensity.alias("intensity"),
        "panel",
        F.col("c.centroid_x").alias("centroid_x"),
        F.col("c.centroid_y").alias("centroid_y"),
        "min_x",
        "min_y",
        "max_x",
        "max_y",
    )
    label = F.when(
        F.col("total_donation").isNull(), F.col("name")
    ).otherwise(
        F.concat(
            F.col("name"), F.lit("\n"), F.col("total_donation").cast("string"), F.lit("\n"),
            two_decimal_text(F.col("share_pct")), F.lit("%"),
        )
    )
    return out.withColumn("label", label).select(*MAP_COLUMNS)


def region_map_table(raw: DataFrame, lookup: DataFrame, shapes: DataFrame, layout: MapLayout = DEFAULT_LAYOUT,
                     days: int = TRAILING_DAYS) -> DataFrame:
    """Per kept boundary: trailing total, share, 0-1 intensity, panel, centroid, panel extent and label."""
    return map_table_from_totals(trailing_region_totals(raw, lookup, days), shapes, layout)


def regions_without_data(raw: DataFrame, lookup: DataFrame, shapes: DataFrame, layout: MapLayout = DEFAULT_LAYOUT,
                         days: int = TRAILING_DAYS) -> DataFrame:
    """Coverage gaps: boundaries without facilities or window data, and lookup regions without a boundary."""
    names = shapes.select(layout.renamed(F.col("name")).alias("name")).distinct()
    lookup_regions = lookup.select(F.col("state").alias("name")).distinct()
    window_regions = trailing_region_totals(raw, lookup, days).select(F.col("state").alias("name"))
    no_facility = names.join(lookup_regions, "name", "left_anti").withColumn("issue", F.lit("no_facility"))
    no_window = names.join(window_regions, "name", "left_anti").withColumn("issue", F.lit("no_window_data"))
    no_boundary = lookup_regions.join(names, "name", "left_anti").withColumn("issue", F.lit("no_boundary"))
    return no_facility.unionByName(no_window).unionByName(no_boundary)


def ingest_region_shapes(shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid features as nested coordinate arrays, and the quarantine of invalid ones with reasons."""
    return valid_features(shapes), quarantined_features(shapes)


# --- DuckDB statements of the same reports, checked by the tests ---------------

_RENAMED_NAME_SQL = "CASE WHEN name = 'Wilayah Persekutuan Kota Merbau' THEN 'Kota Merbau' ELSE name END"

REGION_SHAPES_CLEAN_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY name, feature_pos) - 1 AS INTEGER) AS ordinal,
       name, feature_pos, geometry
FROM (SELECT {_RENAMED_NAME_SQL} AS name, feature_pos, geometry FROM region_shapes
      WHERE name NOT IN ('Hulu Gelam', 'Putra Seroja'))"""

REGIONS_WITHOUT_DATA_SQL = f"""WITH names AS (SELECT DISTINCT {_RENAMED_NAME_SQL} AS name FROM region_shapes),
lookup_regions AS (SELECT DISTINCT state AS name FROM facility_region),
window_regions AS (SELECT state AS name FROM ({TRAILING_REGION_TOTALS_SQL}))
SELECT name, 'no_facility' AS issue FROM names WHERE name NOT IN (SELECT name FROM lookup_regions)
UNION ALL SELECT name, 'no_window_data' FROM names WHERE name NOT IN (SELECT name FROM window_regions)
UNION ALL SELECT name, 'no_boundary' FROM lookup_regions WHERE name NOT IN (SELECT name FROM names)"""
