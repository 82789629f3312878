"""Published GeoJSON boundary files: one feature collection becomes one row per feature.

Spark's JSON reader takes each file as one document, so line breaks and spacing
don't matter, and only the wanted members of a feature are kept. The features are then dealt out
over the cluster, where their coordinates are parsed and checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemaflow.session import cut_lineage
from hemaflow.sources.geojson import parse_features

BOUNDARY_COLUMNS = ("feature_pos", "id", "name", "density", "path", "polygons")


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Every feature with its position in its file, counted from 0, and its geometry as text.

    Returns (source_file, feature_pos, id, name, density, path, geometry). Attributes that are missing
    or of another type are null. A file that isn't a JSON document with a list of features fails the read.
    """
    files = (
        spark.read.schema("type string, features array<struct<properties: string, geometry: string>>")
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(path)
        .select(F.input_file_name().alias("source_file"), "type", "features")
    )
    readable = F.when(F.col("features").isNotNull(), F.col("features")).otherwise(
        F.raise_error(F.concat(F.lit("no feature collection in "), "source_file"))
    )
    features = files.select("source_file", F.posexplode(readable).alias("feature_pos", "feature"))
    attribute = {name: F.get_json_object("feature.properties", f"$.{name}") for name in ("id", "name", "density", "path")}
    density = attribute["density"].try_cast("double")
    return features.repartition("source_file", "feature_pos").select(
        "source_file",
        F.col("feature_pos").cast("bigint").alias("feature_pos"),
        attribute["id"].try_cast("bigint").alias("id"),
        attribute["name"].alias("name"),
        F.when(F.abs(density) < float("inf"), density).alias("density"),
        attribute["path"].alias("path"),
        F.col("feature.geometry").alias("geometry"),
    )


def read_boundary_file(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The valid boundaries of a file with their coordinates, and the other features with the reason.

    A boundary is a Polygon or MultiPolygon of closed rings with at least four positions, each two finite
    numbers. The first result has ``BOUNDARY_COLUMNS``; the second (source_file, feature_pos, name, geometry,
    reason). The file is read once.
    """
    features = cut_lineage(parse_features(read_features(spark, path)))
    valid = features.where("problem is null").select(*BOUNDARY_COLUMNS)
    invalid = features.where("problem is not null")
    return valid, invalid.select("source_file", "feature_pos", "name", "geometry", F.col("problem").alias("reason"))


def load_boundary_file(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Write a file's boundaries and its quarantine under ``out_dir``, replacing earlier ones; returns the boundaries."""
    valid, invalid = read_boundary_file(spark, path)
    invalid.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    valid.write.mode("overwrite").parquet(f"{out_dir}/boundaries")
    return spark.read.parquet(f"{out_dir}/boundaries")
