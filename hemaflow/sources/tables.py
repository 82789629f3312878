"""Readers for the stored input tables.

Each table is read by name from a folder holding ``<name>.parquet``; columns are
selected by name, so extra columns are ignored and a missing one fails at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACILITY_MEASURES = (
    "daily",
    "blood_a",
    "blood_b",
    "blood_o",
    "blood_ab",
    "location_centre",
    "location_mobile",
    "donations_new",
    "donations_regular",
    "donations_irregular",
)
BLOOD_TYPE_COLUMNS = ("blood_a", "blood_b", "blood_o", "blood_ab")
FACILITY_DAILY_COLUMNS = ("date", "hospital", *FACILITY_MEASURES, "loaded_at")
FACILITY_REGION_COLUMNS = ("hospital", "state")
REGION_SHAPES_COLUMNS = ("feature_pos", "id", "name", "density", "path", "geometry")
DONOR_VISITS_COLUMNS = ("donor_id", "visit_date", "birth_date", "recorded_at")
REGION_POPULATION_COLUMNS = ("estimate_id", "state", "year", "population")

TABLE_COLUMNS = {
    "facility_daily": FACILITY_DAILY_COLUMNS,
    "facility_region": FACILITY_REGION_COLUMNS,
    "region_shapes": REGION_SHAPES_COLUMNS,
    "donor_visits": DONOR_VISITS_COLUMNS,
    "region_population": REGION_POPULATION_COLUMNS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns, what: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df.select(*columns)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return require_columns(df, TABLE_COLUMNS[name], name)


def facility_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "facility_daily")


def facility_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "facility_region")


def region_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "region_shapes")


def donor_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "donor_visits")


def region_population(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "region_population")
