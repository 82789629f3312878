"""Facility-count streams: regional daily totals with revisions replacing earlier landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemaflow.functions.dates import iso_day
from hemaflow.operators.lookup import attach_region
from hemaflow.sources.tables import FACILITY_MEASURES
from hemaflow.streaming.changelog import changelog_writer, current_view, run_to_completion, trigger_options
from hemaflow.streaming.visits import use_rocksdb_state

FACILITY_SCHEMA = (
    "date string, hospital string, "
    + ", ".join(f"{c} bigint" for c in FACILITY_MEASURES)
    + ", loaded_at timestamp_ntz"
)


def facility_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed facility files as a stream, oldest file first."""
    return (
        spark.readStream.schema(FACILITY_SCHEMA)
        .options(**trigger_options(files_per_trigger))
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def latest_landing_changes(rows: DataFrame) -> DataFrame:
    """Streaming latest landing per valid (day, facility), emitted when it changes.

    The state keeps the greatest ``(loaded_at, daily)`` per key, so a revision
    replaces the earlier landing and an older landing arriving late does not.
    """
    valid = rows.select(iso_day("date").alias("date"), "hospital", "daily", "loaded_at").where(
        F.col("date").isNotNull()
    )
    latest = F.max(F.struct(F.col("loaded_at"), F.col("daily").isNotNull(), F.col("daily")))
    return valid.groupBy("date", "hospital").agg(latest.alias("latest")).select(
        "date", "hospital", F.col("latest.daily").alias("daily"), F.col("latest.loaded_at").alias("loaded_at")
    )


CURRENT_SCHEMA = "date date, hospital string, daily bigint, loaded_at timestamp_ntz"


def stream_region_daily_totals(
    spark: SparkSession, landing_dir: str, lookup: DataFrame, out_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Per region and day: donations and reporting facilities, kept current as facility files land."""
    use_rocksdb_state(spark)
    changes = latest_landing_changes(facility_stream(spark, landing_dir, files_per_trigger))
    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(f"{out_dir}/latest_landings"))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/latest_landings")
    )
    run_to_completion(writer)
    current = current_view(spark, f"{out_dir}/latest_landings", ["date", "hospital"], CURRENT_SCHEMA)
    return (
        attach_region(current, lookup, "inner")
        .groupBy("state", "date")
        .agg(
            F.sum(F.coalesce(F.col("daily"), F.lit(0))).cast("bigint").alias("total_donation"),
            F.count(F.lit(1)).alias("facilities"),
        )
    )
