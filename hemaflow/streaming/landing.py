"""Incremental loads of landed files: the current facility table and the visit table.

Landed files are discovered by Spark's file stream source, whose checkpoint
records every file it has handed out, so each file is applied once and a
stopped load resumes where it left off. Each micro-batch writes only folders
named after its own batch id (overwritten on a retry), which makes a replayed
micro-batch change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemaflow.functions.dates import iso_day
from hemaflow.operators.latest import latest_per_key
from hemaflow.sources.landing import file_path
from hemaflow.sources.tables import FACILITY_MEASURES
from hemaflow.streaming.changelog import path_has_files, run_to_completion, trigger_options
from hemaflow.streaming.facility import FACILITY_SCHEMA
from hemaflow.streaming.visits import VISITS_SCHEMA

VISIT_REQUIRED = ("donor_id", "visit_date", "birth_date")


def _landed(spark: SparkSession, schema: str, landing_dir: str, files_per_trigger: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .options(**trigger_options(files_per_trigger))
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


# --- current facility table ---------------------------------------------------

CURRENT_COLUMNS = ("date", "hospital", *FACILITY_MEASURES, "loaded_at")


def _merge_facility_batch(log_dir: str, current_dir: str):
    """``foreachBatch`` step: log the batch's valid rows, then rebuild the months it touches.

    The log is append-only and partitioned by month and batch; the current
    table is partitioned by month and every touched month is recomputed from
    the whole log of that month. A month interrupted while being replaced is
    therefore rebuilt correctly when the batch is replayed.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = batch.select(iso_day("date").alias("date"), "hospital", *FACILITY_MEASURES, "loaded_at").where(
            F.col("date").isNotNull()
        ).withColumn("month", F.date_format("date", "yyyy-MM"))
        months = [r["month"] for r in valid.select("month").distinct().collect()]
        if not months:
            return
        # Rebalancing on the month gives each month a few files of the advisory size.
        (
            valid.withColumn("batch", F.lit(batch_id))
            .hint("rebalance", "month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "batch")
            .parquet(log_dir)
        )
        log = spark.read.parquet(log_dir).where(F.col("month").isin(months))
        current = latest_per_key(log, ("date", "hospital"), "loaded_at", tie_break=FACILITY_MEASURES)
        (
            current.select(*CURRENT_COLUMNS, "month")
            .hint("rebalance", "month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(current_dir)
        )

    return merge


def upsert_facility_daily(
    spark: SparkSession, landing_dir: str, table_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Merge landed facility files into the current table, one row per day and exact facility name.

    The landing with the greatest ``loaded_at`` wins whatever order the files
    arrive in; ties keep the row with the greatest counts. Rows whose date is
    not a valid day are skipped. Returns the current table.
    """
    log_dir, current_dir = f"{table_dir}/_log", f"{table_dir}/current"
    writer = (
        _landed(spark, FACILITY_SCHEMA, landing_dir, files_per_trigger)
        .writeStream.foreachBatch(_merge_facility_batch(log_dir, current_dir))
        .option("checkpointLocation", f"{table_dir}/_checkpoint")
    )
    run_to_completion(writer)
    return read_current_facility_table(spark, table_dir)


def read_current_facility_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current facility table (empty before the first landing is merged)."""
    if not path_has_files(spark, f"{table_dir}/current"):
        return spark.createDataFrame([], FACILITY_SCHEMA.replace("date string", "date date"))
    return spark.read.parquet(f"{table_dir}/current").select(*CURRENT_COLUMNS)


# --- visit table ----------------------------------------------------------------


def _missing_columns(spark: SparkSession, uri: str) -> list[str]:
    names = set(spark.read.parquet(file_path(uri)).columns)
    return [c for c in VISIT_REQUIRED if c not in names]


def _append_visit_batch(table_dir: str, rejected_dir: str):
    """``foreachBatch`` step: reject files lacking a required column, append the rest under the batch id."""

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = [r["source_file"] for r in batch.select("source_file").distinct().collect()]
        rejected = [(f, ", ".join(m)) for f in files if (m := _missing_columns(spark, f))]
        bad = [f for f, _ in rejected]
        kept = batch.where(~F.col("source_file").isin(bad)) if bad else batch
        kept.drop("source_file").hint("rebalance").write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
        if rejected:
            spark.createDataFrame(rejected, "file string, missing string").write.mode("overwrite").parquet(
                f"{rejected_dir}/batch_id={batch_id}"
            )

    return append


# Landed visit files checked per micro-batch; their footers are read on Spark's driver.
VISIT_FILES_PER_BATCH = 1000


def load_donor_visits(
    spark: SparkSession, landing_dir: str, table_dir: str, files_per_trigger: int | None = VISIT_FILES_PER_BATCH
) -> DataFrame:
    """Append landed visit files to the visit table, each file exactly once; returns the table.

    Rows are kept as landed: copies, late rows and the placeholder donor
    included. A file lacking donor_id, visit_date or birth_date is rejected as
    a whole and listed under ``_rejected``.
    """
    writer = (
        _landed(spark, VISITS_SCHEMA, landing_dir, files_per_trigger)
        .writeStream.foreachBatch(_append_visit_batch(f"{table_dir}/visits", f"{table_dir}/_rejected"))
        .option("checkpointLocation", f"{table_dir}/_checkpoint")
    )
    run_to_completion(writer)
    return read_visit_table(spark, table_dir)


def read_visit_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loaded visit table (empty before the first file is loaded)."""
    if not path_has_files(spark, f"{table_dir}/visits"):
        return spark.createDataFrame([], VISITS_SCHEMA)
    return spark.read.parquet(f"{table_dir}/visits").select("donor_id", "visit_date", "birth_date", "recorded_at")
