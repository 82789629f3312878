"""A current facility table that a stream replaces version by version while reports read it.

Each micro-batch rewrites only the months that it touches, from their previous
version and the new rows, into folders of its own: ``rows/version=N/month=M``. A
commit record of one file then says which version of each month counts. Readers
follow the newest record, so they see the table before a micro-batch or after it,
never a mix, and files that a reader has opened are not replaced. A micro-batch
repeated after a stop starts from the record before it and writes the same rows.

The version of a month holds the newest landing of each day and facility, which is
all that later landings need to be compared with; no log of all landings is kept.
Old versions stay for the storage's retention rules to remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemaflow.functions.dates import iso_day
from hemaflow.operators.latest import latest_per_key
from hemaflow.plans import regions
from hemaflow.sources.tables import FACILITY_MEASURES
from hemaflow.streaming.changelog import path_has_files, run_to_completion, start_every, trigger_options
from hemaflow.streaming.facility import FACILITY_SCHEMA

CURRENT_COLUMNS = ("date", "hospital", *FACILITY_MEASURES, "loaded_at")
CURRENT_SCHEMA = FACILITY_SCHEMA.replace("date string", "date date")


def _month_versions(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[str, int]:
    """The version of each month in the newest commit record, or in the newest one before a version."""
    if not path_has_files(spark, f"{table_dir}/commits"):
        return {}
    commits = spark.read.parquet(f"{table_dir}/commits")
    if before is not None:
        commits = commits.where(F.col("commit") < before)
    newest = commits.agg(F.max("commit")).first()[0]
    if newest is None:
        return {}
    return {r["month"]: r["version"] for r in commits.where(F.col("commit") == newest).collect()}  # a row a month


def _read_months(spark: SparkSession, table_dir: str, versions: dict[str, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], CURRENT_SCHEMA)
    folders = [f"{table_dir}/rows/version={version}/month={month}" for month, version in sorted(versions.items())]
    return spark.read.schema(CURRENT_SCHEMA).parquet(*folders)


def _replace_months(table_dir: str):
    """``foreachBatch`` step: a new version of every month with new rows, then the commit record."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = batch.select(iso_day("date").alias("date"), "hospital", *FACILITY_MEASURES, "loaded_at")
        landed = landed.where("date is not null").persist()
        try:
            month = F.date_format("date", "yyyy-MM")
            touched = [r[0] for r in landed.select(month).distinct().collect()]  # bounded by the calendar
            versions = _month_versions(spark, table_dir, before=batch_id)
            kept = _read_months(spark, table_dir, {m: v for m, v in versions.items() if m in touched})
            newest = latest_per_key(landed.unionByName(kept), ("date", "hospital"), "loaded_at", tie_break=FACILITY_MEASURES)
            if touched:
                newest.withColumn("month", month).hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(
                    f"{table_dir}/rows/version={batch_id}"
                )
                versions |= {m: batch_id for m in touched}
            if versions:
                record = spark.createDataFrame(sorted(versions.items()), "month string, version long")
                record.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/commits/commit={batch_id}")
        finally:
            landed.unpersist()

    return replace


def _writer(spark: SparkSession, landing_dir: str, table_dir: str, files_per_trigger: int | None):
    landed = (
        spark.readStream.schema(FACILITY_SCHEMA)
        .options(**trigger_options(files_per_trigger))
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )
    return landed.writeStream.foreachBatch(_replace_months(table_dir)).option("checkpointLocation", f"{table_dir}/checkpoint")


def start_current_table(spark: SparkSession, landing_dir: str, table_dir: str, every: str, files_per_trigger: int | None = None):
    """Keep the table up to date with files as they land; returns the running query."""
    return start_every(_writer(spark, landing_dir, table_dir, files_per_trigger), every)


def update_current_table(spark: SparkSession, landing_dir: str, table_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Apply every landed file not applied yet, oldest first, and return the table.

    One row per day and exact facility name, with the values of the greatest ``loaded_at`` whatever order
    rows land in. Rows whose date is not a valid day are skipped.
    """
    run_to_completion(_writer(spark, landing_dir, table_dir, files_per_trigger))
    return read_current_table(spark, table_dir)


def read_current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as the newest finished micro-batch left it; empty before the first one."""
    return _read_months(spark, table_dir, _month_versions(spark, table_dir)).select(*CURRENT_COLUMNS)


def regional_reports(current: DataFrame, lookup: DataFrame) -> dict[str, DataFrame]:
    """The regional reports over one state of the table, by name."""
    reports = (
        regions.trailing_region_totals,
        regions.trailing_region_type_totals,
        regions.trailing_facility_totals,
        regions.top_facilities_per_region,
        regions.region_daily_series,
        regions.rolling_region_totals,
        regions.monthly_region_average,
        regions.yearly_region_totals,
        regions.region_monthly_share,
        regions.facility_reporting_gaps_by_region,
    )
    return {report.__name__: report(current, lookup) for report in reports}
