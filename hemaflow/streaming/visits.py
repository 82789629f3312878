"""Visit-log streams: counts per donor, the retention breakdown, per-day counts and late entries.

Visit files are read as they land, in arrival order. Counts are kept by
Spark's state store without a watermark, because no row may be dropped for
lateness: the state holds one row per donor (or per day and donor), which the
number of donors bounds. Progress and state live under the checkpoint folder,
so a stopped stream resumes without losing or double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemaflow.functions.donors import donor_age, is_eligible
from hemaflow.plans.retention import retention_from_counts
from hemaflow.streaming.changelog import changelog_writer, current_view, run_to_completion, start_every, trigger_options

VISITS_SCHEMA = "donor_id string, visit_date date, birth_date int, recorded_at timestamp_ntz"

# Large state is kept in RocksDB on each executor and checkpointed to the shared folder.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store for streams started from this session, unless one is already chosen.

    A stream restarted from a checkpoint keeps the provider it was started with.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def visit_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Visit files in ``landing_dir`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(VISITS_SCHEMA)
        .options(**trigger_options(files_per_trigger))
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
    )


def _aggregate_writer(agg: DataFrame, out_dir: str, name: str):
    return (
        agg.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(f"{out_dir}/{name}"))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
    )


def _run_aggregate(agg: DataFrame, out_dir: str, name: str) -> None:
    run_to_completion(_aggregate_writer(agg, out_dir, name))


def donor_count_changes(visits: DataFrame) -> DataFrame:
    """Streaming eligible visit count per donor, emitted whenever it changes."""
    eligible = visits.withColumn("donor_age", donor_age()).where(is_eligible("donor_age"))
    return eligible.groupBy("donor_id").agg(F.count(F.lit(1)).alias("donation_count"))


DONOR_COUNT_SCHEMA = "donor_id string, donation_count bigint"


def current_donor_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return current_view(spark, f"{out_dir}/donor_counts", ["donor_id"], DONOR_COUNT_SCHEMA)


def run_donor_counts(spark: SparkSession, landing_dir: str, out_dir: str, files_per_trigger: int | None = None) -> None:
    """Process every landed visit file into the per-donor count changelog under ``out_dir``."""
    use_rocksdb_state(spark)
    _run_aggregate(donor_count_changes(visit_stream(spark, landing_dir, files_per_trigger)), out_dir, "donor_counts")


def start_donor_counts(spark: SparkSession, landing_dir: str, out_dir: str, every: str = "1 minute"):
    """Keep the per-donor count changelog under ``out_dir`` current, checking for new files every ``every``.

    Returns the running query; :func:`current_donor_counts` reads the result
    at any time, and retention bands follow from it.
    """
    use_rocksdb_state(spark)
    agg = donor_count_changes(visit_stream(spark, landing_dir))
    return start_every(_aggregate_writer(agg, out_dir, "donor_counts"), every)


def stream_visits_per_donor(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Eligible visits per donor, kept current as visit files land."""
    run_donor_counts(spark, landing_dir, out_dir)
    return current_donor_counts(spark, out_dir)


def stream_retention_breakdown(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """The one-time versus repeat breakdown over the current per-donor counts.

    Each donor's newest count places it in exactly one band, so a donor moves
    between bands as its count grows.
    """
    run_donor_counts(spark, landing_dir, out_dir)
    return retention_from_counts(current_donor_counts(spark, out_dir))


DAY_DONOR_SCHEMA = "visit_date date, donor_id string, visits bigint, eligible_visits bigint, late_visits bigint"


def stream_daily_visit_counts(spark: SparkSession, landing_dir: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Per visit day: visits, eligible visits, distinct donors and late entries, kept current.

    The stream keeps counts per (day, donor); distinct donors per day are the
    keys of that state, counted when the current table is read.
    """
    use_rocksdb_state(spark)
    visits = visit_stream(spark, landing_dir, files_per_trigger).withColumn("donor_age", donor_age())
    agg = visits.groupBy("visit_date", "donor_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(is_eligible("donor_age")).alias("eligible_visits"),
        F.count_if(F.to_date("recorded_at") > F.col("visit_date")).alias("late_visits"),
    )
    _run_aggregate(agg, out_dir, "day_donor_counts")
    per_pair = current_view(spark, f"{out_dir}/day_donor_counts", ["visit_date", "donor_id"], DAY_DONOR_SCHEMA)
    return per_pair.groupBy("visit_date").agg(
        F.sum("visits").cast("bigint").alias("visits"),
        F.sum("eligible_visits").cast("bigint").alias("eligible_visits"),
        F.count(F.lit(1)).alias("donors"),
        F.sum("late_visits").cast("bigint").alias("late_visits"),
    )


def stream_late_visits(spark: SparkSession, landing_dir: str, out_dir: str, threshold_days: int = 7,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Visit records entered more than ``threshold_days`` after the donation, emitted once each.

    A stateless filter written by the file sink, whose commit log makes every
    row appear exactly once across restarts.
    """
    delay = F.datediff(F.to_date("recorded_at"), F.col("visit_date")).cast("int")
    late = (
        visit_stream(spark, landing_dir, files_per_trigger)
        .withColumn("delay_days", delay)
        .where(F.col("delay_days") > threshold_days)
        .select("donor_id", "visit_date", "recorded_at", "delay_days")
    )
    writer = (
        late.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/late_visits")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/late_visits")
    )
    run_to_completion(writer)
    return spark.read.parquet(f"{out_dir}/late_visits")
