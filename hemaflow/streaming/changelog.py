"""Idempotent sinks for streaming results.

A stateful streaming aggregation in update mode emits, per micro-batch, the
keys whose values changed. Each micro-batch is written to its own
``batch_id=N`` folder with overwrite, so a micro-batch replayed after a restart
rewrites the same folder instead of adding rows. The current result is the
newest row per key across batches.

A long-running stream accumulates batches; :func:`snapshot` writes the current
result once as ``<path>_snapshots/upto=N``, after which reads combine the
newest snapshot with the batches after it only (the batch folder is a
partition column, so older batches are pruned from the scan).

A batch or snapshot counts only once a commit record of one file has been
written after it. A folder may hold some files of a write that never finished;
reads and snapshots leave it out until the write is repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemaflow.operators.latest import latest_per_key


def _commit(spark: SparkSession, path: str, name: str, number: int) -> None:
    """Record that ``path/<name>=<number>`` is complete; one file, so the record appears whole or not at all."""
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{path}_commits/{name}={number}")


def _last_commit(spark: SparkSession, path: str, name: str) -> int | None:
    """The greatest number committed under ``path``, or None."""
    if not path_has_files(spark, f"{path}_commits"):
        return None
    return spark.read.parquet(f"{path}_commits").agg(F.max(name).alias("last")).first()["last"]


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch under ``path/batch_id=<batch_id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    _commit(df.sparkSession, path, "batch_id", batch_id)


def changelog_writer(path: str):
    """A ``foreachBatch`` function appending each micro-batch to the changelog at ``path``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, batch_id, path)

    return write


def path_has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one file (false when it is missing)."""
    try:
        return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
            "path"
        ).limit(1).count() > 0
    except AnalysisException:
        return False


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    """Batch id covered by the newest complete snapshot of the changelog at ``path``, or None."""
    return _last_commit(spark, f"{path}_snapshots", "upto")


def current_view(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Newest row per key: the newest snapshot, overridden by every finished batch after it."""
    columns = [f.split()[0] for f in schema.split(",")]
    last = _last_commit(spark, path, "batch_id")
    if last is None:
        return spark.createDataFrame([], schema)
    # Batches finish in order, so only a folder after the last commit can be half written.
    log = spark.read.parquet(path).where(F.col("batch_id") <= last)
    upto = latest_snapshot(spark, path)
    if upto is not None:
        base = spark.read.parquet(f"{path}_snapshots/upto={upto}").select(*columns).withColumn(
            "batch_id", F.lit(upto).cast(log.schema["batch_id"].dataType)
        )
        log = base.unionByName(log.where(F.col("batch_id") > upto).select(*columns, "batch_id"))
    return latest_per_key(log, keys, "batch_id").select(*[F.col(c) for c in columns])


def snapshot(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> int | None:
    """Write the current result as a snapshot covering every finished batch; returns its batch id.

    Earlier batch folders stay in place for retention tooling to remove; reads
    stop scanning them. A snapshot that already exists is left as it is.
    """
    upto = _last_commit(spark, path, "batch_id")
    if upto is not None and upto != latest_snapshot(spark, path):
        current_view(spark, path, keys, schema).write.mode("overwrite").parquet(f"{path}_snapshots/upto={upto}")
        _commit(spark, f"{path}_snapshots", "upto", upto)
    return upto


def trigger_options(files_per_trigger: int | None) -> dict[str, str]:
    """Source options: at most ``files_per_trigger`` new files per micro-batch, or all available."""
    return {} if files_per_trigger is None else {"maxFilesPerTrigger": str(files_per_trigger)}


def start_every(writer, every: str):
    """Start a stream that picks up new files every ``every`` (for example ``"1 minute"``); returns the query."""
    return writer.trigger(processingTime=every).start()


def run_to_completion(writer) -> None:
    """Start a stream that processes every available file, then stops; waits for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
