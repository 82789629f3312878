"""Session construction and shared-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: naive timestamps stay as written, adaptive
# execution coalesces small shuffles and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "hemaflow",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data: with adaptive execution on, a high initial count is coalesced at run
    time to partitions of ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str | None:
    """The cluster-wide checkpoint folder (``spark.checkpoint.dir``), or None when unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/") if folder else None


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and intermediate tables live here, never in
    a machine-local temporary folder, so they survive the loss of an executor.
    Only a session whose driver and tasks share one process may leave it unset;
    that session gets a temporary folder.
    """
    folder = checkpoint_folder(spark)
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hemaflow-"))
    return checkpoint_folder(spark)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, so that later jobs read it back."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def output_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for written tables under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
