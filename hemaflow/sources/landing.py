"""Landed text files with a header, read by column name.

Files of one landing folder may order their columns differently or carry
extra ones. Spark's CSV reader maps columns by position, so files are grouped
by their header line and each group is read with its own header; columns are
then selected by name. A file whose header lacks a required column is
rejected as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemaflow.functions.dates import is_iso_day, iso_day
from hemaflow.sources.tables import FACILITY_DAILY_COLUMNS, FACILITY_MEASURES


def file_path(uri: str) -> str:
    """The path to read a file again by: spaces and other marks decoded, pattern characters taken literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per landed file: its path and header line.

    The header is the first line read from the split that starts the file. Any
    file name counts, and compressed text is unpacked.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
        "value",
    )
    return (
        lines.where(F.col("block") == 0)
        .groupBy("file")
        .agg(F.min_by("value", "line_id").alias("header"))
    )


def _split_header(header: str) -> list[str]:
    return [h.strip().strip('"') for h in header.rstrip("\r").split(",")]


def read_by_header(
    spark: SparkSession, path: str, required: Sequence[str], optional: Sequence[str] = ()
) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Read every landed file under ``path`` with its own header; all values as text.

    Returns the rows (the required and optional columns, by name, plus the
    source file) and the rejected files with the reason. Distinct headers are
    few (one per file layout), so one read per layout is planned.
    """
    headers = file_headers(spark, path).collect()
    layouts: dict[tuple[str, ...], list[str]] = {}
    rejected: list[tuple[str, str]] = []
    for row in headers:
        names = tuple(_split_header(row["header"] or ""))
        missing = [c for c in required if c not in names]
        if missing:
            rejected.append((row["file"], "missing column(s): " + ", ".join(missing)))
        else:
            layouts.setdefault(names, []).append(file_path(row["file"]))
    wanted = list(required) + [c for c in optional if c not in required]
    parts = []
    for names, files in layouts.items():
        schema = ", ".join(f"`{n}` string" for n in names)
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(files)
        )
        cols = [F.col(f"`{c}`") if c in names else F.lit(None).cast("string").alias(c) for c in wanted]
        parts.append(df.select(*cols, F.input_file_name().alias("source_file")))
    if not parts:
        empty = ", ".join(f"`{c}` string" for c in wanted) + ", source_file string"
        return spark.createDataFrame([], empty), rejected
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows, rejected


FACILITY_TEXT_REQUIRED = FACILITY_DAILY_COLUMNS


def type_facility_rows(text_rows: DataFrame) -> DataFrame:
    """Typed facility rows: counts as bigint, ``loaded_at`` as a naive timestamp, date text kept."""
    return text_rows.select(
        F.col("date"),
        F.col("hospital"),
        *[F.col(c).try_cast("bigint").alias(c) for c in FACILITY_MEASURES],
        F.col("loaded_at").try_cast("timestamp_ntz").alias("loaded_at"),
        "source_file",
    )


def ingest_facility_files(spark: SparkSession, path: str):
    """Landed facility count files to typed valid rows and a quarantine.

    Returns ``(valid, quarantine, rejected_files)``. A valid row has a date
    text that is exactly ``yyyy-MM-dd`` and a real day, and counts that are
    whole numbers or missing; it keeps every landed copy and revision. Every other row goes to the quarantine with its raw
    text and the reason, so valid plus quarantined equals landed.
    """
    text_rows, rejected = read_by_header(spark, path, FACILITY_TEXT_REQUIRED)
    unreadable = F.lit(False)
    for count in FACILITY_MEASURES:
        unreadable = unreadable | (F.col(count).isNotNull() & F.col(count).try_cast("bigint").isNull())
    reason = F.when(~is_iso_day("date"), "date is not a valid yyyy-MM-dd day").when(
        unreadable, "a count is not a whole number"
    )
    valid = type_facility_rows(text_rows.where(reason.isNull())).select(
        iso_day("date").alias("date"), "hospital", *FACILITY_MEASURES, "loaded_at"
    )
    raw_text = F.to_json(F.struct(*[F.col(c) for c in FACILITY_TEXT_REQUIRED]))
    quarantine = text_rows.where(reason.isNotNull()).select("source_file", raw_text.alias("raw"), reason.alias("reason"))
    return valid, quarantine, rejected


def write_ingested(valid: DataFrame, quarantine: DataFrame, out_dir: str, rejected: Sequence = ()) -> None:
    """Write the typed table, the quarantine and the rejected files under ``out_dir``, replacing an earlier run."""
    spark = valid.sparkSession
    spark.createDataFrame(list(rejected), "file string, reason string").write.mode("overwrite").parquet(f"{out_dir}/rejected")
    valid.write.mode("overwrite").parquet(f"{out_dir}/facility_daily")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
