"""The daily report run: four published tables recomputed from one snapshot, with a manifest.

Each run writes its tables under ``<out_dir>/runs/<run_id>/`` and then a
commit record under ``<out_dir>/commits/<run_id>``. Readers take the newest
committed run, so they see either the previous four tables or the new four,
never a mix, and a run stopped halfway is simply never committed. Rerunning on
unchanged inputs writes identical tables; the run time appears only in the run
id and the closing summary.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemaflow.operators.frames import empty_like
from hemaflow.operators.scalars import scalar
from hemaflow.plans.facility import REPORT_MEASURES, current_rows, newest_day
from hemaflow.plans.geography import region_map_table
from hemaflow.plans.retention import (
    LATEST_CROSSTAB_SCHEMA,
    donor_day_summary_of,
    eligible_visits,
    latest_day_crosstab_from,
    retention_from_counts,
)
from hemaflow.plans.trends import monthly_daily_average
from hemaflow.session import cut_lineage
from hemaflow.streaming.changelog import path_has_files

LOG = logging.getLogger(__name__)

REPORTS = ("region_map_table", "monthly_daily_average", "retention_breakdown", "latest_day_crosstab")
MANIFEST_SCHEMA = "report string, data_date date, row_count bigint"


@dataclass
class ReportRun:
    run_id: str
    manifest: DataFrame
    summary: str


def _write(df: DataFrame, path: str) -> int:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def daily_report(
    spark: SparkSession,
    facts: DataFrame,
    visits: DataFrame,
    lookup: DataFrame,
    shapes: DataFrame,
    out_dir: str,
    now: dt.datetime | None = None,
) -> ReportRun:
    """Recompute and publish the four report tables from one snapshot of the inputs.

    ``now`` stamps the run (the wall clock by default); it names the run folder
    and appears in the summary, never in a table.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    run_id = now.strftime("%Y%m%dT%H%M%S%f")
    run_dir = f"{out_dir.rstrip('/')}/runs/{run_id}"

    # The snapshot: each input is read once, and all four reports work on what was stored of it.
    current = cut_lineage(current_rows(facts, REPORT_MEASURES))
    donors = cut_lineage(eligible_visits(visits).groupBy("donor_id", "visit_date", "donor_age").agg(F.count("*").alias("visits")))
    regions, boundaries = cut_lineage(lookup), cut_lineage(shapes)
    facility_day, visit_day = newest_day(current), scalar(donors, F.max("visit_date"))

    lifetimes = donors.groupBy("donor_id").agg(F.sum("visits").alias("donation_count"))
    tables: dict[str, DataFrame] = {
        "region_map_table": region_map_table(current, regions, boundaries),
        "monthly_daily_average": monthly_daily_average(current),
        "retention_breakdown": retention_from_counts(lifetimes),
        "latest_day_crosstab": empty_like(spark, LATEST_CROSSTAB_SCHEMA)
        if visit_day is None
        else latest_day_crosstab_from(donor_day_summary_of(donors, visit_day), visit_day),
    }

    data_dates = {
        "region_map_table": facility_day,
        "monthly_daily_average": facility_day,
        "retention_breakdown": visit_day,
        "latest_day_crosstab": visit_day,
    }
    # The four tables are independent: submit their jobs together so Spark can overlap them.
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        counts = dict(zip(REPORTS, pool.map(lambda n: _write(tables[n], f"{run_dir}/{n}"), REPORTS), strict=True))
    rows = [(name, data_dates[name], counts[name]) for name in REPORTS]

    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/commits/{run_id}")
    lines = [f"report run {run_id} at {now.isoformat(sep=' ', timespec='seconds')}"]
    lines += [f"  {name}: data date {d or 'none'}, {n} rows" for name, d, n in rows]
    summary = "\n".join(lines)
    LOG.info(summary)
    return ReportRun(run_id=run_id, manifest=manifest, summary=summary)


def latest_committed_run(spark: SparkSession, out_dir: str) -> str | None:
    """Id of the newest run whose commit record is complete, or None.

    A commit record is the run's manifest; its data files only appear in the
    record's folder when the write job commits, so a folder holding them is a
    finished commit.
    """
    commits = f"{out_dir.rstrip('/')}/commits"
    if not path_has_files(spark, commits):
        return None
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(f"{commits}/*")
    runs = files.select(F.regexp_extract("path", r"/commits/([^/]+)/[^/]+$", 1).alias("run"))
    row = runs.agg(F.max("run").alias("run")).first()
    return None if row is None or not row["run"] else row["run"]


def read_report(spark: SparkSession, out_dir: str, report: str) -> DataFrame:
    """A published report table from the newest committed run."""
    run = latest_committed_run(spark, out_dir)
    if run is None:
        raise FileNotFoundError(f"no committed report run under {out_dir}")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/runs/{run}/{report}")
