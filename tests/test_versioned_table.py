"""The versioned current table: late and revised landings, repeated batches, and reports over it."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hemaflow.plans import facility
from hemaflow.sources import tables
from hemaflow.streaming import current_table
from tests.compare import assert_same_rows
from tests.fixtures import facility_rows


def test_reports_equal_the_batch_reports_after_every_landing(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "odd")
    facts, lookup = tables.facility_daily(spark, base), tables.facility_region(spark, base)
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    # The newest third lands first, then the oldest with copies of it, then the rest with revised days.
    parts = [facts.where("loaded_at >= '2022-01-01'"), facts.where("loaded_at < '2015-01-01'"), facts.where("loaded_at >= '2014-06-01'")]
    landed = None
    for i, part in enumerate(parts):
        part.write.parquet(f"{landing}/{i}")
        landed = part if landed is None else landed.union(part)
        current = current_table.update_current_table(spark, landing, table, files_per_trigger=2)
        assert_same_rows(current.collect(), facility.current_rows(landed).select(current.columns).collect())
    batch = current_table.regional_reports(landed, lookup)
    for name, report in current_table.regional_reports(current, lookup).items():
        assert_same_rows(report.collect(), batch[name].collect())


def test_readers_keep_their_version_and_repeated_batches_change_nothing(spark, tmp_path):
    table, replace = str(tmp_path / "t"), current_table._replace_months(str(tmp_path / "t"))
    day = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    old = facility_rows(spark, [("2024-01-01", "A", 1, 1, 0, 0, 0, day[1]), ("2023-12-31", "A", 5, 5, 0, 0, 0, day[0]), ("n/a", "A", 9, 9, 0, 0, 0, day[2])])
    new = facility_rows(spark, [("2024-01-01", "A", 2, 2, 0, 0, 0, day[2]), ("2024-01-02", "A ", 3, 3, 0, 0, 0, day[0])])
    late = facility_rows(spark, [("2024-01-01", "A", 7, 7, 0, 0, 0, day[0])])

    def daily(df):
        return sorted((str(r.date), r.hospital, r.daily) for r in df.collect())

    replace(old, 0)
    reader = current_table.read_current_table(spark, table)
    replace(new, 1)
    assert daily(reader) == [("2023-12-31", "A", 5), ("2024-01-01", "A", 1)]
    expected = [("2023-12-31", "A", 5), ("2024-01-01", "A", 2), ("2024-01-02", "A ", 3)]
    assert daily(current_table.read_current_table(spark, table)) == expected
    replace(new, 1)
    replace(late, 2)
    replace(late.where(F.lit(False)), 3)
    assert daily(current_table.read_current_table(spark, table)) == expected
    # Rows written without a commit record, as a stopped batch leaves them, are not read.
    late.withColumn("month", F.lit("2024-01")).write.partitionBy("month").parquet(f"{table}/rows/version=4")
    assert daily(current_table.read_current_table(spark, table)) == expected
