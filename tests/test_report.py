"""The daily report run: four tables per run, a commit record, and identical tables on a rerun."""

import datetime as dt
import os

from hemaflow.plans import geography, report, retention, trends
from hemaflow.sources import tables
from tests.compare import assert_same_rows


def test_daily_report_publishes_four_tables_and_reruns_identically(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.01")
    facts, visits = tables.facility_daily(spark, base), tables.donor_visits(spark, base)
    lookup, shapes = tables.facility_region(spark, base), tables.region_shapes(spark, base)
    out = str(tmp_path / "reports")
    first = report.daily_report(spark, facts, visits, lookup, shapes, out, now=dt.datetime(2024, 7, 1, 16, 0))
    manifest = {r.report: r for r in first.manifest.collect()}
    assert set(manifest) == set(report.REPORTS)
    assert manifest["region_map_table"].data_date == dt.date(2024, 6, 30)
    assert "2024-07-01 16:00:00" in first.summary

    expected = {
        "region_map_table": geography.region_map_table(facts, lookup, shapes),
        "monthly_daily_average": trends.monthly_daily_average(facts),
        "retention_breakdown": retention.retention_breakdown(visits),
        "latest_day_crosstab": retention.latest_day_crosstab(visits),
    }
    for name, df in expected.items():
        published = report.read_report(spark, out, name)
        assert manifest[name].row_count == published.count()
        assert_same_rows(published.collect(), df.collect())

    second = report.daily_report(spark, facts, visits, lookup, shapes, out, now=dt.datetime(2024, 7, 2, 16, 0))
    assert report.latest_committed_run(spark, out) == second.run_id
    assert sorted(first.manifest.collect()) == sorted(second.manifest.collect())
    for name in report.REPORTS:
        a = spark.read.parquet(f"{out}/runs/{first.run_id}/{name}")
        b = report.read_report(spark, out, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_uncommitted_run_is_not_read(spark, tmp_path):
    out = str(tmp_path / "reports")
    assert report.latest_committed_run(spark, out) is None
    # A run folder without a commit record, as left by a stopped run.
    spark.range(3).write.parquet(f"{out}/runs/29990101T000000000000/retention_breakdown")
    assert report.latest_committed_run(spark, out) is None


def test_report_over_empty_facts_and_visits_keeps_its_fixed_rows(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.01")
    facts, visits = tables.facility_daily(spark, base).limit(0), tables.donor_visits(spark, base).limit(0)
    lookup, shapes = tables.facility_region(spark, base), tables.region_shapes(spark, base)
    out = str(tmp_path / "r")
    run = report.daily_report(spark, facts, visits, lookup, shapes, out)
    rows = {r.report: r for r in run.manifest.collect()}
    assert all(r.data_date is None for r in rows.values())
    boundaries = geography.map_boundaries(shapes).count()
    assert {name: r.row_count for name, r in rows.items()} == {
        "region_map_table": boundaries,
        "monthly_daily_average": 0,
        "retention_breakdown": 4,
        "latest_day_crosstab": 0,
    }
    assert {r.donors for r in report.read_report(spark, out, "retention_breakdown").collect()} == {0}


def test_report_reads_each_input_once(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    reads = {name: spark.sparkContext.accumulator(0) for name in ("facts", "visits", "lookup", "shapes")}

    def counted(df, name):
        def each(batches, seen=reads[name]):
            for batch in batches:
                seen.add(len(batch))
                yield batch

        return df.mapInArrow(each, df.schema)

    inputs = [tables.facility_daily(spark, base), tables.donor_visits(spark, base)]
    inputs += [tables.facility_region(spark, base), tables.region_shapes(spark, base)]
    report.daily_report(spark, *(counted(df, name) for df, name in zip(inputs, reads, strict=True)), str(tmp_path / "r"))
    assert {name: seen.value for name, seen in reads.items()} == {n: df.count() for n, df in zip(reads, inputs, strict=True)}


def test_no_visits_are_zero_donors(spark):
    from tests.fixtures import VISITS_SCHEMA

    assert tuple(retention.distinct_donor_count(spark.createDataFrame([], VISITS_SCHEMA)).first()) == (0, 0, 0, 0)
