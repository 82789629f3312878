"""Results that must not depend on how much data there is."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hemaflow.operators import frames, ranking
from hemaflow.operators.frames import dense_ordinal
from hemaflow.plans import donor_trends, propensity, retention
from hemaflow.streaming import changelog
from tests.fixtures import visits


def donor_log(spark):
    """400 donors with a visit every 90 to 700 days."""
    start = dt.date(2019, 1, 1)
    return visits(
        spark, [(f"d{i}", 1960 + i % 40, start + dt.timedelta(d)) for i in range(400) for d in range(i % 90, 1800, 90 + i * 37 % 610)]
    )


def largest_part(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_no_task_groups_the_histories_of_many_donors(spark, monkeypatch):
    monkeypatch.setattr(frames, "GROUPED_ROWS", 50)
    log = retention.eligible_visits(donor_log(spark))
    histories = propensity.donor_histories(log, {"now": dt.date(2023, 1, 1)})
    assert histories.count() == 400 and largest_part(histories) < 50


def test_no_task_groups_the_first_visits_of_many_donors(spark, monkeypatch):
    monkeypatch.setattr(frames, "GROUPED_ROWS", 50)
    first = donor_trends.first_visits(donor_log(spark))
    assert first.count() == 400 and largest_part(first) < 50


def test_back_test_is_the_same_from_smaller_parts(spark, monkeypatch):
    log = donor_log(spark)
    whole = {r.donor_id: r for r in propensity.return_score_backtest(log).collect()}
    monkeypatch.setattr(frames, "GROUPED_ROWS", 50)
    parts = {r.donor_id: r for r in propensity.return_score_backtest(log).collect()}
    assert parts.keys() == whole.keys() and len(whole) > 100
    assert all((r.days_since, r.returned) == (parts[d].days_since, parts[d].returned) for d, r in whole.items())
    assert all(abs(r.score - parts[d].score) < 1e-8 for d, r in whole.items())


def test_rankings_are_judged_from_smaller_parts(spark, monkeypatch):
    monkeypatch.setattr(frames, "GROUPED_ROWS", 50)
    backtest = propensity.return_score_backtest(donor_log(spark))
    rows = backtest.collect()
    came, others = ([r for r in rows if r.returned == back] for back in (True, False))
    wins = sum((a.days_since < b.days_since) + (a.days_since == b.days_since) / 2 for a in came for b in others)
    quality = {r.ranking: r.quality for r in propensity.return_score_quality(backtest).collect()}
    assert abs(quality["days_since"] - wins / len(came) / len(others)) < 1e-9


def test_no_task_joins_the_donors_of_a_back_test(spark, monkeypatch):
    monkeypatch.setattr(frames, "GROUPED_ROWS", 50)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        backtest = propensity.return_score_backtest(donor_log(spark))
        assert backtest.count() > 100 and largest_part(backtest) < 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_no_task_ranks_many_scores(spark, monkeypatch):
    monkeypatch.setattr(frames, "GROUPED_ROWS", 50)
    stored, largest = ranking.cut_lineage, []

    def measured(df):
        found = stored(df)
        largest.append(largest_part(found))
        return found

    monkeypatch.setattr(ranking, "cut_lineage", measured)
    rows = spark.range(4000).select((F.col("id") / 7).alias("score"), (F.col("id") >= 2000).alias("hit"))
    assert ranking.ranking_quality(rows, "score", "hit") == 1 and largest[0] < 200


def test_ordinals_of_many_large_rows_are_complete_and_unique(spark):
    rows = spark.range(2000, numPartitions=16).select(
        F.concat(*(F.sha2(F.concat("id", F.lit(f"-{i}")), 512) for i in range(150))).alias("geometry"),
        F.sha1(F.col("id").cast("string")).alias("name"),
    )
    got = dense_ordinal(rows, [F.col("name").asc()]).collect()
    assert [r.name for r in sorted(got, key=lambda r: r.ordinal)] == sorted(r.name for r in got)
    assert sorted(r.ordinal for r in got) == list(range(2000))


def test_a_half_written_batch_is_left_out_until_it_is_repeated(spark, tmp_path):
    path, schema = str(tmp_path / "log"), "donor string, n long"

    def batch(number, donors, finished=True):
        df = spark.createDataFrame([(d, number) for d in donors], schema)
        if finished:
            changelog.write_batch(df, number, path)
        else:
            df.write.parquet(f"{path}/batch_id={number}")

    batch(0, "a")
    batch(1, "c", finished=False)
    assert changelog.snapshot(spark, path, ["donor"], schema) == 0
    batch(1, "bc")
    view = changelog.current_view(spark, path, ["donor"], schema)
    assert sorted(map(tuple, view.collect())) == [("a", 0), ("b", 1), ("c", 1)]


@pytest.mark.parametrize("name", ["a b.csv", "c%20d[1].txt", "e.csv.gz"])
def test_landed_files_of_any_name_are_read(spark, tmp_path, name):
    from hemaflow.sources.landing import ingest_facility_files
    from hemaflow.sources.tables import FACILITY_DAILY_COLUMNS, FACILITY_MEASURES

    counts = ",".join("1" for _ in FACILITY_MEASURES)
    lines = [",".join(FACILITY_DAILY_COLUMNS), f"2024-01-01,A,{counts},2024-01-02 00:00:00"]
    lines.append(lines[1].replace(",1,", ",one,", 1))
    text = "\n".join(lines).encode()
    if name.endswith(".gz"):
        import gzip

        text = gzip.compress(text)
    (tmp_path / name).write_bytes(text)
    valid, quarantine, rejected = ingest_facility_files(spark, str(tmp_path))
    assert (valid.count(), [r.reason for r in quarantine.collect()], rejected) == (1, ["a count is not a whole number"], [])
    assert os.listdir(tmp_path) == [name]
