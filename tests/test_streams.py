"""Streams and incremental loads over small hand-made landed files, landed one after another."""

import datetime as dt

from hemaflow.sources import landing
from hemaflow.streaming import facility as facility_streams
from hemaflow.streaming import landing as loads
from hemaflow.streaming import visits as visit_streams
from tests import fixtures as fx

T = dt.datetime(2024, 3, 1, 12)


def land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_late_older_landing_never_replaces_a_newer_one(spark, tmp_path):
    lookup = spark.createDataFrame([("H1", "North"), ("H2", "North")], "hospital string, state string")
    folder, out = str(tmp_path / "landing"), str(tmp_path / "state")
    land(fx.facility_rows(spark, [("2024-01-01", "H1", 10, 10, 0, 0, 0, T)]), folder, "a")
    land(fx.facility_rows(spark, [("2024-01-01", "H1", 99, 99, 0, 0, 0, T - dt.timedelta(days=3)),
                                  ("2024-01-01", "H2", 5, 5, 0, 0, 0, T)]), folder, "b")
    land(fx.facility_rows(spark, [("2024-02-30", "H1", 7, 7, 0, 0, 0, T)]), folder, "c")
    rows = facility_streams.stream_region_daily_totals(spark, folder, lookup, out, files_per_trigger=1).collect()
    assert [(r.state, r.date, r.total_donation, r.facilities) for r in rows] == [("North", dt.date(2024, 1, 1), 15, 2)]
    # A revision landing later with a newer time replaces the earlier contribution.
    land(fx.facility_rows(spark, [("2024-01-01", "H1", 20, 20, 0, 0, 0, T + dt.timedelta(days=1))]), folder, "d")
    rows = facility_streams.stream_region_daily_totals(spark, folder, lookup, out, files_per_trigger=1).collect()
    assert [(r.total_donation, r.facilities) for r in rows] == [(25, 2)]


def test_upsert_is_order_independent_and_replay_safe(spark, tmp_path):
    folder, table = str(tmp_path / "landing"), str(tmp_path / "table")
    newer = fx.facility_rows(spark, [("2024-01-01", "H1", 12, 12, 0, 0, 0, T), ("2023-12-31", "H1", 3, 3, 0, 0, 0, T)])
    older = fx.facility_rows(spark, [("2024-01-01", "H1", 9, 9, 0, 0, 0, T - dt.timedelta(days=1)),
                                     ("bad", "H1", 1, 1, 0, 0, 0, T)])
    land(newer, folder, "a")
    land(older, folder, "b")
    land(newer, folder, "a_again")
    current = loads.upsert_facility_daily(spark, folder, table, files_per_trigger=1).collect()
    assert sorted((r.date, r.daily) for r in current) == [(dt.date(2023, 12, 31), 3), (dt.date(2024, 1, 1), 12)]
    # Restarting over the same files changes nothing.
    again = loads.upsert_facility_daily(spark, folder, table, files_per_trigger=1).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in current)


def test_visit_load_keeps_copies_and_rejects_incomplete_files(spark, tmp_path):
    folder, table = str(tmp_path / "landing"), str(tmp_path / "table")
    rows = [("d1", 1990, dt.date(2024, 1, 1)), ("d1", 1990, dt.date(2024, 1, 1)), ("00000000", None, dt.date(2024, 1, 2))]
    land(fx.visits(spark, rows), folder, "a")
    land(fx.visits(spark, rows[:1]).drop("birth_date"), folder, "b")
    loaded = loads.load_donor_visits(spark, folder, table).collect()
    assert sorted((r.donor_id, r.birth_date) for r in loaded) == [("00000000", None), ("d1", 1990), ("d1", 1990)]
    assert spark.read.parquet(f"{table}/_rejected").count() == 1
    assert len(loads.load_donor_visits(spark, folder, table).collect()) == 3


def test_visit_streams_count_every_row(spark, tmp_path):
    folder = str(tmp_path / "landing")
    land(fx.e2_visits(spark), folder, "a")
    # Entered three weeks after the visit: late, and counted however late it is.
    late = [("d6", dt.date(2024, 1, 1), 1990, dt.datetime(2024, 1, 22, 9))]
    land(spark.createDataFrame(late, fx.VISITS_SCHEMA), folder, "b")
    counts = {r.donor_id: r.donation_count for r in visit_streams.stream_visits_per_donor(spark, folder, str(tmp_path / "s1")).collect()}
    assert counts == {"d1": 1, "d2": 2, "d3": 7, "d4": 4, "d5": 1, "d6": 1}
    late_rows = visit_streams.stream_late_visits(spark, folder, str(tmp_path / "s2")).collect()
    assert [(r.donor_id, r.delay_days) for r in late_rows] == [("d6", 21)]
    per_day = {r.visit_date: r for r in visit_streams.stream_daily_visit_counts(spark, folder, str(tmp_path / "s3")).collect()}
    assert (per_day[dt.date(2024, 1, 20)].visits, per_day[dt.date(2024, 1, 20)].donors) == (5, 4)
    assert per_day[dt.date(2024, 1, 1)].late_visits == 1


def test_landed_text_files_are_read_by_header(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    header = "date,hospital,daily,blood_a,blood_b,blood_o,blood_ab,location_centre,location_mobile,donations_new,donations_regular,donations_irregular,loaded_at"
    (folder / "a.csv").write_text(header + "\n2024-01-01,H1,10,4,3,2,1,,,,,,2024-01-02 09:00:00\nn/a,H1,5,,,,,,,,,,2024-01-02 09:00:00\n")
    names = header.split(",")
    reordered = list(reversed(names)) + ["note"]
    values = dict(zip(names, "2024-01-02,H2 ,7,7,0,0,0,,,,,,2024-01-03 09:00:00".split(",")))
    (folder / "b.csv").write_text(",".join(reordered) + "\n" + ",".join(values.get(c, "extra") for c in reordered) + "\n")
    (folder / "c.csv").write_text("date,hospital,loaded_at\n2024-01-03,H3,2024-01-04 09:00:00\n")
    valid, quarantine, rejected = landing.ingest_facility_files(spark, str(folder))
    got = sorted((r.date, r.hospital, r.daily, r.blood_a) for r in valid.collect())
    assert got == [(dt.date(2024, 1, 1), "H1", 10, 4), (dt.date(2024, 1, 2), "H2 ", 7, 7)]
    assert [r.reason for r in quarantine.collect()] == ["date is not a valid yyyy-MM-dd day"]
    assert len(rejected) == 1 and rejected[0][0].endswith("c.csv") and "daily" in rejected[0][1]
