"""Reports over small hand-made tables, with answers worked out by hand."""

import datetime as dt
import json

import pytest

from hemaflow.plans import facility, flows, geography, regions, retention, trends
from tests import fixtures as fx

D = dt.date


def by(rows, key):
    return {r[key]: r for r in rows}


def test_trailing_window_spans_fifty_dates_and_drops_unmapped(spark):
    out = regions.trailing_region_totals(fx.e1_facilities(spark), fx.e1_lookup(spark)).collect()
    assert {r.state: r.total_donation for r in out} == {"North": 30, "South": 20}
    assert {(r.window_start, r.window_end) for r in out} == {(D(2024, 1, 11), D(2024, 2, 29))}


def test_map_table_shares_intensity_and_labels(spark):
    out = by(geography.region_map_table(fx.e1_facilities(spark), fx.e1_lookup(spark), fx.e1_shapes(spark)).collect(), "name")
    assert out["North"].share_pct == 60.0 and out["North"].intensity == 1.0
    assert out["South"].share_pct == 40.0 and out["South"].intensity == 0.0
    assert out["West"].total_donation is None and out["West"].intensity is None and out["West"].label == "West"
    assert out["North"].label == "North\n30\n60.0%"
    assert (out["North"].centroid_x, out["North"].centroid_y) == (1.0, 1.0)


def test_map_table_denominator_is_boundaries_only(spark):
    shapes = fx.shapes(spark, [("North", {"type": "Polygon", "coordinates": [fx.square(0, 0, 2, 2)]})])
    out = geography.region_map_table(fx.e1_facilities(spark), fx.e1_lookup(spark), shapes).collect()
    assert [(r.name, r.share_pct, r.intensity) for r in out] == [("North", 100.0, 0.0)]


def test_share_labels_round_ties_to_even(spark):
    # 1 of 16 is exactly 6.25 percent; shares keep two decimals.
    lookup = spark.createDataFrame([("H1", "North"), ("H2", "South")], "hospital string, state string")
    facts = fx.facility_rows(spark, [("2024-01-01", "H1", 1, 1, 0, 0, 0), ("2024-01-01", "H2", 15, 15, 0, 0, 0)])
    shapes = fx.shapes(spark, [(n, {"type": "Polygon", "coordinates": [fx.square(0, 0, 1, 1)]}) for n in ("North", "South")])
    out = by(geography.region_map_table(facts, lookup, shapes).collect(), "name")
    assert out["North"].share_pct == 6.25 and out["North"].label == "North\n1\n6.25%"
    assert out["South"].share_pct == 93.75


def test_monthly_average_spine_gaps_and_partial_months(spark):
    out = trends.monthly_daily_average(fx.e1_facilities(spark)).orderBy("month_end").collect()
    assert len(out) == 15
    assert out[0].month_end == D(2022, 12, 31) and out[-1].month_end == D(2024, 2, 29)
    assert [r.daily for r in out] == [8.0] + [None] * 12 + [65.0, 27.0]


def test_flow_graph_nodes_edges_and_conservation(spark):
    facts, lookup = fx.e1_facilities(spark), fx.e1_lookup(spark)
    nodes = flows.flow_graph_nodes(facts, lookup).orderBy("node_id").collect()
    assert [(n.layer, n.name) for n in nodes] == [
        ("region", "North"), ("region", None), ("facility", "H2"), ("facility", "HX"),
        ("blood_type", "a"), ("blood_type", "ab"), ("blood_type", "b"), ("blood_type", "o"),
    ]
    assert [n.node_id for n in nodes] == list(range(8))
    edges = flows.flow_graph_edges(facts, lookup).collect()
    assert len(edges) == 10 and sum(e.donations == 0 for e in edges) == 5
    weights = {(e.source, e.target): e.donations for e in edges}
    assert weights[("North", "H2")] == 20 and weights[(None, "HX")] == 7
    for h in ("H2", "HX"):
        inflow = sum(e.donations for e in edges if e.target == h)
        outflow = sum(e.donations for e in edges if e.source == h)
        assert inflow == outflow


def test_revisions_and_copies_keep_latest_landing(spark):
    t0, t1 = dt.datetime(2024, 1, 2, 9), dt.datetime(2024, 1, 20, 9)
    facts = fx.facility_rows(
        spark,
        [
            ("2024-01-01", "H1", 10, 10, 0, 0, 0, t0),
            ("2024-01-01", "H1", 10, 10, 0, 0, 0, t0),
            ("2024-01-01", "H1", 12, 12, 0, 0, 0, t1),
            ("2024-01-01", "H1 ", 5, 5, 0, 0, 0, t0),
            ("2024-02-30", "H1", 99, 99, 0, 0, 0, t1),
            (" 2024-01-02", "H1", 99, 99, 0, 0, 0, t1),
            (None, "H1", 99, 99, 0, 0, 0, t1),
        ],
    )
    cur = facility.current_rows(facts).collect()
    assert sorted((r.hospital, r.daily) for r in cur) == [("H1", 12), ("H1 ", 5)]
    invalid = {r.date_text: r.rows for r in facility.invalid_facility_dates(facts).collect()}
    assert invalid == {"2024-02-30": 1, " 2024-01-02": 1, None: 1}


def test_all_null_day_sums_to_zero(spark):
    facts = fx.facility_rows(spark, [("2024-01-01", "H1", None, None, None, None, None)])
    out = trends.daily_national_totals(facts).collect()
    assert [(r.daily, r.blood_a, r.facilities) for r in out] == [(0, 0, 1)]


def test_retention_bands_and_shares(spark):
    visits = fx.e2_visits(spark)
    assert retention.eligible_visits(visits).count() == 15
    counts = {r.donor_id: r.donation_count for r in retention.visits_per_donor(visits).collect()}
    assert counts == {"d1": 1, "d2": 2, "d3": 7, "d4": 4, "d5": 1}
    out = by(retention.retention_breakdown(visits).collect(), "band")
    assert out["New Donor"].donors == 2 and out["New Donor"].pct_of_all == pytest.approx(40.0)
    assert out["New Donor"].pct_of_repeaters is None
    assert out["8+ Donations"].donors == 1 and out["8+ Donations"].segment_pct == pytest.approx(60.0)
    for band in ("2-3 Donations", "4-7 Donations", "8+ Donations"):
        assert out[band].pct_of_repeaters == pytest.approx(100 / 3)


def test_retention_without_repeaters_or_donors(spark):
    only_once = fx.visits(spark, [("a", 1990, D(2024, 1, 1)), ("b", 1990, D(2024, 1, 2))])
    out = by(retention.retention_breakdown(only_once).collect(), "band")
    assert out["2-3 Donations"].donors == 0 and out["2-3 Donations"].pct_of_repeaters is None
    empty = spark.createDataFrame([], fx.VISITS_SCHEMA)
    out = retention.retention_breakdown(empty).collect()
    assert len(out) == 4 and all(r.donors == 0 and r.pct_of_all is None for r in out)
    assert retention.latest_day_crosstab(empty).count() == 0


def test_latest_day_crosstab_is_dense(spark):
    out = by(retention.latest_day_crosstab(fx.e2_visits(spark)).collect(), "age_band")
    assert len(out) == 9 and {r.visit_date for r in out.values()} == {D(2024, 1, 20)}
    assert out["17-24"].donations_2_3 == 2
    assert out["25-29"].donations_8_plus == 1
    assert out["60-65"].donations_4_7 == 1
    total = sum(r.new_donor + r.donations_2_3 + r.donations_4_7 + r.donations_8_plus for r in out.values())
    assert total == 4
    pairs = retention.age_frequency_pairs(fx.e2_visits(spark)).collect()
    assert len(pairs) == 36 and sum(p.visits for p in pairs) == 4


def test_histogram_end_points(spark):
    out = {r.bin: r.donors for r in retention.visit_count_histogram(fx.e2_visits(spark)).collect()}
    assert len(out) == 21
    assert {b: n for b, n in out.items() if n} == {1: 2, 4: 1, 11: 1, 21: 1}


def test_histogram_with_equal_counts(spark):
    same_count = fx.visits(spark, [("a", 1990, D(2024, 1, 1)), ("b", 1990, D(2024, 1, 2))])
    out = retention.visit_count_histogram(same_count).orderBy("bin").collect()
    assert len(out) == 21 and out[0].lower == 0.5 and out[-1].upper == pytest.approx(1.5)
    assert {r.bin: r.donors for r in out if r.donors} == {11: 2}


def test_null_birth_years_never_count(spark):
    v = fx.visits(spark, [("a", None, D(2024, 1, 1)), ("b", 2030, D(2024, 1, 1)), ("c", 1950, D(2024, 1, 1))])
    assert sorted(r.donor_id for r in retention.eligible_visits(v).collect()) == ["b"]
    reasons = {r.donor_id: r.reason for r in retention.ineligible_visits(v).collect()}
    assert reasons == {"a": "null_birth_year", "c": "over_65"}


def test_year_streaks_and_cohorts(spark):
    v = fx.visits(spark, [("a", 1990, fx.jan20(y)) for y in (2018, 2019, 2021, 2022, 2023)]
                  + [("b", 1990, D(2023, 2, 1)), ("b", 1990, D(2024, 1, 31))])
    s = by(retention.donor_year_streaks(v).collect(), "donor_id")
    assert (s["a"].years, s["a"].longest_streak, s["a"].streak_end, s["a"].current_streak) == (5, 3, 2023, 0)
    assert (s["b"].longest_streak, s["b"].streak_end, s["b"].current_streak) == (2, 2024, 2)
    c = by(retention.cohort_return_rates(v).collect(), "cohort_year")
    assert (c[2018].new_donors, c[2018].returned) == (1, 1)
    assert (c[2023].returned, c[2023].censored) == (1, 1)


# --- geometry -----------------------------------------------------------------

def brute_centroid(polygons):
    """Shoelace over every ring, shells added and holes subtracted, in plain Python."""
    area = mx = my = 0.0
    for poly in polygons:
        for i, ring in enumerate(poly):
            a2 = sx = sy = 0.0
            for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
                c = x0 * y1 - x1 * y0
                a2 += c
                sx += (x0 + x1) * c
                sy += (y0 + y1) * c
            w = 1.0 if i == 0 else -1.0
            sign = 1.0 if a2 > 0 else -1.0
            area += w * abs(a2) / 2
            mx += w * sign * sx / 6
            my += w * sign * sy / 6
    return area, mx / area, my / area


def test_centroids_with_holes_and_parts(spark):
    holed = {"type": "Polygon", "coordinates": [fx.square(0, 0, 4, 4), fx.square(1, 1, 2, 2, clockwise=True)]}
    parts = {"type": "MultiPolygon", "coordinates": [[fx.square(0, 0, 2, 2)], [fx.square(4, 0, 5, 1, clockwise=True)]]}
    out = by(geography.region_centroids(fx.shapes(spark, [("holed", holed), ("parts", parts)])).collect(), "name")
    h, p = out["holed"], out["parts"]
    assert h.area == pytest.approx(15) and h.centroid_x == pytest.approx(61 / 30) and h.centroid_y == pytest.approx(61 / 30)
    assert (h.min_x, h.min_y, h.max_x, h.max_y) == (0, 0, 4, 4)
    assert p.area == pytest.approx(5) and p.centroid_x == pytest.approx(1.7) and p.centroid_y == pytest.approx(0.9)
    assert (p.min_x, p.min_y, p.max_x, p.max_y) == (0, 0, 5, 2)


def test_centroids_match_brute_force_on_stored_shapes(spark, data_dir):
    from hemaflow.sources import tables

    shapes = tables.region_shapes(spark, f"{data_dir}/sf0.01")
    out = by(geography.region_centroids(shapes).collect(), "feature_pos")
    for row in shapes.select("feature_pos", "geometry").collect():
        geom = json.loads(row.geometry)
        polys = [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]
        area, cx, cy = brute_centroid(polys)
        got = out[row.feature_pos]
        assert got.area == pytest.approx(area, rel=1e-12)
        assert got.centroid_x == pytest.approx(cx, rel=1e-12) and got.centroid_y == pytest.approx(cy, rel=1e-12)
        xs = [p[0] for poly in polys for ring in poly for p in ring]
        assert got.min_x == min(xs) and got.max_x == max(xs)


def test_invalid_geometries_are_quarantined(spark):
    feats = [
        ("ok", {"type": "Polygon", "coordinates": [fx.square(0, 0, 1, 1)]}),
        ("open", {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1]]]}),
        ("short", {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [0, 0]]]}),
        ("point", {"type": "Point", "coordinates": [0, 0]}),
        ("three", {"type": "Polygon", "coordinates": [[[0, 0, 1], [1, 0, 1], [1, 1, 1], [0, 0, 1]]]}),
    ]
    good, bad = geography.ingest_region_shapes(fx.shapes(spark, feats))
    assert [r.name for r in good.collect()] == ["ok"]
    assert good.collect()[0].polygons == [[fx.square(0, 0, 1, 1)]]
    reasons = {r.name: r.reason for r in bad.collect()}
    assert set(reasons) == {"open", "short", "point", "three"}


def test_panels_and_cleaned_shapes(spark, data_dir):
    from hemaflow.sources import tables

    shapes = tables.region_shapes(spark, f"{data_dir}/sf0.01")
    clean = geography.region_shapes_clean(shapes).orderBy("ordinal").collect()
    names = [r.name for r in clean]
    assert names == sorted(names) and "Kota Merbau" in names and "Hulu Gelam" not in names
    assert [r.ordinal for r in clean] == list(range(len(clean)))
    panels = by(geography.panel_bounds(shapes).collect(), "panel")
    assert panels["capital"].regions == 1 and panels["east"].regions == 2
    assert sum(p.regions for p in panels.values()) == len(clean)


def test_reporting_gaps_name_the_month_a_facility_stopped(spark):
    lookup = spark.createDataFrame([("H1", "North"), ("H2", "South"), ("H3", "North")], "hospital string, state string")
    facts = fx.facility_rows(spark, [
        ("2024-01-05", "H1", 3, 1, 1, 1, 0),
        ("2024-01-20", "H1", 2, 1, 1, 0, 0),
        ("2024-01-20", "H1", 2, 1, 1, 0, 0),
        ("2024-02-30", "H1", 9, 9, 0, 0, 0),
        ("2024-03-03", "H1", None, None, None, None, None),
        ("2024-01-01", "H2", 1, 1, 0, 0, 0),
        ("2024-02-02", "H2", 1, 1, 0, 0, 0),
        ("2023-12-15", "H3", 4, 4, 0, 0, 0),
        ("2024-03-01", "H3", 4, 4, 0, 0, 0),
        ("2024-01-09", "HX", 5, 5, 0, 0, 0),
    ])
    out = sorted(tuple(r) for r in regions.facility_reporting_gaps_by_region(facts, lookup).collect())
    # H1 skips February (the 30th is not a day); H2 has not reported in the
    # newest month; H3's two silent months are one gap, named by its first
    # month; HX has no region; no month after March is counted.
    assert out == [
        ("North", D(2024, 1, 31), "H3", D(2023, 12, 15), D(2024, 3, 1)),
        ("North", D(2024, 2, 29), "H1", D(2024, 1, 20), D(2024, 3, 3)),
        ("South", D(2024, 3, 31), "H2", D(2024, 2, 2), None),
    ]


def test_reporting_gaps_without_valid_days_is_empty(spark):
    lookup = spark.createDataFrame([("H1", "North")], "hospital string, state string")
    facts = fx.facility_rows(spark, [("2024-13-01", "H1", 1, 1, 0, 0, 0)])
    out = regions.facility_reporting_gaps_by_region(facts, lookup)
    assert out.collect() == [] and out.columns == ["state", "month_end", "hospital", "last_reported", "next_reported"]
