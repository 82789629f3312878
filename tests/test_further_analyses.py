"""Neighbouring regions, misspelt names and donors by span against plain Python on stored and made-up rows."""

import datetime as dt
import json
import math
import os
import random

import pytest

from hemaflow.plans import name_matches, neighbours, outliers, returns
from hemaflow.sources import tables
from tests.fixtures import VISITS_SCHEMA, facility_rows, shapes, square, visits


def segments(polygons):
    return [(tuple(p), tuple(q)) for rings in polygons for ring in rings for p, q in zip(ring, ring[1:], strict=False)]


def side(a, b, p):
    value = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
    return (value > 0) - (value < 0)


def meet(s, t):
    (a, b), (c, d) = s, t
    boxes = all(max(min(a[k], b[k]), min(c[k], d[k])) <= min(max(a[k], b[k]), max(c[k], d[k])) for k in (0, 1))
    return boxes and side(a, b, c) * side(a, b, d) <= 0 and side(c, d, a) * side(c, d, b) <= 0


def holds(polygons, p):
    """Whether the area holds a point, by the borders to its right."""
    right = 0
    for a, b in segments(polygons):
        if (a[1] <= p[1]) != (b[1] <= p[1]):
            right += a[0] + (p[1] - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) > p[0]
    return right % 2 == 1


def brute_neighbours(features):
    """{(a, b): shared length} over all pairs of features and all pairs of their segments."""
    found = {}
    for i, first in enumerate(features):
        for k, second in enumerate(features):
            if i != k:
                one, two = segments(first), segments(second)
                inside = any(holds(second, part[0][0]) for part in first) or any(holds(first, part[0][0]) for part in second)
                if inside or any(meet(s, t) for s in one for t in two):
                    common = {tuple(sorted(s)) for s in one} & {tuple(sorted(s)) for s in two}
                    found[i, k] = sum(math.dist(*s) for s in common)
    return found


def as_polygons(geometry):
    return [geometry["coordinates"]] if geometry["type"] == "Polygon" else geometry["coordinates"]


def check_neighbours(spark, geometries):
    table = shapes(spark, [(f"R{i}", g) for i, g in enumerate(geometries)])
    found = {(r.feature_pos, r.neighbour_pos): r.shared_border for r in neighbours.neighbouring_regions(table).collect()}
    expected = brute_neighbours([as_polygons(g) for g in geometries])
    assert found.keys() == expected.keys()
    assert all(math.isclose(found[k], v, abs_tol=1e-9) for k, v in expected.items())
    return found


def test_neighbours_touch_overlap_or_lie_inside(spark):
    def polygon(*rings):
        return {"type": "Polygon", "coordinates": list(rings)}

    found = check_neighbours(
        spark,
        [
            polygon(square(0, 0, 10, 10), square(2, 2, 8, 8)),
            polygon(square(2, 2, 8, 8, clockwise=True)),  # fills the hole: the whole ring is shared
            polygon(square(4, 4, 5, 5)),  # inside the one that fills the hole
            polygon(square(10, 10, 12, 12)),  # a corner
            polygon(square(10, 0, 12, 5)),  # part of a side, with other end points
            polygon(square(20, 0, 21, 1)),  # alone
            {"type": "MultiPolygon", "coordinates": [[square(30, 0, 31, 1)], [square(11, 11, 13, 13)]]},  # overlaps
        ],
    )
    assert found[0, 1] == 24 and found[1, 2] == 0 and (0, 2) not in found and (0, 3) in found and (3, 6) in found


def test_neighbours_equal_all_pairs_on_random_triangles(spark):
    rnd = random.Random(7)
    triangles = []
    for _ in range(25):
        x, y = rnd.randrange(40), rnd.randrange(40)
        ring = [[x, y], [x + rnd.randrange(1, 9), y + rnd.randrange(4)], [x + rnd.randrange(4), y + rnd.randrange(5, 30)], [x, y]]
        triangles.append({"type": "Polygon", "coordinates": [ring]})
    check_neighbours(spark, triangles)


def test_neighbours_of_stored_boundaries(spark, data_dir):
    table = tables.region_shapes(spark, os.path.join(data_dir, "sf0.01"))
    kept = [r for r in table.orderBy("feature_pos").collect() if r.name not in ("Hulu Gelam", "Putra Seroja")]
    expected = brute_neighbours([as_polygons(json.loads(r.geometry)) for r in kept])
    found = {(r.feature_pos, r.neighbour_pos): r.shared_border for r in neighbours.neighbouring_regions(table).collect()}
    assert found.keys() == {(kept[i].feature_pos, kept[k].feature_pos) for i, k in expected}
    assert math.isclose(sum(found.values()), sum(expected.values()), rel_tol=1e-9)


def changes(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for k, y in enumerate(b, 1):
            last, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, last + (x != y))
    return row[-1]


def test_every_name_within_two_changes_is_found(spark):
    rnd = random.Random(3)
    # Made-up names, short and long, and misspellings of them with up to four changes.
    known = sorted({"".join(rnd.choice("abé ") for _ in range(rnd.randrange(1, 12))) for _ in range(60)} | {"Klinik Bukit", "日本病院"})
    typed = set()
    for name in known * 4:
        letters = list(name)
        for _ in range(rnd.randrange(5)):
            at = rnd.randrange(len(letters) + 1)
            letters[at : at + rnd.randrange(2)] = rnd.choice(["", "b", "X", " \t", "é"])
        typed.add("".join(letters))
    expected = set()
    for name in typed - set(known):
        near = [(changes(" ".join(name.lower().split()), " ".join(k.lower().split())), k) for k in known]
        expected |= {(name, k, f"S{known.index(k)}", d) for d, k in near if d == min(near)[0] <= 2}
    facts = facility_rows(spark, [("n/a", name, 1, 1, 0, 0, 0) for name in sorted(typed)])
    lookup = spark.createDataFrame([(k, f"S{i}") for i, k in enumerate(known)], "hospital string, state string")
    assert {tuple(r) for r in name_matches.facility_region_suggestions(facts, lookup).collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_donors_of_any_span(spark, data_dir, tmp_path, folder):
    log = tables.donor_visits(spark, os.path.join(data_dir, folder))
    rows = [(r.visit_date, r.donor_id) for r in log.select("visit_date", "donor_id").collect()]
    daily = returns.write_daily_donors(log, str(tmp_path / "daily"))
    spans = {(r.from_month, r.to_month): r for r in returns.distinct_donors_by_span(daily).collect()}
    months = sorted({a for a, _ in spans})
    assert len(spans) == len(months) * (len(months) + 1) // 2
    for key in random.Random(2).sample(sorted(spans), 40):
        inside = [d for day, d in rows if key[0] <= day.replace(day=1) <= key[1]]
        assert spans[key].visits == len(inside)
        assert abs(spans[key].donors_estimate - len(set(inside))) <= 0.05 * len(set(inside))
    first, last = dt.date(2019, 3, 7), dt.date(2021, 2, 11)
    inside = [d for day, d in rows if first <= day <= last]
    found = returns.donors_between(daily, first, last).first()
    assert found.visits == len(inside) and abs(found.donors_estimate - len(set(inside))) <= 0.05 * len(set(inside))
    assert tuple(returns.donors_between(daily, dt.date(1990, 1, 1), dt.date(1990, 1, 2)).first()) == (0, 0.0)


def test_months_without_visits_and_an_empty_log(spark, tmp_path):
    log = visits(spark, [("a", 1990, dt.date(2024, 1, 5)), ("b", 1990, dt.date(2024, 3, 5)), ("a", None, dt.date(2024, 3, 6))])
    rows = returns.distinct_donors_by_span(returns.write_daily_donors(log, str(tmp_path / "a"))).collect()
    assert sorted((r.from_month.month, r.to_month.month, r.visits, r.donors_estimate) for r in rows) == [
        (1, 1, 1, 1.0), (1, 2, 1, 1.0), (1, 3, 3, 2.0), (2, 2, 0, 0.0), (2, 3, 2, 2.0), (3, 3, 2, 2.0)
    ]
    empty = spark.createDataFrame([], VISITS_SCHEMA)
    assert returns.distinct_donors_by_span(returns.write_daily_donors(empty, str(tmp_path / "b"))).count() == 0
    assert returns.time_to_next_donation(empty).count() == 0


def test_planted_errors_are_unusual_and_holidays_are_not(spark):
    rnd, rows = random.Random(6), []
    for day in (dt.date(2024, 1, 1) + dt.timedelta(n) for n in range(120)):
        for hospital, level in (("A", 100), ("B", 40), ("C", 60)):
            count = round(level * (0.1 if day == dt.date(2024, 2, 9) else 1) * (1 + day.weekday() / 10)) + rnd.randrange(-2, 3)
            rows.append([day.isoformat(), hospital, count, 0, 0, 0, 0])
    rows[150][2] *= 10  # an extra digit
    rows[222][2] = 0
    found = {(str(r.date), r.hospital) for r in outliers.unusual_daily_counts(facility_rows(spark, rows)).collect()}
    assert found == {tuple(rows[150][:2]), tuple(rows[222][:2])}
