"""Small hand-made inputs with answers worked out by hand."""

import datetime as dt
import json

from hemaflow.sources.tables import FACILITY_MEASURES

FACILITY_SCHEMA = (
    "date string, hospital string, "
    + ", ".join(f"{c} bigint" for c in FACILITY_MEASURES)
    + ", loaded_at timestamp_ntz"
)
VISITS_SCHEMA = "donor_id string, visit_date date, birth_date int, recorded_at timestamp_ntz"
SHAPES_SCHEMA = "feature_pos bigint, id bigint, name string, density double, path string, geometry string"


def facility_rows(spark, rows):
    """Rows of (date text, hospital, daily, a, b, o, ab[, loaded_at]); other counts null."""
    out = []
    for r in rows:
        date, hospital, daily, a, b, o, ab = r[:7]
        loaded = r[7] if len(r) > 7 else dt.datetime(2024, 6, 1, 12, 0)
        out.append((date, hospital, daily, a, b, o, ab, None, None, None, None, None, loaded))
    return spark.createDataFrame(out, FACILITY_SCHEMA)


def square(x0, y0, x1, y1, clockwise=False):
    ring = [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
    return ring[::-1] if clockwise else ring


def shapes(spark, features):
    """Features of (name, geometry dict)."""
    rows = [(i, 100 + i, name, None, "M0", json.dumps(geom)) for i, (name, geom) in enumerate(features)]
    return spark.createDataFrame(rows, SHAPES_SCHEMA)


def e1_facilities(spark):
    return facility_rows(
        spark,
        [
            ("2022-11-30", "H1", 50, 50, 0, 0, 0),
            ("2022-12-01", "H1", 8, 2, 2, 2, 2),
            ("2024-01-10", "H1", 100, 100, 0, 0, 0),
            ("2024-01-11", "H1", 10, 4, 3, 2, 1),
            ("2024-01-11", "H3", 20, 5, 5, 5, 5),
            ("2024-02-29", "H2", 20, 10, 0, 10, 0),
            ("2024-02-29", "HX", 7, 7, 0, 0, 0),
        ],
    )


def e1_lookup(spark):
    return spark.createDataFrame([("H1", "North"), ("H2", "North"), ("H3", "South")], "hospital string, state string")


def e1_shapes(spark):
    return shapes(
        spark,
        [
            ("North", {"type": "Polygon", "coordinates": [square(0, 0, 2, 2)]}),
            ("South", {"type": "Polygon", "coordinates": [square(0, -3, 2, -1)]}),
            ("West", {"type": "Polygon", "coordinates": [square(-4, 0, -2, 2)]}),
        ],
    )


def visits(spark, rows):
    """Rows of (donor_id, birth year, visit day); entry time is noon of the visit day."""
    out = [(d, day, b, dt.datetime.combine(day, dt.time(12))) for d, b, day in rows]
    return spark.createDataFrame(out, VISITS_SCHEMA)


def jan20(year):
    return dt.date(year, 1, 20)


def e2_visits(spark):
    rows = [("d1", 2007, jan20(2024)), ("d2", 2000, jan20(2024)), ("d2", 2000, jan20(2024))]
    rows += [("d3", 1999, jan20(y)) for y in range(2018, 2025)]
    rows += [("d4", 1959, jan20(y)) for y in range(2021, 2025)]
    rows += [("d5", 1958, dt.date(2023, 6, 1)), ("d5", 1958, dt.date(2024, 1, 21))]
    return visits(spark, rows)
