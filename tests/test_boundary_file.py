"""Boundary files: any spacing and extra members, positions kept, invalid features set aside."""

import json

import pytest

from hemaflow.sources.boundary_file import load_boundary_file
from tests.fixtures import square

RING = square(0, 0, 2, 2)
FEATURES = [
    ({"id": 7, "name": "North", "density": 1.5, "path": "M0", "note": [1, {"name": "x"}]}, {"type": "Polygon", "coordinates": [RING]}),
    ({"id": 8, "name": "Open", "density": None}, {"type": "Polygon", "coordinates": [RING[:-1]]}),
    ({"id": 9, "name": "Île \"A\"\n", "density": 2}, {"coordinates": [[RING], [RING, RING[::-1]]], "type": "MultiPolygon"}),
    ({"id": 10, "name": "None"}, None),
    ({"id": 11, "name": "Point"}, {"type": "Point", "coordinates": [1, 2]}),
    ({"id": 12, "name": "Height"}, {"type": "Polygon", "coordinates": [[[*p, 0] for p in RING]]}),
    (None, {"type": "Polygon", "coordinates": [RING]}),
]


@pytest.mark.parametrize("indent", [None, 3])
def test_features_become_rows(spark, tmp_path, indent):
    members = [{"type": "Feature", "bbox": [0, 1], "properties": p, "geometry": g} for p, g in FEATURES]
    collection = {"name": "made up", "features": members, "type": "FeatureCollection", "crs": {"features": []}}
    (tmp_path / "in.geojson").write_text(json.dumps(collection, indent=indent, ensure_ascii=False), encoding="utf-8")
    rows = load_boundary_file(spark, str(tmp_path / "in.geojson"), str(tmp_path / "out")).orderBy("feature_pos").collect()
    floats = [[float(x), float(y)] for x, y in RING]
    assert [tuple(r) for r in rows] == [
        (0, 7, "North", 1.5, "M0", [[floats]]),
        (2, 9, "Île \"A\"\n", 2.0, None, [[floats], [floats, floats[::-1]]]),
        (6, None, None, None, None, [[floats]]),
    ]
    aside = {r.feature_pos: r.reason for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()}
    assert set(aside) == {1, 3, 4, 5} and aside[1] == "ring is not closed" and all(aside.values())


@pytest.mark.parametrize("text", ['{"type": "FeatureCollection"}', '{"features": ['])
def test_other_files_fail(spark, tmp_path, text):
    (tmp_path / "in.geojson").write_text(text)
    with pytest.raises(Exception):
        load_boundary_file(spark, str(tmp_path / "in.geojson"), str(tmp_path / "out"))


def test_collection_without_features(spark, tmp_path):
    (tmp_path / "in.geojson").write_text('{"type": "FeatureCollection", "features": []}')
    assert load_boundary_file(spark, str(tmp_path / "in.geojson"), str(tmp_path / "out")).count() == 0
