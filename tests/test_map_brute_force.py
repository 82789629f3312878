"""The map tables over the stored boundaries, recomputed in plain Python."""

import json
import os

import pytest

from hemaflow.plans import geography, regions
from hemaflow.sources import tables


def _polygons(geometry_text):
    geom = json.loads(geometry_text)
    return [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingested_coordinates_are_exact(spark, data_dir, folder):
    shapes = tables.region_shapes(spark, os.path.join(data_dir, folder))
    good, bad = geography.ingest_region_shapes(shapes)
    parsed = {r.feature_pos: r.polygons for r in good.collect()}
    assert bad.count() + len(parsed) == shapes.count()
    for row in shapes.collect():
        if row.feature_pos in parsed:
            assert parsed[row.feature_pos] == [[[list(map(float, p)) for p in ring] for ring in poly] for poly in _polygons(row.geometry)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_map_table_matches_plain_python(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    raw, lookup, shapes = tables.facility_daily(spark, base), tables.facility_region(spark, base), tables.region_shapes(spark, base)
    layout = geography.DEFAULT_LAYOUT
    totals = {r.state: r.total_donation for r in regions.trailing_region_totals(raw, lookup).collect()}
    kept = []
    for r in shapes.collect():
        if r.name in layout.excluded:
            continue
        name = layout.renames.get(r.name, r.name)
        kept.append((name, layout.panels.get(name, layout.default_panel), _polygons(r.geometry)))
    shown = [totals.get(name) for name, _, _ in kept]
    present = [t for t in shown if t is not None]
    whole, lo, hi = sum(present), min(present), max(present)
    bounds = {}
    for _, panel, polys in kept:
        xs = [p[0] for poly in polys for ring in poly for p in ring]
        ys = [p[1] for poly in polys for ring in poly for p in ring]
        b = bounds.get(panel, (min(xs), min(ys), max(xs), max(ys)))
        bounds[panel] = (min(b[0], min(xs)), min(b[1], min(ys)), max(b[2], max(xs)), max(b[3], max(ys)))
    out = {r.name: r for r in geography.region_map_table(raw, lookup, shapes).collect()}
    assert len(out) == len(kept)
    for name, panel, _ in kept:
        row, total = out[name], totals.get(name)
        assert row.panel == panel and (row.min_x, row.min_y, row.max_x, row.max_y) == bounds[panel]
        assert row.total_donation == total
        if total is None:
            assert row.share_pct is None and row.intensity is None and row.label == name
        else:
            assert row.share_pct == pytest.approx(round(total / whole * 100, 2), abs=1e-9)
            assert row.intensity == pytest.approx(0.0 if hi == lo else (total - lo) / (hi - lo))
            assert row.label == f"{name}\n{total}\n{row.share_pct}%"
