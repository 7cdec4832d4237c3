"""Point-in-polygon assignment: holes, edges, overlaps and cell sizes."""

from __future__ import annotations

import math
import random

import pytest

from blotter.operators.spatial import assign_neighborhood, cell_index, polygon_bounds, polygon_layer

# Made-up polygons: a square with a square hole, and a triangle overlapping it.
SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10), (0, 0)]
HOLE = [(4, 4), (4, 6), (6, 6), (6, 4), (4, 4)]
TRIANGLE = [(8, 0), (20, 0), (8, 12), (8, 0)]


def vertices(spark):
    rows = []
    for pid, name, rings in [(0, "Square", [SQUARE, HOLE]), (1, "Triangle", [TRIANGLE])]:
        for ring_no, ring in enumerate(rings):
            for seq, (x, y) in enumerate(ring):
                rows.append((pid, f"C{pid}", name, 1, "Borough", "001", 1.0, 1.0, 0, ring_no, seq,
                             float(x), float(y)))
    schema = ("polygon_id long, nta_code string, nta_name string, boro_code int, "
              "boro_name string, county_fips string, shape_leng double, shape_area double, "
              "part int, ring int, seq int, x double, y double")
    return spark.createDataFrame(rows, schema)


POINTS = {(2, 2): "Square", (2, 4): "Square", (9, 1): "Square", (10, 1): "Triangle",
          (5, 5): None, (4, 5): None, (0, 0): None, (14, 6): None, (19, 11): None,
          (12, 3): "Triangle", (10, 5): "Triangle", (8, 11): None, (-5, -5): None}


@pytest.mark.parametrize("cell_size", [1.0, 3.0, 7.5, 1000.0])
def test_assignment_at_any_cell_size(spark, cell_size):
    pts = spark.createDataFrame([(float(x), float(y)) for x, y in POINTS] * 2, "x double, y double")
    tagged = assign_neighborhood(pts, vertices(spark), cell_size=cell_size)
    got = [((r.x, r.y), r.neighborhood) for r in tagged.collect()]
    assert len(got) == 2 * len(POINTS)
    for (x, y), name in got:
        assert name == POINTS[(int(x), int(y))], (x, y, cell_size)


def test_shuffled_join_gives_the_same_neighborhoods(spark):
    session, name = spark.newSession(), "spark.sql.autoBroadcastJoinThreshold"
    session.conf.set(name, "-1")
    spark = session
    pts = spark.createDataFrame([(float(x), float(y)) for x, y in POINTS], "x double, y double")
    tagged = assign_neighborhood(pts, vertices(spark), cell_size=2.0)
    assert {(r.x, r.y): r.neighborhood for r in tagged.collect()} == {
        (float(x), float(y)): n for (x, y), n in POINTS.items()}


def test_layer_and_bounds(spark):
    layer = {r.polygon_id: r for r in polygon_layer(vertices(spark)).collect()}
    assert len(layer[0].rings) == 2 and len(layer[1].rings) == 1
    assert [(p.x, p.y) for p in layer[0].rings[1]] == [(float(a), float(b)) for a, b in HOLE]
    bounds = {r.polygon_id: (r.min_x, r.min_y, r.max_x, r.max_y)
              for r in polygon_bounds(vertices(spark)).collect()}
    assert bounds == {0: (0.0, 0.0, 10.0, 10.0), 1: (8.0, 0.0, 20.0, 12.0)}


def test_layer_matches_vertex_rows_on_the_odd_table(spark):
    import duckdb

    from blotter.plans.neighborhoods import polygon_layer as layer_job
    from tests.conftest import data_dir

    folder = data_dir("odd")
    rows = duckdb.connect().execute(
        f"SELECT polygon_id, nta_code, nta_name, boro_name, part, ring, seq, x, y "
        f"FROM read_parquet('{folder}/nta_vertices.parquet') "
        "ORDER BY polygon_id, part, ring, seq").fetchall()
    want = {}
    for pid, code, name, boro, part, ring, _, x, y in rows:
        entry = want.setdefault(pid, {"head": (code, name, boro), "rings": {}})
        entry["rings"].setdefault((part, ring), []).append((x, y))
    got = {r.polygon_id: r for r in layer_job(spark, folder).collect()}
    assert set(got) == set(want)
    for pid, entry in want.items():
        row = got[pid]
        assert (row.nta_code, row.nta_name, row.boro_name) == entry["head"]
        rings = [entry["rings"][k] for k in sorted(entry["rings"])]
        assert [[(p.x, p.y) for p in ring] for ring in row.rings] == rings


def test_cell_index_is_saved_once_per_session(spark):
    from blotter.operators.spatial import _SAVED_INDEXES, saved_cell_index
    from blotter.sources import tables
    from tests.conftest import data_dir

    vertices = tables.nta_vertices(spark, data_dir("odd"))
    before = len(_SAVED_INDEXES)
    first = saved_cell_index(vertices, 1234.0)
    again = saved_cell_index(tables.nta_vertices(spark, data_dir("odd")), 1234.0)
    assert len(_SAVED_INDEXES) == before + 1
    assert first.inputFiles() == again.inputFiles()
    other = saved_cell_index(vertices, 4321.0)
    assert other.inputFiles() != first.inputFiles()


def _holds(rings, x, y):
    """Even-odd rule over all rings, one edge at a time."""
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
    return inside


def test_large_ragged_polygons_match_a_plain_crossing_count(spark):
    # Made-up star shapes, one with a hole, up to 300 cells wide and partly at negative coordinates.
    rng = random.Random(5)

    def star(cx, cy, radius, corners):
        turns = [2 * math.pi * i / corners for i in range(corners)]
        ring = [(cx + radius * rng.uniform(0.5, 1) * math.cos(t), cy + radius * rng.uniform(0.5, 1) * math.sin(t))
                for t in turns]
        return ring + ring[:1]

    shapes = {"A": [star(0, 0, 150, 40), star(0, 0, 40, 9)], "B": [star(90, 60, 150, 5)], "C": [star(-170, 80, 30, 200)]}
    rows = [(pid, f"C{pid}", name, "Borough", 0, ring, seq, *point) for pid, (name, rings) in enumerate(shapes.items())
            for ring, points in enumerate(rings) for seq, point in enumerate(points)]
    layer = spark.createDataFrame(rows, "polygon_id long, nta_code string, nta_name string, boro_name string, "
                                        "part int, ring int, seq int, x double, y double")
    places = [(rng.uniform(-250, 250), rng.uniform(-250, 250)) for _ in range(4000)]
    want = {p: next((name for name, rings in shapes.items() if _holds(rings, *p)), None) for p in places}
    got = assign_neighborhood(spark.createDataFrame(places, "x double, y double"), layer, cell_size=1.0).collect()
    assert len(got) == len(places) and set(want.values()) == {None, "A", "B", "C"}
    assert {(r.x, r.y): r.neighborhood for r in got} == want


def test_index_grows_with_the_border_and_not_with_the_area(spark):
    def cells(side):
        # A made-up diamond, so that its long edges cross many cells.
        ring = [(0.5, side), (side, 0.5), (2 * side, side), (side, 2 * side), (0.5, side)]
        rows = [(0, "C0", "Diamond", "Borough", 0, 0, seq, float(x), float(y)) for seq, (x, y) in enumerate(ring)]
        return cell_index(spark.createDataFrame(
            rows, "polygon_id long, nta_code string, nta_name string, boro_name string, part int, ring int, seq int, "
                  "x double, y double"), 1.0).count()

    small, large = cells(100), cells(400)
    assert 3 < large / small < 5
    assert large < 16 * 4 * 400
