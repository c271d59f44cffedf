import math
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zoneweave.functions.geometry import parse_wkt, shape_area, shape_to_wkt, with_shape
from zoneweave.functions.overlay import union_parts
from zoneweave.operators.dissolve import dissolve, repair_shape
from zoneweave.specs import EARTH_RADIUS_M

R = EARTH_RADIUS_M


def cell_area(west, south, size):
    """Closed-form area of a lon/lat rectangle on the sphere."""
    return R * R * math.radians(size) * (math.sin(math.radians(south + size)) - math.sin(math.radians(south)))


def square(x, y, s):
    return f"({x} {y}, {x + s} {y}, {x + s} {y + s}, {x} {y + s}, {x} {y})"


@pytest.mark.parametrize(
    "text, readable",
    [
        ("POLYGON ((0 0, 1 0, 1 1, 0 0))", True),
        ("polygon((0 0,1 0,1 1,0 0))", True),
        ("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))", True),
        ("POLYGON EMPTY", True),
        ("POLYGON\n(\n(0 0,\t1 0, 1 1,\n0 0)\n)", True),
        ("POLYGON Z ((0 0 0, 1 0 0, 1 1 0, 0 0 0))", False),
        ("POLYGON ((0 0, 1 0, 1 1, 0 0), ())", False),
        ("multipolygon empty", True),
        ("POLYGON ((0 0, 1 0, 0 0))", False),
        ("POLYGON ((0 0, 1 0, 1 1, 0 1))", False),
        ("POLYGON ((0 0 0, 1 0 0, 1 1 0, 0 0 0))", False),
        ("POINT (1 2)", False),
        ("POLYGON ((0 0, 1 0, 1 1, 0 0)", False),
        ("POLYGON ((a b, 1 0, 1 1, a b))", False),
        ("not a shape", False),
    ],
)
def test_readable_wkt(spark, text, readable):
    df = spark.createDataFrame([(text,)], "wkt string")
    assert (df.select(parse_wkt("wkt").alias("g")).first()["g"] is not None) == readable


def test_area_of_grid_cell_matches_closed_form(spark):
    df = spark.createDataFrame([(f"POLYGON ({square(-74.0, 40.6, 0.001)})",)], "wkt string")
    area = df.select(shape_area(parse_wkt("wkt")).alias("a")).first()["a"]
    assert area == pytest.approx(cell_area(-74.0, 40.6, 0.001), rel=1e-6)


def test_area_subtracts_holes_and_sums_parts(spark):
    outer, hole = square(-74.0, 40.6, 0.003), square(-73.999, 40.601, 0.001)
    df = spark.createDataFrame(
        [(f"MULTIPOLYGON (({outer}, {hole}), ({square(-73.9, 40.7, 0.001)}))",), ("POLYGON EMPTY",)], "wkt string"
    )
    got = [r["a"] for r in df.select(shape_area(parse_wkt("wkt")).alias("a")).collect()]
    want = cell_area(-74.0, 40.6, 0.003) - cell_area(-73.999, 40.601, 0.001) + cell_area(-73.9, 40.7, 0.001)
    assert got[0] == pytest.approx(want, rel=1e-6)
    assert got[1] == 0.0


def test_wkt_round_trip(spark):
    text = f"MULTIPOLYGON (({square(-74.0, 40.6, 0.003)}, {square(-73.999, 40.601, 0.001)}), ({square(-73.9, 40.7, 0.001)}))"
    df = spark.createDataFrame([(text,)], "wkt string").select(parse_wkt("wkt").alias("g"))
    back = df.select(parse_wkt(shape_to_wkt("g")).alias("h"), "g").first()

    def flat(g):
        return np.array([p for poly in g for ring in poly for p in ring])

    assert [[len(r) for r in poly] for poly in back["h"]] == [[len(r) for r in poly] for poly in back["g"]]
    assert np.allclose(flat(back["h"]), flat(back["g"]), atol=1e-9)


def planar_area(polys):
    total = 0.0
    for poly in polys:
        for k, r in enumerate(poly):
            x, y = r[:, 0] + 74.0, r[:, 1] - 40.6
            a = 0.5 * abs(np.sum(x[:-1] * y[1:] - x[1:] * y[:-1]))
            total += a if k == 0 else -a
    return total


def rect_union_area(rects):
    """Exact area of a union of axis-aligned rectangles by coordinate compression."""
    xs = sorted({v for r in rects for v in (r[0], r[2])})
    ys = sorted({v for r in rects for v in (r[1], r[3])})
    total = 0.0
    for i in range(len(xs) - 1):
        for j in range(len(ys) - 1):
            cx, cy = (xs[i] + xs[i + 1]) / 2, (ys[j] + ys[j + 1]) / 2
            if any(r[0] < cx < r[2] and r[1] < cy < r[3] for r in rects):
                total += (xs[i + 1] - xs[i]) * (ys[j + 1] - ys[j])
    return total


def rect_ring(r):
    x0, y0, x1, y1 = r
    return np.array([[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]], float)


rect = st.tuples(st.integers(0, 20), st.integers(0, 20), st.integers(1, 8), st.integers(1, 8)).map(
    lambda t: (t[0], t[1], t[0] + t[2], t[1] + t[3])
)


@settings(max_examples=60, deadline=None)
@given(st.lists(rect, min_size=1, max_size=8))
def test_union_area_equals_brute_force(rects):
    scale = 1e-4
    parts = [[rect_ring(r) * scale + np.array([-74.0, 40.6])] for r in rects]
    got = planar_area(union_parts(parts)) / scale**2
    assert got == pytest.approx(rect_union_area(rects), abs=1e-6)


@settings(max_examples=40, deadline=None)
@given(st.lists(rect, min_size=1, max_size=6), st.randoms())
def test_union_is_order_independent_and_idempotent(rects, rnd):
    scale = 1e-4
    parts = [[rect_ring(r) * scale + np.array([-74.0, 40.6])] for r in rects]
    shuffled = parts[:]
    rnd.shuffle(shuffled)
    a = planar_area(union_parts(parts))
    assert planar_area(union_parts(shuffled)) == pytest.approx(a, rel=1e-9)
    again = union_parts([[ring for ring in poly] for poly in union_parts(parts)])
    assert planar_area(again) == pytest.approx(a, rel=1e-9)
    biggest = max((r[2] - r[0]) * (r[3] - r[1]) for r in rects) * scale**2
    total = sum((r[2] - r[0]) * (r[3] - r[1]) for r in rects) * scale**2
    assert biggest * (1 - 1e-9) <= a <= total * (1 + 1e-9)


def test_repair_bow_tie_gives_two_triangles(spark):
    df = spark.createDataFrame([("POLYGON ((0 0, 0.002 0.002, 0.002 0, 0 0.002, 0 0))",)], "wkt string")
    g = df.select(repair_shape(parse_wkt("wkt")).alias("g")).first()["g"]
    assert len(g) == 2


def test_dissolve_counts_overlaps_once_and_gives_null_for_all_null_groups(spark):
    rows = [
        ("a", f"POLYGON ({square(-74.0, 40.6, 0.002)})"),
        ("a", f"POLYGON ({square(-73.999, 40.601, 0.002)})"),
        ("b", None),
        ("c", f"POLYGON ({square(-73.9, 40.7, 0.001)})"),
    ]
    df = spark.createDataFrame(rows, "k string, wkt string").select("k", parse_wkt("wkt").alias("g"))
    out = {r["k"]: r["a"] for r in dissolve(df, ["k"], "g", "u").select("k", shape_area("u").alias("a")).collect()}
    assert set(out) == {"a", "b", "c"} and out["b"] is None
    # Two 2x2 squares overlapping in a 1x1 corner: 7 unit cells of 0.001 degrees (planar check).
    assert out["a"] == pytest.approx(7 * cell_area(-74.0, 40.6, 0.001), rel=1e-3)


def test_lot_unions_on_landed_tables_match_rectangle_brute_force(spark, sf001):
    from zoneweave import jobs

    geoms = jobs._lot_geometries(spark, sf001).where(F.col("shape").isNotNull())
    top = (
        geoms.groupBy("project_id", "pluto_version").count().orderBy(F.desc("count"), "project_id").limit(3).collect()
    )
    for row in top:
        group = geoms.where((F.col("project_id") == row["project_id"]) & (F.col("pluto_version") == row["pluto_version"]))
        shapes = [r["shape"] for r in group.select("shape").collect()]
        rects = []
        for shape in shapes:
            pts = np.array([p for poly in shape for ring in poly for p in ring])
            rects.append((pts[:, 0].min(), pts[:, 1].min(), pts[:, 0].max(), pts[:, 1].max()))
            box = rects[-1]
            ring_area = planar_area([[np.array(shape[0][0])]])
            box_area = (box[2] - box[0]) * (box[3] - box[1])
            assert len(shape) == 1 and ring_area == pytest.approx(box_area, rel=1e-6), "parcels here are rectangles"
        parts = [[np.array(ring) for ring in poly] for shape in shapes for poly in shape]
        assert planar_area(union_parts(parts)) == pytest.approx(rect_union_area(rects), rel=1e-7)


def spherical_area(polys):
    total = 0.0
    for poly in polys:
        for k, r in enumerate(poly):
            lon = np.radians(r[:, 0])
            t = np.tan(np.radians(r[:, 1]) / 2)
            e = 2 * np.arctan2(np.tan((lon[1:] - lon[:-1]) / 2) * (t[:-1] + t[1:]), 1 + t[:-1] * t[1:])
            a = abs(e.sum()) * R * R
            total += a if k == 0 else -a
    return total


def test_staged_dissolve_equals_one_overlay_per_group(spark, sf001):
    from zoneweave import jobs

    geoms = jobs._lot_geometries(spark, sf001).where(F.col("shape").isNotNull())
    groups = geoms.groupBy("project_id", "pluto_version").agg(F.collect_list("shape").alias("s")).collect()
    rolled = {(r.project_id, r.pluto_version): r.lots_union_area
              for r in jobs.project_lot_rollup_table(spark, sf001).collect()}
    assert groups
    for g in groups:
        parts = [[np.array(ring) for ring in poly] for shape in g.s for poly in shape]
        want = spherical_area(union_parts(parts))
        assert rolled[(g.project_id, g.pluto_version)] == pytest.approx(want, rel=1e-9)


@pytest.mark.parametrize("table", ["parcel_releases", "zoning_amendments"])
def test_single_expression_and_staged_parsing_agree(spark, sf001, table):
    from zoneweave.functions.geometry import with_shape

    df = spark.read.parquet(f"{sf001}/{table}.parquet").select("wkt")
    both = with_shape(df, "wkt", "staged").withColumn("single", parse_wkt("wkt"))
    differing = both.where(~F.col("staged").eqNullSafe(F.col("single")))
    assert differing.count() == 0
    assert both.where(F.col("staged").isNotNull()).count() > 0


def test_shapes_with_text_after_their_end_are_unreadable(spark):
    from zoneweave.functions.geometry import parse_wkt, with_shape

    ring = "((0 0, 0 1, 1 1, 0 0))"
    texts = [f"POLYGON {ring}, {ring}", f"POLYGON {ring})", "MULTIPOLYGON ()", f"POLYGON ({ring}", f"POLYGON {ring}", "POLYGON EMPTY"]
    df = spark.createDataFrame([(t,) for t in texts], "wkt string")
    got = {r.wkt: (r.shape is not None, r.other is not None) for r in with_shape(df, "wkt").withColumn("other", parse_wkt("wkt")).collect()}
    assert [got[t] for t in texts] == [(False, False)] * 4 + [(True, True)] * 2


def test_separate_lots_are_merged_without_an_overlay():
    import time

    import numpy as np

    from zoneweave.operators.dissolve import _merge_valid

    square = np.array([[0, 0], [0, 1], [1, 1], [1, 0], [0, 0]]) * 1e-4
    lots = [[square + np.array([i, j]) * 2e-4] for i in range(200) for j in range(160)]
    began = time.perf_counter()
    assert len(_merge_valid(lots)) == 32_000
    assert time.perf_counter() - began < 10
    touching = [[square], [square + np.array([1e-4, 0])], [square + np.array([1, 0])]]
    assert len(_merge_valid(touching)) == 2


def test_reading_a_padded_outline_takes_no_longer_than_its_length(spark):
    """Fixed-width exports pad their texts."""
    padding = " " * 300_000
    text = f"POLYGON ((0 0, 1 0,{padding}1 1, 0 0)){padding}"
    start = time.monotonic()
    row = with_shape(spark.createDataFrame([(text,)], "wkt string"), "wkt").first()
    assert row.shape == [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]
    assert time.monotonic() - start < 20
