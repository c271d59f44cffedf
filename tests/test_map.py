import datetime

import pytest
from pyspark.sql import functions as F

from zoneweave.operators.quality import Check, run_checks
from zoneweave.plans import project_map as pm


def sq(x, y, s=0.001):
    return f"POLYGON (({x} {y}, {x + s} {y}, {x + s} {y + s}, {x} {y + s}, {x} {y}))"


def test_merge_amendments_groups_sorts_and_dissolves(spark):
    rows = [
        ("Name B", "t2", "c100zmk", sq(-74.0, 40.6)),
        ("Name A", "T1", "C100ZMK", sq(-74.0, 40.6)),
        (None, None, "C100ZMK", None),
        ("Other", "t9", " C200ZMK", sq(-73.9, 40.6)),
        ("Nulls", "t8", None, sq(-73.8, 40.6)),
        ("Nulls2", "t7", None, None),
    ]
    raw = spark.createDataFrame(rows, "project_na string, trackingno string, ulurpno string, wkt string")
    got = {r.ulurp_number: r for r in pm.merge_amendments(raw).collect()}
    a = got["C100ZMK"]
    assert (a.tracking_number, a.project_name, a.row_count) == ("T1|T2", "Name A|Name B", 3)
    b = got[None]
    assert (b.tracking_number, b.project_name, b.row_count) == ("T7|T8", "Nulls|Nulls2", 2)
    assert a.amendment_area == pytest.approx(got[" C200ZMK"].amendment_area, rel=1e-3)
    ulurps = spark.createDataFrame([("p1", "C100ZMK"), ("p1", "C100ZMK"), ("p2", "C200ZMK"), ("p3", "")],
                                   "project_id string, ulurp_number string")
    matches = pm.project_amendments(ulurps, pm.merge_amendments(raw)).collect()
    listed = pm.listed_amendments(raw, ulurps)
    assert {r.ulurpno.upper() for r in listed.collect()} == {r.ulurp_number for r in matches}
    assert pm.project_amendments(ulurps, pm.merge_amendments(listed)).collect() == matches
    assert sorted(r.project_id for r in matches) == ["p1", "p1"]


def mart_rows(spark, rows):
    schema = "project_certified_referred_year int, pluto_version string, project_bbls string, wkt string"
    # As in a built mart, a row has a geometry source exactly when it has a shape.
    source = F.when(F.col("wkt").isNotNull(), F.when(F.col("project_bbls").isNull(), "zoning map amendment")
                    .otherwise("pluto bbls"))
    return spark.createDataFrame(rows, schema).withColumn("geometry_source", source)


def test_coverage_summary_arithmetic(spark):
    rows = (
        [(2019, "19v2", "1", "W")] * 5 + [(2019, "19v2", None, None)] * 2 + [(2019, "19v2", "1", None)]
        # a project with an amendment but no lots: b - a goes negative
        + [(2020, "20v5", None, "W")] * 2 + [(2020, "20v5", "1", "W")]
        # every row lacks lots: the last percentage has no divisor
        + [(None, None, None, None)] * 3
        # 1/8 = 12.5%, and 1/16 * 100 = 6.25 exactly
        + [(2021, "21v2", None, None)] + [(2021, "21v2", "1", "W")] * 7
    )
    got = {(r.project_certified_referred_year, r.pluto_version): r for r in pm.lot_coverage_summary(mart_rows(spark, rows)).collect()}
    a = got[(2019, "19v2")]
    assert (a.project_count, a.projects_with_no_bbl, a.projects_with_no_geometry, a.projects_with_bbl_and_no_geometry) == (8, 2, 3, 1)
    assert (a.percent_projects_with_no_bbl, a.percent_projects_with_no_geometry, a.percent_projects_with_bbl_and_no_geometry) == (25.0, 37.5, 16.67)
    b = got[(2020, "20v5")]
    assert b.projects_with_bbl_and_no_geometry == -2
    assert b.percent_projects_with_bbl_and_no_geometry == -200.0
    c = got[(None, None)]
    assert c.percent_projects_with_bbl_and_no_geometry is None and c.percent_projects_with_no_bbl == 100.0
    assert got[(2021, "21v2")].percent_projects_with_no_bbl == 12.5


def test_percent_rounds_halves_away_from_zero_on_exact_quotient(spark):
    # 1/8 of a percent step: 100 * 1 / 800 = 0.125 -> 0.13; -0.125 -> -0.13.
    df = spark.createDataFrame([(1, 800), (-1, 800), (1, 3), (2, 3)], "n bigint, d bigint")
    got = [r.p for r in df.select(pm._round_percent("n", "d").alias("p")).collect()]
    assert got == [0.13, -0.13, 33.33, 66.67]


def test_mart_has_one_row_per_matched_amendment(spark):
    projects = spark.createDataFrame(
        [(f"2020K000{i}", f"g{i}", f"P{i}", datetime.date(2020, 3, 1), 2020) for i in range(3)],
        "dcp_name string, project_id string, project_name string, project_certified_referred_date date, project_certified_referred_year int",
    )
    for c in pm.MART_COLUMNS[5:19]:
        projects = projects.withColumn(c, F.lit(None).cast("string"))
    rollup = spark.createDataFrame([("g0", "20v5", "1000010001", 10.0)], "project_id string, pluto_version string, project_bbls string, bbl_areas_sum double")
    rollup = rollup.withColumn("lots_shape", F.array(F.array(F.array(
        F.array(F.lit(-74.0), F.lit(40.6)), F.array(F.lit(-73.999), F.lit(40.6)),
        F.array(F.lit(-73.999), F.lit(40.601)), F.array(F.lit(-74.0), F.lit(40.6))))))
    matches = spark.createDataFrame([("g1", "A", "T", "N", 1.0), ("g1", "B", "T", "N", 1.0)],
                                    "project_id string, ulurp_number string, tracking_number string, project_name string, amendment_area double")
    matches = matches.withColumn("shape", F.lit(None).cast("array<array<array<array<double>>>>"))
    mart = pm.build_mart(projects, rollup, matches)
    assert mart.columns == pm.MART_COLUMNS
    got = sorted((r.project_id, r.geometry_source, r.map_amendment_ulurp_numner) for r in mart.collect())
    assert got == [("g0", "pluto bbls", None), ("g1", None, "A"), ("g1", None, "B"), ("g2", None, None)]
    assert pm.repeated_projects(mart).collect()[0].row_count == 2


def test_checks_report_violations(spark, tmp_path):
    t = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 3)], "k string, v int")
    checks = [
        Check("not_null", "t", ("k",)),
        Check("unique", "t", ("k",)),
        Check("unique_combination", "t", ("k", "v")),
        Check("unique", "t", ("v",)),
    ]
    got = {r.check_name: (r.failing_rows, r.passed) for r in run_checks(spark, {"t": t}, checks, str(tmp_path)).collect()}
    assert got == {
        "not_null:t:k": (2, False),
        "unique:t:k": (1, False),
        "unique_combination:t:k,v": (1, False),
        "unique:t:v": (1, False),
    }
    assert spark.read.parquet(str(tmp_path / "not_null__t__k")).count() == 2


def test_map_build_stores_mart_and_passes_row_level_expectations(spark, sf001):
    from zoneweave import jobs

    mart = jobs.project_map_build(spark, sf001)
    assert mart.columns == pm.MART_COLUMNS
    projects = jobs.map_project_table(spark, sf001).count()
    matched = jobs.project_amendment_match_table(spark, sf001).select("project_id").distinct().count()
    rows = mart.count()
    assert rows == projects + jobs.project_amendment_match_table(spark, sf001).count() - matched
    bad = mart.where(
        (F.col("geometry_source") == "zoning map amendment") & ~F.col("has_map_amendment_geometry")
        | (F.col("wkt").isNull() != F.col("geometry_source").isNull())
    )
    assert bad.count() == 0
