"""Lot drift, ordered exports, detected types and the environmental review list on rows built here."""

import csv
import datetime
from glob import glob

from tests.compare import rows_of_spark
from zoneweave import jobs
from zoneweave.operators.lot_drift import dated_changes, lot_applications, trace_lots
from zoneweave.operators.records import number_rows, order_output
from zoneweave.plans.map_reports import environmental_review_lots, reviewed_projects
from zoneweave.plans.project_map import map_projects
from zoneweave.session import shared_dir
from zoneweave.sources.warehouse import detect_types
from zoneweave.specs import MAP_PROJECT_COLUMNS, PROJECT_COLUMNS, PROJECT_DATE_COLUMNS


def test_lot_is_followed_through_splits_returns_and_its_end(spark, tmp_path):
    seed = spark.createDataFrame([(2005, "05"), (2006, "06"), (2007, "07"), (2008, "08")],
                                 "year int, primary_pluto_version string")
    changes = spark.createDataFrame(
        [("05", "A", "X"),  # not after the lot's own year
         ("06", "A", "A"), ("06", "A", "B"), ("06", "A", "B"),  # split, loaded twice
         ("06", "B", "C"),  # held before 2006 by nobody
         ("07", "B", "A"), ("08", "A", None), ("99", "A", "Z"), ("08", None, "Q")],
        "pluto_version string, old_bbl string, new_bbl string")
    lots = spark.createDataFrame([("p", "A", "05", 2005), ("q", "N", "05", 2005)],
                                 "project_id string, project_bbl string, pluto_version string, year int")
    moves = trace_lots(lots, dated_changes(changes, seed), str(tmp_path / "drift"))
    found = {(r.moved_in, r.from_bbl, r.to_bbl) for r in moves.collect()}
    assert found == {("06", "A", "B"), ("07", "B", "A"), ("08", "A", None)}
    assert moves.count() == 3


def test_projects_are_listed_under_the_present_keys_of_their_lots(spark, tmp_path):
    seed = spark.createDataFrame([(2005, "05"), (2006, "06"), (2007, "07")], "year int, primary_pluto_version string")
    changes = spark.createDataFrame(
        [("06", "A", "A"), ("06", "A", "B"),  # split
         ("07", "B", "C"), ("07", "D", "C"),  # merged into one
         ("07", "E", None), ("05", "F", "G"), ("06", "G", "F")],
        "pluto_version string, old_bbl string, new_bbl string")
    lots = spark.createDataFrame(
        [("p", "A", "05", 2005), ("p", "D", "05", 2005), ("q", "E", "06", 2006), ("q", "N", "06", 2006),
         ("r", "A", None, 2030), ("r", "B", None, None), ("s", "F", "05", 2005), ("s", "G", "05", 2005)],
        "project_id string, project_bbl string, pluto_version string, year int")
    found = lot_applications(lots, dated_changes(changes, seed), str(tmp_path / "history")).collect()
    assert {tuple(r) for r in found} == {
        ("A", "p", "A"), ("C", "p", "A|D"), (None, "q", "E"), ("N", "q", "N"),
        ("A", "r", "A"), ("B", "r", "B"), ("F", "s", "F|G"),
    }
    assert len(found) == 7


def test_rows_are_numbered_in_order_over_many_partitions(spark, tmp_path):
    rows = spark.range(1000).selectExpr("if(id % 50 = 0, null, (id * 7919) % 1000) AS v").repartition(7)
    numbered = number_rows(order_output(rows, [("v", False)]), str(tmp_path / "rows")).orderBy("position").collect()
    assert [r.position for r in numbered] == list(range(1000))
    values = [-1 if r.v is None else r.v for r in numbered]
    assert values == sorted(values)
    empty = number_rows(order_output(rows.where("v < 0"), [("v", False)]), str(tmp_path / "none"))
    assert empty.count() == 0


def test_types_are_those_that_every_value_fits(spark):
    columns = {
        "flag": (["true", "FALSE", None], "boolean"),
        "whole": (["1", "-20", None], "bigint"),
        "long": (["1", "99999999999999999999", None], "double"),
        "part": (["1", "2.5", None], "double"),
        "day": (["2020-02-29", "2021-01-01", None], "date"),
        "no_day": (["2020-02-29", "2021-02-29", None], "string"),
        "moment": (["2020-01-01T10:00:00.000000Z", "2020-01-01 10:00:00+05:00", None], "timestamp"),
        "spaced": (["1", " 2", None], "string"),
        "line_end": (["1", "2\n", None], "string"),
        "mixed": (["1", "true", None], "string"),
        "none": ([None, None, None], "string"),
    }
    schema = ", ".join(f"`{name}` string" for name in columns)
    texts = spark.createDataFrame(list(zip(*[values for values, _ in columns.values()])), schema)
    for (name, kind, count), (values, expected) in zip(detect_types(texts), columns.values()):
        assert (name, kind, count) == (name, expected, sum(v is not None for v in values))


def test_only_completed_reviews_are_listed_with_blocks_and_area(spark):
    kept = {
        "public_status": "Completed", "ceqr_number": "12X", "ceqr_type": None, "applicant_type": "Private",
        "project_status": "Active", "certified_referred": datetime.date(2011, 2, 1), "ulurp_numbers": "a1; A1;b2;zz",
    }
    cases = {
        "lots": {}, "bare": {"ulurp_numbers": None}, "early": {"certified_referred": datetime.date(2011, 1, 31)},
        "blank": {"ceqr_number": " \t"}, "type2": {"ceqr_type": "Type II"}, "closed": {"project_status": "Record Closed"},
        "office": {"applicant_type": "Planning Office"}, "open": {"public_status": None},
    }
    names = [out for _, out in PROJECT_COLUMNS]
    schema = ", ".join(f"{c} {'date' if c in PROJECT_DATE_COLUMNS else 'string'}" for c in names)
    rows = [tuple(({**kept, "crm_project_id": key} | other).get(c) for c in names) for key, other in cases.items()]
    projects = map_projects(spark.createDataFrame(rows, schema))
    assert len(projects.columns) == len(MAP_PROJECT_COLUMNS)
    lots = spark.createDataFrame(
        [("lots", "1000010001"), ("lots", "1000010002"), ("lots", "1000020001"), ("early", "1000010001")],
        "project_id string, project_bbl string")
    merged = spark.createDataFrame(
        [("A1", 5.0), ("B2", 2.0), ("ZZ", None)], "ulurp_number string, amendment_area double"
    ).selectExpr("*", "'' AS tracking_number", "'' AS project_name", "'' AS shape")
    listed = environmental_review_lots(reviewed_projects(projects), lots, merged)
    assert rows_of_spark(listed.select("project_id", "project_bbl", "block_count", "rezoned_area")) == [
        ("bare", None, 0, None), ("lots", "1000010001", 2, 7.0), ("lots", "1000010002", 2, 7.0),
        ("lots", "1000020001", 2, 7.0),
    ]


def test_ordered_export_writes_files_in_order(spark, odd):
    found = jobs.ordered_map_export(spark, odd).where("table_name = 'project_lot_links'").orderBy("position").collect()
    assert [r.position for r in found] == list(range(len(found)))
    links = jobs.project_lot_link_table(spark, odd).select("project_id", "project_bbl").collect()
    ordered = sorted(links, key=lambda r: (r[1] is not None, r[1] or ""))
    ordered = sorted(ordered, key=lambda r: (r[0] is not None, r[0] or ""), reverse=True)
    assert [(r.project_id, r.item) for r in found] == [tuple(r) for r in ordered]
    written = []
    for file in sorted(glob(f"{shared_dir(spark)}/zoneweave/map-export-*/csv/project_lot_links/part-*.csv")):
        with open(file, encoding="utf-8", newline="") as lines:
            written += [(row["project_id"] or None, row["project_bbl"] or None) for row in csv.DictReader(lines)]
    assert written == [tuple(r) for r in ordered]
