"""The archive of all landed records: its column history, and old records under new columns."""

import datetime

import pytest

from zoneweave.session import materialize
from zoneweave.sources.entity_archive import EntityArchive, schema_history

SCHEMA = ("entity string, extract_id string, page_no bigint, landed_at timestamp, position int, "
          "record map<string,string>")


def delivery(spark, minute, *records, page=0):
    at = datetime.datetime(2024, 7, 1, 0, minute)
    return spark.createDataFrame([("e", f"r{minute}", page, at, i, r) for i, r in enumerate(records)], SCHEMA)


def history(archive):
    return {(r.field, r.extract_id, r.data_type) for r in schema_history(archive.facts()).collect()}


def test_columns_appear_and_widen_without_rewriting_records(spark, tmp_path):
    archive = EntityArchive(spark, str(tmp_path / "archive"))
    archive.add(delivery(spark, 1, {"n": "007", "flag": "TRUE", "day": "2024-02-29", "none": None}, {"n": "5"}))
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "archive").rglob("*.parquet")}
    first = archive.read("e")
    assert dict(first.select("record.*").dtypes) == {"n": "bigint", "flag": "boolean", "day": "date", "none": "string"}

    archive.add(
        delivery(spark, 2, {"n": "1.5", "N": "x", "a.b": "1"})
        .unionByName(delivery(spark, 3, {"flag": "", "day": "2024-02-30", "none": "3"}))
        .unionByName(delivery(spark, 4, {}))
    )
    assert history(archive) == {
        ("n", "r1", "bigint"), ("n", "r2", "double"), ("N", "r2", "string"), ("a.b", "r2", "bigint"),
        ("flag", "r1", "boolean"), ("flag", "r3", "string"), ("day", "r1", "date"), ("day", "r3", "string"),
        ("none", "r1", None), ("none", "r3", "bigint"),
    }
    assert all(p.stat().st_mtime_ns == at for p, at in files.items())
    rows = {(r.extract_id, r.position): r.record.asDict() for r in archive.read("e").collect()}
    empty = {"N": None, "a.b": None, "day": None, "flag": None, "n_2": None, "none": None}
    assert rows == {
        ("r1", 0): empty | {"n_2": 7.0, "flag": "TRUE", "day": "2024-02-29"},
        ("r1", 1): empty | {"n_2": 5.0},
        ("r2", 0): empty | {"n_2": 1.5, "N": "x", "a.b": 1},
        ("r3", 0): empty | {"flag": "", "day": "2024-02-30", "none": 3},
        ("r4", 0): empty,
    }


def test_order_of_arrival_does_not_matter(spark, tmp_path):
    parts = [delivery(spark, 1, {"n": "1"}), delivery(spark, 2, {"n": "x"}), delivery(spark, 3, {"n": "2.5", "m": None})]
    found = []
    for name, order in (("forth", parts), ("back", parts[::-1])):
        archive = EntityArchive(spark, str(tmp_path / name))
        for part in order:
            archive.add(part)
        found.append((history(archive), {(r.extract_id, r.record.n) for r in archive.read("e").collect()}))
    assert found[0] == found[1] == (
        {("n", "r1", "bigint"), ("n", "r2", "string"), ("m", "r3", None)}, {("r1", "1"), ("r2", "x"), ("r3", "2.5")}
    )


def test_only_missing_pages_are_added(spark, tmp_path):
    archive = EntityArchive(spark, str(tmp_path / "archive"))
    both = delivery(spark, 1, {"n": "1"}).unionByName(delivery(spark, 1, {"n": "2"}, page=1))
    archive.add(archive.missing(both.where("page_no = 0")))
    archive.add(archive.missing(both))
    archive.add(archive.missing(both))
    assert sorted(r.record.n for r in archive.read("e").collect()) == [1, 2]
    with pytest.raises(ValueError):
        archive.read("unknown")


def test_storing_records_starts_no_python_workers(spark, tmp_path, monkeypatch):
    records = materialize(delivery(spark, 1, {"n": "1"}, {"m": "x"}), str(tmp_path / "records"))
    archive = EntityArchive(spark, str(tmp_path / "archive"))
    monkeypatch.setattr(spark.sparkContext, "pythonExec", str(tmp_path / "no-python"))
    archive.add(records)
    assert history(archive) == {("n", "r1", "bigint"), ("m", "r1", "string")}
