import datetime
import tempfile


from zoneweave.operators.current_table import CurrentTable
from zoneweave.operators.records import current_records
from zoneweave.sources.generations import new_generation
from zoneweave.sources.snapshots import publish_latest, read_snapshot, write_snapshot

TRICKY = [
    ("a", 'say "hi", then\nleave', "  edge spaces  ", "", datetime.date(2020, 1, 2)),
    ("b", None, "ünïcödé – ✓", None, None),
    ("c", "back\\slash", "", "x", datetime.date(1999, 12, 31)),
]
SCHEMA = "k string, t string, u string, e string, d date"


def test_snapshots_replace_only_their_version(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    one = spark.createDataFrame([("x",)], "v string")
    two = spark.createDataFrame([("y",), ("z",)], "v string")
    write_snapshot(one, root, "dcp_projects", "05d", "internal")
    write_snapshot(two, root, "dcp_projects", "06d", "internal")
    write_snapshot(two, root, "dcp_projects", "05d", "internal")
    got = read_snapshot(spark, root, "dcp_projects", "05d", "internal", one.schema)
    assert sorted(r.v for r in got.collect()) == ["y", "z"]
    assert {r.version for r in got.collect()} == {"05d"}
    assert read_snapshot(spark, root, "dcp_projects", "06d", "internal", one.schema).count() == 2
    publish_latest(one, root, "dcp_projects", "07a")
    assert read_snapshot(spark, root, "dcp_projects", "latest", "visible", one.schema).count() == 1
    write_snapshot(two.limit(0), root, "dcp_projects", "05d", "internal")
    assert read_snapshot(spark, root, "dcp_projects", "05d", "internal", one.schema).count() == 0
    publish_latest(one.limit(0), root, "dcp_projects", "07b")
    assert read_snapshot(spark, root, "dcp_projects", "latest", "visible", one.schema).count() == 0
    assert read_snapshot(spark, root, "dcp_projects", "07a", "visible", one.schema).count() == 1


def test_half_written_merge_is_never_read(spark):
    table = CurrentTable(tempfile.mkdtemp(prefix="current-") + "/t", key="k", version="v", spark=spark)
    table.merge(spark.createDataFrame([(1, 1), (2, 1)], "k int, v int"))
    # A merge that stopped after storing one of its rows.
    spark.createDataFrame([(1, 2)], "k int, v int").write.parquet(new_generation(table.path))
    table.merge(spark.createDataFrame([(3, 1)], "k int, v int"))
    assert sorted(r.k for r in table.read().collect()) == [1, 2, 3]


def test_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = CurrentTable(str(tmp_path / "t"), key="k", version="v", spark=spark, buckets=8)
    table.merge(spark.createDataFrame([(k, 1) for k in range(100)], "k int, v int"))
    before = set(table.read().inputFiles())
    # The number of buckets stays as it was when the table was made.
    again = CurrentTable(table.path, key="k", version="v", spark=spark, buckets=3)
    again.merge(spark.createDataFrame([(7, 2), (7, 0)], "k int, v int"))
    assert len(before - set(table.read().inputFiles())) == 1
    assert sorted(map(tuple, table.read().collect())) == sorted((k, 2 if k == 7 else 1) for k in range(100))


def test_merging_nothing_into_a_new_table_leaves_it_empty(spark, tmp_path):
    table = CurrentTable(str(tmp_path / "t"), key="k", version="v", spark=spark)
    assert table.read() is None
    table.merge(spark.createDataFrame([], "k int, v int"))
    assert table.read().columns == ["k", "v"] and table.read().isEmpty()
    table.merge(spark.createDataFrame([(None, 1), (1, None)], "k int, v int"))
    assert {tuple(r) for r in table.read().collect()} == {(None, 1), (1, None)}


def test_upsert_is_order_free_and_idempotent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/crm_projects.parquet")
    whole = sorted(current_records(raw).collect())
    splits = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    table = CurrentTable(tempfile.mkdtemp(prefix="current-") + "/t", spark=spark)
    for part in reversed(splits):
        table.merge(part)
    table.merge(splits[0])
    assert sorted(table.read().collect()) == whole
