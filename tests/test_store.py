"""Results stored by several writers at once, and exports that follow their tables."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from zoneweave import jobs
from zoneweave.operators.current_table import CurrentTable
from zoneweave.sources.generations import CommitConflict, create_if_absent, last_commit, make_current, new_generation
from zoneweave.sources.snapshots import LATEST, publish_latest, read_snapshot


def at_once(task, items):
    with ThreadPoolExecutor(len(items)) as pool:
        return list(pool.map(task, items))


def test_a_name_is_given_once(spark, tmp_path):
    made = at_once(lambda i: create_if_absent(spark, f"{tmp_path}/entry.json", str(i)), range(16))
    assert made.count(True) == 1
    assert (tmp_path / "entry.json").read_text() == str(made.index(True))
    assert not [name for name in tmp_path.iterdir() if name.name.endswith(".draft")]


def test_simultaneous_merges_all_survive(spark, tmp_path):
    table = CurrentTable(f"{tmp_path}/t", key="k", version="v", spark=spark, buckets=2)
    at_once(lambda i: table.merge(spark.createDataFrame([(i, 1), (99, i)], "k int, v int")), range(5))
    assert {tuple(row) for row in table.read().collect()} == {*((i, 1) for i in range(5)), (99, 4)}


def test_a_result_built_on_an_old_commit_is_refused(spark, tmp_path):
    before = last_commit(spark, f"{tmp_path}/r")
    assert make_current(spark, f"{tmp_path}/r", new_generation(f"{tmp_path}/r"), after=before)
    with pytest.raises(CommitConflict):
        make_current(spark, f"{tmp_path}/r", new_generation(f"{tmp_path}/r"), after=before)


def test_simultaneous_publications_leave_whole_versions(spark, tmp_path):
    """Two writers of each version; ``latest`` shows the greatest one whoever ends last."""
    def publish(item):
        version, writer = item
        publish_latest(spark.range(50).selectExpr(f"{writer} AS writer", f"'{version}' AS of"), str(tmp_path), "projects", version)

    at_once(publish, [(version, writer) for version in ("2003", "2001", "2002") for writer in (1, 2)])
    schema = spark.range(1).selectExpr("1 AS writer", "'' AS of").schema
    for version, of in [("2001", "2001"), ("2002", "2002"), ("2003", "2003"), (LATEST, "2003")]:
        rows = read_snapshot(spark, str(tmp_path), "projects", version, "visible", schema).collect()
        assert len(rows) == 50 and len({row.writer for row in rows}) == 1 and {row.of for row in rows} == {of}


def test_lot_export_follows_the_projects(spark, sf001, tmp_path):
    for name in ("crm_projects", "option_feeds", "project_expansions", "crm_project_lots"):
        shutil.copyfile(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    tables, store = str(tmp_path), str(tmp_path / "store")
    before = jobs.project_lot_open_data_export(spark, tables, store).count()
    projects = spark.read.parquet(f"{sf001}/crm_projects.parquet").where("hash(dcp_projectid) % 2 = 0").toPandas()
    projects.to_parquet(tmp_path / "crm_projects.parquet")
    after = jobs.project_lot_open_data_export(spark, tables, store).count()
    assert 0 < after < before
    assert after == jobs.staged_project_lots(spark, tables).count()


def test_page_stream_resumes(spark, sf001, tmp_path):
    pages = spark.read.parquet(f"{sf001}/crm_pages.parquet").repartition(4).persist()
    source, store = f"{tmp_path}/crm_pages.parquet", str(tmp_path / "store")
    pages.where("page_no = 0").write.parquet(source)
    first = jobs.streaming_page_landing(spark, str(tmp_path), store).count()
    pages.where("page_no > 0").write.mode("append").parquet(source)
    both = jobs.streaming_page_landing(spark, str(tmp_path), store)
    assert first < both.count() == jobs.crm_extract_landing(spark, str(tmp_path), store).count()
    assert jobs.streaming_page_landing(spark, str(tmp_path), store).count() == both.count()
