import json
import os

from pyspark.sql import functions as F

from zoneweave import jobs
from zoneweave.operators.parcels import load_version_seed, union_keyed_releases, union_legacy_releases
from zoneweave.operators.records import order_output, sample_rows
from zoneweave.sources.tables import append_table, replace_table, scan_table


def test_seed_keeps_release_names_as_text(spark, tmp_path):
    path = tmp_path / "seed.csv"
    path.write_text("year,primary_pluto_version,has_bbl,has_wkt_geometry\n2005,05d,true,true\n2004,04b,false,true\n2010,10v2,true,false\n")
    seed = load_version_seed(spark, str(path))
    assert [r.primary_pluto_version for r in seed.orderBy("year").collect()] == ["04b", "05d", "10v2"]
    parcels = spark.createDataFrame(
        [(v, "1", "1", "1", "1", None) for v in ("05d", "04b", "10v2", "99z")],
        "pluto_version string, bbl string, borocode string, block string, lot string, wkt string",
    )
    assert [r.pluto_version for r in union_keyed_releases(parcels, seed).collect()] == ["05d"]
    assert [r.pluto_version for r in union_legacy_releases(parcels, seed).collect()] == ["04b"]


def test_sample_is_reproducible_under_any_partitioning(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "crm_projects.parquet"))
    picks = [sorted(r.dcp_projectid for r in sample_rows(raw.repartition(k), 10, 7, "dcp_projectid").collect())
             for k in (1, 4, 9)]
    assert picks[0] == picks[1] == picks[2] and len(set(picks[0])) == 10
    everything = jobs.trial_project_sample(spark, sf001, n=10**6)
    assert everything.count() == everything.select("dcp_projectid").distinct().count()


def test_order_output_puts_nulls_first_ascending(spark):
    df = spark.createDataFrame([("b", 2), (None, 1), ("a", None)], "k string, v int")
    assert [r.k for r in order_output(df, [("k", False)]).collect()] == [None, "a", "b"]
    assert [r.v for r in order_output(df, [("v", True)]).collect()] == [2, 1, None]


def test_append_replace_and_scan(spark, tmp_path):
    target = str(tmp_path / "t")
    append_table(spark.createDataFrame([(1,)], "x int"), target)
    append_table(spark.createDataFrame([(2,)], "x int"), target)
    assert scan_table(spark, target).count() == 2
    assert scan_table(spark, target, "x > 1").count() == 1
    replace_table(spark.createDataFrame([(3,)], "x int"), target)
    assert [r.x for r in scan_table(spark, target).collect()] == [3]


def test_lot_staging_accepts_a_key_expression(spark):
    from zoneweave.operators.staging import stage_project_lots

    lots = spark.createDataFrame(
        [("P2016K0159 - 1000010001", "1000010001"), ("2023K0228 - 1000010002", "1000010002")],
        "dcp_name string, dcp_bblnumber string",
    )
    for c in ["dcp_validatedborough", "dcp_validatedblock", "dcp_validatedlot", "dcp_bblvalidated",
              "dcp_bblvalidateddate", "dcp_userinputborough", "dcp_userinputblock", "dcp_userinputlot"]:
        lots = lots.withColumn(c, F.lit(None).cast("string"))
    codes = spark.createDataFrame([("P2016K0159",), ("2023K0228",)], "project_id string")
    assert stage_project_lots(lots, codes).count() == 1
    whole_code = F.substring_index("dcp_name", " - ", 1)
    assert stage_project_lots(lots, codes, lot_key=whole_code).count() == 2


def test_stream_reads_a_table_of_several_files(spark, sf001, tmp_path):
    pages = spark.read.parquet(f"{sf001}/crm_pages.parquet")
    pages.repartition(3).write.parquet(str(tmp_path / "crm_pages.parquet"))
    streamed = jobs.streaming_page_landing(spark, str(tmp_path))
    landed = jobs.crm_extract_landing(spark, sf001)
    assert streamed.count() == landed.count() > 0
    assert streamed.exceptAll(landed.select(*streamed.columns)).isEmpty()


def test_later_runs_use_what_earlier_ones_stored(spark, odd, sf001, tmp_path):
    store = str(tmp_path / "store")
    exported = jobs.project_open_data_export(spark, odd, store=store)
    # The archive holds the export of the other tables, not one made for these.
    assert jobs.string_csv_archive_load(spark, sf001, store=store).count() == exported.count()
    jobs.snapshot_publication(spark, odd, version="05d", store=store)
    public = jobs.public_project_table(spark, odd)
    assert jobs.pinned_snapshot_read(spark, sf001, store=store).drop("version").exceptAll(public).isEmpty()
    first = jobs.current_project_records(spark, odd, store=store).select("dcp_projectid")
    both = jobs.current_project_records(spark, sf001, store=store).select("dcp_projectid")
    assert first.exceptAll(both).isEmpty()
