import datetime
import json
import tempfile
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

ARROW_PAGES = pa.schema([
    ("extract_id", pa.string()), ("entity", pa.string()), ("page_no", pa.int64()),
    ("file_name", pa.string()), ("landed_at", pa.timestamp("us", tz="UTC")), ("body", pa.string()),
])

from zoneweave import jobs
from zoneweave.session import configure
from zoneweave.sources.generations import current_generation
from zoneweave.streaming.page_landing import PAGE_SCHEMA, land_page_stream


def page(run, entity, no, records=None, nxt=True, error=None, minute=0):
    # Made-up export pages for the test.
    if error:
        body = json.dumps({"error": {"code": error, "message": "timed out"}})
    else:
        doc = {"@odata.context": "ctx", "value": records or []}
        if nxt:
            doc["@odata.nextLink"] = f"next-{no + 1}"
        body = json.dumps(doc)
    at = datetime.datetime(2024, 7, 1, 0, minute)
    return (run, entity, no, f"{entity}_{no}.json", at, body)


def pages_df(spark):
    rows = [
        # A complete run: a field appears only from page 1 on, the last page is empty.
        page("r1", "dcp_projectactions", 0, [{"@odata.etag": 'W/"1"', "id": "a", "n": 717170000.0}], minute=1),
        page("r1", "dcp_projectactions", 1, [{"id": "b", "n": 4, "flag": True, "gone": None}], minute=2),
        page("r1", "dcp_projectactions", 2, [], nxt=False, minute=3),
        page("r1", "dcp_projectactions", 3, [{"id": "stale"}], nxt=False, minute=0),
        # A run that stopped on an error page, then ran again.
        page("r2", "dcp_projectmilestones", 0, [{"id": "x"}], minute=4),
        page("r2", "dcp_projectmilestones", 1, error="0x80060891", minute=5),
        page("r3", "dcp_projectmilestones", 0, [{"id": "y"}, {"id": "y"}], nxt=False, minute=6),
        # A run missing its page 1.
        page("r4", "dcp_dcpprojectteams", 0, [{"id": "z"}], minute=7),
        page("r4", "dcp_dcpprojectteams", 2, [{"id": "w"}], nxt=False, minute=8),
    ]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_stream_reads_no_page_twice(spark, tmp_path):
    source, out = tmp_path / "source", tmp_path / "out"
    source.mkdir()

    def arrive(*pages):
        names = ARROW_PAGES.names
        table = pa.Table.from_pylist([dict(zip(names, p)) for p in pages], schema=ARROW_PAGES)
        pq.write_table(table, str(source / f"{len(list(source.iterdir()))}.parquet"))
        land_page_stream(spark, str(source), str(out)).awaitTermination()

    arrive(page("a", "e", 0, [{"id": "1"}], nxt=False))
    arrive(page("b", "e", 0, [{"id": "2"}]))
    # No Parquet files any more: the test would fail if pages were read again, be their run finished or open.
    for file in source.iterdir():
        file.write_text("made up for the test")
    arrive(page("b", "e", 1, [{"id": "3"}], nxt=False), page("a", "e", 0, [{"id": "1"}], nxt=False))
    records = spark.read.parquet(str(out / "records")).collect()
    assert sorted((r.extract_id, r.page_no, r.value) for r in records) == [("a", 0, "1"), ("b", 0, "2"), ("b", 1, "3")]


def test_latest_run_replaces_the_entitys_earlier_load(spark, tmp_path):
    rows = [
        page("new", "e", 0, [{"id": "2"}], nxt=False, minute=5),
        page("old", "e", 0, [{"id": "1", "gone": "x"}], nxt=False, minute=1),
        page("broken", "e", 0, error="0x1", minute=9),
    ]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "crm_pages.parquet"))
    store = str(tmp_path / "store")
    landed = jobs.crm_extract_landing(spark, str(tmp_path), store)
    assert {r.extract_id for r in landed.collect()} == {"new", "old"}
    table = spark.read.parquet(current_generation(spark, f"{store}/landing") + "/e")
    assert [r.asDict() for r in table.collect()] == [{"id": "2"}]


def test_entity_tables_get_their_declared_types(spark, tmp_path):
    records = [
        {"statuscode": 717170001, "modifiedon": "2019-12-12T14:00:00Z", "dcp_name": "12"},
        {"statuscode": "open", "modifiedon": None, "dcp_name": "x"},
    ]
    rows = [page("r", "dcp_projectactions", 0, records, nxt=False), page("s", "unlisted", 0, [{"n": 1}], nxt=False)]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(str(tmp_path / "crm_pages.parquet"))
    store = str(tmp_path / "store")
    assert {tuple(r) for r in jobs.typed_entity_tables(spark, str(tmp_path), store).collect()} == {
        ("dcp_projectactions", "dcp_name", "string", 2, 0),
        ("dcp_projectactions", "modifiedon", "timestamp", 1, 0),
        ("dcp_projectactions", "statuscode", "bigint", 2, 1),
        ("unlisted", "n", "string", 1, 0),
    }
    table = spark.read.parquet(current_generation(spark, f"{store}/typed-entities") + "/dcp_projectactions")
    assert {(r.dcp_name, r.statuscode) for r in table.collect()} == {("12", 717170001), ("x", None)}


def test_keys_in_other_case_and_half_surrogates_land(spark, tmp_path):
    # Deliberately odd JSON, made up for the test.
    records = [{"Name": "a", "name": "b", "name_2": "c", "half": "x\ud800y", "pair": "\U0001f600"}]
    spark.createDataFrame([page("r", "e", 0, records, nxt=False)], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "crm_pages.parquet"))
    store = str(tmp_path / "store")
    landed = {r.field: r.value for r in jobs.crm_extract_landing(spark, str(tmp_path), store).collect()}
    assert landed == {"Name": "a", "name": "b", "name_2": "c", "half": "x\ufffdy", "pair": "\U0001f600"}
    table = spark.read.parquet(current_generation(spark, f"{store}/landing") + "/e").first().asDict()
    assert table == {"Name": "a", "name_3": "b", "name_2": "c", "half": "x\ufffdy", "pair": "\U0001f600"}
    assert jobs.typed_entity_tables(spark, str(tmp_path), store).count() == 5


def test_python_gets_few_long_pages_at_a_time(spark):
    @arrow_udf("int")
    def together(bodies: pa.Array) -> pa.Array:
        return pa.array([len(bodies)] * len(bodies), type=pa.int32())

    pages = configure(spark).range(0, 40, 1, 1).select(F.repeat(F.col("id").cast("string"), F.lit(1 << 19)).alias("body"))
    assert pages.select(together("body").alias("n")).agg(F.max("n")).first()[0] <= 10
