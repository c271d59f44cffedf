"""The updated map equals one built from scratch, and an update without changes rebuilds nothing."""

from pyspark.sql import functions as F

from zoneweave import jobs
from zoneweave.plans import project_map as pm
from zoneweave.plans.map_refresh import refresh_project_map
from zoneweave.sources.generations import current_generation


def content(mart):
    return sorted(map(str, mart.withColumn("project_area", F.round("project_area", 3)).withColumn("bbl_areas_sum", F.round("bbl_areas_sum", 3)).collect()))


def test_updated_map_equals_a_full_build(spark, sf001, tmp_path):
    projects, lots = jobs.map_project_table(spark, sf001), jobs.distinct_project_lot_pairs(spark, sf001)
    merged = pm.merge_amendments(spark.read.parquet(f"{sf001}/zoning_amendments.parquet"))
    seed = spark.read.parquet(f"{sf001}/release_years.parquet")
    shapes = jobs.stored_parcels(spark, sf001)

    def refresh(some_projects, some_lots, state="1"):
        found = refresh_project_map(spark, f"{tmp_path}/map", some_projects, some_lots, merged, shapes, seed, state)
        return {row.outcome: row["count"] for row in found.groupBy("outcome").count().collect()}

    early = F.pmod(F.xxhash64("project_id"), F.lit(4))
    first = refresh(projects.where(early > 0), lots.where((early != 1) | (F.substring("project_bbl", -1, 1) != "1")))
    assert set(first) == {"added"}
    second = refresh(projects, lots)
    assert set(second) == {"added", "rebuilt", "kept"} and sum(second.values()) == projects.count()
    full = pm.assemble_project_map(projects, lots, merged, shapes, seed).mart
    stored = spark.read.parquet(f"{current_generation(spark, f'{tmp_path}/map')}/mart")
    assert stored.columns == pm.MART_COLUMNS
    assert content(stored.select(*full.columns)) == content(full)
    assert refresh(projects, lots) == {"kept": projects.count()}
    assert refresh(projects.limit(0), lots) == {}
    assert refresh(projects, lots, state="2") == {"added": projects.count()}
