"""Keeps a stored project map up to date by rebuilding only the projects whose inputs changed.

Beside the map lies a checksum of each project's inputs: its staged record and its set of lots.
An update compares them with those of the new extracts, dissolves shapes for the projects that
differ, and takes over the rows of all others. Amendments, parcels and the release seed feed many
projects: the map is built anew when their files changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneweave.plans.project_map import assemble_project_map
from zoneweave.session import materialize
from zoneweave.sources.generations import NOTHING, last_commit, make_current, new_generation


def project_inputs(projects: DataFrame, lots: DataFrame) -> DataFrame:
    """``project_id`` and a checksum of its staged record and its distinct lots, in any order."""
    record = F.to_json(F.struct(*sorted(projects.columns)), {"ignoreNullFields": "false"})
    # Two independent sums and the count stand for the set; no list of lots is gathered.
    key = F.col("project_bbl")
    held = lots.groupBy("project_id").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64(key)).alias("a"), F.bit_xor(F.xxhash64(key, F.lit("lot"))).alias("b")
    )
    joined = projects.select("project_id", record.alias("record")).join(held, "project_id", "left")
    return joined.select("project_id", F.sha2(F.concat_ws("|", "record", "n", "a", "b"), 256).alias("inputs"))


def refresh_project_map(spark: SparkSession, path: str, projects: DataFrame, lots: DataFrame, merged: DataFrame,
                        shapes: DataFrame, seed: DataFrame, shared_state: str) -> DataFrame:
    """Bring the map stored under ``path`` up to date; returns what happened to each project.

    ``outcome`` is 'added', 'rebuilt' or 'kept', ``mart_rows`` the number of the project's rows.
    Projects that are gone leave the map. ``shared_state`` stands for the inputs that all
    projects share. Another update that finishes in between makes this one fail, unseen by readers.
    """
    before = last_commit(spark, path)
    out = new_generation(path)
    inputs = materialize(project_inputs(projects, lots), f"{out}/inputs")
    if before is NOTHING:
        compared = inputs.withColumn("outcome", F.lit("added"))
    else:
        old = spark.read.parquet(f"{path}/{before.folder}/inputs").withColumnRenamed("inputs", "old")
        same = (F.col("inputs") == F.col("old")) & F.lit(before.made_from == shared_state)
        outcome = F.when(F.col("old").isNull(), "added").when(same, "kept").otherwise("rebuilt")
        compared = inputs.join(old, "project_id", "left").withColumn("outcome", outcome)
    outcomes = materialize(compared.select("project_id", "outcome"), f"{out}/outcomes")

    changed = outcomes.where("outcome != 'kept'").select("project_id")
    built = assemble_project_map(
        projects.join(changed, "project_id", "left_semi"), lots.join(changed, "project_id", "left_semi"), merged, shapes, seed
    )
    mart = built.mart
    if before is not NOTHING:
        kept = outcomes.where("outcome = 'kept'").select("project_id")
        mart = mart.unionByName(spark.read.parquet(f"{path}/{before.folder}/mart").join(kept, "project_id", "left_semi"))
    mart = materialize(mart, f"{out}/mart")
    make_current(spark, path, out, after=before, made_from=shared_state)
    counts = mart.groupBy("project_id").agg(F.count("*").alias("mart_rows"))
    return outcomes.join(counts, "project_id", "left").select("project_id", "outcome", F.coalesce("mart_rows", F.lit(0)).alias("mart_rows"))
