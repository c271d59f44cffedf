"""How tax lots move between lot keys in the releases after a given one, and which keys they hold at last."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneweave.session import materialize


def dated_changes(changes: DataFrame, seed: DataFrame) -> DataFrame:
    """Distinct key changes with the year of their release.

    ``previous`` is the year in which the same old key changed before, NULL for its first
    change. Changes of releases that the seed does not list are left out.
    """
    years = (
        seed.where(F.col("year").isNotNull())
        .groupBy(F.col("primary_pluto_version").cast("string").alias("moved_in"))
        .agg(F.max(F.col("year").cast("int")).alias("changed"))
    )
    dated = (
        changes.where(F.col("old_bbl").isNotNull())
        .select(
            F.col("pluto_version").alias("moved_in"),
            F.col("old_bbl").alias("from_bbl"),
            F.col("new_bbl").alias("to_bbl"),
        )
        .distinct()
        .join(years, on="moved_in")
    )
    by_key = Window.partitionBy("from_bbl").orderBy("changed")
    order = dated.select("from_bbl", "changed").distinct().withColumn("previous", F.lag("changed").over(by_key))
    return dated.join(order, on=["from_bbl", "changed"])


def _is_next() -> Column:
    """Whether a change is the first one of its key after the year ``since``."""
    return (F.col("changed") > F.col("since")) & (F.col("previous").isNull() | (F.col("previous") <= F.col("since")))


def trace_lots(lots: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Every move of each lot to another key, or to none, after its own year.

    ``lots`` has project_id, project_bbl, pluto_version and year; ``changes`` comes from
    :func:`dated_changes`. Each pass takes all lots to the next change of the key they
    hold, so there are as many passes as the longest chain of changes, never more than
    there are release years. Each pass is stored in ``folder``, which must be new. A lot
    split in two is followed under both keys; a key that is among its own new keys goes on
    without a move.
    """
    changes = materialize(changes, f"{folder}/changes")
    held = lots.withColumnsRenamed({"year": "since"}).withColumn("from_bbl", F.col("project_bbl"))
    passes = []
    while not passes or not passes[-1].isEmpty():
        step = (
            held.join(changes, on="from_bbl")
            .where(_is_next())
            .select("project_id", "project_bbl", "pluto_version", "moved_in", "from_bbl", "to_bbl", "changed")
            .distinct()
        )
        passes.append(materialize(step, f"{folder}/pass-{len(passes)}"))
        held = passes[-1].select(
            "project_id", "project_bbl", "pluto_version",
            F.col("to_bbl").alias("from_bbl"), F.col("changed").alias("since"),
        )
    moves = reduce(DataFrame.unionByName, passes).drop("changed")
    return moves.where(~F.col("from_bbl").eqNullSafe(F.col("to_bbl"))).distinct()


def present_keys(held: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """The keys under which the land of each lot key lies after all changes.

    ``held`` has project_bbl and year: which key was held, and when. Each distinct pair is
    followed once, however many projects share it, in passes like those of
    :func:`trace_lots`; a pair leaves the passes as soon as its key changes no more.
    Returns project_bbl, year and bbl, which is NULL where the land stopped being a lot.
    """
    changes = materialize(changes, f"{folder}/changes")
    moving = held.select("project_bbl", "year").distinct().select(
        "project_bbl", "year", F.col("project_bbl").alias("bbl"), F.col("year").alias("since")
    )
    passes = []
    while not passes or not moving.isEmpty():
        changes_key = (F.col("bbl") == F.col("from_bbl")) & _is_next()
        step = moving.join(changes, on=changes_key, how="left").select(
            "project_bbl", "year",
            F.when(F.col("changed").isNull(), F.col("bbl")).otherwise(F.col("to_bbl")).alias("bbl"),
            F.col("changed").alias("since"),
        )
        passes.append(materialize(step.distinct(), f"{folder}/pass-{len(passes)}"))
        moving = passes[-1].where(F.col("since").isNotNull())
    settled = [step.where(F.col("since").isNull()).drop("since") for step in passes]
    return reduce(DataFrame.unionByName, settled).distinct()


def lot_applications(lots: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """One row per present lot key and project that concerned its land.

    ``lots`` has project_id, project_bbl, pluto_version and year. A lot without a release has
    no year to start from and keeps its key. ``original_bbls`` lists the keys by which the
    project names the land, in order. Land that is no lot any more has the key NULL.
    """
    dated = lots.where(F.col("pluto_version").isNotNull())
    followed = dated.join(present_keys(dated, changes, folder), on=["project_bbl", "year"])
    kept = lots.where(F.col("pluto_version").isNull()).withColumn("bbl", F.col("project_bbl"))
    columns = ["bbl", "project_id", "project_bbl"]
    return (
        followed.select(*columns)
        .unionByName(kept.select(*columns))
        .groupBy("bbl", "project_id")
        .agg(F.array_join(F.array_sort(F.collect_set("project_bbl")), "|").alias("original_bbls"))
    )
