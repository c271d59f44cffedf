"""Mixing the sources of a corpus to target weights.

Words are added up for each source, and the sources' targets give each a repetition rate.
A document is then taken as often as the whole part of its source's rate says, and once
more with the probability of the fraction, decided by a hash of its id and a seed, so that
every run takes the same copies. A few long documents can carry a source far from its
target; each source therefore uses the one of several seeds that brings it closest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneweave.llm.quality_rules import n_words
from zoneweave.session import materialize, run_dir

#: Weights of the sources in order of their names, again and again.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEEDS = 32


def size(text_col: str) -> Column:
    """Words of a text; none if it is null."""
    return n_words(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for rows of ``source`` and ``size``.

    The targets share out the sum of all sizes by weight. None exceeds ``MOST_COPIES``
    times its source's size; what is cut off is shared out again among the others. Sources
    are weighed in the order of their names by code point, a null source last.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # From here on there is one narrow row per source.
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.array(*map(F.lit, weights)), place % len(weights))
    totals = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_COPIES)
    # Sources reach their limit in the order of limit to weight. If all before one are at
    # theirs, the rest is shared at this level; the first that stays within its limit sets it.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = F.sum("most").over(by_limit) - F.col("most")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight")
    totals = totals.withColumn("level", (F.sum("source_size").over(everything) - before) / open_weight)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return totals.select("source", "source_size", F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"))


def copies(document: Column, rate: Column, seed: Column) -> Column:
    """How often to take a document at a repetition rate."""
    draw = F.shiftrightunsigned(F.xxhash64(document, seed), 11) * F.lit(2.0**-53)
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("long")


def _with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    targets = targets.withColumnRenamed("source", "target_source")
    joined = rows.join(targets, F.col("source").eqNullSafe(F.col("target_source")), "left").drop("target_source")
    return joined.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))


def plan_mix(sized: DataFrame, folder: str, weights: Sequence[int] = WEIGHTS) -> DataFrame:
    """The targets of all sources and the ``seed`` each draws with, for rows of ``id``, ``source`` and ``size``."""
    targets = materialize(source_targets(sized, weights), f"{folder}/targets")
    taken = [F.sum(copies(F.col("id"), F.col("rate"), F.lit(seed)) * F.col("size")) for seed in range(SEEDS)]
    misses = F.array(*(F.struct(F.abs(n - F.first("target")).alias("miss"), F.lit(seed).alias("seed")) for seed, n in enumerate(taken)))
    seeds = _with_targets(sized, targets).groupBy("source").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"), F.array_min(misses)["seed"].alias("seed")
    )
    return materialize(seeds, f"{folder}/seeds")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of ``id`` and ``source`` with their source's plan and ``copies``, the times to take each."""
    return _with_targets(rows, plan).withColumn("copies", copies(F.col("id"), F.col("rate"), F.col("seed")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` mixed to the target weights: each row as often as the mix takes it, from not at all to three times.

    Texts without words, null ones among them, weigh nothing; they are taken at their
    source's rate, and not at all if the whole source has no words. A null source is a
    source. Rows with equal ids in a source are taken equally often. An empty table stays
    empty.
    """
    folder = run_dir(docs.sparkSession, "mixing")
    named = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.struct("*").alias("row"))
    sized = named.select("id", "source", size(f"row.`{text_col}`").alias("size"))
    plan = plan_mix(materialize(sized, f"{folder}/sizes"), folder)
    taken = with_copies(named, plan).where(F.col("copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
