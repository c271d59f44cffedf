"""Option sets: code-to-label dictionaries for CRM choice fields, and recoding with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneweave.functions.text import strip_decimal_suffix
from zoneweave.specs import OPTION_FEED_ORDER


def flatten_option_sets(feeds: DataFrame, feed_order: list[str] = OPTION_FEED_ORDER) -> DataFrame:
    """``(field, code, label)`` from the option metadata feeds.

    The label is the first localized label (NULL when there is none). Feeds are taken
    in ``feed_order``; a field defined again later keeps only its later definition,
    whole, and within a definition a repeated code keeps its last occurrence.
    """
    rank = F.array_position(F.array(*[F.lit(f) for f in feed_order]), F.col("feed"))
    defs = feeds.select(
        rank.alias("feed_rank"),
        F.posexplode("value").alias("def_pos", "d"),
    ).select(
        "feed_rank",
        "def_pos",
        F.col("d.LogicalName").alias("field"),
        F.col("d.OptionSet.Options").alias("options"),
    )
    latest = defs.groupBy("field").agg(
        F.max_by(F.col("options"), F.struct("feed_rank", "def_pos")).alias("options")
    )
    opts = latest.select("field", F.posexplode("options").alias("opt_pos", "o")).select(
        "field",
        "opt_pos",
        F.col("o.Value").alias("code"),
        F.get(F.col("o.Label.LocalizedLabels"), 0).getField("Label").alias("label"),
    )
    return opts.groupBy("field", "code").agg(
        F.max_by("label", "opt_pos").alias("label")
    )


def recode_options(df: DataFrame, labels: DataFrame, column_to_field: dict[str, str]) -> DataFrame:
    """Replace option codes with labels.

    Each value is first cut before its first '.', then replaced by the label of that
    code in the column's option set. Unknown codes, and codes whose label is NULL,
    stay as the cut code; NULL stays NULL. Option sets are metadata of a few dozen codes
    each: a subquery gathers all that are needed once, as maps. No rows are joined, and
    columns that nobody reads are not recoded.
    """
    entry = F.struct(F.col("code").cast("string").alias("code"), "label")
    fields = sorted(set(column_to_field.values()))
    maps = [F.map_from_entries(F.collect_list(F.when(F.col("field") == f, entry))).alias(f) for f in fields]
    known = labels.where(F.col("code").isNotNull() & F.col("label").isNotNull())
    # A column of its own, so that the plan holds the subquery once.
    with_sets = df.withColumn("_option_sets", known.agg(F.struct(*maps)).scalar())
    return with_sets.withColumns({
        column: F.coalesce(F.try_element_at(F.col("_option_sets")[field], strip_decimal_suffix(column)), strip_decimal_suffix(column))
        for column, field in column_to_field.items()
    }).drop("_option_sets")


def option_coverage_gaps(feeds: DataFrame, fields: list[str]) -> DataFrame:
    """Fields to recode that no feed defines an option set for (names compared exactly).

    A definition counts even if it lists no options.
    """
    defined = feeds.select(F.inline("value")).where(F.col("OptionSet").isNotNull()).select(F.col("LogicalName").alias("field"))
    wanted = feeds.sparkSession.createDataFrame([(f,) for f in fields], "field string")
    return wanted.join(defined, on="field", how="left_anti")
