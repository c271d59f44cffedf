"""How stored records changed from one version to the next, field by field."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneweave.functions.text import parse_integer


def field_changes(raw: DataFrame, key: str, version: str, described_by: list[str]) -> DataFrame:
    """One row per version of a record and field in which it differs from the version before.

    Versions are ordered as integers; repeated rows count once. ``described_by`` names columns
    that tell when a version was made: they are shown with each change and not compared. NULL
    equals only NULL. Only fields that differ are expanded to rows.
    """
    fields = [c for c in raw.columns if c not in (key, version, *described_by)]
    # Copies meet in the aggregate before the sort, so one that was loaded very often stays small.
    rows = raw.groupBy(key, version).agg(*[F.first(c).alias(c) for c in (*described_by, *fields)])
    order = Window.partitionBy(key).orderBy(parse_integer(version))
    values = F.struct(*fields)
    compared = rows.select(key, version, *described_by, values.alias("_new"), F.lag(values).over(order).alias("_old"))
    changes = F.array(*[
        F.when(~F.col("_new")[c].eqNullSafe(F.col("_old")[c]),
               F.struct(F.lit(c).alias("field"), F.col("_old")[c].alias("old_value"), F.col("_new")[c].alias("new_value")))
        for c in fields
    ])
    return compared.where(F.col("_old").isNotNull()).select(
        key, version, *described_by, F.inline(F.array_compact(changes))
    )
