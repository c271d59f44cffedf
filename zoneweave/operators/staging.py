"""Staging of project and lot records for the open-data tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneweave.functions.dates import parse_mixed_date
from zoneweave.functions.text import parse_boolean, parse_integer, parse_timestamp
from zoneweave.specs import (
    INTERNAL_MILESTONE,
    LOT_CODE_PREFIX,
    LOT_COLUMNS,
    PROJECT_COLUMNS,
    PROJECT_DATE_COLUMNS,
    PUBLIC_PROJECT_COLUMNS,
    PUBLIC_VISIBILITY,
)


def stage_projects(current: DataFrame) -> DataFrame:
    """The 42 exported project columns under their published names, raw text kept.

    A raw column missing from ``current`` (a caller that projected its input down to
    what it needs) gives a NULL column.
    """
    present = set(current.columns)
    return current.select(
        *[(F.col(raw) if raw in present else F.lit(None).cast("string")).alias(out) for raw, out in PROJECT_COLUMNS]
    )


def parse_project_dates(staged: DataFrame, columns: list[str] = PROJECT_DATE_COLUMNS,
                        century: int = 2000) -> DataFrame:
    """Parse the mixed-format date columns to dates; unreadable text fails the job."""
    return staged.withColumns({c: parse_mixed_date(c, century=century) for c in columns})


def mask_milestones(df: DataFrame, needle: str = INTERNAL_MILESTONE) -> DataFrame:
    """Hide the current milestone and its date when the milestone name contains ``needle``.

    Case-sensitive; the environmental milestone is left alone.
    """
    hit = F.coalesce(F.col("current_milestone").contains(needle), F.lit(False))
    return df.withColumns(
        {
            "current_milestone": F.when(~hit, F.col("current_milestone")),
            "current_milestone_date": F.when(~hit, F.col("current_milestone_date")),
        }
    )


def public_projects(recoded: DataFrame, visibility: str = PUBLIC_VISIBILITY) -> DataFrame:
    """Projects whose visibility label is exactly ``visibility``, with publishable columns only."""
    return recoded.where(F.col("dcp_visibility") == visibility).select(*PUBLIC_PROJECT_COLUMNS)


def type_lot_columns(raw_lots: DataFrame) -> DataFrame:
    """The ten published lot columns, typed: integers, a boolean and a UTC timestamp.

    Borough codes keep their raw text for recoding.
    """
    casts = {
        "string": lambda c: F.col(c),
        "code": lambda c: F.col(c),
        "integer": parse_integer,
        "boolean": parse_boolean,
        "timestamp": parse_timestamp,
    }
    return raw_lots.select(*[casts[kind](raw).alias(out) for raw, out, kind in LOT_COLUMNS])


def stage_project_lots(raw_lots: DataFrame, project_codes: DataFrame,
                       prefix_len: int = LOT_CODE_PREFIX, lot_key=None) -> DataFrame:
    """Lots matched to projects whose code equals the first ``prefix_len`` characters
    of the lot name, typed.

    ``project_codes`` has one row per project record with its code in ``project_id``;
    a code held by several records multiplies the lot, and longer codes never match.
    Lots without a name or a match are dropped. ``lot_key`` replaces the prefix
    with another Column computing the code from a lot row. The project side is one
    narrow column; adaptive execution broadcasts it when its measured size allows,
    and splits a project holding a large share of all lots otherwise.
    """
    codes = project_codes.select(F.col("project_id").alias("_code"))
    key = F.substring("dcp_name", 1, prefix_len) if lot_key is None else lot_key
    lots = raw_lots.where(F.col("dcp_name").isNotNull()).withColumn("_code", key)
    return type_lot_columns(lots.join(codes, on="_code", how="inner"))
