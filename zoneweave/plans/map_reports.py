"""Reports over the project map that need no dissolved shapes, or few."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneweave.functions.geometry import with_shape
from zoneweave.functions.text import trim_unicode
from zoneweave.plans.project_map import (
    attach_lot_geometry,
    attach_release,
    explode_ulurp_numbers,
    project_amendments,
    project_lot_links,
)
from zoneweave.specs import SOURCE_AMENDMENT, SOURCE_LOTS

REVIEW_COLUMNS = [
    "dcp_name", "project_id", "project_name", "lead_division", "action_codes", "project_status", "project_bbl",
    "ceqr_type", "wrp_review_required", "fema_flood_zone_v", "current_zoning_district", "proposed_zoning_district",
    "block_count", "rezoned_area",
]


def mart_outline(projects: DataFrame, lots: DataFrame, amendments: DataFrame,
                 shapes: DataFrame, seed: DataFrame) -> DataFrame:
    """The rows of the map's mart with the columns that its counts need.

    A group has a shape exactly when one of its members has, so nothing is dissolved.
    ``project_bbls`` holds one of the project's lot keys, NULL when it has none.
    """
    releases = attach_release(project_lot_links(projects, lots), seed)
    rollup = (
        attach_lot_geometry(releases, shapes)
        .groupBy("project_id", "pluto_version")
        .agg(F.max("project_bbl").alias("project_bbls"), F.max(F.col("shape").isNotNull()).alias("_lots"))
    )
    numbered = with_shape(amendments.select(F.upper("ulurpno").alias("ulurp_number"), "wkt"), "wkt", "_shape")
    merged = numbered.groupBy("ulurp_number").agg(F.max(F.col("_shape").isNotNull()).alias("_amendment"))
    matches = explode_ulurp_numbers(projects).join(merged, on="ulurp_number")
    source = F.when(F.col("_amendment"), SOURCE_AMENDMENT).when(F.col("_lots"), SOURCE_LOTS)
    return (
        projects.select("project_id", "project_certified_referred_year")
        .join(rollup, on="project_id", how="left")
        .join(matches, on="project_id", how="left")
        .select(
            "project_id", "project_certified_referred_year", "pluto_version", "project_bbls",
            F.col("ulurp_number").alias("map_amendment_ulurp_numner"), source.alias("geometry_source"),
        )
    )


def _none_of(column: str, *labels: str) -> Column:
    return F.coalesce(~F.col(column).isin(*labels), F.lit(True))


def reviewed_projects(projects: DataFrame) -> DataFrame:
    """Completed projects that went through environmental review, referred since February 2011."""
    return projects.where(
        (F.col("project_certified_referred_date") >= F.lit("2011-02-01").cast("date"))
        & (trim_unicode("ceqr_number") != "")
        & (F.col("public_status") == "Completed")
        & _none_of("ceqr_type", "Type II")
        & _none_of("applicant_type", "Planning Office")
        & _none_of(
            "project_status", "Record Closed", "Terminated", "Terminated-Applicant Unresponsive", "Withdrawn-Other"
        )
    )


def environmental_review_lots(reviewed: DataFrame, lots: DataFrame, merged: DataFrame) -> DataFrame:
    """Each reviewed project with each of its lots, its number of blocks and its rezoned area.

    A project without lots keeps one row. Projects with lots are joined to them by an
    inner join, so that adaptive execution may split one that holds a large share of all lots.
    """
    block = F.substring("project_bbl", 1, 6)
    blocks = lots.groupBy("project_id").agg(F.count_distinct(block).alias("block_count"))
    areas = (
        project_amendments(explode_ulurp_numbers(reviewed), merged)
        .select("project_id", "ulurp_number", "amendment_area")
        .distinct()
        .groupBy("project_id")
        .agg(F.sum("amendment_area").alias("rezoned_area"))
    )
    described = reviewed.join(blocks, on="project_id", how="left").join(areas, on="project_id", how="left")
    without = described.where(F.col("block_count").isNull()).withColumns(
        {"block_count": F.lit(0).cast("bigint"), "project_bbl": F.lit(None).cast("string")}
    )
    return described.join(lots, on="project_id").select(*REVIEW_COLUMNS).unionByName(without.select(*REVIEW_COLUMNS))
