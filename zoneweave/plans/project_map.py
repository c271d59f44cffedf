"""The project map: a geometry for every project, public or not.

A project's geometry is the dissolved shape of the zoning map amendments its review
numbers match; without one, it is the union of its tax lots as drawn in the parcel
release of its ISO referral year. The mart keeps one row per matched amendment (or
one row when there is none); summaries and data checks read the stored mart.

Scale notes: the parcel table (every lot of every release) is by far the largest
input. Its outlines are parsed once and stored in buckets by release and lot key, so the
join with lots moves only the lots. Outlines that no project uses may be unreadable. Dissolves run
in two stages (per spatial cell, then per key) so a project holding a large share of
all lots is spread across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneweave.functions.dates import iso_year
from zoneweave.functions.geometry import shape_area, shape_to_wkt, with_shape
from zoneweave.functions.text import integer_text, trim_unicode
from zoneweave.operators.dissolve import dissolve, repair_shape
from zoneweave.specs import MAP_PROJECT_COLUMNS, SOURCE_AMENDMENT, SOURCE_LOTS

MART_COLUMNS = [
    "dcp_name", "project_id", "project_name", "project_certified_referred_date",
    "project_certified_referred_year", "applicant_type", "ulurp_numbers", "ulurp_type",
    "ceqr_number", "ceqr_type", "project_status", "public_status", "action_codes",
    "lead_division", "fema_flood_zone_v", "fema_flood_zone_coastal", "wrp_review_required",
    "current_zoning_district", "proposed_zoning_district", "map_amendment_ulurp_numner",
    "map_amendment_project_name", "pluto_version", "bbl_areas_sum", "project_bbls",
    "has_map_amendment_geometry", "has_bbls_geometry", "geometry_source", "wkt", "project_area",
]


def map_projects(recoded: DataFrame) -> DataFrame:
    """Recoded projects re-keyed on the record id, with the ISO year of their referral."""
    cols = []
    for src, out in MAP_PROJECT_COLUMNS:
        if src is None:
            cols.append(iso_year("certified_referred").alias(out))
        else:
            cols.append(F.col(src).alias(out))
    return recoded.select(*cols)


def iso_year_boundary(projects: DataFrame) -> DataFrame:
    """Projects whose ISO referral year differs from the calendar year of the date."""
    cal = F.year("project_certified_referred_date")
    return projects.where(F.col("project_certified_referred_year") != cal).select(
        "project_id", "project_certified_referred_date", "project_certified_referred_year",
        cal.alias("calendar_year"),
    )


def distinct_project_lots(raw_lots: DataFrame) -> DataFrame:
    """Distinct ``(project_id, project_bbl)`` pairs of raw lots with a name and a key.

    The key is integer text, so '3012340056.0' gives '3012340056'. A NULL project id
    is kept (the not-null check reports it).
    """
    return (
        raw_lots.where(F.col("dcp_name").isNotNull() & F.col("dcp_bblnumber").isNotNull())
        .select(
            F.col("_dcp_project_value").alias("project_id"),
            integer_text("dcp_bblnumber").alias("project_bbl"),
        )
        .distinct()
    )


def project_lot_links(projects: DataFrame, lots: DataFrame) -> DataFrame:
    """Each project with each of its distinct lots; a project without lots keeps one row.

    Written as an inner join plus the projects without lots rather than a left outer
    join: a project holding a large share of all lots then sits on a side that
    adaptive execution may split (or the project side may be broadcast), which a
    left outer join would not allow. The lot-holding project ids are reduced
    map-side before the anti-join.
    """
    cols = ["project_id", "project_name", "project_certified_referred_date", "project_certified_referred_year"]
    p = projects.select(*cols)
    with_lots = p.join(lots, on="project_id", how="inner")
    holders = lots.select("project_id").distinct()
    without = p.join(holders, on="project_id", how="left_anti").withColumn(
        "project_bbl", F.lit(None).cast("string")
    )
    return with_lots.unionByName(without)


def attach_release(links: DataFrame, seed) -> DataFrame:
    """The release whose seed year equals the ISO referral year exactly (no nearest year).

    Every seed row counts, releases without geometry included.
    """
    versions = seed.groupBy(F.col("year").cast("int").alias("_year")).agg(
        F.max(F.col("primary_pluto_version").cast("string")).alias("pluto_version")
    )
    year = F.col("project_certified_referred_year").cast("int")
    return links.join(versions, on=year == F.col("_year"), how="left").drop("_year")


def attach_lot_geometry(lot_releases: DataFrame, shapes: DataFrame) -> DataFrame:
    """Each lot row with its parcel outline in its release and the outline's area.

    ``shapes`` is the parcel table with parsed outlines (``sources.parcel_shapes``). Columns:
    project_id, project_bbl, pluto_version, shape, lot_area. A lot without a parcel keeps one
    row with NULL shape; a parcel loaded twice gives two rows. A matched outline that cannot
    be read fails the job.
    """
    lots, parcels = lot_releases.alias("lots"), shapes.alias("parcels")
    same = (F.col("lots.pluto_version") == F.col("parcels.pluto_version")) & (F.col("lots.project_bbl") == F.col("parcels.bbl"))
    unread = F.raise_error(F.concat(F.lit("unreadable parcel shape for lot "), F.col("lots.project_bbl")))
    return lots.join(parcels, same, "left").select(
        "lots.project_id", "lots.project_bbl", "lots.pluto_version",
        F.when(~F.col("parcels.readable"), unread).otherwise(F.col("parcels.shape")).alias("shape"),
        F.when(~F.col("parcels.readable"), unread).otherwise(F.col("parcels.area")).alias("lot_area"),
    )


def explode_ulurp_numbers(projects: DataFrame) -> DataFrame:
    """One row per ';'-separated review number: trimmed of any white space, upper-cased.

    Empty and repeated tokens are kept.
    """
    return (
        projects.where(F.col("ulurp_numbers").isNotNull())
        .select("project_id", F.explode(F.split("ulurp_numbers", ";", -1)).alias("_t"))
        .select("project_id", F.upper(trim_unicode("_t")).alias("ulurp_number"))
    )


def _joined_sorted_list(c: str):
    return F.when(F.size(c) > 0, F.array_join(F.array_sort(F.col(c)), "|"))


def listed_amendments(raw: DataFrame, ulurps: DataFrame) -> DataFrame:
    """The amendments whose review number is in ``ulurps``: the only ones whose shapes a match needs."""
    listed = ulurps.select("ulurp_number")
    return raw.join(listed, F.upper(raw["ulurpno"]) == listed["ulurp_number"], "left_semi")


def merge_amendments(raw: DataFrame) -> DataFrame:
    """One row per upper-cased (untrimmed) review number, NULL numbers forming one group.

    Tracking numbers (upper-cased) and names are joined with '|' in ascending order,
    duplicates kept and NULLs skipped; ``shape`` is the union of the group's shapes
    made valid, and ``amendment_area`` its area.
    """
    rows = with_shape(
        raw.select(
            F.upper("ulurpno").alias("ulurp_number"),
            F.upper("trackingno").alias("_tracking"),
            F.col("project_na").alias("_name"),
            "wkt",
        ),
        "wkt",
        "_shape",
    ).drop("wkt")
    merged = dissolve(
        rows, ["ulurp_number"], "_shape", "shape",
        lists={"_trackings": "_tracking", "_names": "_name"}, counts=["row_count"],
    )
    return merged.select(
        "ulurp_number",
        _joined_sorted_list("_trackings").alias("tracking_number"),
        _joined_sorted_list("_names").alias("project_name"),
        F.col("row_count").cast("bigint").alias("row_count"),
        "shape",
        shape_area("shape").alias("amendment_area"),
    )


def repaired_amendments(raw: DataFrame) -> DataFrame:
    """Each readable amendment shape made valid, with its resulting area."""
    shaped = with_shape(raw.select("project_na", "trackingno", "ulurpno", "wkt"), "wkt", "_shape")
    return shaped.where(F.col("_shape").isNotNull()).select(
        "project_na", "trackingno", "ulurpno",
        shape_area(repair_shape(F.col("_shape"))).alias("repaired_area"),
    )


def project_amendments(ulurps: DataFrame, merged: DataFrame) -> DataFrame:
    """Review-number tokens matched to merged amendments on exact text; one row per match."""
    return ulurps.join(
        merged.where(F.col("ulurp_number").isNotNull()), on="ulurp_number", how="inner"
    ).select("project_id", "ulurp_number", "tracking_number", "project_name", "amendment_area", "shape")


def rollup_project_lots(lot_geoms: DataFrame) -> DataFrame:
    """Per ``(project_id, pluto_version)``: the lot list, summed lot area and dissolved outline."""
    rolled = dissolve(
        lot_geoms, ["project_id", "pluto_version"], "shape", "lots_shape",
        lists={"_bbls": "project_bbl"}, sums={"bbl_areas_sum": "lot_area"},
    )
    return rolled.select(
        "project_id", "pluto_version",
        _joined_sorted_list("_bbls").alias("project_bbls"),
        "bbl_areas_sum", "lots_shape",
        shape_area("lots_shape").alias("lots_union_area"),
    )


def build_mart(projects: DataFrame, rollup: DataFrame, matches: DataFrame) -> DataFrame:
    """The 29-column mart: per project, one row per matched amendment or one row."""
    r = rollup.select("project_id", "pluto_version", "bbl_areas_sum", "project_bbls", "lots_shape")
    m = matches.select(
        "project_id",
        F.col("ulurp_number").alias("map_amendment_ulurp_numner"),
        F.col("project_name").alias("map_amendment_project_name"),
        F.col("shape").alias("amendment_shape"),
    )
    joined = projects.join(r, on="project_id", how="left").join(m, on="project_id", how="left")
    return resolve_geometry(joined).select(*MART_COLUMNS)


def resolve_geometry(joined: DataFrame, amendment_col: str = "amendment_shape",
                     lots_col: str = "lots_shape") -> DataFrame:
    """Prefer the amendment shape to the lot union; flag which exist, name the source,
    render the chosen shape as WKT and measure it."""
    has_amend = F.col(amendment_col).isNotNull()
    has_lots = F.col(lots_col).isNotNull()
    shape = F.coalesce(amendment_col, lots_col)
    return joined.withColumns({
        "has_map_amendment_geometry": has_amend,
        "has_bbls_geometry": has_lots,
        "geometry_source": F.when(has_amend, F.lit(SOURCE_AMENDMENT)).when(has_lots, F.lit(SOURCE_LOTS)),
        "wkt": shape_to_wkt(shape),
        "project_area": shape_area(shape),
    })


def geometry_source_summary(mart: DataFrame) -> DataFrame:
    """Per geometry source (NULL included): mart rows and rows with geometry."""
    # A row has a shape exactly when it has a source, so counting sources spares the
    # plan from rendering every shape as text just to test it for NULL.
    return mart.groupBy("geometry_source").agg(
        F.count(F.lit(1)).alias("geometry_source_count"),
        F.count("geometry_source").alias("geometry_count"),
    )


def lot_coverage_summary(mart: DataFrame) -> DataFrame:
    """Per (referral year, release): rows lacking lots, lacking geometry, and percentages.

    ``with bbl and no geometry`` is the difference of the two counts and can be
    negative when a project has an amendment but no lots; its percentage is NULL
    when every row lacks lots.
    """
    n = F.count(F.lit(1))
    a = F.count_if(F.col("project_bbls").isNull())
    b = F.count_if(F.col("geometry_source").isNull())  # same rows as a NULL wkt
    agg = mart.groupBy("project_certified_referred_year", "pluto_version").agg(
        n.alias("project_count"), a.alias("projects_with_no_bbl"), b.alias("projects_with_no_geometry")
    )
    d = F.col("projects_with_no_geometry") - F.col("projects_with_no_bbl")

    out = agg.withColumn("projects_with_bbl_and_no_geometry", d).withColumn(
        "_with_bbl", F.col("project_count") - F.col("projects_with_no_bbl")
    )
    return out.select(
        "project_certified_referred_year", "pluto_version", "project_count",
        "projects_with_no_bbl", "projects_with_no_geometry", "projects_with_bbl_and_no_geometry",
        _round_percent("projects_with_no_bbl", "project_count").alias("percent_projects_with_no_bbl"),
        _round_percent("projects_with_no_geometry", "project_count").alias(
            "percent_projects_with_no_geometry"
        ),
        _round_percent("projects_with_bbl_and_no_geometry", "_with_bbl").alias(
            "percent_projects_with_bbl_and_no_geometry"
        ),
    )


def _round_percent(num: str, den: str):
    """100 * num / den rounded to 2 decimals, halves away from zero.

    Computed with exact integer division, so the rounding applies to the exact
    quotient rather than to a binary approximation of it; NULL when ``den`` is 0.
    """
    steps = f"signum({num}) * ((abs({num}) * 20000 + {den}) div (2 * {den}))"
    return F.expr(f"CASE WHEN {den} != 0 THEN CAST({steps} AS DOUBLE) / 100 END")


def amendment_only_projects(mart: DataFrame) -> DataFrame:
    """Mart rows whose geometry comes from an amendment although the project has no lots."""
    return mart.where(
        (F.col("geometry_source") == SOURCE_AMENDMENT) & F.col("project_bbls").isNull()
    ).select("project_id", "map_amendment_ulurp_numner", "pluto_version")


def repeated_projects(mart: DataFrame) -> DataFrame:
    """Projects on more than one mart row (several matched amendments)."""
    return (
        mart.where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


@dataclass
class ProjectMap:
    """Intermediate tables and the mart of one map build."""

    projects: DataFrame
    lots: DataFrame
    links: DataFrame
    lot_releases: DataFrame
    lot_geometries: DataFrame
    rollup: DataFrame
    ulurps: DataFrame
    merged_amendments: DataFrame
    matches: DataFrame
    mart: DataFrame


def build_project_map(recoded: DataFrame, raw_lots: DataFrame, amendments: DataFrame,
                      shapes: DataFrame, seed: DataFrame) -> ProjectMap:
    """Wire the map over recoded projects, raw lots, amendments and parcel shapes."""
    return assemble_project_map(
        map_projects(recoded), distinct_project_lots(raw_lots), merge_amendments(amendments), shapes, seed
    )


def assemble_project_map(projects: DataFrame, lots: DataFrame, merged: DataFrame,
                         shapes: DataFrame, seed: DataFrame) -> ProjectMap:
    """The map from staged map projects, distinct lots and merged amendments."""
    links = project_lot_links(projects, lots)
    releases = attach_release(links, seed)
    geoms = attach_lot_geometry(releases, shapes)
    rollup = rollup_project_lots(geoms)
    ulurps = explode_ulurp_numbers(projects)
    matches = project_amendments(ulurps, merged)
    mart = build_mart(projects, rollup, matches)
    return ProjectMap(projects, lots, links, releases, geoms, rollup, ulurps, merged, matches, mart)
