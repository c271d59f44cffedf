"""Parcel releases: one tax-lot outline table per year, stacked into one keyed table.

Releases from 2005 on carry a ready-made lot key; earlier ("legacy") releases store
borough, block and lot separately. The year-to-release seed says which releases
have geometry and which layout they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneweave.functions.geometry import with_shape
from zoneweave.functions.keys import build_bbl

SEED_SCHEMA = "year int, primary_pluto_version string, has_bbl boolean, has_wkt_geometry boolean"


def load_version_seed(spark, path: str) -> DataFrame:
    """Read the year-to-release seed CSV with an explicit schema, so release names such
    as '05d' stay text instead of being inferred as numbers."""
    return spark.read.option("header", "true").schema(SEED_SCHEMA).csv(path)


def usable_releases(seed: DataFrame) -> DataFrame:
    """Releases that have geometry: year, primary_pluto_version and has_bbl."""
    return seed.where(F.col("has_wkt_geometry")).select(
        "year", F.col("primary_pluto_version").cast("string").alias("primary_pluto_version"), "has_bbl"
    )


def _of_usable_releases(parcels: DataFrame, seed: DataFrame, has_bbl: bool) -> DataFrame:
    """Parcel rows of the usable releases of one layout."""
    # A handful of names: as a list in the filter they reach the scan, which then skips the other releases.
    names = usable_releases(seed).where(F.col("has_bbl") == has_bbl).select("primary_pluto_version").distinct().collect()
    return parcels.where(F.col("pluto_version").cast("string").isin([row.primary_pluto_version for row in names]))


def union_keyed_releases(parcels: DataFrame, seed) -> DataFrame:
    """Rows of the usable releases that carry a lot key: pluto_version, bbl, wkt as text."""
    return _of_usable_releases(parcels, seed, True).select(
        F.col("pluto_version").cast("string").alias("pluto_version"),
        F.col("bbl").cast("string").alias("bbl"),
        F.col("wkt").cast("string").alias("wkt"),
    )


def union_legacy_releases(parcels: DataFrame, seed) -> DataFrame:
    """Rows of the usable legacy releases: borough ('5' when NULL), block, lot and wkt as text."""
    return _of_usable_releases(parcels, seed, False).select(
        F.col("pluto_version").cast("string").alias("pluto_version"),
        F.coalesce(F.col("borocode").cast("string"), F.lit("5")).alias("borocode"),
        F.col("block").cast("string").alias("block"),
        F.col("lot").cast("string").alias("lot"),
        F.col("wkt").cast("string").alias("wkt"),
    )


def legacy_parcel_keys(legacy: DataFrame) -> DataFrame:
    """Legacy rows with their ten-character lot key."""
    return legacy.withColumn("bbl", build_bbl("borocode", "block", "lot"))


def unify_parcels(keyed: DataFrame, legacy: DataFrame, seed) -> DataFrame:
    """All usable releases as ``(pluto_version, pluto_year, bbl, wkt)``, repeats kept."""
    legacy_keyed = legacy_parcel_keys(legacy).select("pluto_version", "bbl", "wkt")
    years = seed.groupBy(F.col("primary_pluto_version").cast("string").alias("pluto_version")).agg(
        F.max("year").cast("int").alias("pluto_year")
    )
    stacked = keyed.unionByName(legacy_keyed).join(years, on="pluto_version", how="left")
    return stacked.select("pluto_version", "pluto_year", "bbl", "wkt")


def unified_parcels(parcels: DataFrame, seed) -> DataFrame:
    return unify_parcels(union_keyed_releases(parcels, seed), union_legacy_releases(parcels, seed), seed)


def unparsable_shapes(unified: DataFrame) -> DataFrame:
    """Parcel rows whose non-NULL shape text does not read as a polygon shape."""
    shaped = with_shape(unified.where(F.col("wkt").isNotNull()), "wkt", "_shape")
    # A generator keeps the unreadable rows: a filter would be pushed below the parse and repeat it.
    unread = F.when(F.col("_shape").isNull(), F.array(F.struct(F.col("wkt").alias("wkt"))))
    return shaped.select("pluto_version", "bbl", F.inline(unread))
