-- Parcel releases that carry geometry.
SELECT year, primary_pluto_version, has_bbl FROM release_years WHERE has_wkt_geometry
