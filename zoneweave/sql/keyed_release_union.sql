-- Rows of usable releases that carry a lot key.
SELECT p.pluto_version, CAST(p.bbl AS VARCHAR) AS bbl, p.wkt FROM parcel_releases p
WHERE p.pluto_version IN (SELECT primary_pluto_version FROM release_years WHERE has_wkt_geometry AND has_bbl)
