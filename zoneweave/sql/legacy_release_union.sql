-- Rows of usable legacy releases, borough '5' when missing.
SELECT p.pluto_version, coalesce(CAST(p.borocode AS VARCHAR), '5') AS borocode,
       CAST(p.block AS VARCHAR) AS block, CAST(p.lot AS VARCHAR) AS lot, p.wkt
FROM parcel_releases p
WHERE p.pluto_version IN (SELECT primary_pluto_version FROM release_years WHERE has_wkt_geometry AND NOT has_bbl)
