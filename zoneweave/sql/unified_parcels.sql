-- All usable releases keyed by release and lot key, with the release year.
WITH keyed AS (
  SELECT p.pluto_version, CAST(p.bbl AS VARCHAR) AS bbl, p.wkt FROM parcel_releases p
  WHERE p.pluto_version IN (SELECT primary_pluto_version FROM release_years WHERE has_wkt_geometry AND has_bbl)), legacy AS (
  SELECT p.pluto_version, coalesce(CAST(p.borocode AS VARCHAR), '5') AS borocode,
         CAST(p.block AS VARCHAR) AS block, CAST(p.lot AS VARCHAR) AS lot, p.wkt
  FROM parcel_releases p
  WHERE p.pluto_version IN (SELECT primary_pluto_version FROM release_years WHERE has_wkt_geometry AND NOT has_bbl)), unified AS (
  SELECT s.pluto_version, y.year AS pluto_year, s.bbl, s.wkt FROM (
    SELECT pluto_version, bbl, wkt FROM keyed
    UNION ALL
    SELECT pluto_version,
      CASE WHEN length(block) > 5 THEN borocode || substr(block, 1, 5) ELSE borocode || lpad(block, 5, '0') END ||
      CASE WHEN length(lot) > 4 THEN substr(lot, 1, 4) ELSE lpad(lot, 4, '0') END, wkt FROM legacy) s
  LEFT JOIN release_years y ON y.primary_pluto_version = s.pluto_version)
SELECT pluto_version, pluto_year, bbl, wkt FROM unified
