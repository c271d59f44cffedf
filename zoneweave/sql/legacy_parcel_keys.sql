-- Legacy parcels with the ten-character lot key (block padded to 5, lot to 4, longer parts cut).
WITH legacy AS (
  SELECT p.pluto_version, coalesce(CAST(p.borocode AS VARCHAR), '5') AS borocode,
         CAST(p.block AS VARCHAR) AS block, CAST(p.lot AS VARCHAR) AS lot, p.wkt
  FROM parcel_releases p
  WHERE p.pluto_version IN (SELECT primary_pluto_version FROM release_years WHERE has_wkt_geometry AND NOT has_bbl))
SELECT pluto_version, borocode, block, lot,
  CASE WHEN length(block) > 5 THEN borocode || substr(block, 1, 5) ELSE borocode || lpad(block, 5, '0') END ||
  CASE WHEN length(lot) > 4 THEN substr(lot, 1, 4) ELSE lpad(lot, 4, '0') END AS bbl
FROM legacy
