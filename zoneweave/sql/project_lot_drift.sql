-- Each lot followed year by year; a year's changes apply to the keys held before it.
WITH RECURSIVE lots AS (
  SELECT DISTINCT project_id, project_bbl, pluto_version, project_certified_referred_year AS y
  FROM (
{project_lot_releases}
  ) WHERE project_bbl IS NOT NULL AND pluto_version IS NOT NULL
), changes AS (
  SELECT DISTINCT c.pluto_version, v.y, c.old_bbl, c.new_bbl
  FROM lot_key_changes c
  JOIN (SELECT primary_pluto_version AS pluto_version, max(year) AS y FROM release_years GROUP BY ALL) v
    ON v.pluto_version = c.pluto_version
), held AS (
  SELECT *, project_bbl AS lot_key, CAST(NULL AS VARCHAR) AS moved_in, CAST(NULL AS VARCHAR) AS from_bbl FROM lots
  UNION
  SELECT h.project_id, h.project_bbl, h.pluto_version, h.y + 1,
    CASE WHEN c.old_bbl IS NULL THEN h.lot_key ELSE c.new_bbl END, c.pluto_version, c.old_bbl
  FROM held h LEFT JOIN changes c ON c.old_bbl = h.lot_key AND c.y = h.y + 1
  WHERE h.lot_key IS NOT NULL AND h.y < (SELECT max(year) FROM release_years)
)
SELECT DISTINCT project_id, project_bbl, pluto_version, moved_in, from_bbl, lot_key AS to_bbl
FROM held WHERE moved_in IS NOT NULL AND from_bbl IS DISTINCT FROM lot_key
