-- Each lot followed year by year to the last release year; the keys it holds then name its land today.
WITH RECURSIVE lots AS (
  SELECT DISTINCT project_id, project_bbl, pluto_version, project_certified_referred_year AS y
  FROM (
{project_lot_releases}
  ) WHERE project_bbl IS NOT NULL
), changes AS (
  SELECT DISTINCT v.y, c.old_bbl, c.new_bbl
  FROM lot_key_changes c
  JOIN (SELECT primary_pluto_version AS pluto_version, max(year) AS y FROM release_years GROUP BY ALL) v
    ON v.pluto_version = c.pluto_version
), held AS (
  SELECT project_id, project_bbl, y, project_bbl AS lot_key FROM lots WHERE pluto_version IS NOT NULL
  UNION
  SELECT h.project_id, h.project_bbl, h.y + 1, CASE WHEN c.old_bbl IS NULL THEN h.lot_key ELSE c.new_bbl END
  FROM held h LEFT JOIN changes c ON c.old_bbl = h.lot_key AND c.y = h.y + 1
  WHERE h.lot_key IS NOT NULL AND h.y < (SELECT max(year) FROM release_years)
), present AS (
  SELECT project_id, project_bbl, lot_key FROM held
  WHERE lot_key IS NULL OR y = (SELECT max(year) FROM release_years)
  UNION
  SELECT project_id, project_bbl, project_bbl FROM lots WHERE pluto_version IS NULL
)
SELECT p.lot_key AS bbl, p.project_id, m.dcp_name, m.project_name, m.project_certified_referred_date,
  string_agg(DISTINCT p.project_bbl, '|' ORDER BY p.project_bbl) AS original_bbls
FROM present p JOIN (
{map_projects}
) m ON m.project_id = p.project_id
GROUP BY ALL
