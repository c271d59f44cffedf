-- Public projects as they stood at the end of each year, and under 'latest' those of the last one.
WITH years AS (SELECT DISTINCT substr(modifiedon, 1, 4) AS version FROM crm_projects), current AS (
  SELECT version, dcp_name, split_part(dcp_visibility, '.', 1) AS code FROM (
    SELECT y.version, c.*, row_number() OVER (
      PARTITION BY y.version, c.dcp_projectid ORDER BY TRY_CAST(c.versionnumber AS HUGEINT) DESC NULLS LAST) AS rn
    FROM years y JOIN crm_projects c ON substr(c.modifiedon, 1, 4) <= y.version) WHERE rn = 1
), visible AS (
  SELECT version, dcp_name FROM current c LEFT JOIN ({option_labels}) l
    ON l.field = 'dcp_visibility' AND CAST(l.code AS VARCHAR) = c.code
  WHERE coalesce(l.label, c.code) = 'General Public'
), counted AS (
  SELECT y.version, count(v.version) AS row_count, count(DISTINCT v.dcp_name) AS code_count
  FROM years y LEFT JOIN visible v ON v.version = y.version GROUP BY y.version
)
SELECT * FROM counted
UNION ALL SELECT 'latest', row_count, code_count FROM counted WHERE version = (SELECT max(version) FROM years)
