-- Newest version of each project record (greatest integer versionnumber per id).
WITH current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dcp_projectid ORDER BY TRY_CAST(versionnumber AS HUGEINT) DESC NULLS LAST) AS _rn
    FROM crm_projects) WHERE _rn = 1)
SELECT * FROM current
