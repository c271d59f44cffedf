-- Project codes held by more than one current record.
WITH current AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY dcp_projectid ORDER BY TRY_CAST(versionnumber AS HUGEINT) DESC NULLS LAST) AS _rn
    FROM crm_projects) WHERE _rn = 1)
SELECT dcp_name, CAST(count(DISTINCT dcp_projectid) AS BIGINT) AS project_count
FROM current GROUP BY dcp_name HAVING count(DISTINCT dcp_projectid) > 1
