-- Fields that differ between a version of a project record and the one before, for all other columns.
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY dcp_projectid ORDER BY CAST(versionnumber AS HUGEINT)) AS place
  FROM (SELECT DISTINCT * FROM crm_projects)
), long AS (
  FROM versions UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (dcp_projectid, versionnumber, modifiedon, place))))
)
SELECT n.dcp_projectid, n.versionnumber, n.modifiedon, n.field, o.value AS old_value, n.value AS new_value
FROM long n JOIN long o ON o.dcp_projectid = n.dcp_projectid AND o.field = n.field AND o.place = n.place - 1
WHERE n.value IS DISTINCT FROM o.value
